"""Bounded all-pairs work inside groups of any size.

Rows are grouped by a key; a group larger than `block_size` is cut into hash
sub-blocks and every row is copied to each sub-block pair it belongs to. One
task then handles one (key, sub-block pair), so its size is bounded by the block
size however large the key's group is, and the caller's pandas function emits
only the pairs it keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread_to_block_pairs(df: DataFrame, key: str, row_id: str, block_size: int) -> DataFrame:
    """Adds `_sub` (the row's sub-block), `_lo`, `_hi` (the sub-block pair); each row
    appears once per pair that contains its sub-block."""
    sizes = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    nsub = F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(block_size))).cast("int")
    tagged = df.join(sizes.select(key, nsub.alias("_nsub")), key)
    tagged = tagged.withColumn("_sub", F.pmod(F.xxhash64(row_id), F.col("_nsub")).cast("int"))
    j = F.explode(F.sequence(F.lit(0), F.col("_nsub") - 1)).alias("_j")
    spread = tagged.select("*", j)
    spread = spread.withColumn("_lo", F.least("_sub", "_j")).withColumn("_hi", F.greatest("_sub", "_j"))
    return spread.drop("_j", "_nsub")
