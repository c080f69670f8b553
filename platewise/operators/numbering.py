"""Gap-free positions in a global order, computed without a single-task window.

A global `row_number()` runs in one task, and `monotonically_increasing_id()`
leaves gaps between partitions. Here the rows are range-partitioned and sorted
by the order key; each row's id encodes (partition, index within partition).
Per-partition counts (one row per partition, so their size is bounded by the
partition count) are turned into start offsets and broadcast back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

_LOW_BITS = (1 << 33) - 1


def with_positions(df: DataFrame, order: list[Column | str], name: str = "position",
                   partitions: int | None = None) -> DataFrame:
    """Add a 0-based, gap-free position column following `order` (ties broken arbitrarily;
    give a unique order for a deterministic numbering)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = materialize(ordered.withColumn("_pw_id", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_pw_id"), 33)
    counts = tagged.groupBy(part.alias("_pw_part")).agg(F.count(F.lit(1)).alias("_pw_n"))
    before = Window.orderBy("_pw_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pw_part", F.coalesce(F.sum("_pw_n").over(before), F.lit(0)).alias("_pw_offset"))
    joined = tagged.join(F.broadcast(offsets), part == F.col("_pw_part"))
    pos = F.col("_pw_offset") + F.col("_pw_id").bitwiseAND(F.lit(_LOW_BITS))
    return joined.withColumn(name, pos).drop("_pw_id", "_pw_part", "_pw_offset")
