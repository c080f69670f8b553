"""Remove lines that many sites share, such as menus, notices and licence lines.

How many distinct sites show a line is estimated by a HyperLogLog sketch per line hash,
merged by aggregation; lines near the threshold get an exact count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.llm.tables import save

SKETCH_BITS = 12
#: Three standard errors of a sketch with 2**SKETCH_BITS registers.
MARGIN = 3 * 1.04 / 2 ** (SKETCH_BITS / 2)


def trimmed(line: Column) -> Column:
    """Without outer blanks, among them the carriage return that ends lines in some files."""
    return F.btrim(line, F.lit(" \t\r\v\f"))


def line_hash(line: Column) -> Column:
    return F.xxhash64(trimmed(line))


def shared_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """The line hashes (``line``) of a table (line, site) found on ``min_sites`` or more
    distinct sites. A null site counts as one site."""
    spread = save(lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"))
                  .where(F.col("sites") >= min_sites * (1 - MARGIN) - 1), "line-spread")
    near = F.col("sites") <= min_sites * (1 + MARGIN) + 1
    exact = (lines.join(spread.where(near).select("line"), "line", "left_semi").distinct()
             .groupBy("line").count().where(F.col("count") >= min_sites))
    return spread.where(~near).select("line").unionByName(exact.select("line"))


def without_shared_lines(docs: DataFrame, site: str = "source", min_sites: int = 5) -> DataFrame:
    """``doc_id, text, n_lines, n_removed`` for each row of ``docs`` (doc_id, text, site).

    Lines are compared without outer blanks; blank lines always stay. A null text stays
    null and has no lines, and repeated rows get equal results.
    """
    text_lines = F.split("text", "\n")
    lines = save(docs.select("doc_id", F.xxhash64(site).alias("site"), F.explode(text_lines).alias("text"))
                 .where(trimmed(F.col("text")) != "").select("doc_id", "site", line_hash(F.col("text")).alias("line")), "line-sites")
    shared = save(shared_lines(lines.select("line", "site"), min_sites), "shared-lines")
    found = (lines.join(shared, "line").groupBy(F.col("doc_id").alias("of")).agg(F.collect_set("line").alias("shared")))
    kept = F.filter(text_lines, lambda line: ~F.coalesce(F.array_contains("shared", line_hash(line)), F.lit(False)))
    return (docs.select("doc_id", "text").join(found, F.col("doc_id").eqNullSafe(F.col("of")), "left")
            .select("doc_id", "text", kept.alias("kept"), F.coalesce(F.size(text_lines), F.lit(0)).alias("n_lines"))
            .select("doc_id", F.array_join("kept", "\n").alias("text"), F.greatest("n_lines", F.lit(0)).cast("long").alias("n_lines"),
                    F.when(F.col("text").isNull(), 0).otherwise(F.col("n_lines") - F.size("kept")).cast("long").alias("n_removed")))
