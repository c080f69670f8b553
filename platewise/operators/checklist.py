"""The collection's data-quality checklist as pass/fail counts, one pass per table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import parse_count, parse_rating
from ..functions.text import is_filled
from .identity import DEDUPE_PREFIX


def _report(df: DataFrame, stage: str, checks: list[tuple[str, Column]]) -> DataFrame:
    row = df.agg(F.count(F.lit(1)).alias("_total"),
                 *[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"_c{i}") for i, (_, cond) in enumerate(checks)])
    parts = [row.select(F.lit(stage).alias("stage"), F.lit(name).alias("check"), F.col(f"_c{i}").alias("passed"),
                        (F.col("_total") - F.col(f"_c{i}")).alias("failed"), F.col("_total").alias("total"))
             for i, (name, _) in enumerate(checks)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def collection_checklist(restaurants: DataFrame, reviews: DataFrame, cells: DataFrame) -> DataFrame:
    """Rows (stage, check, passed, failed, total) for the restaurant, review and matrix checks."""
    rating = parse_rating("rating")
    stage1 = _report(restaurants, "restaurants", [
        ("valid rating (1 to 5)", rating.between(1, 5)),
        ("review count present", parse_count("reviews_count").isNotNull()),
        ("cuisine extracted", is_filled("cuisine")),
        ("dining options populated", is_filled("dining_options")),
    ])
    stage2 = _report(reviews, "reviews", [
        ("reviewer_url present", is_filled("reviewer_url")),
        ("rating 1 to 5 stars", F.col("rating").between(1, 5)),
        ("review date extracted", is_filled("review_date")),
        ("reviewer name present", is_filled("reviewer_name")),
        ("dining type extracted", is_filled("dining_type")),
    ])
    # A row repeats when an earlier row has the same user, restaurant and text start.
    groups = reviews.groupBy("user_id", "restaurant_id", F.substring("review_text", 1, DEDUPE_PREFIX)).agg(
        F.count(F.lit(1)).alias("n"))
    dup = groups.agg(F.lit("reviews").alias("stage"), F.lit("no duplicate review entries").alias("check"),
                     F.coalesce(F.count(F.lit(1)), F.lit(0)).alias("passed"),
                     F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("failed"),
                     F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total"))
    stage3 = _report(cells, "matrix", [
        ("indexed by reviewer URL", is_filled("reviewer_url")),
        ("cell ratings 1 to 5", F.col("rating").between(1, 5)),
    ])
    sizes = cells.agg(F.count(F.lit(1)).alias("f"), F.count_distinct("reviewer_url").alias("r"),
                      F.count_distinct("restaurant_id").alias("i"))
    sparse_ok = F.col("f") <= F.col("r") * F.col("i")
    sparse = sizes.select(F.lit("matrix").alias("stage"), F.lit("filled cells within matrix size").alias("check"),
                          F.when(sparse_ok, 1).otherwise(0).cast("bigint").alias("passed"),
                          F.when(sparse_ok, 0).otherwise(1).cast("bigint").alias("failed"),
                          F.lit(1).cast("bigint").alias("total"))
    return stage1.unionByName(stage2).unionByName(dup).unionByName(stage3).unionByName(sparse)
