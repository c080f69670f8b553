"""Restaurant activity over any period, from sketches stored per day.

Distinct reviewers and median ratings of a month can't be added up from daily figures.
Daily sketches can: HyperLogLog for distinct reviewers and KLL for ratings merge into those
of any longer period, so a report reads a few short rows per restaurant and day and never the
reviews again. New reviews are appended as sketches of their own, also for days already there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SKETCH_BITS = 12


def daily_sketches(reviews: DataFrame) -> DataFrame:
    """One row per restaurant and UTC capture day: rows, rating sum and count, and the sketches
    of reviewer URLs and ratings. Reviews without a capture time fall on a null day."""
    url = F.when(F.col("reviewer_url") != "", F.col("reviewer_url"))
    return reviews.groupBy("restaurant_id", F.to_date("scraped_at").alias("day")).agg(
        F.count(F.lit(1)).alias("review_rows"), F.sum("rating").alias("rating_sum"), F.count("rating").alias("rating_n"),
        F.hll_sketch_agg(url, F.lit(SKETCH_BITS)).alias("reviewers"), F.kll_sketch_agg_bigint(F.col("rating").cast("bigint")).alias("ratings"))


def period_activity(sketches: DataFrame, period: Column) -> DataFrame:
    """Activity per restaurant and `period`, an expression over `day`; filter `sketches` by day
    first to report on a part. Counts and means are exact. Reviewers are exact up to a few hundred and
    within about 2 % beyond; the median is exact up to about 200 ratings and within about 1.5 % of ranks beyond."""
    merged = sketches.groupBy("restaurant_id", period.alias("period")).agg(
        F.sum("review_rows").alias("review_rows"), F.hll_union_agg("reviewers").alias("_reviewers"),
        F.sum("rating_sum").alias("_sum"), F.sum("rating_n").alias("_n"), F.kll_merge_agg_bigint("ratings").alias("_ratings"))
    return merged.select("restaurant_id", "period", "review_rows", F.hll_sketch_estimate("_reviewers").alias("approx_reviewers"),
                         F.try_divide("_sum", "_n").alias("avg_rating"),
                         F.when(F.col("_n") > 0, F.kll_sketch_get_quantile_bigint("_ratings", F.lit(0.5))).alias("median_rating"))
