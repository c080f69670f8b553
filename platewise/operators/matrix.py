"""The reviewer-by-restaurant rating matrix, kept in long form.

`cells(reviewer_url, restaurant_id, rating)` holds only filled cells; the wide
form exists only for export. All statistics are aggregations over cells or raw
review rows, with partial (map-side) aggregation, so a restaurant holding a
large share of all rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

MIN_ITEMS = 5


def _valid_url():
    return F.col("reviewer_url").isNotNull() & (F.col("reviewer_url") != "")


def rating_cells(reviews: DataFrame) -> DataFrame:
    """Mean rating per (reviewer_url, restaurant_id); rows without a reviewer URL,
    restaurant or rating are ignored; repeated rows each count."""
    return (
        reviews.where(_valid_url() & F.col("restaurant_id").isNotNull() & F.col("rating").isNotNull())
        .groupBy("reviewer_url", "restaurant_id")
        .agg(F.avg("rating").alias("rating"))
    )


def reviewer_degrees(cells: DataFrame) -> DataFrame:
    """Filled cells per reviewer."""
    return cells.groupBy("reviewer_url").agg(F.count(F.lit(1)).alias("items"))


def restaurant_degrees(cells: DataFrame) -> DataFrame:
    """Filled cells (distinct reviewers) per restaurant."""
    return cells.groupBy("restaurant_id").agg(F.count(F.lit(1)).alias("reviewers"))


def dense_cells(cells: DataFrame, min_items: int = MIN_ITEMS) -> DataFrame:
    """Cells of reviewers with at least `min_items` distinct restaurants."""
    keep = reviewer_degrees(cells).where(F.col("items") >= min_items).select("reviewer_url")
    return cells.join(keep, "reviewer_url", "left_semi")


def marked_cells(cells: DataFrame, min_items: int = MIN_ITEMS) -> DataFrame:
    """Cells with `dense` (reviewer has >= min_items cells) and `reviewer_count`
    (reviewers of the cell's restaurant). Degrees come from partial aggregations
    joined back; adaptive execution broadcasts them when small. Those of restaurants
    are saved first, as it splits a hot restaurant's partition only then."""
    rdeg = reviewer_degrees(cells)
    ideg = materialize(restaurant_degrees(cells).withColumnRenamed("reviewers", "reviewer_count"))
    return (
        cells.join(rdeg, "reviewer_url")
        .join(ideg, "restaurant_id")
        .select("reviewer_url", "restaurant_id", "rating",
                (F.col("items") >= min_items).alias("dense"), "reviewer_count")
    )


def reviewer_profiles(reviews: DataFrame) -> DataFrame:
    """Per reviewer URL with at least one cell, over all raw rows of that URL:
    first name (smallest seq), rows, mean rating, distinct restaurants and the
    `<min> to <max>` range of the date text compared as text."""
    r = reviews.where(_valid_url())
    has_cell = F.col("restaurant_id").isNotNull() & F.col("rating").isNotNull()
    return (
        r.groupBy("reviewer_url")
        .agg(
            F.min_by("reviewer_name", "seq").alias("reviewer_name"),
            F.count(F.lit(1)).alias("num_reviews"),
            F.avg("rating").alias("avg_rating"),
            F.count_distinct("restaurant_id").alias("restaurants_rated"),
            F.min("review_date").alias("_dmin"),
            F.max("review_date").alias("_dmax"),
            F.max(has_cell).alias("_has_cell"),
        )
        .where("_has_cell")
        .select("reviewer_url", "reviewer_name", "num_reviews", "avg_rating", "restaurants_rated",
                F.when(F.col("_dmin").isNotNull(), F.concat_ws(" to ", "_dmin", "_dmax")).alias("date_range"))
    )


def restaurant_profiles(reviews: DataFrame) -> DataFrame:
    """Per restaurant with at least one cell: first name (smallest seq), cells
    (distinct reviewer URLs), mean rating and row count over all raw rows.
    The names keep the project's meanings: `total_reviewers` counts rows."""
    cell_url = F.when(_valid_url() & F.col("rating").isNotNull(), F.col("reviewer_url"))
    return (
        reviews.where(F.col("restaurant_id").isNotNull())
        .groupBy("restaurant_id")
        .agg(
            F.min_by("restaurant_name", "seq").alias("restaurant_name"),
            F.count_distinct(cell_url).alias("num_reviews_in_matrix"),
            F.avg("rating").alias("avg_rating_in_matrix"),
            F.count(F.lit(1)).alias("total_reviewers"),
        )
        .where(F.col("num_reviews_in_matrix") > 0)
    )


def ranked_top(df: DataFrame, order: list, k: int, rank_type: str = "int") -> DataFrame:
    """First k rows by `order` with true ranks 1..k (ties already broken by `order`).
    The sort runs as a per-partition top-k, so only k rows per partition move."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast(rank_type))


def top_reviewers(profiles: DataFrame, k: int = 10) -> DataFrame:
    return ranked_top(profiles, [F.desc("num_reviews"), F.asc("reviewer_url")], k).select(
        "rank", "reviewer_url", "reviewer_name", "num_reviews", "avg_rating")


def top_matrix_restaurants(profiles: DataFrame, k: int = 10) -> DataFrame:
    return ranked_top(profiles, [F.desc("num_reviews_in_matrix"), F.asc("restaurant_id")], k).select(
        "rank", "restaurant_id", "restaurant_name", "num_reviews_in_matrix", "avg_rating_in_matrix",
        "total_reviewers")


def busiest_keys(reviews: DataFrame, k: int = 10) -> DataFrame:
    """The k restaurants and k reviewer IDs holding the most review rows, with their
    share and running share of all rows and their filled cells, for sizing the
    handling of hot keys. Reviewers are keyed by user_id, so the shared
    `Anonymous` identity shows as one key. Columns: side, rank, key, rows, share,
    cumulative_share, cells."""
    total = reviews.count()
    url = F.when(_valid_url() & F.col("rating").isNotNull(), F.col("reviewer_url"))
    sides = []
    for side, key, other in (("restaurant", F.col("restaurant_id"), url),
                             ("reviewer", F.col("user_id").cast("string"),
                              F.when(F.col("rating").isNotNull(), F.col("restaurant_id")))):
        per = reviews.groupBy(key.alias("key")).agg(F.count(F.lit(1)).alias("rows"),
                                                    F.count_distinct(other).alias("cells"))
        top = ranked_top(per, [F.desc("rows"), F.asc("key")], k)
        sides.append(top.select(F.lit(side).alias("side"), "rank", "key", "rows", "cells"))
    out = sides[0].unionByName(sides[1])
    share = F.col("rows") / F.lit(float(total)) if total else F.lit(None).cast("double")
    # At most 2k rows: the running share is a window over the two short lists.
    running = F.sum("rows").over(Window.partitionBy("side").orderBy("rank").rowsBetween(
        Window.unboundedPreceding, Window.currentRow))
    cumulative = running / F.lit(float(total)) if total else F.lit(None).cast("double")
    return out.select("side", "rank", "key", "rows", share.alias("share"), cumulative.alias("cumulative_share"),
                      "cells")


def review_counts(reviews: DataFrame) -> DataFrame:
    """One row: rows, distinct reviewer URLs, distinct restaurants and the raw
    sparsity 1 - rows / (reviewers x restaurants), which may be negative."""
    url = F.when(_valid_url(), F.col("reviewer_url"))
    agg = reviews.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(url).alias("reviewers"),
        F.count_distinct("restaurant_id").alias("restaurants"),
    )
    product = (F.col("reviewers") * F.col("restaurants")).cast("double")
    return agg.withColumn("raw_sparsity", F.lit(1.0) - F.try_divide(F.col("rows").cast("double"),
                                                                    F.when(product != 0, product)))


def rating_distribution(cells: DataFrame) -> DataFrame:
    """Per whole star floor(rating): cells exactly equal to it and their share of all cells."""
    star = F.floor("rating").cast("int")
    per = cells.groupBy(star.alias("star")).agg(
        F.count_if(F.col("rating") == F.floor("rating")).alias("cells"),
        F.count(F.lit(1)).alias("_all"))
    # One row per distinct star value, so this window is over a handful of rows.
    total = F.sum("_all").over(Window.partitionBy())
    return per.select("star", "cells", (F.col("cells") / total).alias("share"))


def _side_degrees(cells: DataFrame) -> DataFrame:
    r = reviewer_degrees(cells).select(F.lit("reviewer").alias("side"), F.col("items").alias("n"))
    i = restaurant_degrees(cells).select(F.lit("restaurant").alias("side"), F.col("reviewers").alias("n"))
    return r.unionByName(i)


def matrix_quality(cells: DataFrame) -> DataFrame:
    """One row: reviewers, restaurants, total and filled cells, sparsity, and the
    mean, exact median, min and max of cells per reviewer and per restaurant.
    Both degree tables go through one aggregation, so no join is needed."""
    d = _side_degrees(cells)
    aggs = []
    for side in ("reviewer", "restaurant"):
        v = F.when(F.col("side") == side, F.col("n"))
        aggs += [
            F.count_if(F.col("side") == side).alias(f"{side}s"),
            F.sum(v).alias(f"_{side}_sum"),
            F.avg(v).alias(f"{side}_mean"),
            F.median(v).alias(f"{side}_median"),
            F.min(v).alias(f"{side}_min"),
            F.max(v).alias(f"{side}_max"),
        ]
    row = d.agg(*aggs)
    total = F.col("reviewers") * F.col("restaurants")
    filled = F.coalesce(F.col("_reviewer_sum"), F.lit(0)).cast("bigint")
    return row.select(
        "reviewers", "restaurants", total.alias("total_cells"), filled.alias("filled_cells"),
        (F.lit(1.0) - F.try_divide(filled.cast("double"), F.when(total != 0, total.cast("double")))).alias("sparsity"),
        F.col("reviewer_mean").cast("double"), F.col("reviewer_median").cast("double"),
        F.col("reviewer_min").cast("bigint"), F.col("reviewer_max").cast("bigint"),
        F.col("restaurant_mean").cast("double"), F.col("restaurant_median").cast("double"),
        F.col("restaurant_min").cast("bigint"), F.col("restaurant_max").cast("bigint"),
    )


def activity_quantiles(cells: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of cells per reviewer and per restaurant (Greenwald-Khanna
    sketches merged across tasks; rank error about 1/accuracy)."""
    d = _side_degrees(cells)
    per = d.groupBy("side").agg(F.percentile_approx("n", list(quantiles), accuracy).alias("_v"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return per.select("side", F.posexplode(qs).alias("_i", "q"), "_v").select(
        "side", "q", F.col("_v")[F.col("_i")].cast("bigint").alias("value"))


def approx_distinct_reviewers(reviews: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct reviewer URLs per restaurant, with exact row counts.
    Sketches of few reviewers keep them one by one, so small counts are all but exact."""
    url = F.when(_valid_url(), F.col("reviewer_url"))
    return reviews.groupBy("restaurant_id").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(url, F.lit(sketch_bits))), F.lit(0)).cast("bigint").alias("approx_reviewers"),
        F.count(F.lit(1)).alias("reviews_rows"))


def wide_matrix(cells: DataFrame, restaurant_ids: list[str]) -> DataFrame:
    """One row per reviewer, one column per listed restaurant (in list order), null when unrated."""
    return cells.groupBy("reviewer_url").pivot("restaurant_id", restaurant_ids).agg(F.first("rating"))


def long_from_wide(wide: DataFrame, key: str = "reviewer_url") -> DataFrame:
    """Unpivot a wide matrix to filled cells; column names become restaurant IDs as text."""
    value_cols = [c for c in wide.columns if c != key]
    if not value_cols:
        return wide.select(key, F.lit(None).cast("string").alias("restaurant_id"),
                           F.lit(None).cast("double").alias("rating")).where(F.lit(False))
    long = wide.select(key, *[F.col(f"`{c}`").cast("string").alias(c) for c in value_cols]).unpivot(
        key, value_cols, "restaurant_id", "value")
    return long.where(F.col("value").isNotNull() & (F.col("value") != "")).select(
        F.col(key).alias("reviewer_url"), "restaurant_id", F.col("value").try_cast("double").alias("rating"))
