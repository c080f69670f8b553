"""Rating-matrix jobs over the review table: cells, dense part, profiles,
rankings and size and quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import matrix as M
from ..operators.periods import daily_sketches, period_activity
from ..session import materialize, work_dir
from ..sources import tables
from ..sources.wide_csv import column_positions, write_wide_csv

_REVIEW_COLS = ("seq", "restaurant_id", "restaurant_name", "reviewer_name", "reviewer_url", "rating", "review_date")


def _cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.rating_cells(tables.reviews(spark, tables_dir, "reviewer_url", "restaurant_id", "rating"))


def rating_cells_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _cells(spark, tables_dir)


RATING_CELLS_SQL = """
SELECT reviewer_url, restaurant_id, avg(rating) AS rating
FROM reviews
WHERE reviewer_url IS NOT NULL AND reviewer_url <> '' AND restaurant_id IS NOT NULL AND rating IS NOT NULL
GROUP BY reviewer_url, restaurant_id
"""


def dense_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.dense_cells(_cells(spark, tables_dir))


DENSE_MATRIX_SQL = f"""
WITH cells AS ({RATING_CELLS_SQL}),
deg AS (SELECT reviewer_url FROM cells GROUP BY reviewer_url HAVING count(*) >= 5)
SELECT c.* FROM cells c JOIN deg USING (reviewer_url)
"""


def reviewer_profiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.reviewer_profiles(tables.reviews(spark, tables_dir, *_REVIEW_COLS))


REVIEWER_PROFILES_SQL = """
SELECT reviewer_url,
       arg_min_null(reviewer_name, seq) AS reviewer_name,
       count(*) AS num_reviews,
       avg(rating) AS avg_rating,
       count(DISTINCT restaurant_id) AS restaurants_rated,
       CASE WHEN min(review_date) IS NOT NULL THEN min(review_date) || ' to ' || max(review_date) END AS date_range
FROM reviews
WHERE reviewer_url IS NOT NULL AND reviewer_url <> ''
GROUP BY reviewer_url
HAVING bool_or(restaurant_id IS NOT NULL AND rating IS NOT NULL)
"""


def restaurant_profiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.restaurant_profiles(tables.reviews(spark, tables_dir, *_REVIEW_COLS))


RESTAURANT_PROFILES_SQL = """
SELECT restaurant_id,
       arg_min_null(restaurant_name, seq) AS restaurant_name,
       count(DISTINCT CASE WHEN reviewer_url <> '' AND rating IS NOT NULL THEN reviewer_url END) AS num_reviews_in_matrix,
       avg(rating) AS avg_rating_in_matrix,
       count(*) AS total_reviewers
FROM reviews
WHERE restaurant_id IS NOT NULL
GROUP BY restaurant_id
HAVING count(DISTINCT CASE WHEN reviewer_url <> '' AND rating IS NOT NULL THEN reviewer_url END) > 0
"""


def top_reviewers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.top_reviewers(M.reviewer_profiles(tables.reviews(spark, tables_dir, *_REVIEW_COLS)))


TOP_REVIEWERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY num_reviews DESC, reviewer_url) AS INTEGER) AS rank,
       reviewer_url, reviewer_name, num_reviews, avg_rating
FROM ({REVIEWER_PROFILES_SQL}) p
ORDER BY num_reviews DESC, reviewer_url
LIMIT 10
"""


def top_matrix_restaurants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.top_matrix_restaurants(M.restaurant_profiles(tables.reviews(spark, tables_dir, *_REVIEW_COLS)))


TOP_MATRIX_RESTAURANTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY num_reviews_in_matrix DESC, restaurant_id) AS INTEGER) AS rank,
       restaurant_id, restaurant_name, num_reviews_in_matrix, avg_rating_in_matrix, total_reviewers
FROM ({RESTAURANT_PROFILES_SQL}) p
ORDER BY num_reviews_in_matrix DESC, restaurant_id
LIMIT 10
"""


def review_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.review_counts(tables.reviews(spark, tables_dir, "reviewer_url", "restaurant_id"))


REVIEW_COUNTS_SQL = """
WITH a AS (
  SELECT count(*) AS rows,
         count(DISTINCT CASE WHEN reviewer_url <> '' THEN reviewer_url END) AS reviewers,
         count(DISTINCT restaurant_id) AS restaurants
  FROM reviews)
SELECT rows, reviewers, restaurants,
       CASE WHEN reviewers * restaurants <> 0 THEN 1 - rows / (reviewers * restaurants)::DOUBLE END AS raw_sparsity
FROM a
"""


def rating_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.rating_distribution(_cells(spark, tables_dir))


RATING_DISTRIBUTION_SQL = f"""
WITH cells AS ({RATING_CELLS_SQL})
SELECT CAST(floor(rating) AS INTEGER) AS star,
       count(*) FILTER (WHERE rating = floor(rating)) AS cells,
       count(*) FILTER (WHERE rating = floor(rating)) / (SELECT count(*) FROM cells)::DOUBLE AS share
FROM cells GROUP BY 1
"""


def matrix_quality_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.matrix_quality(_cells(spark, tables_dir))


MATRIX_QUALITY_REPORT_SQL = f"""
WITH cells AS ({RATING_CELLS_SQL}),
r AS (SELECT count(*) AS n FROM cells GROUP BY reviewer_url),
i AS (SELECT count(*) AS n FROM cells GROUP BY restaurant_id),
rs AS (SELECT count(*) AS reviewers, avg(n) AS reviewer_mean, median(n)::DOUBLE AS reviewer_median,
              min(n) AS reviewer_min, max(n) AS reviewer_max FROM r),
iss AS (SELECT count(*) AS restaurants, avg(n) AS restaurant_mean, median(n)::DOUBLE AS restaurant_median,
               min(n) AS restaurant_min, max(n) AS restaurant_max FROM i),
f AS (SELECT count(*) AS filled_cells FROM cells)
SELECT reviewers, restaurants, reviewers * restaurants AS total_cells, filled_cells,
       CASE WHEN reviewers * restaurants <> 0 THEN 1 - filled_cells / (reviewers * restaurants)::DOUBLE END AS sparsity,
       reviewer_mean, reviewer_median, reviewer_min, reviewer_max,
       restaurant_mean, restaurant_median, restaurant_min, restaurant_max
FROM rs, iss, f
"""


def approx_activity_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.activity_quantiles(_cells(spark, tables_dir))


def approx_distinct_reviewers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.approx_distinct_reviewers(tables.reviews(spark, tables_dir, "restaurant_id", "reviewer_url"))


def build_rating_matrix_job(spark: SparkSession, tables_dir: str, min_items: int = M.MIN_ITEMS,
                            out_dir: str | None = None) -> DataFrame:
    """Cells with dense flags and restaurant reviewer counts; also writes the full
    and dense wide matrices, both profile tables and the size/sparsity report."""
    out = out_dir or work_dir(spark, "rating_matrix")
    reviews = tables.reviews(spark, tables_dir, *_REVIEW_COLS)
    cells = materialize(M.rating_cells(reviews))
    marked = M.marked_cells(cells, min_items)
    cells.write.mode("overwrite").parquet(f"{out}/cells")
    export_wide_matrices(cells, out, min_items)
    M.reviewer_profiles(reviews).orderBy(F.desc("num_reviews"), "reviewer_url").write.mode("overwrite").parquet(
        f"{out}/reviewer_profiles")
    M.restaurant_profiles(reviews).orderBy(F.desc("num_reviews_in_matrix"), "restaurant_id").write.mode(
        "overwrite").parquet(f"{out}/restaurant_profiles")
    M.matrix_quality(cells).write.mode("overwrite").parquet(f"{out}/quality")
    return marked


BUILD_RATING_MATRIX_SQL = f"""
WITH cells AS ({RATING_CELLS_SQL}),
r AS (SELECT reviewer_url, count(*) AS n FROM cells GROUP BY reviewer_url),
i AS (SELECT restaurant_id, count(*) AS reviewer_count FROM cells GROUP BY restaurant_id)
SELECT c.reviewer_url, c.restaurant_id, c.rating, r.n >= 5 AS dense, i.reviewer_count
FROM cells c JOIN r USING (reviewer_url) JOIN i USING (restaurant_id)
"""


def export_wide_matrices(cells: DataFrame, out_dir: str, min_items: int = M.MIN_ITEMS) -> DataFrame:
    """Write the full and dense wide matrices as gzipped CSV (reviewer_url first, one column
    per restaurant in sorted order, unrated cells empty). The dense matrix keeps
    every restaurant column. Returns one summary row per matrix."""
    positions = column_positions(cells)
    summaries = []
    for name, part in (("full", cells), ("dense", M.dense_cells(cells, min_items))):
        width = write_wide_csv(part, positions, f"{out_dir}/{name}_matrix", compression="gzip")
        summaries.append(part.agg(
            F.lit(name).alias("matrix"),
            F.count_distinct("reviewer_url").alias("reviewers"),
            F.lit(width).cast("bigint").alias("restaurants"),
            F.count(F.lit(1)).alias("filled_cells"),
            F.lit(f"{out_dir}/{name}_matrix").alias("path")))
    out = summaries[0].unionByName(summaries[1])
    return out.withColumn("sparsity", F.lit(1.0) - F.try_divide(
        F.col("filled_cells").cast("double"), (F.col("reviewers") * F.col("restaurants")).cast("double")))


def export_rating_matrix_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    cells = materialize(_cells(spark, tables_dir))
    return export_wide_matrices(cells, out_dir or work_dir(spark, "wide_matrix"))


def hot_restaurant_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten busiest restaurants and reviewer IDs by review rows, with shares of all rows."""
    return M.busiest_keys(tables.reviews(spark, tables_dir, "restaurant_id", "user_id", "reviewer_url", "rating"))


HOT_RESTAURANT_REPORT_SQL = """
WITH t AS (SELECT count(*) AS n FROM reviews),
per AS (
  SELECT 'restaurant' AS side, restaurant_id AS key, count(*) AS rows,
         count(DISTINCT CASE WHEN reviewer_url IS NOT NULL AND reviewer_url <> '' AND rating IS NOT NULL
                             THEN reviewer_url END) AS cells
  FROM reviews GROUP BY restaurant_id
  UNION ALL
  SELECT 'reviewer', CAST(user_id AS VARCHAR), count(*),
         count(DISTINCT CASE WHEN rating IS NOT NULL THEN restaurant_id END)
  FROM reviews GROUP BY user_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY side ORDER BY rows DESC, key) AS rank FROM per)
SELECT side, CAST(rank AS INTEGER) AS rank, key, rows, rows / t.n AS share,
       sum(rows) OVER (PARTITION BY side ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / t.n
         AS cumulative_share,
       cells
FROM ranked, t WHERE rank <= 10
"""


def restaurant_activity_by_month_job(spark: SparkSession, tables_dir: str, sketches_dir: str | None = None) -> DataFrame:
    """Rows, distinct reviewers, mean and median rating per restaurant and month. The daily
    sketches behind it are written to the new folder `sketches_dir`, sorted by day, for
    reports on other periods."""
    path = sketches_dir or f"{work_dir(spark, 'activity')}/daily"
    reviews = tables.reviews(spark, tables_dir, "restaurant_id", "reviewer_url", "rating", "scraped_at")
    daily_sketches(reviews).repartitionByRange("day", "restaurant_id").sortWithinPartitions("day").write.parquet(path)
    return period_activity(spark.read.parquet(path), F.trunc("day", "month"))
