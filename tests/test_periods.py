"""Reports from stored daily sketches against the reviews themselves."""

import datetime as dt

from platewise.operators.periods import daily_sketches, period_activity
from platewise.plans.matrix_jobs import restaurant_activity_by_month_job
from platewise.testing import duckdb_rows
from pyspark.sql import functions as F

BY_MONTH = """
SELECT restaurant_id, CAST(date_trunc('month', scraped_at) AS DATE) AS period, count(*) AS review_rows,
       count(DISTINCT nullif(reviewer_url, '')) AS reviewers, avg(rating) AS avg_rating, quantile_disc(rating, 0.5) AS median_rating
FROM reviews GROUP BY ALL
"""


def test_months_from_daily_sketches(spark, sf001):
    want = {r[:2]: r[2:] for r in duckdb_rows(sf001, BY_MONTH)[1]}
    got = {tuple(r)[:2]: tuple(r)[2:] for r in restaurant_activity_by_month_job(spark, sf001).collect()}
    assert got.keys() == want.keys()
    for key, (rows, reviewers, mean, median) in want.items():
        assert got[key][0] == rows and abs(got[key][1] - reviewers) <= 0.05 * reviewers and got[key][3] == median, (key, got[key], want[key])
        assert got[key][2] == mean or abs(got[key][2] - mean) < 1e-9


def test_appended_sketches_and_rows_without_values(spark):
    day = dt.datetime(2024, 3, 1, 12)
    schema = "restaurant_id string, reviewer_url string, rating int, scraped_at timestamp"
    first = spark.createDataFrame([("a", "u1", 5, day), ("a", "u2", 1, day), ("b", None, None, None), ("b", "", None, None)], schema)
    later = spark.createDataFrame([("a", "u1", 2, day), ("a", "u3", 2, day + dt.timedelta(days=400))], schema)
    stored = daily_sketches(first).unionByName(daily_sketches(later))
    got = {tuple(r) for r in period_activity(stored, F.year("day")).collect()}
    assert got == {("a", 2024, 3, 2, 8 / 3, 2), ("a", 2025, 1, 1, 2.0, 2), ("b", None, 2, 0, None, None)}
    assert period_activity(daily_sketches(first.limit(0)), F.col("day")).count() == 0
