"""Tables that a job writes between its steps, and joins with a side of known size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.session import work_dir

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BROADCAST_ROWS = 100_000


def save(df: DataFrame, name: str) -> DataFrame:
    """Write a step's result to the shared folder and read it back.

    Later steps then start from the table, also after an executor is lost, and the
    step's shuffle files are freed at once instead of when the driver collects garbage.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def small(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """A saved table of short rows, marked for broadcast only if it has at most ``limit``
    rows; a longer one is joined by a shuffle."""
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df
