"""Reading the collection's tables from a folder of Parquet files.

Each table is one `<name>.parquet` file or folder. Readers select only the
columns a job needs, so Spark prunes the scan; filters on the result are pushed
into the Parquet reader by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..session import path_exists

KNOWN_SCHEMAS = {
    "restaurants": schemas.RESTAURANTS,
    "reviews": schemas.REVIEWS,
    "user_mapping": schemas.USER_MAPPING,
    "place_pages": schemas.PAGES,
    "ledger_lines": schemas.LINES,
    "search_keywords": schemas.LINES,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """Read a table; with `columns`, only those are scanned."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def empty_table(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """A table without rows, made by Spark alone: a local list would start Python workers on
    every executor, which then stay in memory beside those that parse pages."""
    return spark.range(0).select(*[F.lit(None).cast(c.dataType).alias(c.name) for c in schema])


def read_optional_table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """Like read_table, but a missing table reads as empty with the known schema."""
    path = table_path(tables_dir, name)
    if path_exists(spark, path):
        return read_table(spark, tables_dir, name, *columns)
    empty = empty_table(spark, KNOWN_SCHEMAS[name])
    return empty.select(*columns) if columns else empty


def restaurants(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, tables_dir, "restaurants", *columns)


def reviews(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, tables_dir, "reviews", *columns)


def user_mapping(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return read_optional_table(spark, tables_dir, "user_mapping", *columns)


def place_pages(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, tables_dir, "place_pages", *columns)


def ledger_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_optional_table(spark, tables_dir, "ledger_lines")


def search_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "search_keywords")
