"""CSV interchange: restaurant and review exports, wide matrices.

Exports are UTF-8 with a header line, quotes doubled, and fields holding a
comma, quote or line break quoted. Outer blanks are kept (Spark trims them by
default when writing). Reading uses `multiLine` so quoted line breaks survive;
each file is then read by one task, so large exports should be many files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..functions.text import null_if_missing

_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

RESTAURANT_EXPORT_COLUMNS = (*schemas.RESTAURANT_COLUMNS, "row_no")
REVIEW_EXPORT_COLUMNS = tuple(f.name for f in schemas.REVIEWS.fields)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", null_value: str | None = None) -> None:
    w = df.write.mode(mode).options(**_WRITE_OPTIONS)
    if null_value is not None:
        w = w.option("nullValue", null_value)
    w.csv(path)


def read_text_csv(spark: SparkSession, path: str, columns: tuple[str, ...]) -> DataFrame:
    """All columns as text, exactly as written: no token conversion, empty stays empty."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return (spark.read.options(**_READ_OPTIONS).option("nullValue", "\u0000").option("emptyValue", "")
            .schema(schema).csv(path))


def export_restaurants(restaurants: DataFrame, path: str, filtered: DataFrame | None = None) -> None:
    """Overwrite `path` with the 16 export columns plus row_no; missing values are written as `N/A`.
    With `filtered`, its rows go to `<path>_filtered` in the same layout."""
    cols = [F.coalesce(F.col(c).cast("string"), F.lit("N/A")).alias(c) for c in RESTAURANT_EXPORT_COLUMNS]
    write_csv(restaurants.select(*cols), path)
    if filtered is not None:
        write_csv(filtered.select(*cols), f"{path.rstrip('/')}_filtered")


def read_restaurant_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export back with every value as written (row_no typed)."""
    df = read_text_csv(spark, path, RESTAURANT_EXPORT_COLUMNS)
    return df.withColumn("row_no", F.col("row_no").try_cast("bigint"))


def read_restaurants_csv(spark: SparkSession, path: str) -> DataFrame:
    """Restaurant CSV files to rows: text columns, missing-value tokens as null,
    row_no as a number. IDs such as `0123` or `123456789e12` stay text."""
    df = read_text_csv(spark, path, RESTAURANT_EXPORT_COLUMNS)
    cols = [null_if_missing(c).alias(c) for c in schemas.RESTAURANT_COLUMNS]
    return df.select(null_if_missing("row_no").try_cast("bigint").alias("row_no"), *cols)


def write_reviews_csv(reviews: DataFrame, path: str, mode: str = "append") -> None:
    """Append review rows as CSV files (one header per file); an empty batch writes no rows."""
    write_csv(reviews.select(*REVIEW_EXPORT_COLUMNS), path, mode=mode)


def read_reviews_csv(spark: SparkSession, path: str) -> DataFrame:
    """Review CSV files to typed rows; empty fields become null, `True`/`False` booleans."""
    df = (spark.read.options(**_READ_OPTIONS).option("nullValue", "").schema(schemas.REVIEWS).csv(path))
    return df.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) if isinstance(t.dataType, T.StringType)
                       else F.col(c) for c, t in ((f.name, f) for f in schemas.REVIEWS.fields)])


def read_wide_matrix_csv(spark: SparkSession, path: str, key: str = "reviewer_url") -> DataFrame:
    """A wide matrix CSV (key first, one column per restaurant) read with every
    column as text; the column names are taken from the header."""
    return (spark.read.options(**_READ_OPTIONS).option("inferSchema", "false")
            .option("enforceSchema", "false").csv(path))
