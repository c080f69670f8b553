"""Captured pages saved as files (one HTML file per capture) read as a page table.

Spark's `binaryFile` source lists and reads the files in parallel; each file
becomes one row of the page table (page_id, url, tab, fetched_at, html), so the
page jobs run on saved captures exactly as on the Parquet table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_page_files(spark: SparkSession, path: str, tab: str | Column | None = None,
                    url: Column | None = None, glob: str = "*.html") -> DataFrame:
    """Read every file under `path` matching `glob` (subfolders included).

    page_id is a 64-bit hash of the file path; fetched_at is the file's
    modification time; html is the content decoded as UTF-8. `tab` is a constant,
    or an expression over the file path (for example its folder name); by default
    the name of the file's folder. `url` is an expression over the file path giving
    the captured address; by default the path itself."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(path))
    folder = F.element_at(F.split(F.col("path"), "/"), -2)
    tab_col = folder if tab is None else (F.lit(tab) if isinstance(tab, str) else tab)
    return files.select(
        F.xxhash64("path").alias("page_id"),
        (url if url is not None else F.col("path")).alias("url"),
        tab_col.alias("tab"),
        F.col("modificationTime").alias("fetched_at"),
        F.decode("content", "UTF-8").alias("html"),
    )
