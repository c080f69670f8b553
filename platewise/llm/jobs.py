"""Jobs of (spark, tables_dir) that apply this package's operators to whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.llm import (decontaminate, exact_dedup, hard_negatives, jaccard, line_dedup, mixing, quality, repeats, simhash, token_files,
                           url_filter, warc, whitening)
from platewise.session import work_dir

#: host, path, verdict
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
END_ID = 2


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def quality_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its quality score and whether it is good enough to stay."""
    scored = quality.with_quality(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return scored.select("doc_id", F.col("quality").alias("score"), (F.col("quality") >= 0.5).alias("accepted"))


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and its group of near duplicates."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"), words=3, radius=3)


def token_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token-ID files, read them back, and give each document's place
    and checksum."""
    return tokens_of(_table(spark, tables_dir, "documents"))


def tokens_of(docs: DataFrame) -> DataFrame:
    spark, path = docs.sparkSession, work_dir(docs.sparkSession, "token-files")
    token_files.write_tokens(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), END_ID)
    return token_files.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def exact_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stays for its text."""
    return exact_dedup.exact_duplicates(_table(spark, tables_dir, "documents"))


def contamination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its words inside benchmark passages and a digest of the items found."""
    found = decontaminate.contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def mixture_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document gives to a mix of sources weighted 3, 1, 2 in turn."""
    return mixing.mixture(_table(spark, tables_dir, "documents"))


def shared_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that five or more sources share."""
    return line_dedup.without_shared_lines(_table(spark, tables_dir, "documents"))


def url_verdicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page with the rule that fits its URL and the verdict."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judged(_table(spark, tables_dir, "pages"), rules)


def web_archive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as a web archive, read it back, and list its records."""
    path = work_dir(spark, "web-archive")
    warc.write_archive(_table(spark, tables_dir, "pages"), path)
    return warc.archive_index(spark, path)


def repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with what stays once all repeated passages of 200 bytes or more are gone."""
    left = repeats.without_repeats(_table(spark, tables_dir, "documents"), length=200)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def whitened_embeddings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the four main components, each scaled to variance 1."""
    placed = whitening.whitened(_table(spark, tables_dir, "embeddings"), components=4)
    return placed.withColumn("deviation", F.col("deviation").try_cast("bigint"))


def similar_texts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of texts that share 85 percent of their four-word shingles."""
    return jaccard.similar_texts(_table(spark, tables_dir, "documents"), words=4, percent=85)


def hard_negatives_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding. Every seventh gets the next label first, so
    that labels don't simply repeat what the vectors say."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.hard_negatives(_table(spark, tables_dir, "embeddings").withColumn("label", label), F.col("vec_id") % 50 == 0)
