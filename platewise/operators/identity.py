"""Reviewer identities, stable user IDs, repeated-review removal and the
finished-restaurant ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import keys
from ..functions.text import strip_ws
from .numbering import with_positions

DEDUPE_PREFIX = 50


def load_user_mapping(mapping: DataFrame) -> DataFrame:
    """One row per identifier: the largest user_id (later rows win) and the URL part."""
    return mapping.groupBy("reviewer_identifier").agg(F.max("user_id").alias("user_id")).select(
        "reviewer_identifier", "user_id", keys.identifier_url("reviewer_identifier").alias("reviewer_url"))


def assign_user_ids(cards: DataFrame, mapping: DataFrame, order: str = "seq") -> DataFrame:
    """Stable IDs for the identities in `cards` (columns reviewer_name, reviewer_url, `order`).

    Known identities keep their mapped ID; new ones, ordered by their first `order`
    value, get max + 1, max + 2, ... without gaps. Returns one row per identity:
    reviewer_identifier, reviewer_url, user_id, is_new, first_seen.
    """
    ident = cards.select(keys.reviewer_identifier("reviewer_name", "reviewer_url").alias("reviewer_identifier"),
                         F.col(order).alias("_ord"))
    firsts = ident.groupBy("reviewer_identifier").agg(F.min("_ord").alias("first_seen"))
    known = load_user_mapping(mapping).select("reviewer_identifier", "user_id")
    base = mapping.agg(F.coalesce(F.max("user_id"), F.lit(0)).alias("m")).first()["m"]
    matched = firsts.join(known, "reviewer_identifier", "left")
    old = matched.where(F.col("user_id").isNotNull()).withColumn("is_new", F.lit(False))
    new = with_positions(matched.where(F.col("user_id").isNull()).drop("user_id"),
                         ["first_seen", "reviewer_identifier"], "_pos")
    new = new.withColumn("user_id", (F.lit(int(base)) + F.col("_pos") + 1).cast("bigint")).drop("_pos").withColumn(
        "is_new", F.lit(True))
    out = old.unionByName(new)
    return out.select("reviewer_identifier", keys.identifier_url("reviewer_identifier").alias("reviewer_url"),
                      "user_id", "is_new", "first_seen")


def rename_links(mapping: DataFrame) -> DataFrame:
    """Reviewer IDs that share one profile URL (a reviewer renamed between runs gets
    a second identity, hence a second ID). One row per such ID: reviewer_url,
    user_id, reviewer_name (the identifier's name part), canonical_user_id (the
    URL's smallest ID) and ids (IDs under the URL). The per-URL figures are a
    partial aggregation joined back, so no URL's identities are gathered in a list."""
    ids = load_user_mapping(mapping).where(F.col("reviewer_url").isNotNull())
    per_url = ids.groupBy("reviewer_url").agg(F.min("user_id").alias("canonical_user_id"),
                                              F.count(F.lit(1)).alias("ids")).where(F.col("ids") > 1)
    name = F.regexp_extract("reviewer_identifier", r"(?s)^(.*?)\|\|", 1)
    return ids.join(per_url, "reviewer_url").select("reviewer_url", "user_id", name.alias("reviewer_name"),
                                                    "canonical_user_id", "ids")


def new_mapping_rows(assigned: DataFrame) -> DataFrame:
    """Rows to append to the saved mapping: only new identities, old rows untouched."""
    return assigned.where("is_new").select("user_id", "reviewer_identifier", "reviewer_url")


def dedupe_reviews(reviews: DataFrame, prefix: int = DEDUPE_PREFIX, by=("user_id", "restaurant_id")) -> DataFrame:
    """Keep the row with the smallest seq per (user, restaurant, first `prefix` characters
    of text); null text groups with null text. A partial aggregation of
    min(struct(seq, ...)) keeps one candidate per group on each task before the
    shuffle, so a hot group never gathers whole in one task."""
    others = [c for c in reviews.columns if c != "seq"]
    key = F.substring("review_text", 1, prefix)
    best = reviews.groupBy(*by, key.alias("_prefix")).agg(
        F.min(F.struct("seq", *[F.col(c).alias(f"_v_{c}") for c in others])).alias("_best"))
    return best.select(F.col("_best.seq").alias("seq"), *[F.col(f"_best._v_{c}").alias(c) for c in others])


def fingerprint_reviews(reviews: DataFrame, prefix: int = keys.REVIEW_HASH_PREFIX) -> DataFrame:
    return reviews.select("seq", keys.review_hash("user_id", "restaurant_id", "review_text", prefix).alias(
        "review_hash"))


def merge_review_sources(primary: DataFrame, secondary: DataFrame, prefix: int = keys.REVIEW_HASH_PREFIX) -> DataFrame:
    """Union two review sources and keep the first row per content fingerprint:
    the primary source precedes the secondary; within a source, order by seq."""
    def tag(df, name, rank):
        return df.select("seq", F.lit(name).alias("source"), F.lit(rank).alias("_rank"),
                         keys.review_hash("user_id", "restaurant_id", "review_text", prefix).alias("review_hash"))
    both = tag(primary, "A", 0).unionByName(tag(secondary, "B", 1))
    best = both.groupBy("review_hash").agg(F.min(F.struct("_rank", "seq", "source")).alias("_b"))
    return best.select(F.col("_b.seq").alias("seq"), F.col("_b.source").alias("source"), "review_hash")


def ledger_ids(ledger_lines: DataFrame) -> DataFrame:
    """Finished restaurant IDs: lines stripped of outer white space, empty ones dropped, distinct."""
    ids = ledger_lines.select(strip_ws("line").alias("restaurant_id"))
    return ids.where(F.col("restaurant_id") != "").distinct()


def clean_keywords(lines: DataFrame) -> DataFrame:
    """Search phrases: stripped lines without blanks and `#` comments; repeats kept."""
    k = lines.select("line_no", strip_ws("line").alias("keyword"))
    return k.where((F.col("keyword") != "") & ~F.col("keyword").startswith("#"))


def pending_restaurants(restaurants: DataFrame, ledger: DataFrame) -> DataFrame:
    """Restaurants whose ID is not in the ledger, each ID once on its smallest row_no."""
    pending = restaurants.join(ledger, "restaurant_id", "left_anti")
    first = pending.groupBy("restaurant_id").agg(F.min(F.struct("row_no", "name", "url")).alias("_f"))
    return first.select("_f.row_no", "restaurant_id", "_f.name", "_f.url")


def restaurant_range(restaurants: DataFrame, start_row: int = 0, end_row: int | None = None) -> DataFrame:
    """Zero-based half-open slice by ascending row_no; start clamped to [0, n - 1],
    end to at most n; empty when start >= end. Adds `position`."""
    n = restaurants.count()
    if n == 0:
        return with_positions(restaurants, ["row_no"]).where(F.lit(False))
    start = min(max(start_row, 0), n - 1)
    end = n if end_row is None else min(end_row, n)
    positioned = with_positions(restaurants, ["row_no"])
    return positioned.where((F.col("position") >= start) & (F.col("position") < end))
