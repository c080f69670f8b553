"""Top commented words for restaurants whose page showed none."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.lists import split_mentions
from ..functions.text import collapse_ws
from .identity import dedupe_reviews

SIGN = r"[\p{L}\p{N}]"


def _runs(text):
    """The runs of letters and digits in a text, in order."""
    return F.regexp_extract_all(text, F.lit(f"{SIGN}+"), 0)


def known_words(restaurants: DataFrame) -> DataFrame:
    """Each word of the restaurants' own lists once: word, run (its first run of letters and
    digits, or '') and pattern, which is null when the word is nothing but that run."""
    shown = restaurants.select(F.explode(split_mentions("top_commented_words")["word"]).alias("word"))
    words = shown.select(F.lower("word").alias("word")).distinct()
    plain = collapse_ws("word")
    spelled = F.regexp_replace(plain, r"([^\p{L}\p{N}\s])", r"\\$1")
    pattern = F.concat(F.lit(f"(?<!{SIGN})"), spelled, F.lit(f"(?!{SIGN})"))
    run = F.coalesce(F.get(_runs(plain), F.lit(0)), F.lit(""))
    return words.select("word", run.alias("run"), F.when(run != plain, pattern).alias("pattern"))


def fill_top_words(restaurants: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per restaurant row: its own list, or else the known words that its reviews mention.

    A word occurs in a text only as a whole: every run of letters and digits in it is then a
    whole run of the text, so texts meet words by the first run. Only words of several runs or
    with other signs are looked up in the text itself. Repeated reviews count once.
    """
    own = restaurants.select("row_no", "restaurant_id", split_mentions("top_commented_words").alias("own"))
    kept = dedupe_reviews(reviews.select("seq", "user_id", "restaurant_id", "review_text"))
    kept = kept.join(own.where(F.size("own") == 0), "restaurant_id", "left_semi")
    texts = kept.select("seq", "restaurant_id", collapse_ws(F.lower("review_text")).alias("text")).where(F.col("text").isNotNull())
    runs = F.explode(F.array_distinct(F.array_append(_runs(F.col("text")), F.lit(""))))
    met = texts.select("seq", "restaurant_id", runs.alias("run")).join(known_words(restaurants), "run")
    looked_up = met.where(F.col("pattern").isNotNull()).join(texts.select("seq", "text"), "seq").where(
        F.regexp_like("text", F.col("pattern")))
    found = met.where(F.col("pattern").isNull()).select("restaurant_id", "word").unionByName(looked_up.select("restaurant_id", "word"))
    counts = found.groupBy("restaurant_id", "word").agg(F.count(F.lit(1)).alias("mentions"))
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("mentions")).alias("order"), "word", "mentions")))
    lists = counts.groupBy("restaurant_id").agg(
        F.transform(ranked, lambda w: F.struct(w["word"].alias("word"), w["mentions"].alias("mentions"))).alias("counted"))
    has_own = F.size("own") > 0
    return own.join(lists, "restaurant_id", "left").select(
        "row_no", "restaurant_id", F.when(has_own, F.col("own")).otherwise(F.coalesce("counted", "own")).alias("top_words"),
        F.when(has_own, "page").when(F.col("counted").isNotNull(), "reviews").alias("source"))
