"""The review table brought up to date from newly captured review pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.lists import join_list
from ..functions.text import collapse_ws
from ..schemas import REVIEW_SOURCE, REVIEWS
from ..session import materialize
from .cards import card_rows, detail_columns
from .collect import attach_restaurant
from .identity import DEDUPE_PREFIX


def captured_reviews(review_pages: DataFrame, restaurants: DataFrame) -> DataFrame:
    """The valid cards of all captures as review rows without numbers, with page_id and card_no."""
    cards = card_rows(attach_restaurant(review_pages, restaurants), keep=("restaurant_id", "restaurant_name", "fetched_at"))
    cards = materialize(cards.where("valid"))
    rows = cards.select("*", *detail_columns())
    made = {"seq": F.lit(None), "user_id": F.lit(None), "source": F.lit(REVIEW_SOURCE), "scraped_at": F.col("fetched_at"),
            "recommended_dishes": join_list("recommended_dishes", "")}
    return rows.select("page_id", "card_no", *[made.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name) for f in REVIEWS])


def merge_recaptured(reviews: DataFrame, captured: DataFrame, prefix: int = DEDUPE_PREFIX) -> DataFrame:
    """One row per review, from its newest version, with `status` and the row's page_id and card_no.

    Versions are one review when restaurant and profile URL agree, or, without URL, restaurant,
    name and the first `prefix` characters. `status` is `added` (unknown to the table), `updated`
    (a card brought another rating or text) or `unchanged`. A known review keeps its seq and
    user_id. At equal times the table's row wins, so merging again changes nothing.
    """
    none = F.lit(None).cast("long")
    versions = reviews.select(REVIEWS.names).withColumns({"page_id": none, "card_no": none}).unionByName(captured)
    name = F.coalesce(F.col("reviewer_name"), F.lit(""))
    versions = versions.withColumns({
        "reviewer_name": F.when(name == "", "Anonymous").otherwise(name), "reviewer_url": F.coalesce("reviewer_url", F.lit("")),
        "review_text": collapse_ws(F.coalesce("review_text", F.lit("")))})
    stored, nameless = F.col("page_id").isNull(), F.col("reviewer_url") == ""
    age = F.struct("scraped_at", stored.alias("stored"), "seq", "page_id", (-F.col("card_no")).alias("card"))
    row = F.struct(*REVIEWS.names, "page_id", "card_no")
    newest = versions.groupBy("restaurant_id", "reviewer_url", F.when(nameless, F.col("reviewer_name")).alias("_name"),
                              F.when(nameless, F.substring("review_text", 1, prefix)).alias("_start")).agg(
        F.max_by(row, age).alias("new"), F.max_by(row, F.when(stored, age)).alias("old"))
    same = F.col("new.rating").eqNullSafe(F.col("old.rating")) & (F.col("new.review_text") == F.col("old.review_text"))
    status = F.when(F.col("old").isNull(), "added").when(F.col("new.page_id").isNotNull() & ~same, "updated").otherwise("unchanged")
    kept = [F.coalesce("old.seq", "new.seq").alias("seq"), F.coalesce("old.user_id", "new.user_id").alias("user_id")]
    return newest.select(*kept, *[f"new.{c}" for c in REVIEWS.names if c not in ("seq", "user_id")], "new.page_id", "new.card_no",
                         status.alias("status"))
