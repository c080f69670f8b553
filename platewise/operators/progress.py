"""How far the collection of each restaurant's reviews got."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import not_blank
from .cards import card_rows
from .collect import first_restaurant_per_url


def collection_status(restaurants: DataFrame, review_pages: DataFrame, reviews: DataFrame,
                      finished: DataFrame) -> DataFrame:
    """One row per restaurant url with its status, the first of these that holds:

    `shared_id` (an earlier url has the same ID, so runs skip this one), `collected`,
    `interrupted` (reviews, but not finished), `no_page`, `failed_page` (only blank captures),
    `no_reviews` (no valid card) and `not_loaded`. `finished` holds the finished restaurant IDs.
    """
    places = first_restaurant_per_url(restaurants).withColumnRenamed("restaurant_name", "name")
    owners = places.groupBy("restaurant_id").agg(F.min("row_no").alias("_first_row"))
    loaded = reviews.groupBy("restaurant_id").agg(F.count(F.lit(1)).alias("review_rows"))
    captures = review_pages.select("url", not_blank("html").alias("_filled")).groupBy("url").agg(F.max("_filled").alias("_filled"))
    cards = card_rows(review_pages).where("valid").groupBy("url").agg(F.count(F.lit(1)).alias("valid_cards"))
    done = finished.select("restaurant_id", F.lit(True).alias("finished")).distinct()
    all_facts = (places.join(owners, "restaurant_id", "left").join(loaded, "restaurant_id", "left")
                 .join(done, "restaurant_id", "left").join(captures, "url", "left").join(cards, "url", "left")
                 .fillna({"review_rows": 0, "valid_cards": 0, "finished": False}))
    status = (F.when(F.col("_first_row") < F.col("row_no"), "shared_id")
              .when((F.col("review_rows") > 0) & F.col("finished"), "collected")
              .when(F.col("review_rows") > 0, "interrupted")
              .when(F.col("_filled").isNull(), "no_page")
              .when(~F.col("_filled"), "failed_page")
              .when(F.col("valid_cards") == 0, "no_reviews")
              .otherwise("not_loaded"))
    return all_facts.select("url", "restaurant_id", "name", "finished", "valid_cards", "review_rows", status.alias("status"))
