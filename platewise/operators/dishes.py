"""Where each dish is recommended most."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import collapse_ws
from .identity import dedupe_reviews
from .numbering import with_positions


def dish_guide(reviews: DataFrame) -> DataFrame:
    """One row per dish and restaurant where a review recommends it, ranked within the dish.

    Repeated reviews count once, and so does a dish that one review names twice. Dishes are
    compared without regard to case and white space. Ranks come from one global order, so a
    dish that is served everywhere is not ranked in a single task.
    """
    kept = dedupe_reviews(reviews.select("seq", "user_id", "restaurant_id", "review_text", "recommended_dishes",
                                         "rating", "food_rating"))
    names = F.transform(F.split("recommended_dishes", ";"), lambda d: collapse_ws(F.lower(d)))
    named = kept.select(F.explode(F.array_distinct(F.filter(names, lambda d: d != ""))).alias("dish"),
                        "restaurant_id", "rating", "food_rating")
    places = named.groupBy("dish", "restaurant_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("rating").alias("avg_rating"),
        F.avg("food_rating").alias("avg_food_rating"))
    placed = with_positions(places, ["dish", F.desc("reviews"), "restaurant_id"])
    first = placed.groupBy("dish").agg(F.min("position").alias("_first"))
    return placed.join(first, "dish").select(
        "dish", (F.col("position") - F.col("_first") + 1).cast("int").alias("rank"), "restaurant_id", "reviews",
        "avg_rating", "avg_food_rating")
