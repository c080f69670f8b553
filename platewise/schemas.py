"""Table schemas and column orders of the restaurant and review tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Export column order of the restaurant table (16 text columns).
RESTAURANT_COLUMNS = (
    "restaurant_id", "name", "address", "rating", "reviews_count", "price_range", "cuisine", "phone",
    "website", "hours", "description", "dining_options", "menu", "thumbnail_image_url",
    "top_commented_words", "url",
)

# Export column order of the review table (16 columns).
REVIEW_COLUMNS = (
    "restaurant_id", "restaurant_name", "user_id", "reviewer_name", "reviewer_url", "rating", "review_date",
    "review_text", "has_photos", "dining_type", "price_range", "food_rating", "service_rating",
    "atmosphere_rating", "recommended_dishes", "source",
)

REVIEW_SOURCE = "restaurant_page"

RESTAURANTS = T.StructType(
    [T.StructField("row_no", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in RESTAURANT_COLUMNS]
)

REVIEWS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("restaurant_id", T.StringType()),
    T.StructField("restaurant_name", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("reviewer_name", T.StringType()),
    T.StructField("reviewer_url", T.StringType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("review_date", T.StringType()),
    T.StructField("review_text", T.StringType()),
    T.StructField("has_photos", T.BooleanType()),
    T.StructField("dining_type", T.StringType()),
    T.StructField("price_range", T.StringType()),
    T.StructField("food_rating", T.DoubleType()),
    T.StructField("service_rating", T.DoubleType()),
    T.StructField("atmosphere_rating", T.DoubleType()),
    T.StructField("recommended_dishes", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("scraped_at", T.TimestampType()),
])

USER_MAPPING = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("reviewer_identifier", T.StringType()),
    T.StructField("reviewer_url", T.StringType()),
])

PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("tab", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("html", T.StringType()),
])

LINES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

MENTIONS = T.ArrayType(T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("mentions", T.LongType()),
]))
