"""What new captures would change in the restaurant table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import parse_count, parse_rating
from ..functions.text import collapse_ws, null_if_missing
from .collect import latest_snapshots
from .overview import overview_fields

COMPARED = ("name", "address", "rating", "reviews_count", "price_range", "cuisine", "phone", "website", "hours", "description",
            "dining_options", "menu", "thumbnail_image_url")
NUMBERS = {"rating": parse_rating, "reviews_count": parse_count}


def restaurant_changes(restaurants: DataFrame, overview_pages: DataFrame) -> DataFrame:
    """One row per url and field that differs between the table and the latest capture.

    The url's last table row (by `row_no`) is compared with its last page that isn't blank.
    White space and the choice of missing-value token make no difference, nor does the way a
    number is written. `change` is `added`, `lost` or `changed`. Only pages of known urls are
    parsed.
    """
    old = restaurants.groupBy("url").agg(F.max_by(F.struct(*COMPARED), "row_no").alias("old"))
    known = overview_pages.join(restaurants.select("url"), "url", "left_semi")
    fields = [f for f in COMPARED if f != "reviews_count"]  # read together with the rating
    new = overview_fields(latest_snapshots(known), fields).select("url", F.struct(*COMPARED).alias("new"))

    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col("old")[f].alias("old_value"), F.col("new")[f].alias("new_value"))
                      for f in COMPARED])
    rows = old.join(new, "url").select("url", F.inline(pairs)).withColumns(
        {side: null_if_missing(collapse_ws(side)) for side in ("old_value", "new_value")})
    same = F.col("old_value").eqNullSafe(F.col("new_value"))
    for field, parse in NUMBERS.items():
        same |= (F.col("field") == field) & F.coalesce(parse("old_value") == parse("new_value"), F.lit(False))
    change = F.when(F.col("old_value").isNull(), "added").when(F.col("new_value").isNull(), "lost").otherwise("changed")
    return rows.where(~same).select("url", "field", "old_value", "new_value", change.alias("change"))
