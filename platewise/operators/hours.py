"""Opening hours of the whole week, put together from captures that show one day each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.lists import LIST_SEPARATOR
from ..functions.text import null_if_missing, strip_ws
from .overview import overview_fields

WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def hours_by_day(restaurants: DataFrame, overview_pages: DataFrame) -> DataFrame:
    """One row per restaurant url: days (how many are known) and hours (`Monday: 9 AM to 5 PM; ...`).

    A day's latest capture wins; pages are later than table rows. A url without any known day
    shows its latest text as it stands, or `N/A`.
    """
    def age(kind, at, number):
        return F.struct(F.lit(kind).alias("kind"), at.alias("at"), F.col(number).alias("number")).alias("age")
    rows = restaurants.select("url", age(0, F.lit(None).cast("timestamp"), "row_no"), "hours")
    shown = overview_fields(overview_pages, ["hours"], keep=("url", "fetched_at")).select(
        "url", age(1, F.col("fetched_at"), "page_id"), "hours")
    text = null_if_missing(strip_ws("hours"))
    captures = rows.unionByName(shown).select("url", "age", text.alias("text"))
    day = F.regexp_extract("text", r"(?s)^([A-Z][a-z]+),", 1)
    times = strip_ws(F.regexp_extract("text", r"(?s)^[A-Z][a-z]+,(.*)$", 1))
    captures = captures.select("*", day.alias("day"), times.alias("times"))
    week = captures.groupBy("url").agg(
        F.count_if(F.col("age.kind") == 0).alias("_rows"),
        F.max_by("text", F.when(F.col("text").isNotNull(), F.col("age"))).alias("_last"),
        *[F.max_by("times", F.when((F.col("day") == d) & (F.col("times") != ""), F.col("age"))).alias(d) for d in WEEKDAYS])
    known = F.array_compact(F.array(*[F.concat(F.lit(f"{d}: "), F.col(d)) for d in WEEKDAYS]))
    return week.where(F.col("_rows") > 0).select(
        "url", F.size(known).alias("days"),
        F.when(F.size(known) > 0, F.array_join(known, LIST_SEPARATOR)).otherwise(
            F.coalesce("_last", F.lit("N/A"))).alias("hours"))
