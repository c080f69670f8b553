"""Place links from captured search-result pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import keys
from .pages import PageSpec, Rule, page_elements

PLACE_PREFIX = "https://maps.example.com/maps/place/"
RESULT_LINK = "a.hfpxzc"
ANY_PLACE_LINK = "a[href*='/maps/place/']"


def page_links(search_pages: DataFrame, prefix: str = PLACE_PREFIX, selector: str = RESULT_LINK) -> DataFrame:
    """(page_id, url) of result links with the place prefix, distinct per page. A page whose
    result elements give no such link is read for place links of any kind."""
    spec = PageSpec((Rule("link", selector, attrs=("href",), text=False),
                     Rule("other", ANY_PLACE_LINK, attrs=("href",), text=False)))
    href = F.col("attrs").getItem("href")

    def links(field: str):
        return F.collect_set(F.when(F.col("field") == field, href))
    per_page = page_elements(search_pages, spec).where(href.startswith(prefix)).groupBy("page_id").agg(
        links("link").alias("own"), links("other").alias("other"))
    return per_page.select("page_id", F.explode(F.when(F.size("own") > 0, F.col("own")).otherwise(F.col("other"))).alias("url"))


def distinct_place_links(links: DataFrame) -> DataFrame:
    """Exact-string distinct URLs keyed by restaurant ID."""
    return links.select("url").distinct().withColumn("restaurant_id", keys.restaurant_id_from_url("url"))


def url_summary(links: DataFrame) -> DataFrame:
    """collected = links after per-page distinct; unique_links; duplicates removed."""
    agg = links.agg(F.count(F.lit(1)).alias("collected"), F.count_distinct("url").alias("unique_links"))
    return agg.withColumn("duplicates", F.col("collected") - F.col("unique_links"))


def extraction_yield(urls: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Distinct links attempted, those equal to a restaurant row's url, and the rate."""
    got = urls.select("url").distinct().join(restaurants.select("url").distinct().withColumn("_hit", F.lit(True)),
                                             "url", "left")
    agg = got.agg(F.count(F.lit(1)).alias("attempted"), F.count_if(F.col("_hit")).alias("extracted"))
    return agg.withColumn("success_rate", F.try_divide(F.col("extracted").cast("double"),
                                                       F.when(F.col("attempted") != 0, F.col("attempted"))))
