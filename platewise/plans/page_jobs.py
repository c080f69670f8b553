"""Jobs over captured pages: element flattening, failure isolation, overview
fields, review cards and details, place-link discovery and restaurant rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import not_blank
from ..operators import cards as C
from ..operators import collect as X
from ..operators import identity as I
from ..operators import links as L
from ..operators import overview as O
from ..operators.changes import COMPARED, restaurant_changes
from ..operators.hours import hours_by_day
from ..operators.pages import NO_MARKUP, PageSpec, Rule, page_elements
from ..operators.progress import collection_status
from ..session import materialize, work_dir
from ..sources import tables

KNOWN_TABS = ("search", "overview", "reviews")


def _pages(spark, tables_dir, tab=None):
    p = tables.place_pages(spark, tables_dir, "page_id", "url", "tab", "fetched_at", "html")
    return p.where(F.col("tab") == tab) if tab else p


def default_element_spec() -> PageSpec:
    """Every selector the extraction jobs use, as one inventory of page elements."""
    rules = [r for name in O.ALL_FIELDS for r in O.RECIPES[name]().rules]
    rules += list(C.card_spec().rules)
    rules.append(Rule("result_link", L.RESULT_LINK, attrs=("href",), text=False))
    return PageSpec(tuple(rules), card_selector=C.CARD_SELECTOR)


def page_elements_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_elements(_pages(spark, tables_dir), default_element_spec(), keep=("url", "tab"))


def isolate_failed_pages(pages: DataFrame, quarantine_path: str | None = None) -> DataFrame:
    """Every page once with accepted and reason; rejected pages optionally written aside."""
    reason = F.when(~not_blank("html"), F.lit(NO_MARKUP)).when(~F.coalesce(F.col("tab").isin(*KNOWN_TABS), F.lit(False)),
                                                  F.lit("unknown_tab"))
    out = pages.select("page_id", "url", "tab", reason.isNull().alias("accepted"), reason.alias("reason"))
    if quarantine_path:
        out.where(~F.col("accepted")).write.mode("overwrite").parquet(quarantine_path)
    return out


def isolate_failed_pages_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    pages = tables.place_pages(spark, tables_dir, "page_id", "url", "tab", "html")
    return isolate_failed_pages(pages, f"{out_dir or work_dir(spark, 'pages')}/quarantine")


ISOLATE_FAILED_PAGES_SQL = """
SELECT page_id, url, tab,
       NOT (html IS NULL OR regexp_replace(html, '^\\s+|\\s+$', '', 'g') = '' OR tab IS NULL
            OR tab NOT IN ('search', 'overview', 'reviews')) AS accepted,
       CASE WHEN html IS NULL OR regexp_replace(html, '^\\s+|\\s+$', '', 'g') = '' THEN 'no_html'
            WHEN tab IS NULL OR tab NOT IN ('search', 'overview', 'reviews') THEN 'unknown_tab' END AS reason
FROM place_pages
"""


def _overview(spark, tables_dir, fields):
    return O.overview_fields(_pages(spark, tables_dir, "overview"), fields)


def rating_header_fields_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _overview(spark, tables_dir, ["rating"]).select("page_id", "url", "rating", "reviews_count")


def listing_fields_from_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _overview(spark, tables_dir, O.LISTING).select("page_id", *O.LISTING)


def cuisine_from_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _overview(spark, tables_dir, ["cuisine"]).select("page_id", "cuisine")


def description_from_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _overview(spark, tables_dir, ["description"]).select("page_id", "description")


def dining_options_from_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _overview(spark, tables_dir, ["dining_options"]).select("page_id", "dining_options")


def thumbnail_from_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _overview(spark, tables_dir, ["thumbnail_image_url"]).select("page_id", "thumbnail_image_url")


def phone_from_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _overview(spark, tables_dir, ["phone"]).select("page_id", "phone")


def opening_hours_from_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _overview(spark, tables_dir, ["hours"]).select("page_id", "hours")


def top_mentions_from_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.overview_fields(_pages(spark, tables_dir), ["mentions"]).select("page_id", "mentions")


CARD_COLUMNS = ("page_id", "card_no", "reviewer_name", "reviewer_url", "rating", "review_date", "review_text",
                "has_photos", "valid")


def review_cards_from_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.card_rows(_pages(spark, tables_dir, "reviews")).select(*CARD_COLUMNS)


def card_details_from_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.card_details(C.card_rows(_pages(spark, tables_dir, "reviews")))


def card_details_basic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.card_details_basic(C.card_rows(_pages(spark, tables_dir, "reviews")))


def discover_place_links(keyword_lines: DataFrame, search_pages: DataFrame, out_dir: str | None = None,
                         prefix: str = L.PLACE_PREFIX) -> DataFrame:
    """Distinct place URLs from captured result pages, keyed by restaurant ID; empty
    when no search phrase survives cleaning. Writes the URL list and the
    collected/unique/duplicate counts when `out_dir` is given."""
    phrases = I.clean_keywords(keyword_lines).count()
    links = materialize(L.page_links(search_pages, prefix).where(F.lit(phrases > 0)))
    urls = L.distinct_place_links(links)
    if out_dir:
        urls.write.mode("overwrite").parquet(f"{out_dir}/place_urls")
        L.url_summary(links).write.mode("overwrite").parquet(f"{out_dir}/url_summary")
    return urls


def discover_place_links_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return discover_place_links(tables.search_keywords(spark, tables_dir), _pages(spark, tables_dir, "search"),
                                out_dir or work_dir(spark, "place_links"))


def url_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.url_summary(L.page_links(_pages(spark, tables_dir, "search")))


def extraction_yield_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    urls = L.page_links(_pages(spark, tables_dir, "search"))
    return L.extraction_yield(urls, tables.restaurants(spark, tables_dir, "url"))


def attach_restaurant_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    pages = tables.place_pages(spark, tables_dir, "page_id", "url", "tab").where(F.col("tab") == "reviews")
    rest = tables.restaurants(spark, tables_dir, "row_no", "restaurant_id", "name", "url")
    return X.attach_restaurant(pages, rest).select("page_id", "url", "restaurant_id", "restaurant_name")


ATTACH_RESTAURANT_SQL = """
WITH f AS (SELECT url, arg_min_null(restaurant_id, row_no) AS restaurant_id, arg_min_null(name, row_no) AS restaurant_name
           FROM restaurants GROUP BY url)
SELECT p.page_id, p.url, f.restaurant_id, f.restaurant_name FROM place_pages p JOIN f ON p.url = f.url
WHERE p.tab = 'reviews'
"""


def extract_restaurants_from_pages_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return O.restaurants_from_pages(_pages(spark, tables_dir, "overview"), f"{out_dir or work_dir(spark, 'restaurants')}/quarantine")


def extract_reviews_from_pages_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    rest = tables.restaurants(spark, tables_dir, "row_no", "restaurant_id", "name", "url")
    mapping = tables.user_mapping(spark, tables_dir, "user_id", "reviewer_identifier", "reviewer_url")
    reviews, _ = X.reviews_from_pages(_pages(spark, tables_dir), rest, mapping,
                                      quarantine=f"{out_dir or work_dir(spark, 'reviews')}/quarantine")
    return reviews


def capture_freshness(pages: DataFrame, restaurants: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per restaurant ID: the latest overview and reviews capture of its pages (pages
    matched to restaurants by exact URL, as when attaching reviews), the last
    scraped_at of its reviews, and how many hours each capture lags behind that
    last review (null when either side is missing), to pick pages to refresh."""
    attached = X.attach_restaurant(pages.select("url", "tab", "fetched_at"), restaurants)
    caps = attached.groupBy("restaurant_id").agg(
        F.max(F.when(F.col("tab") == "overview", F.col("fetched_at"))).alias("latest_overview"),
        F.max(F.when(F.col("tab") == "reviews", F.col("fetched_at"))).alias("latest_reviews"))
    last = reviews.groupBy("restaurant_id").agg(F.max("scraped_at").alias("last_scraped"))
    ids = restaurants.select("restaurant_id").distinct()

    def lag(capture):
        return ((F.unix_micros("last_scraped") - F.unix_micros(capture)) / F.lit(3.6e9)).alias(f"{capture}_lag_hours")
    return ids.join(caps, "restaurant_id", "left").join(last, "restaurant_id", "left").select(
        "restaurant_id", "latest_overview", "latest_reviews", "last_scraped", lag("latest_overview"),
        lag("latest_reviews"))


def page_capture_freshness_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return capture_freshness(tables.place_pages(spark, tables_dir, "url", "tab", "fetched_at"),
                             tables.restaurants(spark, tables_dir, "row_no", "restaurant_id", "name", "url"),
                             tables.reviews(spark, tables_dir, "restaurant_id", "scraped_at"))


PAGE_CAPTURE_FRESHNESS_SQL = """
WITH f AS (SELECT url, arg_min_null(restaurant_id, row_no) AS restaurant_id FROM restaurants GROUP BY url),
c AS (SELECT f.restaurant_id,
             max(CASE WHEN p.tab = 'overview' THEN p.fetched_at END) AS latest_overview,
             max(CASE WHEN p.tab = 'reviews' THEN p.fetched_at END) AS latest_reviews
      FROM place_pages p JOIN f ON p.url = f.url GROUP BY f.restaurant_id),
l AS (SELECT restaurant_id, max(scraped_at) AS last_scraped FROM reviews GROUP BY restaurant_id),
i AS (SELECT DISTINCT restaurant_id FROM restaurants)
SELECT i.restaurant_id, c.latest_overview, c.latest_reviews, l.last_scraped,
       (epoch_us(l.last_scraped) - epoch_us(c.latest_overview)) / 3.6e9 AS latest_overview_lag_hours,
       (epoch_us(l.last_scraped) - epoch_us(c.latest_reviews)) / 3.6e9 AS latest_reviews_lag_hours
FROM i LEFT JOIN c USING (restaurant_id) LEFT JOIN l USING (restaurant_id)
"""


def flatten_hours_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each restaurant's opening hours by day, from all its captures."""
    return hours_by_day(tables.restaurants(spark, tables_dir, "row_no", "url", "hours"), _pages(spark, tables_dir, "overview"))


def collection_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stopped the review collection of each restaurant, to aim the next run."""
    return collection_status(tables.restaurants(spark, tables_dir, "row_no", "restaurant_id", "name", "url"),
                             _pages(spark, tables_dir, "reviews"), tables.reviews(spark, tables_dir, "restaurant_id"),
                             I.ledger_ids(tables.ledger_lines(spark, tables_dir)))


def restaurant_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What newly captured overview pages would change in the restaurant table, field by field."""
    return restaurant_changes(tables.restaurants(spark, tables_dir, "row_no", "url", *COMPARED), _pages(spark, tables_dir, "overview"))
