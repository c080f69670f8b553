"""Restaurant fields from captured overview pages.

Each field is a small recipe: selector rules for the page pass, aggregations
over the page's element rows, and a final projection. `overview_fields` runs
the page pass once for all requested fields and resolves them in one
`groupBy(page_id)`, so extracting the whole 16-column row costs one parse and
one shuffle of element rows. Missing values are the literal `N/A`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import keys
from ..functions.text import match_or_null, na_if_empty, strip_ws
from ..session import materialize
from .pages import ERROR_MARK, PAGE_MARK, PageSpec, Rule, page_elements

# Selectors tried in order for the cuisine or category label.
CUISINE_SELECTORS = ("button.DkEaL", "button[jsaction*='category']", "div.fontBodyMedium button",
                     "span.fontBodyMedium")
# Words that mark a label as a cuisine or venue type (substring match, lower case).
CUISINE_KEYWORDS = ("restaurant", "sushi", "pizza", "mexican", "chinese", "italian", "japanese", "thai", "indian",
                    "cafe", "bar", "burger", "seafood", "steakhouse", "asian", "korean", "vietnamese", "french",
                    "mediterranean", "bbq", "bakery")
# Selectors tried in order for the about text; only the first element of each counts.
DESCRIPTION_SELECTORS = (".PYvSYb", "div.Kzrk1b", "div[data-section-id='OgQvcd']", "span.wiI7pd")
DESCRIPTION_HEADER = "div.rh8kZd[role='button']"
DESCRIPTION_HEADER_ANCESTOR = "div[class*='JqKjRe']"
# Image selectors tried in order for the main picture.
THUMBNAIL_SELECTORS = ("button.aoRNLd img", "img[src*='lh3.googleusercontent.com']", "button.RZ66Rb img",
                       "img[decoding='async']", "img.Lyrzac")
# Containers of the "mentioned in N reviews" chips, tried in order.
MENTION_SELECTORS = ("div.m6QErb button.e2moi", "div[jscontroller='GQXWge'] button.e2moi",
                     "div.kZuvyf button.e2moi")
MENTION_LABEL = r"^(.*?),\s*mentioned in (\d+) reviews?"

NA = "N/A"


def _is(field: str) -> Column:
    return F.col("field") == field


def _first(field: str, value: Column, order: Column | None = None, where: Column | None = None) -> Column:
    """Value of the first element of `field` by `order` (default document position)."""
    cond = _is(field) if where is None else (_is(field) & where)
    return F.min_by(F.when(cond, value), F.when(cond, order if order is not None else F.col("pos")))


def _attr(name: str) -> Column:
    return F.col("attrs").getItem(name)


@dataclass(frozen=True)
class FieldRecipe:
    rules: tuple[Rule, ...]
    aggs: tuple  # callables returning aliased aggregate columns
    final: tuple  # callables returning aliased output columns


def _listing_recipe(out: str, selector: str, attr: str | None = None) -> FieldRecipe:
    f = f"_{out}"
    rule = Rule(f, selector, first=True, attrs=(attr,) if attr else (), text=attr is None)
    value = _attr(attr) if attr else F.col("text")
    return FieldRecipe((rule,), (lambda: _first(f, value).alias(f),), (lambda: na_if_empty(F.col(f)).alias(out),))


def _rating_recipe() -> FieldRecipe:
    def final_rating():
        toks = F.split(F.col("_hdr"), " ")
        return F.when(F.col("_hdr").isNotNull() & (F.col("_hdr") != ""), toks.getItem(0)).otherwise(NA).alias("rating")

    def final_count():
        toks = F.split(F.col("_hdr"), " ")
        t2 = F.regexp_replace(F.get(toks, 1), r"^[()]+|[()]+$", "")
        return F.coalesce(F.when(F.col("_hdr") != "", t2), F.lit(NA)).alias("reviews_count")
    return FieldRecipe((Rule("_hdr", ".F7nice", first=True),), (lambda: _first("_hdr", F.col("text")).alias("_hdr"),),
                       (final_rating, final_count))


def _cuisine_recipe(selectors=CUISINE_SELECTORS, words=CUISINE_KEYWORDS) -> FieldRecipe:
    rules = tuple(Rule("_cuisine", s, priority=i) for i, s in enumerate(selectors))
    pattern = "|".join(words)
    hit = F.lower(F.col("text")).rlike(pattern)
    order = F.struct("priority", "pos")
    return FieldRecipe(rules, (lambda: _first("_cuisine", F.col("text"), order, hit).alias("_cuisine"),),
                       (lambda: F.coalesce(F.col("_cuisine"), F.lit(NA)).alias("cuisine"),))


def _description_recipe(selectors=DESCRIPTION_SELECTORS) -> FieldRecipe:
    rules = tuple(Rule("_desc", s, priority=i, first=True) for i, s in enumerate(selectors)) + (
        Rule("_desc_hdr", DESCRIPTION_HEADER, first=True, ancestor=DESCRIPTION_HEADER_ANCESTOR),)
    aggs = (lambda: _first("_desc", F.col("text"), F.col("priority"), F.col("text") != "").alias("_desc"),
            lambda: _first("_desc_hdr", F.col("text")).alias("_desc_hdr"))
    final = (lambda: F.coalesce(F.col("_desc"), F.when(F.length("_desc_hdr") > 20, F.col("_desc_hdr")),
                                F.lit(NA)).alias("description"),)
    return FieldRecipe(rules, aggs, final)


def dining_tags(label: Column) -> Column:
    """Dining options named by one service-option label, in rule order."""
    lab = F.lower(label)
    return F.array_compact(F.array(
        F.when(lab.contains("dine-in") | lab.contains("dine in"), F.lit("Dine-in")),
        F.when(lab.contains("takeout") | lab.contains("take-out") | lab.contains("take out"), F.lit("Takeout")),
        F.when(lab.contains("no-contact"), F.lit("No-contact delivery")),
        F.when(lab.contains("delivery") & ~lab.contains("no-contact"), F.lit("Delivery")),
    ))


def _dining_recipe() -> FieldRecipe:
    rule = Rule("_dining", "div.LTs0Rc[role='group']", attrs=("aria-label",), text=False)
    def agg():
        return F.collect_list(F.when(_is("_dining"), F.struct(
            F.col("pos"), dining_tags(F.coalesce(_attr("aria-label"), F.lit(""))).alias("tags")))).alias("_dining")

    def final():
        tags = F.array_distinct(F.flatten(F.transform(F.array_sort(F.col("_dining")), lambda x: x["tags"])))
        return F.when(F.size(tags) > 0, F.array_join(tags, "; ")).otherwise(NA).alias("dining_options")
    return FieldRecipe((rule,), (agg,), (final,))


def _thumbnail_recipe(selectors=THUMBNAIL_SELECTORS) -> FieldRecipe:
    rules = tuple(Rule("_img", s, priority=i, first=True, attrs=("src", "data-src"), text=False)
                  for i, s in enumerate(selectors))
    src, dsrc = _attr("src"), _attr("data-src")
    usable = (F.when(src.startswith("http") & src.contains("googleusercontent"), src)
              .when(dsrc.startswith("http"), dsrc))
    return FieldRecipe(rules, (lambda: _first("_img", usable, F.col("priority"), usable.isNotNull()).alias("_img"),),
                       (lambda: F.coalesce(F.col("_img"), F.lit(NA)).alias("thumbnail_image_url"),))


def _phone_recipe() -> FieldRecipe:
    btn = "button[data-item-id^='phone:tel:']"
    rules = (Rule("_ph_btn", btn, first=True), Rule("_ph_in", f"{btn} .Io6YTe"))
    aggs = (lambda: _first("_ph_btn", F.struct(F.col("pos").alias("p"), F.col("text").alias("t"))).alias("_ph_btn"),
            lambda: _first("_ph_in", F.struct(F.col("anchor").alias("a"), F.col("text").alias("t")),
                           F.struct("anchor", "pos")).alias("_ph_in"))

    def final():
        inner = F.when(F.col("_ph_in.a") == F.col("_ph_btn.p"), F.col("_ph_in.t"))
        value = F.when(F.col("_ph_btn").isNotNull(), F.coalesce(inner, F.col("_ph_btn.t")))
        return na_if_empty(value).alias("phone")
    return FieldRecipe(rules, aggs, (final,))


HOURS_CUT = r",\s*(Copy|Show|Hide).*"
HOURS_FALLBACK = r"(.*?)\. (?:Hide|Show|Confirm)"


def _hours_recipe() -> FieldRecipe:
    rules = (Rule("_hr_btn", "button[jsaction*='openhours']", first=True, attrs=("aria-label",), text=False),
             Rule("_hr_alt", "div.t39EBf", first=True, attrs=("aria-label",), text=False))
    aggs = (lambda: F.count_if(_is("_hr_btn")).alias("_hr_n"),
            lambda: _first("_hr_btn", _attr("aria-label")).alias("_hr_btn"),
            lambda: _first("_hr_alt", _attr("aria-label")).alias("_hr_alt"))

    def final():
        lab = F.col("_hr_btn")
        from_btn = F.when(lab.contains("AM") | lab.contains("PM"), strip_ws(F.regexp_replace(lab, HOURS_CUT, "")))
        from_alt = match_or_null(F.col("_hr_alt"), HOURS_FALLBACK)
        return F.coalesce(F.when(F.col("_hr_n") > 0, from_btn).otherwise(from_alt), F.lit(NA)).alias("hours")
    return FieldRecipe(rules, aggs, (final,))


def _mentions_recipe(selectors=MENTION_SELECTORS) -> FieldRecipe:
    rules = tuple(Rule("_chip", s, priority=i, attrs=("aria-label",), text=False) for i, s in enumerate(selectors))
    def agg():
        return F.collect_list(F.when(_is("_chip"), F.struct(
            "priority", "pos", F.coalesce(_attr("aria-label"), F.lit("")).alias("label")))).alias("_chips")
    return FieldRecipe(rules, (agg,), (lambda: mentions_from_chips(F.col("_chips")).alias("mentions"),))


def mentions_from_chips(chips: Column) -> Column:
    """Chips of the first selector that matched anything, first chip skipped, labels
    `<word>, mentioned in <n> reviews` parsed in page order."""
    first_prio = F.array_min(F.transform(chips, lambda c: c["priority"]))
    chosen = F.array_sort(F.filter(chips, lambda c: c["priority"] == first_prio))
    rest = F.slice(chosen, 2, F.greatest(F.size(chosen) - 1, F.lit(0)))
    hits = F.filter(rest, lambda c: c["label"].rlike(MENTION_LABEL))
    return F.transform(hits, lambda c: F.struct(
        strip_ws(F.regexp_extract(c["label"], MENTION_LABEL, 1)).alias("word"),
        F.regexp_extract(c["label"], MENTION_LABEL, 2).try_cast("bigint").alias("mentions")))


RECIPES = {
    "name": lambda: _listing_recipe("name", "h1.DUwDvf"),
    "address": lambda: _listing_recipe("address", "button[data-item-id^='address']"),
    "price_range": lambda: _listing_recipe("price_range", "span.mgr77e"),
    "website": lambda: _listing_recipe("website", "a[data-item-id^='authority']", "href"),
    "menu": lambda: _listing_recipe("menu", "a[data-item-id='menu']", "href"),
    "rating": _rating_recipe,
    "cuisine": _cuisine_recipe,
    "description": _description_recipe,
    "dining_options": _dining_recipe,
    "thumbnail_image_url": _thumbnail_recipe,
    "phone": _phone_recipe,
    "hours": _hours_recipe,
    "mentions": _mentions_recipe,
}


def overview_fields(pages: DataFrame, fields: list[str], keep: tuple[str, ...] = ("url",)) -> DataFrame:
    """One row per page with the requested fields (`rating` gives rating and
    reviews_count; `mentions` gives an array of (word, mentions)), and in `failure` why
    a page could not be read."""
    recipes = [RECIPES[f]() for f in fields]
    spec = PageSpec(tuple(r for rec in recipes for r in rec.rules))
    elements = page_elements(pages, spec, keep)
    aggs = [a() for rec in recipes for a in rec.aggs]
    per_page = elements.groupBy("page_id", *keep).agg(*aggs, F.count_if(_is(PAGE_MARK)).alias("_pages"),
                                                         F.min(F.when(_is(ERROR_MARK), F.col("text"))).alias("failure"))
    return per_page.select("page_id", *keep, *[f() for rec in recipes for f in rec.final], "failure")


LISTING = ["name", "address", "price_range", "website", "menu"]
ALL_FIELDS = ["name", "address", "rating", "price_range", "cuisine", "phone", "website", "hours", "description",
              "dining_options", "menu", "thumbnail_image_url", "mentions"]


def restaurants_and_failures(pages: DataFrame) -> DataFrame:
    """The 16-column restaurant row of each overview page with its page_id, missing fields `N/A`,
    and in `failure` why a page could not be read."""
    from ..functions.lists import join_mentions
    from ..schemas import RESTAURANT_COLUMNS
    f = overview_fields(pages, ALL_FIELDS)
    f = f.withColumn("restaurant_id", keys.restaurant_id_from_url("url")).withColumn(
        "top_commented_words", join_mentions("mentions"))
    return f.select("page_id", *RESTAURANT_COLUMNS, "failure")


def restaurants_from_pages(pages: DataFrame, quarantine: str | None = None) -> DataFrame:
    """The restaurant row of each overview page. With `quarantine`, a new folder, the pages that
    could not be read are written there with the reason, from the same parse."""
    rows = restaurants_and_failures(pages)
    if quarantine:
        rows = materialize(rows)
        rows.where("failure is not null").select("page_id", "url", F.col("failure").alias("reason")).write.parquet(quarantine)
    return rows.drop("failure")
