"""Keys derived from text: restaurant IDs, name keys, review fingerprints, reviewer identities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of

# Capture rule for the place id inside a map URL. The class lacks `x`, so for
# `!1s0xab:0xcd` only `0xab:0` is captured; IDs of earlier runs depend on it.
PLACE_ID_PATTERN = r"!1s(0x[0-9a-f:]+)"

# Venue words dropped once from the end of a name before comparing names.
VENUE_WORDS = ("restaurant", "cafe", "bar", "grill", "kitchen", "diner", "bistro", "eatery")

REVIEW_HASH_PREFIX = 100


def restaurant_id_from_url(url: Column | str, pattern: str = PLACE_ID_PATTERN) -> Column:
    """First 12 hex digits of the MD5 of the captured place id, or of the whole URL."""
    u = col_of(url)
    captured = F.regexp_extract(u, pattern, 1)
    key = F.when(u.rlike(pattern) & (captured != ""), captured).otherwise(u)
    return F.substring(F.md5(key), 1, 12)


def name_key(name: Column | str, venue_words: tuple[str, ...] = VENUE_WORDS) -> Column:
    """Comparable name: lower-case, one trailing venue word dropped, punctuation
    removed, white space collapsed. Unicode letters and accents are kept."""
    s = F.lower(col_of(name))
    s = F.regexp_replace(s, r"(?U)\s+(" + "|".join(venue_words) + r")$", "")
    s = F.regexp_replace(s, r"(?U)[^\p{L}\p{N}_\s]", "")
    s = F.regexp_replace(s, r"(?U)\s+", " ")
    return F.regexp_replace(s, r"^ +| +$", "")


def review_hash(user_id: Column | str, restaurant_id: Column | str, text: Column | str,
                prefix: int = REVIEW_HASH_PREFIX) -> Column:
    """MD5 of `user:restaurant:first characters of text`; a null text counts as empty."""
    t = F.substring(F.coalesce(col_of(text), F.lit("")), 1, prefix)
    return F.md5(F.concat(
        F.coalesce(col_of(user_id).cast("string"), F.lit("")), F.lit(":"),
        F.coalesce(col_of(restaurant_id), F.lit("")), F.lit(":"), t))


def reviewer_identifier(name: Column | str, url: Column | str) -> Column:
    """`<name>||<url>`, a null part read as empty."""
    return F.concat(F.coalesce(col_of(name), F.lit("")), F.lit("||"), F.coalesce(col_of(url), F.lit("")))


def identifier_url(identifier: Column | str) -> Column:
    """The URL part of an identifier: text after the first `||`, null when empty."""
    tail = F.regexp_extract(col_of(identifier), r"(?s)^.*?\|\|(.*)$", 1)
    return F.when(tail != "", tail)
