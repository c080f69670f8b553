"""Linking restaurant rows that are the same place under different IDs.

Two rows match when the ratio of the longest-matching-blocks algorithm (0 to
100) on their name keys reaches the threshold and so does the weighted score of
name and address ratios. The ratio is 2M / (|a| + |b|) with M matched
characters, and M is at most the number of characters the two names share
(counted with repeats). A name ratio of at least r therefore needs a shared-
character count of at least r / (2 - r) of either name's length, and by the
prefix-filter principle such names share a token among their rarest
|a| - ceil(|a| r / (2 - r)) + 1 character tokens (a character with its
occurrence number, ordered by global frequency). Candidates are exactly the
rows sharing such a prefix token, so no matching pair is missed. Each token's
rows are scored in bounded tasks (see `blocks`), a pair only in the block of its
first shared token, with a cheap shared-character bound before the ratio.
"""

from __future__ import annotations

import difflib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.keys import name_key
from ..functions.text import null_if_missing, strip_ws
from .blocks import spread_to_block_pairs

# Matching settings of the collection project: name threshold and score weights.
NAME_THRESHOLD = 85
NAME_WEIGHT = 0.7
ADDRESS_WEIGHT = 0.3
_BINS = 64

_OUT = T.StructType([T.StructField("restaurant_id", T.StringType()), T.StructField("other_id", T.StringType()),
                     T.StructField("name_score", T.DoubleType()), T.StructField("address_score", T.DoubleType()),
                     T.StructField("score", T.DoubleType())])


def ratio(a: str, b: str) -> float:
    return 100.0 * difflib.SequenceMatcher(None, a or "", b or "").ratio()


def _character_counts(names: pd.Series) -> np.ndarray:
    """One row per name with its characters counted in bins. Names share at most what
    their bins share, so this bounds their ratio from above."""
    counts = np.zeros((len(names), _BINS), np.int32)
    for i, name in enumerate(names):
        np.add.at(counts[i], [ord(c) % _BINS for c in name], 1)
    return counts


def _score_pairs(threshold: float, wn: float, wa: float):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        token = pdf["_block"].iloc[0]
        lo, hi = int(pdf["_lo"].iloc[0]), int(pdf["_hi"].iloc[0])
        left = pdf[pdf["_sub"] == lo]
        right = left if lo == hi else pdf[pdf["_sub"] == hi]
        others, counts = list(right.itertuples(index=False)), _character_counts(right["name_key"])
        lengths = counts.sum(axis=1)
        rows = []
        for a, own in zip(left.itertuples(index=False), _character_counts(left["name_key"])):
            bound = 200.0 * np.minimum(counts, own).sum(axis=1) / (lengths + own.sum())
            for i in np.flatnonzero(bound >= threshold - 1e-9):
                b = others[i]
                if a.restaurant_id == b.restaurant_id or (lo == hi and a.restaurant_id > b.restaurant_id):
                    continue
                b_prefix = set(b.prefix_tokens)
                if next(t for t in a.prefix_tokens if t in b_prefix) != token:
                    continue  # scored in the block of the first shared token
                # The ratio depends on the order of its sides, so the smaller ID always comes first.
                x, y = (a, b) if a.restaurant_id < b.restaurant_id else (b, a)
                ns = ratio(x.name_key, y.name_key)
                if ns < threshold:
                    continue
                ad = ratio(x.address_key, y.address_key) if x.address_key and y.address_key else 0.0
                s = wn * ns + wa * ad
                if s >= threshold:
                    rows.append((x.restaurant_id, y.restaurant_id, ns, ad, s))
        return pd.DataFrame(rows, columns=["restaurant_id", "other_id", "name_score", "address_score", "score"])
    return run


def prefix_tokens(keys: DataFrame, threshold: float) -> DataFrame:
    """restaurant_id, token: the rarest character tokens of each name key that any
    name within `threshold` ratio must share (see the module note)."""
    r = threshold / 100.0
    chars = keys.select("restaurant_id", F.posexplode(F.regexp_extract_all("name_key", F.lit("(?s)."), 0)).alias(
        "_pos", "_ch"))
    occ = F.row_number().over(Window.partitionBy("restaurant_id", "_ch").orderBy("_pos"))
    tokens = chars.select("restaurant_id", F.concat("_ch", F.lit("#"), occ.cast("string")).alias("token"))
    freq = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("_f"))
    ranked = tokens.join(freq, "token").withColumn(
        "_i", F.row_number().over(Window.partitionBy("restaurant_id").orderBy("_f", "token")))
    ranked = ranked.withColumn("_len", F.count(F.lit(1)).over(Window.partitionBy("restaurant_id")))
    # Shared characters needed, rounded down a hair so float error never shortens a prefix.
    need = F.ceil(F.col("_len") * F.lit(r / (2.0 - r)) - F.lit(1e-9))
    keep = ranked.where(F.col("_i") <= F.col("_len") - need + 1)
    return keep.select("restaurant_id", "token", "_f")


def fuzzy_matches(restaurants: DataFrame, threshold: float = NAME_THRESHOLD, name_weight: float = NAME_WEIGHT,
                  address_weight: float = ADDRESS_WEIGHT, block_size: int = 512) -> DataFrame:
    """Pairs (restaurant_id < other_id) judged to be the same place, with their scores.
    A missing address is no evidence: its address score is 0."""
    first = restaurants.groupBy("restaurant_id").agg(F.min(F.struct("row_no", "name", "address")).alias("_f"))
    base = first.select("restaurant_id", name_key("_f.name").alias("name_key"),
                        F.lower(F.regexp_replace(F.coalesce(null_if_missing(strip_ws("_f.address")), F.lit("")), r"(?U)[^\w]+", " ")).alias(
                            "address_key"))
    base = base.where(F.col("name_key").isNotNull() & (F.col("name_key") != ""))
    prefix = prefix_tokens(base, threshold)
    # Each row carries its prefix in global order, so a task can tell a pair's first shared token.
    ordered = prefix.groupBy("restaurant_id").agg(F.array_sort(F.collect_list(F.struct("_f", "token"))).alias("_p"))
    ordered = ordered.select("restaurant_id", F.transform("_p", lambda x: x["token"]).alias("prefix_tokens"))
    keyed = (base.join(ordered, "restaurant_id").join(prefix.select("restaurant_id", F.col("token").alias("_block")),
                                                        "restaurant_id"))
    spread = spread_to_block_pairs(keyed, "_block", "restaurant_id", block_size)
    pairs = spread.groupBy("_block", "_lo", "_hi").applyInPandas(
        _score_pairs(threshold, name_weight, address_weight), _OUT)
    return pairs.groupBy("restaurant_id", "other_id").agg(
        F.max("name_score").alias("name_score"), F.max("address_score").alias("address_score"),
        F.max("score").alias("score"))
