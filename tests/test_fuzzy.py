"""Fuzzy restaurant matching against scoring every pair directly."""

import difflib
import itertools
import re

import pytest

from platewise.functions.keys import name_key
from platewise.operators.fuzzy import fuzzy_matches

# Made-up places: spelling variants, accents, a venue word, repeats and near misses.
ROWS = [
    (1, "a1", "Joe's Pizza", "1 Main St"),
    (2, "a2", "Joes Pizza", "1 Main Street"),
    (3, "a3", "Joe's Pizza Restaurant", "1 Main St"),
    (4, "a4", "Café Été Bistro", "5 Rue Haute"),
    (5, "a5", "Cafe Ete Bistro", "5 Rue Haute"),
    (6, "a6", "Oak's Bar & Grill", "9 Elm Rd"),
    (7, "a7", "Oaks Bar and Grill", "90 Elm Road"),
    (8, "a8", "Golden Dragon", "2 Park Ave"),
    (9, "a9", "Golden Dragoon", "77 Other Way"),
    (10, "b1", "Golden Dragon", "2 Park Ave"),
    (11, "b2", "   ", "nowhere"),
    (12, "b3", "Sushi Zen", None),
    (13, "b4", "Sushi Zen", ""),
    (14, "b5", "Noodle House", "3 Hill St"),
    (15, "b6", "Noodle Hose", "3 Hill St"),
    (16, "a1", "Joe's Pizza again", "elsewhere"),
]


def brute(spark, threshold):
    df = spark.createDataFrame(ROWS, "row_no long, restaurant_id string, name string, address string")
    first = {}
    for row_no, rid, name, addr in sorted(ROWS):
        first.setdefault(rid, (name, addr))
    names = spark.createDataFrame([(rid, n) for rid, (n, _) in first.items()], "rid string, name string")
    keys = {r.rid: r.k for r in names.select("rid", name_key("name").alias("k")).collect()}
    keyed = {rid: (keys[rid], re.sub(r"[^\w]+", " ", addr or "").lower())
             for rid, (_, addr) in first.items() if keys[rid]}
    out = set()
    for a, b in itertools.combinations(sorted(keyed), 2):
        ns = 100 * difflib.SequenceMatcher(None, keyed[a][0], keyed[b][0]).ratio()
        ad = 100 * difflib.SequenceMatcher(None, keyed[a][1], keyed[b][1]).ratio() if keyed[a][1] and keyed[b][1] else 0
        if ns >= threshold and 0.7 * ns + 0.3 * ad >= threshold:
            out.add((a, b))
    return df, out


@pytest.mark.parametrize("threshold,block_size", [(85, 512), (85, 2), (60, 3)])
def test_matches_equal_all_pairs(spark, threshold, block_size):
    df, expected = brute(spark, threshold)
    got = {(r.restaurant_id, r.other_id) for r in fuzzy_matches(df, threshold=threshold, block_size=block_size)
           .collect()}
    assert got == expected
    if threshold == 85:
        assert {("a8", "b1"), ("a1", "a2"), ("b5", "b6")} <= got
        assert ("b3", "b4") not in got  # no address, no evidence


@pytest.mark.parametrize("block_size", [1, 512])
def test_block_size_does_not_change_scores(spark, block_size):
    """The ratio of these made-up names is 82.4 one way and 88.2 the other."""
    rows = [(1, "p", "joes sushi golden", "1 Main St"), (2, "q", "jose usshi golden", "1 Main St"),
            (3, "r", "jose usshi golden", "8 Hill Rd"), (4, "s", "joes sushi golden", "8 Hill Rd")]
    df = spark.createDataFrame(rows, "row_no long, restaurant_id string, name string, address string")
    got = {(r.restaurant_id, r.other_id): r.name_score for r in fuzzy_matches(df, 80, block_size=block_size).collect()}
    name = {rid: n for _, rid, n, _ in rows}
    assert {("p", "q"), ("r", "s")} <= set(got)
    for (a, b), score in got.items():
        assert score == pytest.approx(100 * difflib.SequenceMatcher(None, name[a], name[b]).ratio())
