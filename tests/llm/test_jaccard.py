"""The similarity join against a comparison of all pairs, on texts made up for the test."""

import random
import re
from collections import Counter

import pytest

from platewise.llm import jaccard

DOCS = "doc_id long, text string, n_shingles string"


def words(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choice("abcdefghé") for _ in range(4)) for _ in range(n)]


def edited(base: list[str], seed: int, edits: int) -> str:
    pick, text = random.Random(seed), list(base)
    for _ in range(edits):
        text[pick.randrange(len(text))] = f"new{pick.random()}"
    return " ".join(text)


@pytest.fixture(scope="module")
def rows():
    family, passage = words(1, 150), words(2, 60)
    texts = [edited(family, i, i % 9) for i in range(60)]
    texts += [" ".join(words(100 + i, 12) + passage) for i in range(25)] + [" ".join(words(200 + i, 90) + passage) for i in range(25)]
    texts += [None, "", " \t", "One two", "one  TWO", "one two three", "a b c d", "a b c d", "x " * 9000, "x " * 20, " ".join(family).upper(), " ".join(words(3, 20000))]
    made = [(1000 - i, t, "x") for i, t in enumerate(texts)]
    return [*made, made[0], (None, texts[0], "x"), (None, " ".join(words(4, 30)), "x"), (5, texts[70], "x"), (5, " ".join(words(5, 30)), "x")]


def plain_groups(rows, size, percent):
    sets = []
    for _, text, _ in rows:
        parts = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets.append({tuple(parts[i:i + size]) for i in range(max(1, len(parts) - size + 1))} if parts else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                group = [group[a] if g == group[b] else g for g in group]
    name = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    return Counter((r[0], len(s), name[g]) for r, s, g in zip(rows, sets, group))


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80), (1, 50)])
def test_groups_of_similar_texts(spark, rows, size, percent):
    got = jaccard.similar_texts(spark.createDataFrame(rows, DOCS).repartition(3), size, percent)
    assert got.columns == ["doc_id", "n_shingles", "component_id"]
    assert Counter(map(tuple, got.collect())) == plain_groups(rows, size, percent)


@pytest.mark.parametrize("size, percent", [(4, 85), (1, 60)])
def test_large_regions_are_divided(spark, rows, monkeypatch, size, percent):
    calls = []
    divide = jaccard._around_pivots
    monkeypatch.setattr(jaccard, "_around_pivots", lambda *a: calls.append(1) or divide(*a))
    monkeypatch.setattr(jaccard, "TEXTS", 8)
    monkeypatch.setattr(jaccard, "SHINGLES", 2000)
    got = jaccard.similar_texts(spark.createDataFrame(rows, DOCS), size, percent)
    assert Counter(map(tuple, got.collect())) == plain_groups(rows, size, percent) and calls


def test_no_texts(spark):
    assert jaccard.similar_texts(spark.createDataFrame([], DOCS)).count() == 0
    assert [tuple(r) for r in jaccard.similar_texts(spark.createDataFrame([(3, None, "x")], DOCS)).collect()] == [(3, 0, 3)]
