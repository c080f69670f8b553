"""Whitening and hard negatives against plain numpy, on vectors made up for the test."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from platewise.llm import hard_negatives as hn
from platewise.llm import whitening

ROWS = "vec_id long, label int, embedding array<double>, score string"


def vectors(n: int, width: int = 6, seed: int = 1) -> list[list[float]]:
    pick = np.random.default_rng(seed)
    return (pick.normal(size=(n, width)) @ pick.normal(size=(width, width)) + 5).tolist()


@pytest.fixture(scope="module")
def rows():
    made = [(i, i % 3, v, "x") for i, v in enumerate(vectors(120))]
    odd = [(500, 1, None, "x"), (501, 1, [1.0, None, 0.0, 0.0, 0.0, 0.0], "x"), (502, 1, [math.nan] + [0.0] * 5, "x"), (503, 1, [math.inf] + [0.0] * 5, "x"),
           (504, 1, [1.0], "x"), (505, 1, [], "x")]
    return made + [(200 + i, 1, made[0][2], "x") for i in range(30)] + odd


def test_whitened_vectors(spark, rows):
    got = sorted(whitening.whitened(spark.createDataFrame([*rows, (None, None, rows[3][2], None)], ROWS)).collect(), key=lambda r: (-1 if r.vec_id is None else r.vec_id, r.component))
    used = [(-1 if i is None else i, v) for i, _, v, _ in [(None, None, rows[3][2], None), *rows[:150]]]
    x = np.floor(256 * np.array([v for _, v in used]))
    different = np.unique(x, axis=0)
    n, mean = len(different), different.mean(axis=0)
    values, axes = np.linalg.eigh((different - mean).T @ (different - mean) / n)
    want = (x - mean) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    found = np.array([r.whitened for r in got]).reshape(-1, 4)
    assert len(found) == len(want) == 151
    assert np.abs(found * np.sign((found * want).sum(axis=0)) - want).max() < 1e-9
    assert np.allclose([r.explained for r in got[:4]], values[::-1][:4] / values.sum()) and got[0].identity_error < 1e-9
    sums = [int(s) for s in different.sum(axis=0)]
    assert [int(r.deviation) for r in got[::4]] == [sum((n * int(c) - s) ** 2 for c, s in zip(v, sums)) for v in x]


@pytest.mark.parametrize("table, whitened", [
    ([], []), ([(1, 0, [2.0, 3.0], "x")], [None, None]), ([(i, 0, [float(i), 2.0 * i, 7.0], "x") for i in (1, 2, 3)], [1.2247, None, None])])
def test_components_without_variance_are_null(spark, table, whitened):
    got = whitening.whitened(spark.createDataFrame(table, ROWS)).where("vec_id = 1").orderBy("component").collect()
    assert [r.whitened and round(abs(r.whitened), 4) for r in got] == whitened


def test_very_large_entries_stay_exact(spark):
    table = [(1, 0, [1e15, 1.0], "x"), (2, 0, [-1e15, 2.0], "x"), (3, 0, [0.0, 0.0], "x")]
    got = whitening.whitened(spark.createDataFrame(table, ROWS)).where("component = 1").orderBy("vec_id").collect()
    assert [int(r.deviation) for r in got] == [(3 * 256 * 10**15) ** 2, (3 * 256 * 10**15) ** 2 + 768**2, 768**2]


def plain_negatives(rows, every):
    used = {}
    for i, label, v, _ in rows:
        if i is not None and label is not None and v is not None and len(v) == 6 and all(c is not None and math.isfinite(c) for c in v):
            used[i] = min(used.get(i, (label, v)), (label, v))
    x = {i: [math.floor(256 * c) for c in v] for i, (_, v) in used.items()}
    found = Counter()
    for a in used:
        if a % every:
            continue
        ranked = sorted((-sum(p * q for p, q in zip(x[a], x[b])), b) for b in used if b != a)
        for positive, p in [(-s, b) for s, b in ranked if used[b][0] == used[a][0]][:5]:
            fits = [(-s, b) for s, b in ranked if used[b][0] != used[a][0] and 50 * positive <= -100 * s <= 95 * positive][:3]
            found.update((a, p, k + 1, b, positive, s) for k, (s, b) in enumerate(fits))
    return found


@pytest.mark.parametrize("shard, queries", [(1 << 16, 1 << 12), (9, 3)])
def test_hard_negatives(spark, rows, monkeypatch, shard, queries):
    """Also with shards so small that a group of equal vectors fills several."""
    monkeypatch.setattr(hn, "SHARD", shard)
    monkeypatch.setattr(hn, "QUERIES", queries)
    more = [*rows, (None, 1, rows[0][2], "x"), (7, None, rows[0][2], "x"), (6, 2, rows[5][2], "x"), rows[9]]
    got = hn.hard_negatives(spark.createDataFrame(more, ROWS), F.col("vec_id") % 6 == 0, codes=4)
    want = plain_negatives(more, 6)
    assert Counter(map(tuple, got.collect())) == want and len(want) > 100


def test_no_vectors_give_no_negatives(spark):
    assert hn.hard_negatives(spark.createDataFrame([], ROWS), F.lit(True)).count() == 0
    assert hn.hard_negatives(spark.createDataFrame([(1, 1, [1.0], "x")], ROWS), F.lit(True)).count() == 0


def test_cells_come_in_falling_order():
    first, second = np.array([3.0, 9.0, 1.0]), np.array([4.0, 4.0, 8.0, 0.5])
    got = list(hn.by_falling_sum(first, second))
    assert [s for s, _, _ in got] == sorted((a + b for a in first for b in second), reverse=True)
    assert len({(i, j) for _, i, j in got}) == 12 and all(s == first[i] + second[j] for s, i, j in got)
