"""Nearest places against a comparison of all pairs, on positions made up for the test."""

import math
import random

from platewise.operators.nearby import nearest_places


def plain_nearest(points, k):
    def metres(a, b):
        (p, s), (q, t) = ([math.radians(v) for v in x] for x in (a, b))
        h = math.sin((p - q) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((s - t) / 2) ** 2
        return round(2 * 6_371_000 * math.asin(min(1, math.sqrt(h))))
    found = set()
    for url, at in points.items():
        near = sorted((metres(at, other), u) for u, other in points.items() if u != url)[:k]
        found |= {(url, n + 1, u, d) for n, (d, u) in enumerate(near)}
    return found


def test_nearest_places_anywhere_on_the_globe(spark):
    pick = random.Random(4)
    spots = [(pick.gauss(48.1, 0.02), pick.gauss(11.5, 0.02)) for _ in range(150)]
    spots += [(pick.uniform(-1, 1), pick.choice([-1, 1]) * pick.uniform(179.5, 180)) for _ in range(40)]
    spots += [(pick.choice([-1, 1]) * pick.uniform(89, 90), pick.uniform(-180, 180)) for _ in range(40)]
    spots += [(90.0, 0.0), (90.0, 120.0), (-33.0, 151.0), (40.0, -100.0)] + [(10.0, 20.0)] * 40
    urls = [f"/place/{i:03}/!3d{lat:.7f}!4d{lon:.7f}" if i % 2 else f"/place/{i:03}/@{lat:.7f},{lon:.7f},15z" for i, (lat, lon) in enumerate(spots)]
    points = {u: (float(f"{lat:.7f}"), float(f"{lon:.7f}")) for u, (lat, lon) in zip(urls, spots)}
    odd = ["/place/none", "/place/!3d91.0!4d0.0", "/place/!3d1.0", "/place/!3dx!4d1", urls[3], urls[3]]
    for k in (10, 3):
        got = nearest_places(spark.createDataFrame([(u,) for u in urls + odd], "url string"), k)
        assert {tuple(r) for r in got.collect()} == plain_nearest(points, k) and got.count() == k * len(points)


def test_few_places_have_fewer_neighbours(spark):
    few = spark.createDataFrame([("a!3d1!4d1",), ("b/@-1.5,179,3z",), ("c",)], "url string")
    assert {(r.url[0], r.rank, r.other_url[0]) for r in nearest_places(few).collect()} == {("a", 1, "b"), ("b", 1, "a")}
    assert nearest_places(few.limit(0)).count() == 0
