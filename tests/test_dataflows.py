"""Dataflow jobs at sf0.01 against direct computations on the tables: the
re-extraction of qualified restaurants, the rebuild from pages, the checklist
and the extraction yield."""

import os

import duckdb
import pandas as pd
from pyspark.sql import functions as F

from platewise.operators import matrix as M
from platewise.operators.checklist import collection_checklist
from platewise.plans import page_jobs as pj
from platewise.sources import tables


def _latest_overview_urls(sf):
    path = os.path.join(sf, "place_pages.parquet")
    return dict(duckdb.sql(f"""SELECT url, arg_max(page_id, (fetched_at, page_id)) FROM read_parquet('{path}')
                               WHERE tab = 'overview' AND regexp_matches(html, '\\S') GROUP BY url""").fetchall())


def test_checklist_counts(spark, sf001):
    rest = tables.restaurants(spark, sf001)
    rev = tables.reviews(spark, sf001)
    cells = M.rating_cells(rev)
    got = {(r.stage, r.check): (r.passed, r.failed, r.total) for r in collection_checklist(rest, rev, cells).collect()}
    assert all(p + f == t for p, f, t in got.values())
    pdf = rev.select("user_id", "restaurant_id", F.substring("review_text", 1, 50).alias("p"),
                     "rating", "reviewer_url").toPandas()
    groups = pdf.groupby(["user_id", "restaurant_id", "p"], dropna=False).size()
    assert got[("reviews", "no duplicate review entries")] == (len(groups), len(pdf) - len(groups), len(pdf))
    assert got[("reviews", "rating 1 to 5 stars")][0] == int(pdf["rating"].between(1, 5).sum())
    n_cells = cells.count()
    assert got[("matrix", "cell ratings 1 to 5")][2] == n_cells


def test_extraction_yield_counts(spark, sf001):
    links = {r.url for r in pj.discover_place_links_job(spark, sf001).collect()}
    urls = set(pd.read_parquet(os.path.join(sf001, "restaurants.parquet"), columns=["url"])["url"])
    ((attempted, extracted, rate),) = [tuple(r) for r in pj.extraction_yield_job(spark, sf001).collect()]
    assert (attempted, extracted) == (len(links), len(links & urls))
    assert rate == (len(links & urls) / len(links) if links else None)


def test_capture_freshness_edges(spark):
    import datetime
    from platewise.plans.page_jobs import capture_freshness
    t = datetime.datetime(2024, 5, 1)
    h = datetime.timedelta(hours=1)
    pages = spark.createDataFrame([
        ("u1", "overview", t), ("u1", "overview", t + 2 * h), ("u1", "reviews", t + h),
        ("u2", "reviews", t),
        ("unmatched", "overview", t + 9 * h),
    ], "url string, tab string, fetched_at timestamp")
    rest = spark.createDataFrame([(1, "A", "a", "u1"), (2, "B", "b", "u2"), (3, "C", "c", "u3"), (4, "A", "a2", "u1b")],
                                 "row_no long, restaurant_id string, name string, url string")
    reviews = spark.createDataFrame([("A", t + 5 * h), ("A", t + 3 * h), ("C", t)],
                                    "restaurant_id string, scraped_at timestamp")
    got = {r.restaurant_id: tuple(r)[1:] for r in capture_freshness(pages, rest, reviews).collect()}
    assert got == {
        "A": (t + 2 * h, t + h, t + 5 * h, 3.0, 4.0),
        "B": (None, t, None, None, None),
        "C": (None, None, t, None, None),
    }
