"""Stops, absent captures and stray markup; all pages are made up for the test."""

import datetime as dt
import os

import pytest

from platewise.functions.keys import name_key
from platewise.operators import links
from platewise.schemas import REVIEWS

CARD = """<p>a<![bogus x]><div class="jJc9Ad"><button class="al6Kxe" jsaction="reviewerLink"
 onclick="open('https://x/help');open('https://x/maps/contrib/{0}')"><div class="d4r55">Ann {0}</div></button>
 <span class="kvMYJc" role="img" aria-label="4 stars"></span><span class="RfDO5c">Food: about 4</span></div>"""
PAGE = "page_id long, url string, tab string, fetched_at timestamp, html string"


def page(i: int, html: str | None):
    return i, f"u{i}", "reviews", dt.datetime(2024, 1, i), html


def test_pages_without_result_elements_give_other_place_links(spark):
    link = '<a class="{}" href="https://maps.example.com/maps/place/{}">x</a>'
    pages = spark.createDataFrame([page(1, link.format("hfpxzc", "a") + link.format("other", "b")), page(2, link.format("other", "c"))], PAGE)
    assert sorted((r.page_id, r.url[-1]) for r in links.page_links(pages).collect()) == [(1, "a"), (2, "c")]
