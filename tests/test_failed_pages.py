"""Blank, broken and overlong pages next to good ones; all pages are made up for the test."""

import datetime as dt
import time

import pyarrow as pa
import pytest
from platewise.operators import pages as pages_module
from platewise.operators.overview import restaurants_from_pages
from platewise.operators.pages import PageSpec, Rule
from platewise.schemas import PAGES, RESTAURANTS, REVIEWS, USER_MAPPING

NAME = '<h1 class="DUwDvf">{}</h1>'
CARD = ('<div class="jJc9Ad"><button class="al6Kxe" data-href="{0}"><div class="d4r55">Ann</div></button>'
        '<span class="kvMYJc" role="img" aria-label="4 stars"></span><span class="wiI7pd">{0}</span></div>')


def page(i, url, tab, day, html):
    return i, url, tab, dt.datetime(2024, 1, day), html


def test_restaurant_rows_and_rejected_pages_come_from_one_parse(spark, tmp_path):
    pages = [page(1, "a", "overview", 1, NAME.format("A &#" + "9" * 5000 + "; b")), page(2, "b", "overview", 1, None)]
    rows = restaurants_from_pages(spark.createDataFrame(pages, PAGES), str(tmp_path / "rejected"))
    assert {(r.page_id, r["name"]) for r in rows.collect()} == {(1, "A \ufffd b"), (2, "N/A")}
    assert [tuple(r) for r in spark.read.parquet(str(tmp_path / "rejected")).collect()] == [(2, "b", "no_html")]


def test_an_error_while_parsing_becomes_a_row(monkeypatch):
    monkeypatch.setattr(pages_module, "PageTree", lambda html: 1 / 0)
    batch = pa.RecordBatch.from_pydict({"page_id": [7], "html": ["<p>"]})
    schema = pa.schema([("page_id", pa.int64()), ("card_no", pa.int32()), ("field", pa.string()), ("priority", pa.int32()), ("pos", pa.int32()),
                        ("anchor", pa.int32()), ("text", pa.string()), ("attrs", pa.map_(pa.string(), pa.string()))])
    (found,) = pages_module._page_pass(PageSpec((Rule("x", "p"),)), [], schema)([batch])
    assert found.to_pydict()["text"] == [None, "parse_error: ZeroDivisionError: division by zero"]
