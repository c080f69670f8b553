"""Changes found on new captures, merged reviews and word lists counted from reviews, on rows made up for the test."""

import re
from datetime import datetime

import duckdb

from platewise.operators.changes import COMPARED, restaurant_changes
from platewise.operators.words import fill_top_words
from platewise.schemas import PAGES, REVIEWS, USER_MAPPING


def test_changes_are_listed_field_by_field(spark):
    def row(number, url, **known):
        return (number, url, *[known.get(f, "N/A") for f in COMPARED])

    def page(number, url, day, name, header=""):
        return (number, url, "overview", datetime(2024, 1, day), name and f'<h1 class="DUwDvf">{name}</h1><div class="F7nice">{header}</div>')
    table = [row(1, "a", name="Older"), row(2, "a", name=" Old  Oak ", rating="4.50", reviews_count="1,234", phone="12"),
             row(3, "same", name="Elm"), row(4, "new", name=None), row(5, "unseen", name="Ash"), row(6, "blank", name="Fir")]
    pages = [page(1, "a", 1, "First"), page(2, "a", 2, "Old oak", "4.5 (1234)"), page(3, "a", 3, None), page(4, "same", 1, "Elm"),
             page(5, "new", 1, "Yew"), page(6, "other", 1, "Box"), (7, "blank", "overview", datetime(2024, 1, 1), " \n")]
    schema = "row_no long, url string, " + ", ".join(f"{f} string" for f in COMPARED)
    got = restaurant_changes(spark.createDataFrame(table, schema), spark.createDataFrame(pages, PAGES)).collect()
    assert {tuple(r) for r in got} == {("a", "name", "Old Oak", "Old oak", "changed"), ("a", "phone", "12", None, "lost"),
                                       ("new", "name", None, "Yew", "added")} and len(got) == 3


def test_words_are_counted_as_wholes(spark):
    restaurants = [(1, "own", "Pho (3); Mac & Cheese (2)"), (2, "own2", "C++ (1); spring  rolls (9); :-) (4); été (1)"), (3, "x", "N/A"),
                   (4, "x", None), (5, "none", "")]
    texts = ["Pho! and pho", "my phone", None, "MAC &\n cheese, c++", "c+ c++x spring rolls", "Spring rolls :-)", "l'ÉTÉ", "Spring rolls :-)"]
    reviews = [(i, 1, "x", t) for i, t in enumerate(texts)] + [(90, 2, "none", "phở"), (91, 2, "own", "pho")]
    got = {r.row_no: (r.source, [tuple(w) for w in r.top_words]) for r in fill_top_words(
        spark.createDataFrame(restaurants, "row_no long, restaurant_id string, top_commented_words string"),
        spark.createDataFrame(reviews, "seq long, user_id long, restaurant_id string, review_text string")).collect()}
    counted = ("reviews", [("spring  rolls", 2), (":-)", 1), ("c++", 1), ("mac & cheese", 1), ("pho", 1), ("été", 1)])
    assert got == {1: ("page", [("Pho", 3), ("Mac & Cheese", 2)]), 3: counted, 4: counted, 5: (None, []),
                   2: ("page", [("C++", 1), ("spring  rolls", 9), (":-)", 4), ("été", 1)])}
