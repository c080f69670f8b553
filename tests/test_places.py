"""Weekly hours, collection status, the dish guide and the saved user mapping on rows made up for the test."""

from datetime import datetime

from platewise.operators.hours import hours_by_day
from platewise.operators.progress import collection_status
from platewise.schemas import PAGES

CARD = ('<div class="jJc9Ad"><button class="al6Kxe" data-href="https://x/1"><div class="d4r55">Ann</div></button>'
        '<span class="kvMYJc" role="img" aria-label="5 stars"></span></div>')


def hours_page(text):
    return f'<button jsaction="pane.openhours" aria-label="{text}, Copy open hours"></button>'


def test_hours_come_from_the_latest_capture_of_each_day(spark):
    rows = [(1, "a", "Monday, 9 AM to 5 PM"), (2, "a", " Sunday, Closed "), (3, "a", "N/A"), (4, "b", "Open 24 hours"),
            (5, "c", None), (6, "d", "Monday, "), (7, "a", "Monday, 8 AM to 5 PM")]
    pages = [(1, "a", "overview", datetime(2024, 1, 2), hours_page("Monday, 11 AM to 9 PM")),
             (2, "a", "overview", datetime(2024, 1, 1), hours_page("Monday, 10 AM to 9 PM")),
             (3, "z", "overview", datetime(2024, 1, 1), hours_page("Monday, 10 AM to 9 PM"))]
    got = hours_by_day(spark.createDataFrame(rows, "row_no long, url string, hours string"), spark.createDataFrame(pages, PAGES))
    assert {r.url: (r.days, r.hours) for r in got.collect()} == {
        "a": (2, "Monday: 11 AM to 9 PM; Sunday: Closed"), "b": (0, "Open 24 hours"), "c": (0, "N/A"), "d": (0, "Monday,")}


def test_every_place_has_the_status_that_stopped_it(spark):
    names = ["collected", "interrupted", "no_page", "failed_page", "no_reviews", "not_loaded"]
    rows = [(i, n, n, n) for i, n in enumerate(names)] + [(10, "collected", "again", "shared_id"), (11, "collected", "old", "collected")]
    pages = [(1, "failed_page", "reviews", None, " \n"), (2, "failed_page", "reviews", None, None),
             (3, "no_reviews", "reviews", None, "<p>none</p>"), (4, "not_loaded", "reviews", None, CARD * 2), (5, "not_loaded", "reviews", None, CARD)]
    got = collection_status(
        spark.createDataFrame(rows, "row_no long, restaurant_id string, name string, url string"), spark.createDataFrame(pages, PAGES),
        spark.createDataFrame([("collected",), ("collected",), ("interrupted",)], "restaurant_id string"),
        spark.createDataFrame([("collected",), ("no_page",)], "restaurant_id string")).collect()
    assert {r.url: r.status for r in got} == {n: n for n in [*names, "shared_id"]} and len(got) == 7
    facts = {r.url: (r.finished, r.valid_cards, r.review_rows) for r in got}
    assert facts["not_loaded"] == (False, 3, 0) and facts["collected"] == (True, 0, 2) and facts["no_page"] == (True, 0, 0)
