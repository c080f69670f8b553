"""Hand-built rows covering the odd cases of each job."""

import datetime

from pyspark.sql import functions as F

from platewise.operators import identity as I
from platewise.operators import matrix as M

SMALL = [
    (1, "u1", "First", "r1", 5, "2 weeks ago"),
    (2, "u1", "Renamed", "r1", 4, "a year ago"),
    (3, "u1", "First", "r2", 3, "10 months ago"),
    (4, "u2", "Second", "r1", 2, "3 days ago"),
    (5, None, "Anonymous", "r1", 1, "a day ago"),
    (6, None, "Anonymous", "r3", 5, "a day ago"),
]
SMALL_SCHEMA = "seq long, reviewer_url string, reviewer_name string, restaurant_id string, rating int, review_date string"


def small(spark):
    return spark.createDataFrame(SMALL, SMALL_SCHEMA).withColumn("restaurant_name", F.concat(F.lit("R "), "restaurant_id"))


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect()) if cols else sorted(tuple(r) for r in df.collect())


def test_small_matrix_cells_and_profiles(spark):
    rev = small(spark)
    cells = M.rating_cells(rev)
    assert rows(cells) == [("u1", "r1", 4.5), ("u1", "r2", 3.0), ("u2", "r1", 2.0)]
    rp = {r.reviewer_url: r for r in M.reviewer_profiles(rev).collect()}
    assert (rp["u1"].reviewer_name, rp["u1"].num_reviews, rp["u1"].avg_rating, rp["u1"].restaurants_rated,
            rp["u1"].date_range) == ("First", 3, 4.0, 2, "10 months ago to a year ago")
    ip = {r.restaurant_id: r for r in M.restaurant_profiles(rev).collect()}
    assert set(ip) == {"r1", "r2"}
    assert (ip["r1"].num_reviews_in_matrix, ip["r1"].avg_rating_in_matrix, ip["r1"].total_reviewers) == (2, 3.0, 4)


def test_small_matrix_reports(spark):
    rev = small(spark)
    cells = M.rating_cells(rev)
    assert M.review_counts(rev).first().raw_sparsity == 0.0
    q = M.matrix_quality(cells).first()
    assert q.sparsity == 0.25 and q.total_cells == 4 and q.filled_cells == 3
    assert (q.reviewer_mean, q.reviewer_median, q.reviewer_min, q.reviewer_max) == (1.5, 1.5, 1, 2)
    assert (q.restaurant_mean, q.restaurant_median, q.restaurant_min, q.restaurant_max) == (1.5, 1.5, 1, 2)
    dist = {r.star: (r.cells, r.share) for r in M.rating_distribution(cells).collect()}
    assert dist == {2: (1, 1 / 3), 3: (1, 1 / 3), 4: (0, 0.0)}
    assert rows(M.dense_cells(cells, 2), "reviewer_url") == [("u1",), ("u1",)]
    assert M.dense_cells(cells, 3).count() == 0


def test_reports_on_empty_input(spark):
    rev = spark.createDataFrame([], SMALL_SCHEMA + ", restaurant_name string")
    cells = M.rating_cells(rev)
    q = M.matrix_quality(cells).first()
    assert q.reviewers == 0 and q.filled_cells == 0 and q.sparsity is None and q.reviewer_mean is None
    c = M.review_counts(rev).first()
    assert c.rows == 0 and c.raw_sparsity is None
    assert M.rating_distribution(cells).count() == 0
    assert M.activity_quantiles(cells).count() == 0


def restaurants(spark, counts, ratings=None):
    ratings = ratings or ["4.5"] * len(counts)
    data = [(i + 1, f"id{i}", f"name{i}", r, c, "Thai", f"u{i}") for i, (c, r) in enumerate(zip(counts, ratings))]
    return spark.createDataFrame(data, "row_no long, restaurant_id string, name string, rating string, "
                                       "reviews_count string, cuisine string, url string")


def test_dedupe_and_fingerprint(spark):
    t1 = "a" * 50 + "X" + "b" * 60
    t2 = "a" * 50 + "Y" + "b" * 60
    df = spark.createDataFrame([(3, 1, "r", t1), (1, 1, "r", t2), (2, 1, "r", None), (4, 1, "r", None),
                                (5, 2, "r", t1)], "seq long, user_id long, restaurant_id string, review_text string")
    kept = sorted(r.seq for r in I.dedupe_reviews(df).collect())
    assert kept == [1, 2, 5]
    again = sorted(r.seq for r in I.dedupe_reviews(I.dedupe_reviews(df)).collect())
    assert again == kept
    fp = {r.seq: r.review_hash for r in I.fingerprint_reviews(df).collect()}
    assert fp[3] != fp[1] and fp[2] == fp[4]
    import hashlib
    assert fp[2] == hashlib.md5(b"1:r:").hexdigest()


def test_assign_user_ids_known_and_new(spark):
    mapping = spark.createDataFrame([(7, "A||ua", "ua")], "user_id long, reviewer_identifier string, reviewer_url string")
    cards = spark.createDataFrame([(1, "B", None), (2, "A", "ua"), (3, "C", "uc"), (4, "B", None)],
                                  "seq long, reviewer_name string, reviewer_url string")
    got = {r.reviewer_identifier: (r.user_id, r.is_new, r.reviewer_url) for r in I.assign_user_ids(cards, mapping).collect()}
    assert got == {"B||": (8, True, None), "A||ua": (7, False, "ua"), "C||uc": (9, True, "uc")}
    empty = spark.createDataFrame([], "user_id long, reviewer_identifier string, reviewer_url string")
    got = {r.reviewer_identifier: r.user_id for r in I.assign_user_ids(cards, empty).collect()}
    assert got == {"B||": 1, "A||ua": 2, "C||uc": 3}


def test_mapping_last_row_wins_and_url_part(spark):
    m = spark.createDataFrame([(1, "Ann||u1", "u1"), (5, "Ann||u1", "u1"), (2, "Bo || x||u2", None), (3, "Cy||", "")],
                              "user_id long, reviewer_identifier string, reviewer_url string")
    got = {r.reviewer_identifier: (r.user_id, r.reviewer_url) for r in I.load_user_mapping(m).collect()}
    assert got == {"Ann||u1": (5, "u1"), "Bo || x||u2": (2, " x||u2"), "Cy||": (3, None)}


def test_restaurant_range_clamps(spark):
    df = spark.createDataFrame([(i * 10, f"r{i}", "u") for i in range(5)], "row_no long, restaurant_id string, url string")
    def pick(s, e):
        return [r.position for r in I.restaurant_range(df, s, e).orderBy("position").collect()]
    assert pick(1, 3) == [1, 2]
    assert pick(99, None) == [4]
    assert pick(3, 2) == []
    assert pick(0, None) == [0, 1, 2, 3, 4]


def test_ledger_keywords_pending(spark):
    ledger = spark.createDataFrame([(1, " r1\t"), (2, ""), (3, "r1"), (4, "  ")], "line_no long, line string")
    assert rows(I.ledger_ids(ledger)) == [("r1",)]
    kw = spark.createDataFrame([(1, "# c"), (2, " Thai food "), (3, "\t"), (4, "Thai food"), (5, "Café")],
                               "line_no long, line string")
    assert rows(I.clean_keywords(kw)) == [(2, "Thai food"), (4, "Thai food"), (5, "Café")]
    rest = spark.createDataFrame([(3, "r2", "b", "u2"), (1, "r1", "a", "u1"), (2, "r2", "c", "u3")],
                                 "row_no long, restaurant_id string, name string, url string")
    assert rows(I.pending_restaurants(rest, I.ledger_ids(ledger))) == [(2, "r2", "c", "u3")]


def test_merge_sources_prefers_primary(spark):
    a = spark.createDataFrame([(2, 1, "r", "same"), (4, 1, "r", "other")], "seq long, user_id long, restaurant_id string, review_text string")
    b = spark.createDataFrame([(1, 1, "r", "same"), (3, 2, "r", "x")], "seq long, user_id long, restaurant_id string, review_text string")
    got = sorted((r.seq, r.source) for r in I.merge_review_sources(a, b).collect())
    assert got == [(2, "A"), (3, "B"), (4, "A")]


def test_timestamps_survive_csv(spark, tmp_path):
    from platewise.sources import csv_io
    from platewise import schemas
    # Made-up review text with a comma, quote, newline and emoji.
    row = {f.name: None for f in schemas.REVIEWS.fields}
    row.update(seq=1, restaurant_id="012345678901", user_id=3, rating=5, has_photos=True, source="restaurant_page",
               review_text='Great, "really"\nnice 😀', reviewer_url="", food_rating=4.5,
               scraped_at=datetime.datetime(2024, 5, 1, 12, 0, 0, 123456))
    df = spark.createDataFrame([row], schemas.REVIEWS)
    path = str(tmp_path / "reviews_csv")
    csv_io.write_reviews_csv(df, path)
    csv_io.write_reviews_csv(df.withColumn("seq", F.lit(2).cast("long")), path)
    back = csv_io.read_reviews_csv(spark, path).orderBy("seq").collect()
    assert len(back) == 2
    r = back[0]
    assert (r.restaurant_id, r.review_text, r.reviewer_url, r.has_photos, r.food_rating) == (
        "012345678901", 'Great, "really"\nnice 😀', None, True, 4.5)
    assert r.scraped_at == datetime.datetime(2024, 5, 1, 12, 0, 0, 123456)


def _months_back(d, months):
    import calendar
    y, m = divmod(d.year * 12 + d.month - 1 - months, 12)
    return datetime.date(y, m + 1, min(d.day, calendar.monthrange(y, m + 1)[1]))


def test_relative_review_dates(spark):
    from platewise.functions.dates import approximate_date, relative_amount, relative_unit
    t = datetime.datetime(2024, 3, 31, 0, 30)
    texts = ["a week ago", "3 months ago", "Edited 2 years ago", "  an hour ago ", "45 minutes ago", "1 month ago",
             "edited a day ago", "Yesterday", "", None, "3 fortnights ago", "12 Months Ago"]
    df = spark.createDataFrame([(i, s, t) for i, s in enumerate(texts)], "i int, s string, t timestamp")
    got = {r.i: (r.n, r.u, r.d) for r in df.select(
        "i", relative_amount("s").alias("n"), relative_unit("s").alias("u"),
        approximate_date("s", "t").alias("d")).collect()}
    day = t.date()
    assert got == {
        0: (1, "week", day - datetime.timedelta(days=7)),
        1: (3, "month", datetime.date(2023, 12, 31)),
        2: (2, "year", datetime.date(2022, 3, 31)),
        3: (1, "hour", datetime.date(2024, 3, 30)),
        4: (45, "minute", datetime.date(2024, 3, 30)),
        5: (1, "month", _months_back(day, 1)),
        6: (1, "day", datetime.date(2024, 3, 30)),
        7: (None, None, None),
        8: (None, None, None),
        9: (None, None, None),
        10: (None, None, None),
        11: (12, "month", _months_back(day, 12)),
    }
    assert got[5][2] == datetime.date(2024, 2, 29)


def test_busiest_keys_against_counting(spark):
    from collections import Counter
    rows = []
    for s in range(40):
        # restaurant "h" is hot; user 7 has no URL (a shared anonymous identity).
        rest = "h" if s % 3 else f"r{s % 5}"
        user = 7 if s % 4 == 0 else s % 6
        url = None if user == 7 else f"u{user}"
        rows.append((s, rest, user, url, None if s % 11 == 0 else 1 + s % 5))
    df = spark.createDataFrame(rows, "seq long, restaurant_id string, user_id long, reviewer_url string, rating int")
    got = {(r.side, r.rank): (r.key, r.rows, r.cells, r.share, r.cumulative_share)
           for r in M.busiest_keys(df, k=3).collect()}
    total = len(rows)
    for side, keyf, cellf in (("restaurant", lambda r: r[1], lambda r: r[3] if r[4] is not None else None),
                              ("reviewer", lambda r: str(r[2]), lambda r: r[1] if r[4] is not None else None)):
        counts = Counter(keyf(r) for r in rows)
        order = sorted(counts, key=lambda k: (-counts[k], k))[:3]
        run = 0
        for rank, key in enumerate(order, 1):
            cells = {cellf(r) for r in rows if keyf(r) == key} - {None}
            run += counts[key]
            k, n, c, share, cum = got[(side, rank)]
            assert (k, n, c) == (key, counts[key], len(cells))
            assert abs(share - counts[key] / total) < 1e-12 and abs(cum - run / total) < 1e-12
    assert len(got) == 6


def test_rename_links(spark):
    m = spark.createDataFrame([
        (1, "Ann||https://x/u1"),
        (5, "Ann B.||https://x/u1"),
        (9, "Ann C||https://x/u1"),
        (2, "Bo||https://x/u2"),
        (3, "Cy||"),
        (4, "Dee||"),
        (6, "Bo||https://x/u2"),
        (7, "A || B||https://x/u3"),
        (8, "A||https://x/u3"),
    ], "user_id long, reviewer_identifier string")
    got = sorted(tuple(r) for r in I.rename_links(m).collect())
    assert got == [
        ("https://x/u1", 1, "Ann", 1, 3),
        ("https://x/u1", 5, "Ann B.", 1, 3),
        ("https://x/u1", 9, "Ann C", 1, 3),
    ]
