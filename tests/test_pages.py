"""Extraction from rendered pages: known field values are written into markup in
the forms the map site uses (with odd markup around them) and read back."""

import datetime

import pyarrow as pa
from platewise.operators import links as L
from platewise.operators import overview as O
from platewise.operators.pages import ELEMENT_ARROW, ROWS_AT_ONCE, PageSpec, Rule, _page_pass, page_elements
from platewise.plans.page_jobs import isolate_failed_pages

T0 = datetime.datetime(2024, 5, 1)

# Made-up place page: script with markup, an ad block, an unclosed tag.
OVERVIEW = """<!DOCTYPE html><html><head><script>var t = "<h1 class='DUwDvf'>fake</h1>";</script>
<style>.x{}</style></head><body><div class="ad">Ad <h1>Buy</h1></div>
<h1 class="DUwDvf lfPIob">Café &amp; Été</h1><div class="F7nice ">4.5 (1,234)</div>
<span class="mgr77e"><span>$$</span></span>
<button class="DkEaL">Open now</button><button class="DkEaL">Barber shop</button>
<div class="PYvSYb"></div><div class="Kzrk1b">Cosy <b>corner</b> place</div>
<button data-item-id="address:1"><div class="Io6YTe">1 Main St</div></button>
<button data-item-id="phone:tel:+1555"><div class="Io6YTe">(555) 123</div></button>
<a data-item-id="authority" href="https://site.example/">Website</a>
<a data-item-id="menu" href="/menu">Menu</a>
<button jsaction="pane.openhours.x" aria-label="Monday, 11 AM to 9 PM, Copy open hours">Hours</button>
<div class="t39EBf" aria-label="Sunday, 1 to 2 PM. Hide open hours"></div>
<div class="LTs0Rc" role="group" aria-label="Offers takeout"></div>
<div class="LTs0Rc" role="group" aria-label="Has no-contact delivery"></div>
<div class="LTs0Rc" role="group" aria-label="Serves dine-in"></div>
<div class="LTs0Rc" role="group" aria-label="Offers takeout"></div>
<button class="aoRNLd"><img src="data:image/gif;base64,AAA" data-src="https://cdn.example/googleusercontent/p1"></button>
<div class="m6QErb"><button class="e2moi" aria-label="All">All</button>
<button class="e2moi" aria-label="tacos, mentioned in 12 reviews">t</button>
<button class="e2moi" aria-label="patio,mentioned in 1 review">p</button>
<button class="e2moi" aria-label="odd chip">o</button></div>
<p>unclosed <span>tail"""

# Made-up page with the fallbacks: no hours button, no header parts, phone without inner label.
OVERVIEW_FALLBACK = """<html><body><div class="F7nice">4.0</div>
<button jsaction="x.category">Thai restaurant</button>
<div class="JqKjRe"><div role="button" class="rh8kZd">Header</div>Long enough description text here</div>
<button data-item-id="phone:tel:+1">Call 555</button>
<div class="t39EBf" aria-label="Tuesday, 7 AM to 3 PM. Hide open hours for the week"></div>
<button class="RZ66Rb"><img src="http://elsewhere/x.png"></button>
</body></html>"""

# Made-up page whose hours button has no AM/PM, with a fallback present.
OVERVIEW_24H = """<html><body><button jsaction="openhours" aria-label="Open 24 hours"></button>
<div class="t39EBf" aria-label="Monday, 9 AM. Hide"></div></body></html>"""


def pages(spark, *rows):
    return spark.createDataFrame([(i, url, tab, T0, html) for i, (url, tab, html) in enumerate(rows)],
                                 "page_id long, url string, tab string, fetched_at timestamp, html string")


def test_overview_fields(spark):
    df = pages(spark, ("https://maps.example.com/maps/place/A/data=!1s0x1:0x2", "overview", OVERVIEW),
               ("u2", "overview", OVERVIEW_FALLBACK), ("u3", "overview", OVERVIEW_24H), ("u4", "overview", None))
    got = {r.page_id: r for r in O.restaurants_from_pages(df).collect()}
    a = got[0]
    assert (a.name, a.rating, a.reviews_count, a.price_range) == ("Café & Été", "4.5", "1,234", "$$")
    assert (a.cuisine, a.description, a.address, a.phone) == ("Barber shop", "Cosy corner place", "1 Main St", "(555) 123")
    assert (a.website, a.menu) == ("https://site.example/", "/menu")
    assert a.hours == "Monday, 11 AM to 9 PM"
    assert a.dining_options == "Takeout; No-contact delivery; Dine-in"
    assert a.thumbnail_image_url == "https://cdn.example/googleusercontent/p1"
    assert a.top_commented_words == "tacos (12); patio (1)"
    import hashlib
    assert a.restaurant_id == hashlib.md5(b"0x1:0").hexdigest()[:12]
    b = got[1]
    assert (b.rating, b.reviews_count, b.name, b.cuisine) == ("4.0", "N/A", "N/A", "Thai restaurant")
    assert b.description == "HeaderLong enough description text here"
    assert (b.phone, b.hours, b.thumbnail_image_url) == ("Call 555", "Tuesday, 7 AM to 3 PM", "N/A")
    assert got[2].hours == "N/A"
    d = got[3]
    assert all(getattr(d, c) == "N/A" for c in ("name", "rating", "cuisine", "hours", "phone", "dining_options"))


# Made-up review page: three cards, one without a reviewer button, one with an onclick link.
REVIEWS = """<html><body><div class="m6QErb">
<div class="jJc9Ad"><button class="al6Kxe" data-href="https://maps.example.com/maps/contrib/1"><div class="d4r55">Ann</div></button>
<span class="kvMYJc" role="img" aria-label="5 stars"></span><span class="rsqaWe">a week ago</span>
<span class="wiI7pd">Great &quot;pho&quot;</span><div><span class="RfDO5c">Dine in</span><span class="RfDO5c">Take out</span>
<span class="RfDO5c">$10–20</span><span class="RfDO5c">Food: 4.5</span><span class="RfDO5c">Lunch</span>
<span class="RfDO5c">Stir-fry</span><span class="RfDO5c">Pho</span><span class="RfDO5c">OK</span></div>
<button class="Tya61d"></button></div>
<div class="jJc9Ad"><span class="kvMYJc" role="img" aria-label="4 stars"></span><span class="wiI7pd">no button</span></div>
<div class="jJc9Ad"><button class="al6Kxe" jsaction="pane.reviewerLink" onclick="window.open('https://maps.example.com/maps/contrib/2')"><div class="d4r55"></div></button>
<span class="kvMYJc" role="img" aria-label="Rated 4 stars"></span>
<span class="wiI7pd">Delivery was slow, Takeout fine. Food: 4 service: 2</span></div>
<div class="jJc9Ad"><button class="al6Kxe" data-href="https://maps.example.com/maps/contrib/3"><div class="d4r55">Cy</div></button>
<span class="kvMYJc" role="img" aria-label="1 Star"></span>
<span class="wiI7pd">Delivery was slow, Takeout fine. Food: 4 service: 2</span></div>
</div></body></html>"""


def test_place_links_and_summary(spark):
    # Made-up result page with repeats, a link without href and one outside the prefix.
    p = L.PLACE_PREFIX
    html = (f'<a class="hfpxzc" href="{p}A/data=!1s0x1:0x2">a</a><a class="hfpxzc" href="{p}A/data=!1s0x1:0x2">a</a>'
            f'<a class="hfpxzc">ad</a><a class="hfpxzc" href="https://elsewhere/{p}">x</a><a class="hfpxzc" href="{p}B">b</a>')
    df = pages(spark, ("s1", "search", html), ("s2", "search", html), ("s3", "search", None))
    links = L.page_links(df)
    s = L.url_summary(links).first()
    assert (s.collected, s.unique_links, s.duplicates) == (4, 2, 2)
    assert sorted(r.url for r in L.distinct_place_links(links).collect()) == [f"{p}A/data=!1s0x1:0x2", f"{p}B"]


def test_failed_pages_are_isolated(spark):
    df = pages(spark, ("a", "overview", None), ("b", "overview", " \n"), ("c", "weird", "<p>x"), ("d", "reviews", "<div><p>"))
    got = {r.url: (r.accepted, r.reason) for r in isolate_failed_pages(df).collect()}
    assert got == {"a": (False, "no_html"), "b": (False, "no_html"), "c": (False, "unknown_tab"), "d": (True, None)}


def test_page_elements_custom_spec(spark):
    df = pages(spark, ("a", "search", "<div class='x'><a href='1'>One</a><a>Two</a></div><a href='3'>Three"))
    spec = PageSpec((Rule("link", "div.x a[href]", attrs=("href",)), Rule("any", "a", first=True)))
    got = sorted((r.field, r.text, r.attrs.get("href") if r.attrs else None) for r in page_elements(df, spec).collect()
                 if r.field != "__page__")
    assert got == [("any", "One", None), ("link", "One", "1")]


def test_page_files_feed_the_page_jobs(spark, tmp_path):
    from platewise.operators.overview import overview_fields
    from platewise.sources.page_files import read_page_files
    folder = tmp_path / "captures" / "overview"
    folder.mkdir(parents=True)
    (folder / "a.html").write_text(OVERVIEW, encoding="utf-8")
    (folder / "b.html").write_text("<html><body><h1 class='DUwDvf'>Only a name</h1></body></html>", encoding="utf-8")
    (folder / "notes.txt").write_text("not a page", encoding="utf-8")
    pages = read_page_files(spark, str(tmp_path / "captures"))
    assert pages.schema.names == ["page_id", "url", "tab", "fetched_at", "html"]
    rows = {r.url.rsplit("/", 1)[-1]: r for r in pages.collect()}
    assert set(rows) == {"a.html", "b.html"} and all(r.tab == "overview" for r in rows.values())
    got = {r.page_id: r.name for r in overview_fields(pages, ["name"]).collect()}
    assert got == {rows["a.html"].page_id: "Café & Été", rows["b.html"].page_id: "Only a name"}


def test_elements_of_many_pages_are_handed_on_in_small_batches():
    spec = PageSpec((Rule("item", "b"),))
    pages = pa.RecordBatch.from_pydict({"page_id": list(range(3000)), "html": ["<b>x</b>" * 9] * 3000})
    sizes = [b.num_rows for b in _page_pass(spec, [], pa.schema(ELEMENT_ARROW))([pages])]
    assert sum(sizes) == 30_000 and max(sizes) < ROWS_AT_ONCE + 10
