"""Main text of small made-up pages."""

from __future__ import annotations

from labelgraph.llm.page_blocks import PageReader
from labelgraph.llm.page_text import main_text

PAGE = ("<!DOCTYPE html><html><head><title>T &amp; more</title><style>p{}</style><script>'</p>'</script></head><body>"
        "<header>Site</header><nav><ul><li>Home<li>News</ul></nav><div class='cookie-banner'>We use cookies</div>"
        "<article><header><h1>Caf&eacute; &lt;b&gt;</h1></header><p><b>One\n  two<br>three<p>Four <button>Share</button>five"
        "<div class='ad'>Buy</div><ul><li>a<li>b</ul><section id='comments'><p>First!</section></article>"
        "<aside>Also read</aside><footer>&copy; us</footer>")
ARTICLE = "Café <b>\n\nOne two three\n\nFour five\n\na\n\nb"


def texts(spark, rows, **options):
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    # The other columns have names that the operator uses itself.
    pages = pages.selectExpr("*", "1 as page", "2 as host", "3 as blocks", "4 as text")
    return sorted(((r["page_id"], r["url"], r["text"], r["n_template"]) for r in main_text(pages, **options).collect()), key=str)


def test_markup_alone(spark):
    rows = [(1, "http://a.example/1", PAGE), (1, "http://a.example/1", PAGE), (2, None, None), (None, "x", ""),
            (3, "http://a.example/3", "just text &amp; no markup"), (4, "http://a.example/4", "<p>kept</p><p title='cut off"),
            (5, "http://a.example/5", "<body class='no-sidebar'><main>Main</main><p>Other")]
    assert texts(spark, rows) == sorted([
        (1, "http://a.example/1", ARTICLE, 0), (1, "http://a.example/1", ARTICLE, 0), (2, None, "", 0), (None, "x", "", 0),
        (3, "http://a.example/3", "just text & no markup", 0), (4, "http://a.example/4", "kept", 0),
        (5, "http://a.example/5", "Main", 0)], key=str)


def test_what_recurs_on_a_host_is_removed(spark):
    # Nothing in this markup tells the template from the text.
    page = "<div><div>Welcome</div><ul><li>Shop<li>Page {0}</ul></div><div>Long enough story number {0}</div><div>By us</div>"
    rows = [(i, f"http://b.example/{i}", page.format(i)) for i in range(5)]
    rows += [(9, "http://c.example/", page.format(9))]
    found = texts(spark, rows, least_places=3)
    assert found[:5] == [(i, f"http://b.example/{i}", f"Page {i}\n\nLong enough story number {i}", 3) for i in range(5)]
    assert found[5][2:] == ("Welcome\n\nShop\n\nPage 9\n\nLong enough story number 9\n\nBy us", 0)


def test_copies_and_quoted_paragraphs_stay(spark):
    copy = "<div>A story that was copied</div><div>Its end</div>"
    quoted = "<article><h1>Own title {0}</h1><p>Licence</p><div>Subscribe</div></article>"
    rows = [(i, "http://d.example/", copy) for i in range(5)] + [(i, "http://d.example/", quoted.format(i)) for i in range(5, 10)]
    found = texts(spark, rows, least_places=3)
    assert [r[2:] for r in found[:5]] == [("A story that was copied\n\nIts end", 0)] * 5
    assert [r[2:] for r in found[5:]] == [(f"Own title {i}\n\nLicence", 1) for i in range(5, 10)]


def test_deep_and_long_pages():
    deep = PageReader("<div>" * 50_000 + "deep" + "</div>" * 10, 1)
    assert deep.texts == ["deep"] and not deep.spans
    long = PageReader("<li>word " * 50_000, 1)
    assert len(long.texts) == 50_000


def test_no_pages(spark):
    assert texts(spark, []) == []
