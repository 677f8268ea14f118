"""Main text of small built pages."""

from __future__ import annotations

import time

from porchlight.llm.main_text import extract_main_text, main_text, nearest_labels

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{margin:0}</style><script>var t="</p>";</script></head>
<body class="has-sidebar"><header><p>Site name</p></header><nav><ul><li><a href="/a">Home</a></li></ul></nav><!-- x -->
<div class="cookie-notice">We use cookies and you can accept all of them or not, as it is your choice to make.</div>
<article><header><h1>Fish &amp; chips</h1></header><p><b>First
  line.<br>Still first.<p>Second&nbsp;one &lt;3</p><p>Ok.</p><div class="ad">Buy it now.</div><form><p>Your mail</p></form>
<ul><li>An item</li><li><a href="/r">Read on</a></li></ul><section id="comments"><p>Nice post, and I like it a lot.</p></section></article>
<aside><p>More</p></aside><footer>&copy; 2020</footer></body></html>"""


def test_article_without_its_surroundings():
    assert extract_main_text(PAGE) == "Fish & chips\nFirst line. Still first.\nSecond one <3\nOk.\nAn item"


def test_page_without_an_article_element():
    long = "It is the way of the world that a text with many of the small words is prose, and so it is for all of us."
    page = f"<div><a href=/>Home</a> <a href=/b>About</a></div><h1>Title</h1><p>{long}</p><p>Short.</p><p>{long}</p><div><a href=/c>{long}</a></div>"
    assert extract_main_text(page) == f"Title\n{long}\nShort.\n{long}"


def test_rows_of_links_inside_the_main_element_are_left_out():
    page = "<main><div><a href=/>Home</a> <a href=/b>About</a></div><h1><a href=/c>Title</a></h1><p>Short text with a <a href=/d>link</a>.</p></main>"
    assert extract_main_text(page) == "Title\nShort text with a link."


def test_short_blocks_take_the_nearest_label():
    assert nearest_labels([None, True, None, None, None, False, None]) == [True, True, True, False, False, False, False]
    assert nearest_labels([None, None]) == [True, True]


def test_odd_pages(spark):
    pages = [(1, None), (2, ""), (3, "<p>"), (4, "plain text"), (5, "</div></p><b>a</i> b"), (6, "<article>" + "<p>word word</p>" * 20_000), (7, "<script>never closed")]
    got = {r["text"]: r["main"] for r in main_text(spark.createDataFrame(pages, "text int, html string"), into="main").collect()}
    assert got == {1: "", 2: "", 3: "", 4: "plain text", 5: "a b", 6: "\n".join(["word word"] * 20_000), 7: ""}


def test_time_grows_with_the_page_and_not_with_its_square():
    pages = ["<b>" * 20_000 + "</i>" * 20_000 + "text", "<i><p>" + "<b>" * 20_000 + "</i>" * 20_000 + "text"]
    started = time.process_time()
    assert [extract_main_text(p) for p in pages] == ["text", "text"]
    assert time.process_time() - started < 5
