"""Main text of pages whose class names speak of their layout."""

import pytest

from meterline.llm import html_extract


@pytest.mark.parametrize("page", [
    '<body class="no-sidebar"><article><p>Some text</p></article></body>',
    '<body class="search"><main class="with-sidebar" id="comments"><p>Some text</p></main></body>',
    '<body><article class="post comments-open"><p>Some text</p></article></body>',
    '<body><div class="has-sidebar"><p>Some text</p></div></body>',
    '<body><div class="site-header">Blog</div><p>Some text</p><div id="comments-area" class="x">Nice</div><div class="widget_search-2">Find</div></body>',
])
def test_layout_names_do_not_hide_the_text(page):
    assert html_extract.main_text(page, html_extract.weights({})) == "Some text"


@pytest.mark.parametrize("page, text", [
    ('<body><form id="page"><div><input name="q"><p>Some text</p></div></form></body>', "Some text"),
    ('<body><form><article><p>Some text</p></article></form></body>', "Some text"),
    ('<body><p>Some text</p><form><p>Your name</p></form></body>', "Some text"),
    ('<body><header>Site</header><article><header><h1>Title</h1></header><p>Some text</p><footer>End</footer></article></body>', "Title\n\nSome text"),
    ('<article><p>Some <a href="/x>broken</a> text</p></article>', "Some broken text"),
    ("<article><p>One two three</p></article><p>More stories</p><article><p>Four five six</p></article>", "One two three\n\nFour five six"),
    ("<article><p>So <math><mi>x</mi><mo>=</mo><mn>1</mn></math> holds</p></article>", "So x=1 holds"),
    ("<article><p>a &lt; b &amp; c < d</p><br/></article>", "a < b & c < d"),
    (None, ""), ("", ""), ("<p", ""), ("no tags at all", "no tags at all"),
    ("<article>" + "<p>word</p>" * 20_000 + "</article>", "\n\n".join(["word"] * 20_000)),
])
def test_text_of_odd_pages(page, text):
    assert html_extract.main_text(page, html_extract.weights({})) == text


def test_pages_of_an_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert html_extract.extract_text(pages, also=("url",)).collect() == []
