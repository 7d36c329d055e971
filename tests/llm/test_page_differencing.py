"""Test main text extraction from HTML. All pages are synthetic."""

import re
from html import unescape

import pytest

from smogcast.llm.html_lines import extract_text_lines
from smogcast.llm.page_differencing import extract_main_text, select_main_lines
from smogcast.llm.queries import page_texts
from smogcast.session import create_small_df
from tests.llm.support import generate_text, run_sql

DDL = "url string, html string, text string, page string"


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<p>a<b>b</b> &amp;lt; &#233;\n\t1 < 2<p>c<br>d",
            ["ab &lt; é 1 < 2", "c", "d"],
        ),
        (
            '<title>t</title><SCRIPT>x="</p>"</SCRIPT><!-- <p>c --><p title="a>b">x',
            ["x"],
        ),
        (
            "<header>h</header><article><header><h1>t</h1></header>x<footer>f</footer>",
            ["t", "x"],
        ),
        (
            '<div>out</div><article>x<div id="userComments"><article>c</article></div>y',
            ["x", "y"],
        ),
        (
            '<div class="has-sidebar"><p>x <span class=ad>buy</span></p><form>f</form></div>',
            ["x"],
        ),
        (
            "<ul><li><a href=/>Home</a><li><a href=/a>About</a></ul><p>see <a>it</a> now",
            ["see it now"],
        ),
        ("<nav><b>menu</nav></div></b><p hidden>h<p>x<script>never closed", ["x"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
        ("<nav>only a menu</nav>", []),
    ],
    ids=range(9),
)
def test_page_without_neighbours_uses_markup_heuristics(html, expected):
    assert select_main_lines(extract_text_lines(html), [])[0] == expected


def test_differencing_removes_unmarked_boilerplate(spark):
    def render_page(section, article):
        body = "".join(f"<p>{line}</p>" for line in article)
        return f"<div>Welcome to {section}</div><div>{body}</div><p>All rights reserved</p>"

    expected = {}
    for page_id in range(60):
        section = ["news", "blog"][page_id % 2]
        article = [
            generate_text(page_id, 10),
            "A line that all articles quote.",
            generate_text(-page_id - 99, 10),
        ]
        expected[f"http://{section}.test/{page_id}", render_page(section, article)] = (
            "\n".join(article)
        )
    for copy_id in range(3):
        expected[
            f"http://news.test/5?{copy_id}",
            render_page("news", [generate_text(7, 30_000)]),
        ] = generate_text(7, 30_000)
    standalone_html = render_page("here", ["Text"])
    for url in ("http://alone.test/", None):
        expected[url, standalone_html] = "Welcome to here\nText\nAll rights reserved"
    expected |= {("http://news.test/1", None): "", ("http://news.test/1", ""): ""}

    rows = [(*key, "clash", "mine") for key in expected] * 2
    actual = extract_main_text(create_small_df(spark, rows, DDL)).collect()
    assert len(actual) == len(rows) and {row.page for row in actual} == {"mine"}
    assert {(row.url, row.html): row.text for row in actual} == expected


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(create_small_df(spark, [], DDL)).isEmpty()


def test_extracts_article_text_from_sample_pages(spark, small_data):
    def extract_article(html):
        inner_html = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        return " ".join(unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = run_sql("select page_id, html from pages", small_data)
    actual = {row.page_id: row.text for row in page_texts(spark, small_data).collect()}
    assert actual == {page_id: extract_article(html) for page_id, html in pages}
