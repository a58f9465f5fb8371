"""Main texts of small made-up web pages."""

import time

import pytest

from cuadra.llm.page_text import main_text, page_texts, parse

SCHEMA = "page_id long, url string, html string, text string, row int"


def text_of(html):
    p = parse(html)
    return main_text(p.texts, p.within, p.parents, p.hashes, p.aside, [])


@pytest.mark.parametrize("html, text", [
    ("", ""),
    ("plain  words", "plain words"),
    ("<p>a<b>b</b>&amp;&nbsp; c<br>d<p>e", "ab& c d\n\ne"),
    ("<nav><ul><li>Home</ul></nav><article><h1>T</h1><p>x</article><footer>&copy; me</footer>", "T\n\nx"),
    ("<head><title>T</title><style>p{}</style><script>'</p>'</script></head><body><p>x<script>never closed", "x"),
    ("<div class='page with-sidebar'><div id=\"sidebar\">s</div><main><header><h1>T</h1></header><p>x</main></div>", "T\n\nx"),
    ("<article><p>x</p><div class=comments><article>first!</article></div></article><p>y", "x\n\ny"),
    ("<!-- <p>no</p> --><p title='a > b'>1 < 2 & 3</p></div></p><td>z", "1 < 2 & 3\n\nz"),
    ("<form>f<p>g</form><p>x</p><!-- open", "x"),
])
def test_blocks(html, text):
    assert text_of(html) == text


def test_what_a_site_repeats_goes_but_not_its_articles(spark):
    rows = []
    for i in range(12):  # ten copies of one page, then others of the same site
        body = f"<article><div><h2>Summary</h2><p>Article {max(i - 9, 0)} tells this.</p></div></article>"
        rows.append((i, f"https://site.example/{i}?a", f"<div><p>We brew daily.</p></div>{body}<div>Page {max(i - 9, 0)}</div>", "clash", 1))
    rows += [(20, "https://other.example", "<div><p>We brew daily.</p></div>", None, None), (21, None, None, None, None), (None, "x", "", None, None)]
    got = {r.page_id: r.text for r in page_texts(spark.createDataFrame(rows + rows[-1:], SCHEMA)).collect()}
    assert got[0] == got[9] == "Summary\n\nArticle 0 tells this.\n\nPage 0"
    assert got[11] == "Summary\n\nArticle 2 tells this.\n\nPage 2"
    assert got[20] == "We brew daily." and got[21] == got[None] == ""
    assert page_texts(spark.createDataFrame([], SCHEMA)).count() == 0
    assert page_texts(spark.createDataFrame(rows + rows[-1:], SCHEMA)).count() == 16


@pytest.mark.parametrize("piece", ["<", "<a ", "<!--", "<a b='", "<script>", "</", "<!", "&", "<div>", "<p>", "</div><p>", "<article>x", "word "])
def test_time_grows_with_length_whatever_the_page_holds(piece):
    start = time.perf_counter()
    text_of(piece * (400_000 // len(piece)))
    assert time.perf_counter() - start < 20
