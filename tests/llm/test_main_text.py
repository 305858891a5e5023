"""Tests for article text extraction. All pages are synthetic."""

from __future__ import annotations

import html
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from scoreyard.llm.main_text import (
    composite_density,
    extract_main_text,
    extract_article_text,
)
from scoreyard.llm.page_tree import parse_page
from scoreyard.llm.queries import extract_page_texts, read_table
from scoreyard.operators.shaping import create_small_df
from tests.llm.corpus import get_physical_plan, random_words, words_of

PARAGRAPHS = [
    " ".join(random_words(seed, n_words))
    for seed, n_words in enumerate((60, 3, 90, 45))
]
ARTICLE_HTML = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
TEXT = " ".join(PARAGRAPHS)
NAV_LINKS_HTML = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8)) + "</ul>"
)
COMMENT_TEXT = " ".join(random_words(9, 150))

LAYOUTS = {
    "semantic tags": f"<header><h1>Site</h1><nav>{NAV_LINKS_HTML}</nav></header><main><article>"
    f"<header><h1>Title</h1></header>{ARTICLE_HTML}</article><aside><p>{COMMENT_TEXT}</p></aside></main>"
    "<footer>Imprint</footer>",
    "nameless boxes": f"<div>{NAV_LINKS_HTML}</div><div><div><h1>Title</h1>{ARTICLE_HTML}</div>"
    f'<div><h3>More</h3>{NAV_LINKS_HTML}</div></div><div>2024 <a href="/">Imprint</a></div>',
    "title beside the text": f"<div>{NAV_LINKS_HTML}</div><div><h1>Title</h1><div>{ARTICLE_HTML}</div></div>",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td><h1>Title</h1>{ARTICLE_HTML}<tr><td>Imprint</table>",
    "longer comments": f'<div class="post"><h1>Title</h1>{ARTICLE_HTML}</div>'
    f'<div id="userComments">{f"<div><p>{COMMENT_TEXT}</p></div>" * 9}</div>',
    "furniture within": f'<article><h1>Title</h1><div class="ad-slot">Buy</div>{ARTICLE_HTML}{NAV_LINKS_HTML}'
    "<form><label>Mail</label><input><button>Go</button></form><p hidden>No</p>"
    '<span style="display: none">No</span><script>let a = "<p>No</p>"</script></article>',
    "form around the page": f'<form><div class="has-sidebar">{NAV_LINKS_HTML}<div><h1>Title</h1>{ARTICLE_HTML}',
    "sections": f"{NAV_LINKS_HTML}<div><div><h1>Title</h1><p>{PARAGRAPHS[0]}<p>{PARAGRAPHS[1]}</div>"
    f"<div><p>{PARAGRAPHS[2]}<p>{PARAGRAPHS[3]}</div></div>",
    "meaningless names": f'<div class="x1">{COMMENT_TEXT}</div>{NAV_LINKS_HTML}'
    f'<div class="x2"><h1>Title</h1>{ARTICLE_HTML}</div>'
    f'<div class="x3">{f"<div><a href=/u>Reader</a><p>{COMMENT_TEXT}</p></div>" * 9}</div>'
    f'<div class="x4"><h3>About</h3><p>{COMMENT_TEXT}</p></div>',
    "nested articles": f'<article class="has-comments"><h1>Title</h1>{ARTICLE_HTML}'
    f"<article><p>{COMMENT_TEXT}</p></article></article><aside>{COMMENT_TEXT * 9}</aside>",
    "mostly a list": f"{NAV_LINKS_HTML}<div><p>Title<ul><li>{'<li>'.join(PARAGRAPHS)}</ul></div>",
    "line breaks": f"{NAV_LINKS_HTML}<div>Title<br>{'<br><br>'.join(PARAGRAPHS)}</div><div>Imprint</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_layout(layout):
    page = f"<html><head><title>Tab</title><style>p{{}}</style></head><body>{LAYOUTS[layout]}"
    assert extract_article_text(page) == f"Title {TEXT}"


def test_keeps_lead_before_densest_block_and_drops_trailing_block_of_different_class():
    blocks = [PARAGRAPHS[0], ARTICLE_HTML * 3, PARAGRAPHS[2]]
    blocks_html = "".join(
        f'<div class="x{n}">{content}</div>' for n, content in enumerate(blocks)
    )
    page = f"{NAV_LINKS_HTML}<div><h1>Title</h1>{blocks_html}</div>"
    assert extract_article_text(page) == " ".join(
        ["Title", PARAGRAPHS[0], *PARAGRAPHS * 3]
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a &amp; b &lt;c&gt; &#233;&#x1F642; &amp;lt;</p>", "a & b <c> é🙂 &lt;"),
        (
            "<p> in<b>side</b>\n\ta <a href=x>link</a>&nbsp;here </p>",
            "inside a link here",
        ),
        ("<div>before<p>within</p>after<hr>last</div>", "before within after last"),
        ("no markup & more", "no markup & more"),
        ('<p>cut off</p><a href="/x', "cut off"),
        pytest.param("<p>text" + "<a href=x " * 50_000, "text", id="endless tag"),
        pytest.param(
            f"<p>&#{'9' * 5000};", "\N{REPLACEMENT CHARACTER}", id="endless reference"
        ),
        ("<p>a<!-- <p>b</p> -->c<![odd]>", "ac"),
        (f"<nav>{NAV_LINKS_HTML}</nav><footer>Imprint</footer>", ""),
        (NAV_LINKS_HTML, ""),
        ("", ""),
        pytest.param("<div>" * 20_000 + "deep", "deep", id="deep"),
    ],
)
def test_extracted_text_matches_browser_rendering(page, text):
    assert extract_article_text(page) == text


def test_composite_density_matches_formula():
    block = parse_page(f"<p>{'x' * 80}<a href=y>{'y' * 20}</a><b></b></p>")[1]
    assert (block.chars, block.link_chars, block.tags, block.links) == (100, 20, 2, 1)
    log_base = math.log(100 / 80 * 20 + 0.3 * 100 + math.e)
    assert composite_density(block, 0.3) == pytest.approx(
        50 * math.log(5 * 2 + 1, log_base)
    )


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <a href> </a> <li> <td> <nav> <svg/> <script> </script> <!-- -->"
            " <![ < > &# & </ word <h1> <article> <span hidden> <i class> <br/>".split(
                " "
            )
        )
    )
)
def test_malformed_html_does_not_raise(fragments):
    text = extract_article_text(" ".join(fragments))
    assert text == " ".join(words_of(text))


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_page = f"<article>{ARTICLE_HTML * 2000}</article>"
    rows = [(1, None), (2, ""), (3, "<p>é🙂"), (3, "<p>é🙂"), (None, long_page)]
    pages = create_small_df(spark, rows, "page_id long, html string")
    pages = pages.withColumns({"TEXT": lit(0), "n_chars": lit("old"), "a.b": lit(7)})
    result = extract_main_text(pages)
    assert result.columns == ["page_id", "html", "a.b", "text", "n_chars"]
    assert [row.n_chars for row in result.collect()] == [
        0,
        0,
        2,
        2,
        2000 * (len(TEXT) + 1) - 1,
    ]
    assert "Exchange" not in get_physical_plan(result)
    assert extract_main_text(pages.limit(0)).collect() == []


def test_sample_page_texts_match_article_elements(spark, tables):
    def get_expected_text(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1].replace(
            "<b>", ""
        )
        return " ".join(words_of(html.unescape(re.sub("<[^>]*>", " ", inner_html))))

    pages = read_table(spark, tables, "pages").collect()
    actual = dict(extract_page_texts(spark, tables).select("page_id", "text").collect())
    assert actual == {page.page_id: get_expected_text(page.html) for page in pages}
