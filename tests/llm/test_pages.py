"""Tests for article extraction from synthetic HTML pages, including malformed ones."""

from __future__ import annotations

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playmart.llm import queries
from playmart.llm.pages.content import (
    main_text,
    smooth,
    find_split_threshold,
    with_main_text,
)
from tests.compare import assert_same_rows
from tests.llm.made_up import read_column_by_key, generate_words
from tests.made_up import make_df_from_tuples

FIRST, SECOND, OTHER = (" ".join(generate_words(seed, 40)) for seed in range(3))
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p><p>End.</p>"
ARTICLE_TEXT = f"Title\n{FIRST}\nYes.\n{SECOND}\nEnd."
NAV_LINKS_HTML = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8)) + "</ul>"
)
COMMENT_HTML = f"<div><p>Someone wrote:</p><p>{OTHER}</p></div>"
HTML_FRAGMENTS = "<p> </p> <li> <td> <div> </div> </html> <svg> </svg> <b> </b> <![ <!-- &# x <".split()
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1>{NAV_LINKS_HTML}</header><main><article>{ARTICLE_HTML}</article><aside>{OTHER}</aside></main>"
    f"<footer>{OTHER}</footer>",
    "named": f'<div class="cookie-notice">{OTHER}</div><div class="page has-sidebar"><div id="post">{ARTICLE_HTML}</div>'
    f'<div id="userComments">{f"<div><p>{OTHER}</p></div>" * 9}</div></div>',
    "unnamed": f"<div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div>{NAV_LINKS_HTML}<p>Buy <b>now</b></p>{NAV_LINKS_HTML}</div><div>© 2021</div>",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}Hello<td>{ARTICLE_HTML}<tr><td>{NAV_LINKS_HTML}© 2021</table>",
    "flat": f"{NAV_LINKS_HTML}{ARTICLE_HTML}{NAV_LINKS_HTML}<p>© 2021</p>",
    "wrapped in a form": f"<form><div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div><form><p>{OTHER}</p></form></form>",
    "interrupted": f"<article><header><h1>Title</h1><p>By someone</p></header><p>{FIRST}<script>'</p>'</script></p>"
    f'<div class="ad">{OTHER}</div><p>Yes.<p hidden>No.<p>{SECOND}<form>{OTHER}</form><p>End.</p>{NAV_LINKS_HTML}'
    f'<section class="comments"><article>{OTHER}</article></section></article>',
    "in parts": f"<div>{NAV_LINKS_HTML}</div><div><h1>Title</h1><div><p>{FIRST}<p>Yes.</div><div><p>{SECOND}<p>End.</div></div>",
    "without paragraphs": f"<div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML.replace('p>', 'div>')}</div><div>{NAV_LINKS_HTML}© 2021</div>",
    "unnamed comments": f'<main><div class="x1">{ARTICLE_HTML}</div><div class="x2">{COMMENT_HTML * 5}</div></main>',
    "headed comments": f"<div>{ARTICLE_HTML}<h3>Comments (2)</h3>{COMMENT_HTML * 2}</div>",
    "unnamed sidebar": f'<div class="x1"><p>{OTHER * 2}<p>{OTHER}</div><div class="x2">{ARTICLE_HTML}</div>',
    "in sections": f"<main><h1>Title</h1><section><p>{FIRST}<p>Yes.<p>{SECOND}</section><section>End.</section></main>",
    "title outside": f"<div>{NAV_LINKS_HTML}</div><h1>Title</h1><div>{ARTICLE_HTML.partition('</h1>')[2]}</div><div>{NAV_LINKS_HTML}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_with_short_lines_and_no_boilerplate(layout):
    page = f"<!DOCTYPE html><html><head><title>{OTHER}</title><style>p {{}}</style></head><body>{LAYOUTS[layout]}"
    assert main_text(page) == main_text(page.replace("><", ">\n  <")) == ARTICLE_TEXT


@pytest.mark.parametrize(
    "page, text",
    [
        ("just text", "just text"),
        (
            "<p> a&amp;b &lt;i&gt;\n\t&#x1F319;&nbsp;un<i>brok</i>en <a href=x>link</a></p>",
            "a&b <i> 🌙 unbroken link",
        ),
        ("<p><b>one<br>two<p>three</i></b></div><!-- no -->", "one\ntwo\nthree"),
        (f"<nav>{NAV_LINKS_HTML}</nav><footer>{OTHER}</footer>", ""),
        (NAV_LINKS_HTML, ""),
        (
            f"<div><p>{OTHER}<p>{OTHER}</div><article><h1>Brief</h1><p>Short.</article>",
            "Brief\nShort.",
        ),
    ],
)
def test_handles_markup_entities_and_whitespace(page, text):
    assert main_text(page) == text


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_markup_yields_trimmed_lines(fragments):
    text = main_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_smoothing_preserves_constant_input_and_threshold_separates_clusters():
    assert smooth(np.full(3, 2.0), sigma=2) == pytest.approx([2, 2, 2])
    assert find_split_threshold(np.array([0.1, 4.0, 0.0, 5.0, 0.4])) == 4.0


def test_preserves_rows_with_edge_case_input(spark):
    text_by_html = {
        None: "",
        "": "",
        "<div>" * 30_000 + "deep": "deep",
        f"<p>{FIRST}" * 5000: "\n".join([FIRST] * 5000),
    }
    pages_df = make_df_from_tuples(
        spark,
        "page_id bigint, html string, text int",
        [(None, page, 1) for page in text_by_html] * 2,
    )
    assert_same_rows(
        with_main_text(pages_df), [(None, *page) for page in text_by_html.items()] * 2
    )
    assert with_main_text(pages_df.limit(0)).isEmpty()


def test_page_text_report_matches_article_elements(compiled, sample_dir):
    expected = []
    for page_id, page in read_column_by_key(
        sample_dir, "pages", "page_id", "html"
    ).items():
        blocks = re.split(
            r"<[^>]*>", re.search(r"(?s)<article>(.*)</article>", page)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, text, len(text)))
    assert_same_rows(queries.page_text(compiled, sample_dir).drop("url"), expected)
