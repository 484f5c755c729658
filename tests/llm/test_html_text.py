"""Tests for HTML main text extraction. All pages are synthetic."""

import html
import re

import pytest

from tests.llm.corpus import connect_duckdb, generate_text
from tests.support import assert_same_rows
from wildtally.llm.html_text import extract_main_text, extract_page_text
from wildtally.llm.queries import run_main_text
from wildtally.sources.tables import create_small_dataframe

FIRST, SECOND, THIRD = (generate_text(seed, 60) for seed in range(3))
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{i}">Section number {i}</a>' for i in range(12))
    + "</ul>"
)


def test_job_extracts_articles_from_sample(spark, corpus_dir):
    def build_expected_row(page_id: int, url: str, page: str | None) -> tuple:
        article = (
            (page or "")
            .partition("<article>")[2]
            .partition("</article>")[0]
            .replace("<b>", "")
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        return page_id, url, text, len(text)

    pages = connect_duckdb(corpus_dir).sql("FROM pages").fetchall()
    assert_same_rows(
        run_main_text(spark, str(corpus_dir)),
        [build_expected_row(*page) for page in pages],
    )


def test_finds_article_by_text_distribution_without_semantic_markup():
    page = f"""<div><div>Welcome to our site</div></div><div>{MENU}</div>
        <div><h2>Short</h2><p>{FIRST}</p><p>Yes.</p><div><div><img src=x></div></div><p>{SECOND}<p>The end.</div>
        <div><div><div>Ask us anything, any time.</div></div></div>
        <div><a href=/a>Terms</a> | <a href=/b>Jobs</a></div>"""
    assert extract_page_text(page) == f"Short\n{FIRST}\nYes.\n{SECOND}\nThe end."


@pytest.mark.parametrize(
    "layout",
    [
        "<div><div>{side}</div><div>{headline}{body}</div><div>{comments}</div></div><div>All rights reserved.</div>",
        "<table><tr><td>{side}<td>{headline}{body}<tr><td>{comments}</table>",
        "<div><div>{side}</div><div><div>{headline}</div><div>{body}</div></div></div>",
        "<main>{headline}<article>{body}</article><section>{comments}</section></main><div>{side}</div>",
        "<div>{side}</div><article>{headline}{body}</article><section><article>{comments}</article></section>",
    ],
)
def test_excludes_sidebars_and_comments_without_semantic_markup(layout):
    page = layout.format(
        side=f"<h3>Elsewhere</h3><p>Read our other stories too.</p>{MENU}<p>Follow us.</p>",
        headline="<h1>Title</h1>",
        body=f"<p>{FIRST}</p><div><p>Figure.</p><p>Its caption.</p></div><p>{SECOND}</p><p>The end.</p>",
        comments=f"<div><p>Al wrote:</p><p>{THIRD}</p></div><div><p>Bo wrote:</p><p>Agreed.</p></div>",
    )
    assert (
        extract_page_text(page)
        == f"Title\n{FIRST}\nFigure.\nIts caption.\n{SECOND}\nThe end."
    )


def test_extracts_article_interrupted_by_boilerplate():
    parts = (f"<div><h2>Part</h2><p>{text}</p></div>" for text in (FIRST, SECOND))
    page = f'<div class="ad">{THIRD}</div><div>{MENU}</div>'.join(parts)
    assert extract_page_text(page) == f"Part\n{FIRST}\nPart\n{SECOND}"


def test_removes_boilerplate_even_when_longer_than_article():
    page = f"""<html><head><title>{THIRD}</title><script>var end = "</p>{THIRD}";</script>
        <body class="has-sidebar"><header>{THIRD}</header><div id="cookie-notice">{THIRD}</div><div>{THIRD}</div>
        <main><article class="post category-social"><header><h1>Title</h1></header><p>A short
        <a href="/x">linked</a>  note.<p class="ad">{THIRD}<p>More<br>lines.</p><aside>{THIRD}</aside>
        <form><label>{THIRD}</label></form><p hidden>{THIRD}</p><!-- {THIRD} --></article>
        <section class="comments"><article><p>{THIRD}</p></article></section></main><footer>{THIRD}</footer>"""
    assert extract_page_text(page) == "Title\nA short linked note.\nMore\nlines."


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p>Fish &amp; chips&nbsp;&#233;&#x1F99C; &lt;b&gt; &amp;amp; 1 < 2",
            "Fish & chips é🦜 <b> &amp; 1 < 2",
        ),
        ("<P title='a > b'>un<B>broken</P></i></div><p>next", "unbroken\nnext"),
        ("plain\ntext", "plain text"),
        (f"<nav>{MENU}</nav><footer>{FIRST}</footer>", ""),
        ("<p>kept</p><script>never closed", "kept"),
        ("<?xml?><![odd[ x ]]><svg/><p>kept<br/>too", "kept\ntoo"),
        pytest.param("<p>kept" + "<a b='" * 50_001, "kept", id="quotes never closed"),
        pytest.param("<p>kept" + "<!-- x" * 50_000, "kept", id="comments never closed"),
        pytest.param(
            f"&#{'0' * 5000}65;&#{'9' * 5000};", "A\ufffd", id="endless references"
        ),
    ],
)
def test_extracts_text_from_html_fragments(page, text):
    assert extract_page_text(page) == text


def test_handles_edge_case_rows_and_empty_input(spark):
    paragraphs = [generate_text(seed, 20) for seed in range(5000)]
    unclosed_html = "<div><b>" + "<p><b>".join(paragraphs)
    rows = [
        (None, None, None),
        (1, "u", ""),
        (2, "u", "<p>a"),
        (2, "u", "<p>a"),
        (3, None, unclosed_html),
    ]
    pages_df = create_small_dataframe(
        spark, rows, "page_id long, url string, html string"
    )
    pages_df = pages_df.selectExpr("*", "1 AS text", "2 AS n_chars")
    texts = ["", "", "a", "a", "\n".join(paragraphs)]
    assert_same_rows(
        extract_main_text(pages_df),
        [(*row[:2], text, len(text)) for row, text in zip(rows, texts)],
    )
    assert extract_main_text(pages_df.limit(0)).isEmpty()
