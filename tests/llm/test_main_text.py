"""Tests for main text extraction. All HTML pages defined here are synthetic."""

import html
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import create_corpus_df, read_rows, with_clashing_columns
from tests.support import collect_tuples
from valuerank.llm.main_text import (
    Weights,
    extract_content_blocks,
    fit_weights,
    page_main_texts,
    with_main_text,
)
from valuerank.llm.min_cut import solve_min_cut

TITLE = "Rivers in spring"
FIRST_PARAGRAPH = "The river rose quickly after the thaw, and the town moved its market to the hill for three weeks."
SECOND_PARAGRAPH = "Nobody could remember a higher flood, although the records of the mill mention one long ago."
READER_COMMENT = "I read this twice and still think that the market should have stayed where it always was, really."
ARTICLE_HTML = (
    f"<h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p><p>Why?</p><p>{SECOND_PARAGRAPH}</p>"
)
MENU_HTML = '<ul><li><a href="/">Home</a><li><a href="/news">News</a><li><a href="/about">About us</a></ul>'


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 6)), max_size=14
    ),
)
def test_min_cut_matches_brute_force(unary_scores, edges):
    def compute_cost(labels):
        unary_cost = sum(
            abs(score)
            for score, label in zip(unary_scores, labels, strict=True)
            if (score > 0) != label
        )
        return unary_cost + sum(
            capacity for u, v, capacity in edges if labels[u] != labels[v]
        ), sum(labels)

    assert compute_cost(solve_min_cut(unary_scores, edges)) == min(
        map(compute_cost, product((False, True), repeat=7))
    )


@pytest.mark.parametrize(
    "page",
    [
        f"<header>{READER_COMMENT}</header><nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}</article><aside><p>{READER_COMMENT}</aside>",
        f"<main><article>{ARTICLE_HTML}<section id=comments><h2>Comments</h2><article><p>{READER_COMMENT * 9}</article></section>",
        f'<div class="cookie-banner">{READER_COMMENT}</div><div class="post">{ARTICLE_HTML}</div><div id="sideBar">{READER_COMMENT}</div>',
        f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div>{MENU_HTML}<p>© 2024 The Valley Post. All rights reserved.</div>",
        f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td><a href=/imprint>Imprint</a> | <a href=/help>Help</a></table>",
        f'<body class="with-sidebar"><form><div class="layout-sidebar-left">{MENU_HTML}<div>{ARTICLE_HTML}</div></div></form>',
        f"<article>{ARTICLE_HTML.replace('<p>Why', f'<div class=ad>{READER_COMMENT}</div><p>Why')}<form>{READER_COMMENT}</form></article>",
        f"<article>{ARTICLE_HTML.replace('<h1>', '<header><h1>').replace('</h1>', '</h1>By us</header>')}</article>{READER_COMMENT}",
        f"<title>{READER_COMMENT}</title><script>x = '</p>{READER_COMMENT}'</script><!-- {READER_COMMENT} -->{ARTICLE_HTML}<p hidden>{READER_COMMENT}",
        f'<article class="post tag-social">{ARTICLE_HTML}<p style="display: none">{READER_COMMENT}</p><button>Like</button>{MENU_HTML}',
    ],
)
def test_extracts_same_article_across_layouts(page):
    assert extract_content_blocks(page) == [
        TITLE,
        FIRST_PARAGRAPH,
        "Why?",
        SECOND_PARAGRAPH,
    ]


def test_edge_weights_retain_short_block_between_long_blocks():
    page = (
        f"<div><p>{FIRST_PARAGRAPH * 2}<p>A short note<p>{SECOND_PARAGRAPH * 2}</div>"
    )
    assert "A short note" in extract_content_blocks(page)
    assert "A short note" not in extract_content_blocks(
        page, Weights(between_neighbours=0, between_siblings=0)
    )


def test_handles_html_entities_whitespace_and_inline_markup():
    page = "<article><p> Fish &amp;\n chips&nbsp;&#x41;&lt;b&gt; un<b>broken<br>next <a href=x>link</a>.<ul><li>a<li>b"
    assert extract_content_blocks(page) == [
        "Fish & chips A<b> unbroken next link.",
        "a",
        "b",
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<p>,</p>,<b>,</div>,<li>,<![,<!--,&#,<a href>,<svg,>,x".split(",")
        )
    )
)
def test_handles_malformed_html(fragments):
    assert all(extract_content_blocks("".join(fragments)))


def test_long_and_deeply_nested_pages_are_not_truncated():
    assert (
        len(extract_content_blocks("<article>" + f"<p><b>{FIRST_PARAGRAPH}" * 20_000))
        == 20_000
    )
    assert len(extract_content_blocks(f"<div>{FIRST_PARAGRAPH}" * 20_000)) == 20_000
    assert extract_content_blocks("<article>" + "<font>x" * 20_000) == ["x" * 20_000]
    assert extract_content_blocks(f"<article>&#{'9' * 5000};&#{'0' * 5000}65;") == [
        "\ufffdA"
    ]


def test_query_returns_exact_article_text(spark, sample_dir):
    expected = []
    for row in read_rows(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert sorted(collect_tuples(page_main_texts(spark, sample_dir))) == sorted(
        expected
    )


def test_weights_learned_from_article_tags_generalize_to_untagged_pages(spark):
    short_paragraphs = (
        "<p>The river rose so very high<p>It nearly touched the evening sky" * 3
    )
    pages = create_corpus_df(
        spark,
        "pages",
        [
            (1, None, f"<article>{short_paragraphs}</article>{MENU_HTML}"),
            (2, None, short_paragraphs),
            (3, None, None),
        ],
    )
    assert extract_content_blocks(short_paragraphs) == []
    assert (
        len(extract_content_blocks(short_paragraphs + MENU_HTML, fit_weights(pages)))
        == 6
    )
    assert fit_weights(pages.filter("page_id > 1")) == Weights()


def test_returns_non_null_text_for_every_row(spark):
    rows = [
        (1, None, None),
        (None, "u", ""),
        (2, "u", MENU_HTML),
        *[(3, "u", "<article>\U0001f600 é")] * 2,
    ]
    pages = with_clashing_columns(
        create_corpus_df(spark, "pages", rows)
    ).withColumnRenamed("key", "text")
    assert (
        collect_tuples(with_main_text(pages).select("text", "n_chars"))
        == [("", 0)] * 3 + [("\U0001f600 é", 3)] * 2
    )
    assert with_main_text(pages.limit(0)).isEmpty()
