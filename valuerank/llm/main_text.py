"""Extract a web page's main content by separating it from boilerplate with a minimum cut.

A linear classifier scores each text block's log-odds of being content, using its text and the surrounding markup.
The scores become source and sink capacities. Edges between neighbouring blocks, weighted by proximity in the DOM
tree, bias low-confidence blocks towards their neighbours' labels. Solving for maximum flow then labels the page.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from operator import mul
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, explode, length, xxhash64

from valuerank.llm.batches import map_texts
from valuerank.llm.fitting import fit_logistic
from valuerank.llm.html_blocks import Block, Element, Page, common_ancestor, parse_page
from valuerank.llm.min_cut import solve_min_cut
from valuerank.llm.tables import read_corpus_table

# Tags and class, id or role keywords that commonly identify page sections.
_ARTICLE_TAGS = frozenset({"article", "main"})
_ARTICLE_WORDS = frozenset("article content entry main post story".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion disqus foot footer gdpr "
    "header legal login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "recommended related replies reply respond search share sharing side sidebar signup social sponsor sponsored "
    "subscribe toolbar topbar widget widgets".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Classes such as "has-sidebar" or "tag-social" describe an element's neighbours or subject, not the element.
_IGNORED_NAME_PATTERN = re.compile(
    r"(?:^|[\s_-])(?:has|with|without|no|tag|category)[_-]\S*"
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_NOTICE_PATTERN = re.compile(
    r"©|all rights reserved|uses? cookies|privacy policy|terms of (?:use|service)|^advertisement$"
)
_MAX_NOTICE_LENGTH = 300
_NEUTRAL_LENGTH = 64

_CAPACITY_PER_LOG_ODD = 1000


class TextFeatures(NamedTuple):
    """Classifier features extracted from a block's text, or the weights of those features."""

    constant: float
    doublings_of_length: float
    ends_sentence: float
    link_share: float
    is_heading: float
    is_notice: float


@dataclass(frozen=True)
class Weights:
    """Classifier and edge weights, in log-odds. ``fit_weights`` fits the ``text`` weights to a crawl."""

    text: TextFeatures = TextFeatures(0.0, 1.0, 1.0, -6.0, 1.5, -3.0)
    in_article: float = 5.5
    beside_article: float = -6.0
    in_named_content: float = 2.5
    beside_named_content: float = -2.0
    in_furniture: float = -20.0
    between_neighbours: float = 3.0
    between_siblings: float = 0.5


class _MarkupContext(NamedTuple):
    """Markup flags that apply to an element and all its descendants."""

    in_article: bool = False
    in_named_content: bool = False
    in_article_header: bool = False
    in_furniture: bool = False
    in_heading: bool = False


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main content of every web page as plain text."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return with_main_text(pages, fit_weights(pages)).select(
        "page_id", "url", "text", "n_chars"
    )


def fit_weights(
    pages: DataFrame,
    max_pages: int = 2000,
    prior: Weights = Weights(),
    regularization: float = 0.25,
) -> Weights:
    """Fit the text weights on the ``max_pages`` pages with the lowest id hash.

    Training labels come from pages with article markup. The weights matter most on pages without it, which may have
    a different distribution, so they are shrunk towards ``prior`` with a penalty of ``regularization`` per example.
    """

    def extract_examples(batch: pa.Array) -> pa.Array:
        return pa.array(
            [_extract_labelled_blocks(html) for html in batch.to_pylist()],
            pa.list_(pa.list_(pa.float64())),
        )

    sampled_ids = (
        pages.select("page_id").distinct().orderBy(xxhash64("page_id")).limit(max_pages)
    )
    sample = pages.select("page_id", "html").join(broadcast(sampled_ids), "page_id")
    blocks = sample.select(
        map_texts("html", extract_examples, "array<array<double>>").alias("blocks")
    )
    # Features are rounded, so there are only a few thousand distinct examples to collect.
    example_counts = sorted(
        blocks.select(explode("blocks")).groupBy("col").count().collect()
    )
    if not example_counts:
        return prior
    rows, counts = (np.array(column) for column in zip(*example_counts, strict=True))
    coefficients = fit_logistic(
        rows[:, 1:],
        rows[:, 0],
        regularization * counts.sum(),
        counts,
        np.array(prior.text),
    )
    return replace(prior, text=TextFeatures(*coefficients.tolist()))


def with_main_text(
    pages: DataFrame, weights: Weights = Weights(), separator: str = " "
) -> DataFrame:
    """Add the main ``text`` of each row's full ``html`` and its ``n_chars``, overwriting columns with those names.

    Character references are decoded and whitespace within a block is collapsed to single spaces. The text is empty
    if the page is null, empty or all boilerplate. Rows are processed independently.
    """

    def extract_text(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                separator.join(extract_content_blocks(html, weights))
                for html in batch.to_pylist()
            ],
            pa.string(),
        )

    extracted = pages.withColumn("text", map_texts("html", extract_text, "string"))
    return extracted.withColumn("n_chars", length("text").cast("bigint"))


def extract_content_blocks(html: str, weights: Weights = Weights()) -> list[str]:
    """Return the text of each block that the minimum cut labels as content, in page order."""
    page = parse_page(html)
    terminal_capacities = [
        round(_CAPACITY_PER_LOG_ODD * log_odds)
        for log_odds in _block_log_odds(page, weights)
    ]
    edges = [
        (u, v, round(_CAPACITY_PER_LOG_ODD * weight))
        for u, v, weight in _build_edges(page.blocks, weights)
    ]
    return [
        block.text
        for block, is_content in zip(
            page.blocks, solve_min_cut(terminal_capacities, edges), strict=True
        )
        if is_content
    ]


def _block_log_odds(page: Page, weights: Weights) -> Iterator[float]:
    contexts = _settings(page)
    block_contexts = [(block, contexts[block.element]) for block in page.blocks]
    prose_chars = [
        (_count_non_link_chars(block), context)
        for block, context in block_contexts
        if not context.in_furniture
    ]
    # Markup that covers little of the prose may be a teaser, so it should not penalize the blocks outside it.
    min_chars = sum(chars for chars, _ in prose_chars) / 4
    has_article = (
        sum(chars for chars, context in prose_chars if context.in_article) > min_chars
    )
    has_named_content = (
        sum(chars for chars, context in prose_chars if context.in_named_content)
        > min_chars
    )
    for block, context in block_contexts:
        if context.in_furniture or (
            context.in_article_header and not context.in_heading
        ):
            markup_score = weights.in_furniture
        elif context.in_article:
            markup_score = weights.in_article
        elif has_article:
            markup_score = weights.beside_article
        elif context.in_named_content or block.element.tag == "h1":
            markup_score = weights.in_named_content
        else:
            markup_score = weights.beside_named_content * has_named_content
        yield markup_score + sum(
            map(mul, weights.text, _extract_text_features(block, context))
        )


def _extract_text_features(block: Block, context: _MarkupContext) -> TextFeatures:
    text = block.text
    return TextFeatures(
        constant=1.0,
        doublings_of_length=min(max(math.log2(len(text) / _NEUTRAL_LENGTH), -2), 3),
        ends_sentence=text[-1] in ".!?…。",
        link_share=(
            0.0 if context.in_heading and context.in_article else block.link_share
        ),
        is_heading=context.in_heading,
        is_notice=len(text) <= _MAX_NOTICE_LENGTH
        and _NOTICE_PATTERN.search(text.lower()) is not None,
    )


def _extract_labelled_blocks(html: str) -> list[list[float]]:
    """Return each block's content label and rounded features, or an empty list if no article content is marked up."""
    page = parse_page(html)
    contexts, rows = _settings(page), []
    for block in page.blocks:
        context = contexts[block.element]
        features = (
            round(float(feature), 1)
            for feature in _extract_text_features(block, context)
        )
        rows.append([float(context.in_article and not context.in_furniture), *features])
    return rows if any(row[0] for row in rows) else []


def _count_non_link_chars(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)


def _settings(page: Page) -> dict[Element, _MarkupContext]:
    root, *elements = page.elements
    prose_chars: Counter[Element] = Counter()
    for block in page.blocks:
        prose_chars[block.element] += _count_non_link_chars(block)
    content_ancestors = set()
    for element in reversed(elements):
        prose_chars[element.parent] += prose_chars[element]
        if element.tag in ("h1", "main") or element in content_ancestors:
            content_ancestors.add(element.parent)

    contexts = {root: _MarkupContext()}
    for element in elements:
        parent_context = contexts[element.parent]
        tag = element.tag
        names = "" if tag in ("html", "body") else element.names
        words = (
            {
                word.lower()
                for word in _NAME_TOKEN_PATTERN.findall(
                    _IGNORED_NAME_PATTERN.sub("", names)
                )
            }
            if names
            else set()
        )
        boilerplate_hints = (words & _BOILERPLATE_WORDS) | ({tag} & _BOILERPLATE_TAGS)
        is_article_header = boilerplate_hints == {"header"} and (
            parent_context.in_article or bool(words & _ARTICLE_WORDS - {"main"})
        )
        # Some sites wrap the whole page in a form, or name the wrapper after its layout.
        may_be_wrapper = (
            element in content_ancestors
            and tag not in _BOILERPLATE_TAGS - {"form"}
            and "header" not in boilerplate_hints
        )
        is_page_wrapper = (
            may_be_wrapper and 2 * prose_chars[element] > prose_chars[root]
        )
        contexts[element] = _MarkupContext(
            parent_context.in_article or tag in _ARTICLE_TAGS,
            parent_context.in_named_content or bool(words & _ARTICLE_WORDS),
            parent_context.in_article_header or is_article_header,
            parent_context.in_furniture
            or (
                bool(boilerplate_hints)
                and not is_article_header
                and not is_page_wrapper
                and tag not in _HEADING_TAGS
            ),
            parent_context.in_heading or tag in _HEADING_TAGS,
        )
    return contexts


def _build_edges(
    blocks: list[Block], weights: Weights
) -> Iterator[tuple[int, int, float]]:
    """Yield edges from each block to the next block and next sibling. Sibling edges bridge inserted boilerplate."""
    for index, (left, right) in enumerate(pairwise(block.element for block in blocks)):
        tree_distance = (
            left.depth + right.depth - 2 * common_ancestor(left, right).depth
        )
        yield index, index + 1, weights.between_neighbours / (1 + max(tree_distance, 2))
    last_child_index: dict[Element | None, int] = {}
    for index, block in enumerate(blocks):
        if block.element.parent in last_child_index:
            yield last_child_index[
                block.element.parent
            ], index, weights.between_siblings
        last_child_index[block.element.parent] = index
