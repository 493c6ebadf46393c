import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    mutate_text,
    create_corpus_df,
    random_text,
    with_clashing_columns,
)
from tests.support import create_df as any_frame
from valuerank.llm.fingerprints import (
    SIGNATURE_LENGTH,
    fingerprint_to_hex,
    fingerprint,
    estimate_jaccard,
    lempel_ziv_phrases,
    with_fingerprint,
)


def test_lempel_ziv_parses_textbook_example():
    assert lempel_ziv_phrases("abaababaaab") == {"a", "b", "aa", "ba", "baa", "ab"}


@given(st.text("abé\U0001f600"))
def test_phrases_are_prefix_closed_and_cover_text(text):
    phrases = lempel_ziv_phrases(text)
    assert {phrase[:-1] for phrase in phrases} <= phrases | {""}
    assert text[sum(map(len, phrases)) :] in phrases | {""}


def test_estimates_jaccard_similarity_of_phrase_sets(spark):
    text = random_text(1, 3000)
    long_text = random_text(2, 200_000)
    short_pairs = [("abab", "abba"), ("é\0", "é"), ("a", "b"), ("a", ""), (None, "")]
    long_pairs = [
        (text, text),
        (text, mutate_text(text, 1, 30)),
        (text, text.upper()),
        (long_text, long_text + long_text.replace("1", "z")),
    ]
    pairs_df = any_frame(spark, "one string, other string", short_pairs + long_pairs)
    for left, right, estimate in pairs_df.withColumn(
        "found", estimate_jaccard(fingerprint("one"), fingerprint("other"))
    ).collect():
        a = lempel_ziv_phrases(left or "")
        b = lempel_ziv_phrases(right)
        exact = len(a & b) / len(a | b) if a | b else 1
        assert estimate == pytest.approx(
            exact, abs=1e-12 if len(a | b) <= SIGNATURE_LENGTH or a == b else 0.12
        )


def test_identical_texts_have_identical_fingerprints(spark):
    rows = [
        (1, random_text(1, 999)),
        (1, random_text(1, 999)),
        (None, random_text(1, 999)),
        (2, None),
        (3, ""),
    ]
    documents = with_clashing_columns(create_corpus_df(spark, "documents", rows))
    hex_fingerprints = [
        row[0]
        for row in with_fingerprint(documents)
        .select(fingerprint_to_hex("fingerprint"))
        .collect()
    ]
    assert sorted(hex_fingerprints) == ["", "", *[max(hex_fingerprints)] * 3]
    assert len(max(hex_fingerprints)) == 8 * SIGNATURE_LENGTH
    assert with_fingerprint(documents.limit(0)).isEmpty()
