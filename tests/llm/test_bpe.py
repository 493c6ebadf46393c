import hashlib
import os
import random
import struct

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit, when
from tokenizers import Tokenizer

from tests.llm.support import create_corpus_df, read_rows, with_clashing_columns
from tests.support import collect_tuples
from valuerank.llm import bpe
from valuerank.llm.pair_merging import PairMerger

VOCABULARY = bpe.default_vocabulary()
REFERENCE_TOKENIZER = Tokenizer.from_file(
    os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
)

FRAGMENTS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "'s",
    "'LL",
    "ΣΑΣ",
    "İ",
    "é",
    "</w>",
    "aaa",
]
FRAGMENTS += [
    " ",
    "\n",
    "\x1c",
    "\x85",
    " ",
    "\u3000",
    "\0",
    "12",
    "½",
    "\U0001f600",
    "각",
]


def reference_token_ids(texts):
    return [
        encoding.ids
        for encoding in REFERENCE_TOKENIZER.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def assert_matches_reference(texts):
    ids = VOCABULARY.encode(pa.array(texts, pa.string()))
    expected = reference_token_ids(texts)
    assert ids.to_pylist() == expected
    assert VOCABULARY.decode(ids).to_pylist() == REFERENCE_TOKENIZER.decode_batch(
        expected, skip_special_tokens=False
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=5)).map("".join),
        max_size=4,
    )
)
def test_encode_and_decode_match_reference(texts):
    assert_matches_reference(texts)


def test_matches_reference_across_unicode_scripts():
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 13),
        *range(0xE000, 0x34000, 13),
    ]
    assert_matches_reference(
        [
            f"a{chr(code_point)}B {chr(code_point)}'t 1{chr(code_point)}."
            for code_point in code_points
        ]
    )


def test_long_and_repetitive_words():
    rng = random.Random(0)
    lengths = [*range(1, 70)] * 20 + [100_000]
    assert_matches_reference(
        ["".join(rng.choices("aahe", k=length)) for length in lengths] + ["!" * 30_001]
    )


@pytest.mark.parametrize("copies", [1, 100])
def test_merges_leftmost_lowest_rank_pair_first(copies):
    a, b, aa, ab, aaab = range(5)
    merger = PairMerger(np.array([(a, a, aa), (a, b, ab), (aa, ab, aaab)]))
    merged, offsets = merger.merge_words(
        np.tile([b, a, a, a, b, a], copies), np.arange(copies + 1) * 6
    )
    assert merged.tolist() == [b, aaab, a] * copies
    assert offsets.tolist() == list(range(0, 3 * copies + 1, 3))


def test_query_digests_match_reference(spark, sample_dir):
    documents = read_rows(sample_dir, "documents")
    expected = [
        (
            row["doc_id"],
            len(ids),
            hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
            hashlib.sha256(
                REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=False).encode()
            ).hexdigest(),
        )
        for row, ids in zip(
            documents,
            reference_token_ids([row["text"] for row in documents]),
            strict=True,
        )
    ]
    assert sorted(collect_tuples(bpe.token_round_trip(spark, sample_dir))) == sorted(
        expected
    )


def test_encodes_and_decodes_columns_per_row(spark):
    texts = [
        "It's here",
        "It's here",
        None,
        "",
        " \n",
        "long text " * 400_000,
        "after it",
    ]
    documents = with_clashing_columns(
        create_corpus_df(spark, "documents", [(None, text) for text in texts])
    ).coalesce(1)
    encoded_df = bpe.with_token_digests(documents, VOCABULARY, keep_ids=True)
    assert encoded_df.columns[: len(documents.columns)] == documents.columns
    result_df = encoded_df.select(
        "token_ids", bpe.decode(bpe.encode("text", VOCABULARY), VOCABULARY)
    )
    assert collect_tuples(result_df) == [
        (ids, REFERENCE_TOKENIZER.decode(ids)) for ids in reference_token_ids(texts)
    ]
    assert bpe.with_token_digests(documents.limit(0), VOCABULARY).isEmpty()


def test_decode_skips_unknown_ids(spark):
    ids = when(col("id") == 0, array(*map(lit, (320, None, -1, 99_999, 49_407))))
    assert collect_tuples(spark.range(2).select(bpe.decode(ids, VOCABULARY))) == [
        ("a</w> <|endoftext|>",),
        ("",),
    ]


def test_rejects_unsupported_vocabulary():
    with pytest.raises(ValueError, match="marked word ends"):
        bpe.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
