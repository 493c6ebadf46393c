"""Word shingle sets for measuring document similarity."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from valuerank.llm.batches import (
    lengths_to_offsets,
    list_array,
    map_texts,
    splitmix64_mix,
    sorted_distinct,
    split_words,
)


def shingle_set(text: Column | str, width: int = 5) -> Column:
    """Return a text's distinct ``width``-word shingles as 64-bit hashes. Only ASCII letters are lowercased.

    A text shorter than ``width`` words yields a single shingle of all its words. A text without words yields none.
    """

    def shingle_batch(texts: pa.Array) -> pa.Array:
        shingles, offsets = hash_shingles(texts, width)
        return list_array(shingles.view(np.int64), offsets)

    return map_texts(text, shingle_batch, "array<bigint>")


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, along with per-text offsets."""
    words = split_words(pc.ascii_lower(texts))
    vocabulary = words.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )[words.codes]
    ngram_hashes = {1: hashes}
    for n in range(1, width):
        ngram_hashes[n + 1] = splitmix64_mix(ngram_hashes[n][:-1]) + hashes[n:]

    def get_text_shingles(start: int, end: int) -> np.ndarray:
        effective_width = max(min(width, end - start), 1)
        return sorted_distinct(
            ngram_hashes[effective_width][start : end - effective_width + 1]
        )

    sets = [
        get_text_shingles(start, end) for start, end in pairwise(words.bounds.tolist())
    ]
    return np.concatenate([hashes[:0], *sets]), lengths_to_offsets(
        [len(shingles) for shingles in sets]
    )
