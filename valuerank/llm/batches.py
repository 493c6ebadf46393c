"""Vectorized text processing within a task, using NumPy arrays backed by Arrow buffers."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

# Intermediate arrays are many times larger than the input, so batches are split into chunks at text boundaries.
CHUNK_BYTES = 2**20


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to chunks of whole texts in an Arrow UDF. Nulls become empty; invalid UTF-8 becomes U+FFFD."""

    def process_batch(texts: pa.Array) -> pa.Array:
        chunk_ids = text_bytes(texts)[1][:-1] // chunk_bytes
        chunk_offsets = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(texts)]
        return pa.concat_arrays(
            [func(texts[start:end]) for start, end in pairwise(chunk_offsets)]
        )

    # Mark as nondeterministic so the optimizer does not copy the UDF into filters and evaluate it twice.
    batch_udf = arrow_udf(process_batch, result_type).asNondeterministic()
    return batch_udf(make_valid_utf8(coalesce(text, lit(""))))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class ByteRuns(NamedTuple):
    """Contiguous byte ranges. Runs ``bounds[i]:bounds[i + 1]`` belong to text ``i``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def find_runs(mask: np.ndarray, text_offsets: np.ndarray) -> ByteRuns:
    """Find the maximal runs of true values in ``mask``, split at text boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[text_offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    return ByteRuns(
        starts,
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
        np.searchsorted(starts, text_offsets),
    )


class EncodedWords(NamedTuple):
    """Dictionary-encoded words. ``codes`` index into ``distinct``; ``bounds`` holds per-text offsets into ``codes``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> EncodedWords:
    """Split on ASCII whitespace (space, and tab through carriage return) and dictionary-encode the words."""
    data, text_offsets = text_bytes(texts)
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    runs = find_runs(is_word_byte, text_offsets)
    buffers = pa.py_buffer(lengths_to_offsets(runs.ends - runs.starts)), pa.py_buffer(
        data[is_word_byte]
    )
    encoded = pa.LargeStringArray.from_buffers(
        len(runs.starts), *buffers
    ).dictionary_encode()
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), runs.bounds)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert lengths to cumulative offsets, starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )
