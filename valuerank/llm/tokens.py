"""Tokenization for sequence tagging: alphanumeric tokens with hashed features and offsets into the source text."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from valuerank.llm.batches import ByteRuns, find_runs, splitmix64_mix, text_bytes

FEATURE_BITS = 20

# Features are the full token and its prefixes of these byte lengths, which generalize to inflected forms.
_STEM_BYTES = (4, 5, 6, 7, 8)

_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
_PREFIX_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIERS = splitmix64_mix(
    np.arange(1, len(_STEM_BYTES) + 2, dtype=np.uint64)
) | np.uint64(1)


class Tokens(NamedTuple):
    """A tokenized batch: lowercased bytes in ``data``, text offsets in ``text_bounds`` and token spans in ``runs``."""

    data: np.ndarray
    text_bounds: np.ndarray
    runs: ByteRuns

    def features(self) -> np.ndarray:
        """Return ``FEATURE_BITS``-bit feature hashes, with one row per feature type and one column per token."""
        starts, ends, _ = self.runs
        byte_windows = np.ndarray(
            len(self.data), "<u8", np.pad(self.data, (0, 8)), strides=(1,)
        )
        length_masks = _PREFIX_MASKS[np.minimum(ends - starts, 8)]
        prefix = byte_windows[starts] & length_masks
        suffix = byte_windows[np.maximum(ends - 8, starts)] & length_masks
        raw_features = [
            splitmix64_mix(prefix) + suffix,
            *(prefix & _PREFIX_MASKS[count] for count in _STEM_BYTES),
        ]
        return (
            raw_features * _HASH_MULTIPLIERS[:, None] >> np.uint64(64 - FEATURE_BITS)
        ).astype(np.int32)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(
            np.arange(len(self.text_bounds) - 1, dtype=np.int32),
            np.diff(self.runs.bounds),
        )

    def code_points(
        self, byte_offsets: np.ndarray, text_indices: np.ndarray
    ) -> np.ndarray:
        """Convert byte offsets to code point offsets relative to the start of each text."""
        continuations = np.flatnonzero(self.data >> 6 == 2)
        text_starts = self.text_bounds[text_indices]
        num_continuations = np.searchsorted(
            continuations, byte_offsets
        ) - np.searchsorted(continuations, text_starts)
        return byte_offsets - text_starts - num_continuations


def tokenize(texts: pa.Array) -> Tokens:
    # Arrow lowercases one code point at a time, so code point offsets remain valid for the original text.
    data, text_bounds = text_bytes(pc.utf8_lower(texts))
    is_token_byte = _IS_WORD_BYTE[data]
    latin1_symbols = np.flatnonzero(data == 0xC2)
    punctuation_and_symbols = np.flatnonzero(data == 0xE2)
    for lead_offsets, length in (latin1_symbols, 2), (punctuation_and_symbols, 3):
        is_token_byte[lead_offsets[:, None] + np.arange(length)] = False
    return Tokens(data, text_bounds, find_runs(is_token_byte, text_bounds))
