"""Text statistics that distinguish prose from low-quality text in any whitespace-delimited language."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from valuerank.llm.batches import (
    splitmix64_mix,
    sorted_distinct,
    split_words,
    text_bytes,
)

# Characters are classified by their leading UTF-8 byte.
_CHARACTER_CLASSES = {
    "lower_case_or_not_ascii": string.ascii_lowercase.encode()
    + bytes(range(0xC0, 0x100)),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "punctuation": b".,;:?'\"()-",
    "symbol": b"!#$%&*+/<=>@[\\]^_`{|}~",
}
_CLASS_MASKS = np.array(
    [np.isin(np.arange(256), list(members)) for members in _CHARACTER_CLASSES.values()],
    float,
)
_SHORT_WORD_LENGTH = 3

STATISTICS = (
    *(f"{name}_share" for name in _CHARACTER_CLASSES),
    "byte_entropy",
    "words",
    "mean_word_length",
    "word_length_deviation",
    "longest_word",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "repeated_pair_share",
    "repeated_quadruple_share",
    "lines",
    "words_per_line",
    "repeated_line_share",
    "finished_line_share",
)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per text. Texts without words get all zeros."""
    data, offsets = text_bytes(texts)
    words = split_words(texts)
    lengths = pc.utf8_length(words.distinct).to_numpy()[words.codes]
    stats = np.zeros((len(texts), len(STATISTICS)))
    for i in np.flatnonzero(np.diff(words.bounds)):
        text = data[offsets[i] : offsets[i + 1]]
        word_slice = slice(words.bounds[i], words.bounds[i + 1])
        codes = words.codes[word_slice]
        stats[i] = (
            *_character_statistics(text),
            *_word_statistics(codes, lengths[word_slice]),
            *_line_statistics(text, len(codes)),
        )
    return stats


def _character_statistics(text: np.ndarray) -> tuple[float, ...]:
    counts = np.bincount(text, minlength=256)
    num_chars = len(text) - counts[0x80:0xC0].sum()
    byte_probs = counts[counts > 0] / len(text)
    return (
        *(_CLASS_MASKS @ counts / num_chars),
        -(byte_probs * np.log2(byte_probs)).sum(),
    )


def _word_statistics(codes: np.ndarray, lengths: np.ndarray) -> tuple[float, ...]:
    frequencies = np.unique(codes, return_counts=True)[1]
    unigrams = codes.astype(np.uint64)
    bigrams = unigrams[:-1] << np.uint64(32) | unigrams[1:]
    four_grams = splitmix64_mix(bigrams[:-2]) + bigrams[2:]
    counts = (
        np.count_nonzero(lengths <= _SHORT_WORD_LENGTH),
        len(frequencies),
        frequencies.max(),
    )
    duplicate_counts = (
        len(ngrams) - len(sorted_distinct(ngrams)) for ngrams in (bigrams, four_grams)
    )
    ratios = (count / len(codes) for count in (*counts, *duplicate_counts))
    return len(codes), lengths.mean(), lengths.std(), lengths.max(), *ratios


def _line_statistics(text: np.ndarray, num_words: int) -> tuple[float, ...]:
    lines = [line for line in map(bytes.strip, text.tobytes().split(b"\n")) if line]
    num_punctuated = sum(line[-1] in b'.?!"' for line in lines)
    return (
        len(lines),
        num_words / len(lines),
        1 - len(set(lines)) / len(lines),
        num_punctuated / len(lines),
    )
