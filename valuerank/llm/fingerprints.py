"""Document fingerprints based on the Lempel-Ziv Jaccard distance (LZJD).

Each text is parsed into its LZ78 phrase dictionary. Texts that compress well together share many phrases, and
bottom-k sketches of the phrase hashes estimate that overlap (Raff and Nicholas, "An alternative
to NCD for large sequences, Lempel-Ziv Jaccard distance", 2017).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_join,
    array_size,
    array_union,
    greatest,
    lit,
    lower,
    lpad,
    sort_array,
    transform,
)

from valuerank.llm.batches import map_texts, sorted_distinct

SIGNATURE_LENGTH = 128


def with_fingerprint(documents: DataFrame, length: int = SIGNATURE_LENGTH) -> DataFrame:
    """Add or replace the ``fingerprint`` column, computed independently from each row's ``text``."""
    return documents.withColumn("fingerprint", fingerprint("text", length))


def fingerprint(text: Column | str, length: int = SIGNATURE_LENGTH) -> Column:
    """Return the full text's ``length`` smallest phrase hashes, ascending. Null or empty text gives an empty array."""

    def compute_signature(document: str) -> np.ndarray:
        phrases = lempel_ziv_phrases(document)
        hashes = np.fromiter(
            map(xxhash.xxh32_intdigest, map(str.encode, phrases)),
            np.uint32,
            len(phrases),
        )
        return sorted_distinct(hashes >> 1)[:length].astype(np.int32)

    def compute_signatures(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_signature(document) for document in texts.to_pylist()],
            pa.list_(pa.int32()),
        )

    return map_texts(text, compute_signatures, "array<int>")


def estimate_jaccard(
    left: Column | str, right: Column | str, length: int = SIGNATURE_LENGTH
) -> Column:
    """Estimate the Jaccard similarity of two phrase sets from fingerprints of the given ``length``.

    The result is exact when the union has at most ``length`` phrases. Two empty texts have similarity 1.
    """
    union_sketch = F.slice(sort_array(array_union(left, right)), 1, length)
    unmatched_hashes = array_except(union_sketch, array_intersect(left, right))
    return 1 - array_size(unmatched_hashes) / greatest(array_size(union_sketch), lit(1))


def fingerprint_to_hex(signature: Column | str) -> Column:
    """Format a fingerprint as a hex string with eight digits per hash."""
    return lower(
        array_join(transform(signature, lambda value: lpad(F.hex(value), 8, "0")), "")
    )


def lempel_ziv_phrases(text: str) -> set[str]:
    """Build the LZ78 dictionary of a text by repeatedly consuming the shortest prefix not yet in the dictionary."""
    dictionary: set[str] = set()
    phrase = ""
    for character in text:
        phrase += character
        if phrase not in dictionary:
            dictionary.add(phrase)
            phrase = ""
    return dictionary
