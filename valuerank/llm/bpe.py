"""Byte-pair encoding (BPE) and decoding using a vocabulary file from the ``tokenizers`` library.

Supports vocabularies that lowercase, drop whitespace and use an end-of-word suffix. Each distinct word in a
chunk of texts is pre-tokenized and merged only once.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Regex, normalizers, pre_tokenizers

from valuerank.llm.batches import (
    lengths_to_offsets,
    list_array,
    map_texts,
    split_words,
    struct_array,
    text_bytes,
)
from valuerank.llm.pair_merging import PairMerger
from valuerank.llm.tables import read_corpus_table, with_struct_fields

# Larger chunks have a lower fraction of distinct words to encode.
_CHUNK_BYTES = 3 * 2**20
_DECODE_BATCH_SIZE = 1000

_DIGEST_SCHEMA = "n_tokens bigint, ids_sha256 string, decoded_sha256 string"

# The normalizer sequence that a supported vocabulary file must declare.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

# Bytes that map to their own code point in byte-level vocabularies. The rest map to code points from 256 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class Vocabulary:
    """The tokens, merges and pre-tokenization pattern loaded from a vocabulary file."""

    def __init__(self, path: str) -> None:
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        if not _is_supported(config):
            raise ValueError(
                f"{path} is not a lower-casing byte-pair vocabulary with marked word ends."
            )
        self._pattern = config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        ids = model["vocab"] | self._added
        id_to_token = {token_id: token for token, token_id in ids.items()}
        self._tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)],
            pa.string(),
        )
        unprintable = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
        byte_to_char = {byte: chr(byte) for byte in _PRINTABLE_BYTES} | {
            byte: chr(n) for n, byte in enumerate(unprintable, 256)
        }
        self._inner_ids = np.array([ids[byte_to_char[byte]] for byte in range(256)])
        self._final_ids = np.array(
            [
                ids[byte_to_char[byte] + model["end_of_word_suffix"]]
                for byte in range(256)
            ]
        )
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merger = PairMerger(
            np.array(
                [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
            )
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words = split_words(texts)
        pieces_by_word = list(
            map(self._splitter(), words.distinct.to_numpy(zero_copy_only=False))
        )
        pieces = pa.array(
            list(chain.from_iterable(pieces_by_word)), pa.string()
        ).dictionary_encode()
        piece_offsets = lengths_to_offsets(list(map(len, pieces_by_word)))
        ids_by_word = _gather_and_concat(
            self._encode_pieces(pieces.dictionary), pieces.indices, piece_offsets
        )
        return _gather_and_concat(ids_by_word, words.codes, words.bounds)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to space-separated tokens, skipping out-of-vocabulary ids."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(in_range, flat_ids, None))
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        return pc.binary_join(list_array(tokens.drop_null(), offsets), " ")

    def _splitter(self) -> Callable[[str], list[str]]:
        """Build a normalizing word pre-tokenizer. Added tokens get a leading space, which no other piece contains."""
        added_pattern = (
            "|".join(map(re.escape, sorted(self._added, key=len, reverse=True)))
            or "(?!)"
        )
        split_on_added_tokens = re.compile(f"({added_pattern})").split
        # Text below the combining marks (U+0300) is already in NFC and behaves the same in all Unicode versions.
        needs_slow_path = re.compile(rf"[^\x00-\u02ff]|{added_pattern}").search
        find_pieces = regex.compile(self._pattern).findall
        normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        splitter = pre_tokenizers.Split(Regex(self._pattern), "removed", invert=True)

        def pre_tokenize(word: str) -> list[str]:
            if not needs_slow_path(word):
                return find_pieces(word.lower())
            pieces = []
            for index, part in enumerate(split_on_added_tokens(word)):
                if index % 2:
                    pieces.append(" " + part)
                else:
                    pieces.extend(
                        piece
                        for piece, _ in splitter.pre_tokenize_str(
                            normalizer.normalize_str(part)
                        )
                    )
            return pieces

        return pre_tokenize

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        added_indices = pc.index_in(
            pieces, pa.array([" " + token for token in self._added], pa.string())
        )
        data, offsets = text_bytes(pc.if_else(added_indices.is_valid(), " ", pieces))
        symbols = self._inner_ids[data]
        last_positions = offsets[1:] - 1
        symbols[last_positions] = self._final_ids[data[last_positions]]
        added_ids = np.array(list(self._added.values()), np.int64)[
            added_indices.drop_null().to_numpy()
        ]
        symbols[
            last_positions[added_indices.is_valid().to_numpy(zero_copy_only=False)]
        ] = added_ids
        merged, offsets = self._merger.merge_words(symbols, offsets)
        return list_array(merged.astype(np.int32), offsets)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_token_digests(documents, default_vocabulary()).drop("text")


def default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the 49,408-token vocabulary from a local directory, defaulting to ``$TOKENIZER_DIR``."""
    return Vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode the full text as token ids (empty for null). Special tokens are recognized but never inserted."""
    return map_texts(text, vocabulary.encode, "array<int>", _CHUNK_BYTES)


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of ids to space-separated tokens, including special tokens. Null and unknown ids are skipped."""

    def decode_in_batches(rows: pa.Array) -> pa.Array:
        starts = range(0, max(len(rows), 1), _DECODE_BATCH_SIZE)
        return pa.concat_arrays(
            [
                vocabulary.decode(rows.slice(start, _DECODE_BATCH_SIZE))
                for start in starts
            ]
        )

    return arrow_udf(decode_in_batches, "string")(ids)


def with_token_digests(
    documents: DataFrame, vocabulary: Vocabulary, keep_ids: bool = False
) -> DataFrame:
    """Encode and decode ``text`` in one pass, adding ``n_tokens``, digests and, if ``keep_ids``, ``token_ids``.

    ``ids_sha256`` hashes the ids as little-endian 32-bit integers and ``decoded_sha256`` the decoded text as UTF-8.
    Null text is treated as empty. Rows are processed independently, and columns with the same names are overwritten.
    """

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = vocabulary.encode(texts)
        return struct_array(
            n_tokens=ids.value_lengths().cast(pa.int64()),
            ids_sha256=_sha256_digests(
                ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
            ),
            decoded_sha256=_sha256_digests(*text_bytes(vocabulary.decode(ids))),
            **({"token_ids": ids} if keep_ids else {}),
        )

    schema = f"{_DIGEST_SCHEMA}, token_ids array<int>" if keep_ids else _DIGEST_SCHEMA
    return with_struct_fields(
        documents, map_texts("text", round_trip, schema, _CHUNK_BYTES)
    )


def _is_supported(config: dict) -> bool:
    model = config["model"]
    steps = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    return (
        model.get("type") == "BPE"
        and bool(model.get("end_of_word_suffix"))
        and not any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and (config["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and [step["type"] for step in steps] == ["Split", "ByteLevel"]
        and (steps[0]["behavior"], steps[0]["invert"]) == ("Removed", True)
        and not (
            steps[1]["add_prefix_space"] or steps[1]["use_regex"] or config["decoder"]
        )
        and not any(
            token["normalized"] or token["single_word"]
            for token in config["added_tokens"]
        )
    )


def _gather_and_concat(
    lists: pa.ListArray, indices: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Gather ``lists`` at ``indices`` and concatenate them within each group delimited by ``offsets``."""
    gathered = lists.take(indices)
    return list_array(gathered.values, gathered.offsets.to_numpy()[offsets])


def _sha256_digests(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.array(
        [
            hashlib.sha256(values[start:end]).hexdigest()
            for start, end in pairwise(offsets)
        ],
        pa.string(),
    )
