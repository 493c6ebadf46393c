"""Approximate maximum inner product search using binary quantization of randomly rotated vectors.

Implements RaBitQ (Gao and Long, 2024). Each vector is mean-centred, rotated and quantized to its sign bits. With
one correction factor, these bits give an unbiased estimate of its inner product with any query, and a second factor
bounds the error. Only candidates whose upper bound reaches the current top-k threshold are scored exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
)

from valuerank.llm.batches import text_bytes
from valuerank.llm.tables import read_corpus_table
from valuerank.scratch import materialize
from valuerank.session import repartition_and_group

_ENCODED_SCHEMA = (
    "vec_id bigint, embedding array<double>, code binary, scale double, error double"
)
_NEIGHBOURS_SCHEMA = "query_id bigint, vec_id bigint, score double"

# Approximate block size in code bits. Each task holds one index block and one query block.
_BLOCK_BITS = 2**22
_QUERIES_PER_BATCH = 64


@dataclass(frozen=True)
class Quantizer:
    """RaBitQ quantizer, defined by the mean vector and a rotation with orthonormal rows and one column per code bit."""

    centre: np.ndarray
    rotation: np.ndarray

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Append the bit-packed ``code``, the estimator's ``scale`` and its standard ``error`` for a unit query."""
        num_bits = self.rotation.shape[1]
        for batch in batches:
            rotated = (self._matrix(batch["embedding"]) - self.centre) @ self.rotation
            squared_norm = (rotated**2).sum(axis=1)
            l1_norm = np.abs(rotated).sum(axis=1)
            scale = np.divide(
                squared_norm, l1_norm, out=np.zeros(len(batch)), where=l1_norm > 0
            )
            error = np.sqrt(
                np.maximum(num_bits * scale**2 - squared_norm, 0) / (num_bits - 1)
            )
            codes = pa.array(map(bytes, np.packbits(rotated > 0, axis=1)), pa.binary())
            yield batch.append_column("code", codes).append_column(
                "scale", scale
            ).append_column("error", error)

    def search_block(
        self, queries: pa.Table, index_block: pa.Table, k: int, confidence: float
    ) -> Iterator[pa.Table]:
        """Yield each query's top ``k`` neighbours in one index block, ordered by descending exact score, then id."""
        ids = index_block["vec_id"].to_numpy()
        vectors = self._matrix(index_block["embedding"].combine_chunks())
        packed_codes = text_bytes(index_block["code"].combine_chunks())[0].reshape(
            len(ids), -1
        )
        signs = np.unpackbits(packed_codes, axis=1).astype(np.float32) * 2 - 1
        scale = index_block["scale"].to_numpy()
        margin = confidence * index_block["error"].to_numpy()

        def rerank(
            query: np.ndarray, indices: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            # cumsum fixes the summation order, so identical vectors get identical scores regardless of position.
            scores = np.cumsum(vectors[indices] * query, axis=1)[:, -1] + 0.0
            order = np.lexsort((ids[indices], -scores))[:k]
            return ids[indices[order]], scores[order]

        for batch in queries.to_batches(_QUERIES_PER_BATCH):
            query_vectors = self._matrix(batch["embedding"])
            norms = np.linalg.norm(query_vectors, axis=1)
            products = (query_vectors / norms[:, None] @ self.rotation).astype(
                np.float32
            ) @ signs.T
            results = []
            for query, norm, product in zip(
                query_vectors, norms, products, strict=True
            ):
                estimate = product * scale
                approx_top_k = np.argpartition(estimate, -min(k, len(ids)))[-k:]
                threshold = rerank(query, approx_top_k)[1][-1]
                is_candidate = (
                    estimate + margin
                ) * norm + query @ self.centre >= threshold - 1e-9 * abs(threshold)
                is_candidate[approx_top_k] = True
                results.append(rerank(query, np.flatnonzero(is_candidate)))
            neighbours, scores = map(np.concatenate, zip(*results, strict=True))
            query_ids = np.repeat(batch["vec_id"].to_numpy(), min(k, len(ids)))
            yield pa.table(
                {"query_id": query_ids, "vec_id": neighbours, "score": scores}
            )

    def _matrix(self, embeddings: pa.Array) -> np.ndarray:
        return embeddings.flatten().to_numpy().reshape(-1, len(self.centre))


class VectorIndex(NamedTuple):
    quantizer: Quantizer
    coded: DataFrame
    size: int


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest other embeddings, by inner product, for each embedding whose id is divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return search(
        build_index(embeddings), embeddings.filter(col("vec_id") % 20 == 0), k=20
    )


def build_index(vectors: DataFrame, min_bits: int = 256, seed: int = 0) -> VectorIndex:
    """Build an index of ``vectors`` (vec_id, embedding), using one bit per dimension and at least ``min_bits``.

    Rows are dropped if the id or vector is null, or if the vector is zero, has a null or non-finite component or
    is not of the most common length. Duplicate ids keep the smallest vector. Other columns are ignored.
    """
    valid_df = _filter_valid_vectors(vectors)
    components = valid_df.select(
        F.size("embedding").alias("length"), posexplode("embedding")
    )
    stats = materialize(
        components.groupBy("length", "pos").agg(
            avg("col").alias("mean"), count("*").alias("n")
        )
    )
    most_common = stats.orderBy(desc("n"), "length").first()
    num_dims = most_common["length"] if most_common else 1
    means = dict(
        stats.filter(col("length") == num_dims).select("pos", "mean").collect()
    )
    # Round to float32 to drop the low-order digits of the mean, which depend on summation order.
    centre = np.array(
        [means.get(position, 0.0) for position in range(num_dims)], np.float32
    ).astype(float)
    num_bits = 64 * math.ceil(max(num_dims, min_bits) / 64)
    quantizer = Quantizer(
        centre,
        np.linalg.qr(np.random.default_rng(seed).normal(size=(num_bits, num_dims)))[
            0
        ].T,
    )
    encoded_df = materialize(
        _deduplicate_vectors(valid_df, num_dims).mapInArrow(
            quantizer.encode, _ENCODED_SCHEMA
        )
    )
    return VectorIndex(quantizer, encoded_df, encoded_df.count())


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    confidence: float = 3.0,
    block_rows: int | None = None,
) -> DataFrame:
    """Return each query's ``k`` nearest neighbours as ``query_id``, 1-based ``rank``, ``vec_id`` and exact ``score``.

    The query's own id is excluded, and ties go to the smaller id. A vector is pruned only if its estimate is more
    than ``confidence`` standard errors below the threshold. Queries (vec_id, embedding) that are not valid for the
    index return no rows. Every query block is paired with every index block. Blocks are hash-partitioned by id, so
    duplicate vectors cannot cause skew.
    """
    quantizer = index.quantizer
    block_rows = block_rows or max(_BLOCK_BITS // quantizer.rotation.shape[1], 1)
    query_df = materialize(
        _deduplicate_vectors(_filter_valid_vectors(queries), len(quantizer.centre))
    )
    block_counts = {
        "query_block": query_df.count() // block_rows + 1,
        "index_block": index.size // block_rows + 1,
    }

    def replicate_blocks(
        df: DataFrame, block_col: str, other_block_col: str
    ) -> GroupedData:
        blocked_df = df.withColumn(
            block_col, pmod(F.hash("vec_id"), lit(block_counts[block_col]))
        )
        other_block_ids = explode(
            sequence(lit(0), lit(block_counts[other_block_col] - 1))
        )
        return repartition_and_group(
            blocked_df.withColumn(other_block_col, other_block_ids), *block_counts
        )

    def search_block_pair(query_block: pa.Table, index_block: pa.Table) -> pa.Table:
        if not (len(query_block) and len(index_block)):
            return pa.table(
                {
                    "query_id": np.empty(0, np.int64),
                    "vec_id": np.empty(0, np.int64),
                    "score": np.empty(0),
                }
            )
        # Fetch one extra neighbour because a query may match itself.
        return pa.concat_tables(
            quantizer.search_block(query_block, index_block, k + 1, confidence)
        )

    pairs = replicate_blocks(query_df, "query_block", "index_block").cogroup(
        replicate_blocks(index.coded, "index_block", "query_block")
    )
    neighbours = pairs.applyInArrow(search_block_pair, _NEIGHBOURS_SCHEMA).filter(
        col("query_id") != col("vec_id")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return neighbours.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    def is_finite(component: Column) -> Column:
        return coalesce(F.abs(component) < math.inf, lit(False))

    typed_df = vectors.select(
        col("vec_id").cast("bigint"), col("embedding").cast("array<double>")
    )
    is_valid_vector = forall("embedding", is_finite) & exists(
        "embedding", lambda component: component != 0
    )
    return typed_df.filter(isnotnull("vec_id") & is_valid_vector)


def _deduplicate_vectors(vectors: DataFrame, num_dims: int) -> DataFrame:
    return (
        vectors.filter(F.size("embedding") == num_dims)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
