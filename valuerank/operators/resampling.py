"""Reproducible bootstrap resampling (sampling with replacement) over a whole table.

The exact bootstrap sorts the rows once and splits them into blocks. Each task independently computes how many
of a replicate's draws fall into its blocks and generates only those. The Poisson bootstrap needs no sort.
Neither method is affected by partitioning, input order or task retries, and individual draws are never shuffled.
"""

from __future__ import annotations

import math
import secrets
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    lit,
    reduce,
    size,
    sort_array,
    struct,
    try_divide,
    xxhash64,
    zip_with,
)

from valuerank.operators.ranking import with_row_number_and_count
from valuerank.session import parallelism

# The block size depends only on the row count, so that a seed gives the same draws on any cluster.
_MAX_BLOCK_ROWS = 32_768
_MIN_BLOCKS = 64

_SPLITTING, _DRAWING = 0, 1

# Poisson(1) CDF scaled by 2 ** 64, for inverse transform sampling from a random 64-bit integer.
_POISSON_CDF_THRESHOLDS = (
    np.cumsum([1 / math.e / math.factorial(weight) for weight in range(16)]) * 2.0**64
).astype(np.uint64)

# The increment and the multipliers of the SplitMix64 generator.
_INCREMENT = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


@dataclass(frozen=True)
class Draws:
    """Per-row counts for ``total`` draws with replacement from ``total`` rows."""

    total: int
    seed: int

    @property
    def block_rows(self) -> int:
        return min(self.total // _MIN_BLOCKS + 1, _MAX_BLOCK_ROWS)

    def weights(self, block_id: int, replicates: range) -> Iterator[np.ndarray]:
        """Yield a block's per-row draw counts for each replicate. Replicates are numbered from 1."""
        num_rows = self._rows_in(block_id, block_id + 1)
        draw_counts = self._draws_into(block_id, replicates[-1])
        for replicate in replicates:
            rng = np.random.default_rng([self.seed, _DRAWING, block_id, replicate])
            yield np.bincount(
                rng.integers(num_rows, size=draw_counts[replicate - 1]),
                minlength=num_rows,
            )

    def over_blocks(
        self, batches: Iterator[pa.RecordBatch], replicates: range
    ) -> Iterator[tuple[pa.RecordBatch, Iterator[np.ndarray]]]:
        """Yield each run of consecutive rows whose ``_index`` is in one block, with its weights per replicate."""

        def split_by_block() -> Iterator[tuple[int, pa.RecordBatch]]:
            for batch in batches:
                block_ids = batch["_index"].to_numpy() // self.block_rows
                for start, end in pairwise(
                    [*np.flatnonzero(np.diff(block_ids, prepend=-1)), len(batch)]
                ):
                    yield int(block_ids[start]), batch[start:end]

        for block_id, chunks in groupby(split_by_block(), key=lambda item: item[0]):
            block_batch = pa.concat_batches([chunk for _, chunk in chunks])
            offsets = block_batch["_index"].to_numpy() % self.block_rows
            yield block_batch, map(
                itemgetter(offsets), self.weights(block_id, replicates)
            )

    def _draws_into(self, block_id: int, num_replicates: int) -> np.ndarray:
        """Return a block's draw count per replicate, by repeated binomial splitting of the block range.

        Every block uses the same seeded splits, so the counts across blocks sum to exactly ``total``.
        """
        start = 0
        end = math.ceil(self.total / self.block_rows)
        draws = np.full(num_replicates, self.total)
        while end - start > 1:
            mid = (start + end) // 2
            rng = np.random.default_rng([self.seed, _SPLITTING, start, end])
            left_draws = rng.binomial(
                draws, self._rows_in(start, mid) / self._rows_in(start, end)
            )
            start, end, draws = (
                (start, mid, left_draws)
                if block_id < mid
                else (mid, end, draws - left_draws)
            )
        return draws

    def _rows_in(self, start_block: int, end_block: int) -> int:
        return (
            min(end_block * self.block_rows, self.total) - start_block * self.block_rows
        )


def poisson_weights(row_hashes: np.ndarray, replicate: int) -> np.ndarray:
    """Return independent Poisson(1) weights from output ``replicate`` of a generator seeded with each row's hash."""
    state = row_hashes.view(np.uint64) + np.uint64(replicate * _INCREMENT % 2**64)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS, strict=True):
        state = (state ^ (state >> np.uint64(shift))) * np.uint64(multiplier)
    return _POISSON_CDF_THRESHOLDS.searchsorted(state)


class Resampler:
    """Exact bootstrap: every replicate has the same row count as ``df``.

    ``order_by`` must uniquely order distinct rows. If ``seed`` is None, a random seed is generated.
    """

    def __init__(
        self, df: DataFrame, order_by: Sequence[str], seed: int | None
    ) -> None:
        self._rows, self.draw_count = with_row_number_and_count(
            df, order_by, "_index", after=-1
        )
        self._draws = Draws(self.draw_count, _resolve_seed(seed))

    def times_drawn(self, replicate: int = 1) -> DataFrame:
        """Return every row with ``times_drawn``, its draw count in the given replicate."""
        draws = self._draws

        def count_draws(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, (weights,) in draws.over_blocks(
                batches, range(replicate, replicate + 1)
            ):
                yield batch.append_column("times_drawn", weights)

        return self._rows.mapInArrow(
            count_draws, f"{self._rows.schema.toDDL()}, times_drawn bigint"
        ).drop("_index")

    def group_means(self, key: str, value: str, replicates: range) -> DataFrame:
        """Return a ``means`` array per ``key``: one sample mean per replicate, or null if no rows were drawn.

        Rows are pre-aggregated map-side and only partial sums are shuffled, so a large key can span as many
        tasks as it needs. If ``key`` is the leading sort column, few keys have more than one partial result.
        """
        draws = self._draws

        def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, weights in draws.over_blocks(batches, replicates):
                keys = batch[key].dictionary_encode()
                sums, counts = _weighted_totals(
                    keys.indices.to_numpy(), batch[value].to_numpy(), weights
                )
                yield pa.record_batch(
                    {
                        key: keys.dictionary,
                        "sums": _to_list_array(sums),
                        "counts": _to_list_array(counts),
                    }
                )

        schema = f"{self._rows.select(key).schema.toDDL()}, sums array<double>, counts array<double>"
        partial_sums = self._rows.mapInArrow(sum_blocks, schema).repartition(
            parallelism(self._rows.sparkSession), key
        )
        means = zip_with(
            _elementwise_sum("sums"), _elementwise_sum("counts"), try_divide
        )
        return partial_sums.groupBy(key).agg(means.alias("means"))


class PoissonResampler:
    """Poisson bootstrap: each row, identified by ``id_cols``, gets an independent Poisson(1) weight per replicate."""

    draw_count = None

    def __init__(self, df: DataFrame, id_cols: Sequence[str], seed: int | None) -> None:
        self._rows = df.withColumn(
            "_hash", xxhash64(lit(_resolve_seed(seed)), *id_cols)
        )

    def group_means(self, key: str, value: str, replicates: range) -> DataFrame:
        """Return per-replicate means like ``Resampler.group_means``. Each key must have a bounded row count.

        The single shuffle moves a hash and a value per row, far less data than partial sums for every replicate.
        """

        def compute_means(group_rows: pa.Array) -> pa.Array:
            hashes, values = (
                field.to_numpy() for field in group_rows.flatten().flatten()
            )
            weights = (poisson_weights(hashes, replicate) for replicate in replicates)
            sums, counts = _weighted_totals(
                group_rows.value_parent_indices().to_numpy(), values, weights
            )
            return _to_list_array(
                np.divide(
                    sums, counts, out=np.full(sums.shape, np.nan), where=counts > 0
                )
            )

        sorted_rows = sort_array(collect_list(struct("_hash", value))).alias("members")
        grouped = (
            self._rows.repartition(parallelism(self._rows.sparkSession), key)
            .groupBy(key)
            .agg(sorted_rows)
        )
        return grouped.select(
            key, arrow_udf(compute_means, "array<double>")("members").alias("means")
        )


def _resolve_seed(seed: int | None) -> int:
    return secrets.randbits(32) if seed is None else seed


def _weighted_totals(
    groups: np.ndarray, values: np.ndarray, weights: Iterator[np.ndarray]
) -> np.ndarray:
    """Return the weighted sums and total weights, each with one row per group and one column per replicate."""
    groups = groups.astype(np.intp)
    return np.stack(
        [(np.bincount(groups, w * values), np.bincount(groups, w)) for w in weights],
        axis=2,
    )


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    flat_values = pa.array(matrix.ravel(), from_pandas=True)
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], flat_values
    )


def _elementwise_sum(col_name: str) -> Column:
    """Sum a key's arrays (one per block) element-wise, in a deterministic order."""
    arrays = sort_array(collect_list(col_name))
    return reduce(
        F.slice(arrays, 2, size(arrays)),
        arrays[0],
        lambda a, b: zip_with(a, b, lambda x, y: x + y),
    )
