"""Rank every column of a tall matrix whose rows hold a ``values`` array and a numeric ``tag``.

Exploding to one row per cell would multiply the row count by hundreds, so cells are shuffled in packs instead.
A pack holds the cells from one batch of rows that fall into the same slice (value range) of the same column.
Slices are ranked independently, as in ``ranking``, and null cells are ignored. The numeric arrays in each pack are
compressed because they account for nearly all the data these jobs shuffle and write.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    greatest,
    lit,
    spark_partition_id,
    sqrt,
    try_divide,
    when,
)

from valuerank.scratch import materialize
from valuerank.session import repartition_and_group

_PACK_SCHEMA = "column bigint, slice bigint, batch bigint, cells int, tag_steps binary, batch_tags array<bigint>"


def rank_correlations(matrix: DataFrame, boundaries: Sequence[float]) -> DataFrame:
    """Return the number of ``cells`` and the ``correlation`` of average ranks with tags for each 0-based ``column``."""

    def aggregate_slice(packs: pa.Table) -> pa.Table:
        """Compute the partial sums needed to correlate a slice's tags (t) with its centred ranks (r)."""
        num_lower, num_higher = _count_lower_and_higher(packs)
        centred_ranks = (num_lower - num_higher) / 2
        tags = _decode_tags(packs).astype(float)
        sums = {
            "cells": len(tags),
            "t": tags.sum(),
            "tt": np.sum(tags * tags),
            "rr": np.sum(centred_ranks * centred_ranks),
            "tr": np.sum(tags * centred_ranks),
        }
        return pa.Table.from_pylist(
            [packs.select(["column", "slice"]).slice(0, 1).to_pylist()[0] | sums]
        )

    schema = "column bigint, slice bigint, cells bigint, t double, tt double, rr double, tr double"
    partial_sums = _group_by_slice(matrix, boundaries).applyInArrow(
        aggregate_slice, schema
    )
    slice_sums = partial_sums.groupBy("column", "slice").agg(
        *(F.sum(name).alias(name) for name in partial_sums.columns[2:])
    )

    # Ranks are centred within each slice; ``shift`` re-centres them on the midpoint of the whole column.
    window = Window.partitionBy("column")
    cells = col("cells")
    shift = col("shift")
    slice_midpoint = (
        F.sum(cells).over(window.orderBy("slice"))
        - (cells + F.sum(cells).over(window)) / 2
    )
    cross_product_sum = F.sum(col("tr") + shift * col("t"))
    rank_sum_squares = F.sum(col("rr") + shift * shift * cells)
    tag_sum_squares = greatest(
        F.sum("tt") - F.sum("t") * F.sum("t") / F.sum(cells), lit(0.0)
    )
    correlation = try_divide(
        cross_product_sum, sqrt(rank_sum_squares * tag_sum_squares)
    )
    return (
        slice_sums.withColumn("shift", slice_midpoint)
        .groupBy("column")
        .agg(F.sum(cells).alias("cells"), correlation.alias("correlation"))
    )


def rank_quantiles(
    matrix: DataFrame, boundaries: Sequence[float], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each row's number of ``cells`` and the named quantiles of their ranks, keyed by its unique ``tag``.

    Each column is ranked in descending order, starting at 1. Ties share a rank and leave gaps.
    """

    def rank_in_slice(packs: pa.Table) -> pa.Table:
        ranks = _compress_packs(
            _count_lower_and_higher(packs)[1] + 1, packs["cells"].to_numpy()
        )
        return packs.drop_columns(["values", "lane"]).append_column("ranks", ranks)

    def compute_row_quantiles(packs: pa.Table) -> pa.Table:
        ranks = _decode_cells(packs, "ranks") + np.repeat(
            packs["higher"].to_numpy(), packs["cells"].to_numpy()
        )
        batch_tags = packs["batch_tags"].combine_chunks().flatten().to_numpy()
        ranks_by_row = pd.Series(ranks).groupby(batch_tags[_decode_tags(packs)])
        quantiles = (
            ranks_by_row.quantile(list(probabilities.values()))
            .to_numpy()
            .reshape(-1, len(probabilities))
        )
        cell_counts = ranks_by_row.size()
        return pa.table(
            [cell_counts.index, cell_counts, *quantiles.T],
            names=["tag", "cells", *probabilities],
        )

    ranked_df = materialize(
        _group_by_slice(matrix, boundaries, by_place=True).applyInArrow(
            rank_in_slice, f"{_PACK_SCHEMA}, ranks binary"
        )
    )
    slice_sizes = ranked_df.groupBy("column", "slice").agg(F.sum("cells").alias("size"))
    num_higher = F.sum("size").over(
        Window.partitionBy("column").orderBy(desc("slice"))
    ) - col("size")
    offsets = materialize(
        slice_sizes.select("column", "slice", num_higher.alias("higher"))
    )
    schema = ", ".join(
        ["tag bigint", "cells bigint", *(f"{name} double" for name in probabilities)]
    )
    # Broadcast the offsets (one row per column and slice) to avoid another shuffle of the packs.
    joined_df = ranked_df.join(broadcast(offsets), ["column", "slice"])
    return repartition_and_group(joined_df, "batch").applyInArrow(
        compute_row_quantiles, schema
    )


def _group_by_slice(
    matrix: DataFrame, boundaries: Sequence[float], by_place: bool = False
) -> GroupedData:
    """Pack the cells and group the packs by column and slice.

    Odd-numbered slices contain only values tied at a boundary, so they can be salted across groups. With
    ``by_place``, cells are tagged with their row index in the batch, whose first pack stores the ``batch_tags``.
    """
    boundaries = np.array(boundaries, float)

    def pack_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tags = batch["tag"].to_numpy()
            values_by_column = (
                batch["values"]
                .flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(len(tags), -1)
                .T
            )
            col_indices, row_indices = np.nonzero(~np.isnan(values_by_column))
            values = values_by_column[col_indices, row_indices]
            slice_ids = boundaries.searchsorted(values) + boundaries.searchsorted(
                values, side="right"
            )
            pack_ids = col_indices * (2 * len(boundaries) + 1) + slice_ids
            order = pack_ids.argsort(kind="stable")
            starts = np.flatnonzero(np.diff(pack_ids[order], prepend=-1))
            if not len(starts):
                continue
            sizes = np.diff(starts, append=len(order))
            cell_tags = (
                row_indices[order] if by_place else tags[row_indices[order]]
            ).astype(np.int64)
            tag_deltas = np.diff(cell_tags, prepend=0)
            tag_deltas[starts] = cell_tags[starts]
            batch_tags = [tags.tolist() if by_place else None] + [None] * (
                len(starts) - 1
            )
            yield pa.record_batch(
                {
                    "column": col_indices[order[starts]],
                    "slice": slice_ids[order[starts]],
                    "batch": np.full(len(starts), tags[0]),
                    "cells": sizes.astype(np.int32),
                    "tag_steps": _compress_packs(tag_deltas, sizes),
                    "batch_tags": pa.array(batch_tags, pa.list_(pa.int64())),
                    "values": _compress_packs(values[order].astype(float), sizes),
                }
            )

    # Sort so that a retried task produces the same batches.
    sorted_df = matrix.select("tag", "values").sortWithinPartitions("tag")
    packs = sorted_df.mapInArrow(pack_cells, f"{_PACK_SCHEMA}, values binary")
    salt = when(col("slice") % 2 == 1, spark_partition_id())
    return repartition_and_group(
        packs.withColumn("lane", salt), "column", "slice", "lane"
    )


def _compress_packs(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Compress 8-byte values in packs of the given sizes, byte-shuffling first as most byte positions barely vary."""
    codec = pa.Codec("zstd")
    packs = np.split(values.view(np.uint8).reshape(-1, 8), sizes.cumsum()[:-1])
    return pa.array(
        [codec.compress(pack.T.tobytes(), asbytes=True) for pack in packs], pa.binary()
    )


def _decompress_packs(packs: pa.Table, col_name: str) -> Iterator[np.ndarray]:
    codec = pa.Codec("zstd")
    for pack, size in zip(
        packs[col_name].to_pylist(), packs["cells"].to_pylist(), strict=True
    ):
        yield np.frombuffer(codec.decompress(pack, 8 * size), np.uint8).reshape(
            8, size
        ).T.ravel().view(np.int64)


def _decode_cells(packs: pa.Table, col_name: str) -> np.ndarray:
    return np.concatenate(list(_decompress_packs(packs, col_name)))


def _decode_tags(packs: pa.Table) -> np.ndarray:
    return np.concatenate(
        [deltas.cumsum() for deltas in _decompress_packs(packs, "tag_steps")]
    )


def _count_lower_and_higher(packs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """For each cell, count the cells in ``packs`` with a lower value and with a higher value."""
    _, inverse, counts = np.unique(
        _decode_cells(packs, "values").view(float),
        return_inverse=True,
        return_counts=True,
    )
    cumulative_counts = counts.cumsum()
    return (cumulative_counts - counts)[inverse], (len(inverse) - cumulative_counts)[
        inverse
    ]
