"""Exact set similarity join that probes a block of sets at a time, without materializing a row per pair."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import call_function, ceil, col, greatest, least, lit, log2
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from valuerank.llm.jaccard import JaccardThreshold
from valuerank.operators.ranking import with_row_number
from valuerank.session import parallelism

# A block has at most 2 ** 10 sets and, unless it is a single set, at most 2 ** 18 elements.
_SET_BITS, _ELEMENT_BITS = 10, 18

_LINKS_PER_BATCH = 10_000


class _SetRecord(NamedTuple):
    block: int
    is_visitor: bool
    id: object
    component: object
    elements: np.ndarray


def assign_blocks(sets: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    """Assign a ``block`` to each ``id``, grouping sets of similar ``size`` that are close in ``sort_cols`` order."""
    size_class = ceil(log2("size")).cast("int")
    numbered = with_row_number(sets, [size_class, *sort_cols, "id"], "place", after=-1)
    set_bits = least(greatest(_ELEMENT_BITS - size_class, lit(0)), lit(_SET_BITS))
    block = call_function("shiftright", col("place"), set_bits) * 64 + size_class
    return numbered.select("id", block.alias("block"))


def link_similar_sets(
    build_side: DataFrame,
    probe_side: DataFrame,
    sets: DataFrame,
    threshold: JaccardThreshold,
) -> DataFrame:
    """Return similar pairs (id, other_id) that transitively connect each probe set to all matching build sets.

    ``build_side`` and ``probe_side`` (id, block) reference ``sets`` (id, component, elements). A block emits at most
    one pair per probe row plus one per build row. Each task keeps one block's build sets in memory at a time and
    streams that block's probe sets, which are flagged by ``is_visitor``.
    """
    id_type = sets.schema["id"].dataType
    arrow_type = to_arrow_type(id_type)

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links = _links(_iter_sets(batches), threshold.percent)
        while pairs := list(islice(links, _LINKS_PER_BATCH)):
            yield pa.record_batch(
                [pa.array(ids, arrow_type) for ids in zip(*pairs, strict=True)],
                ["id", "other_id"],
            )

    tagged = build_side.withColumn("is_visitor", lit(False)).unionByName(
        probe_side.withColumn("is_visitor", lit(True))
    )
    partitioned = (
        tagged.join(sets, "id")
        .select(*_SetRecord._fields)
        .repartition(parallelism(sets.sparkSession), "block")
    )
    schema = StructType().add("id", id_type).add("other_id", id_type)
    return partitioned.sortWithinPartitions("block", "is_visitor", "id").mapInArrow(
        match_partition, schema
    )


def _iter_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[_SetRecord]:
    for batch in batches:
        elements = (list_scalar.values.to_numpy() for list_scalar in batch["elements"])
        yield from map(
            _SetRecord,
            *(batch[name].to_pylist() for name in _SetRecord._fields[:-1]),
            elements,
        )


def _links(records: Iterable[_SetRecord], percent: int) -> Iterator[tuple]:
    build_sets = []
    for (_, is_probe), sets in groupby(records, attrgetter("block", "is_visitor")):
        if is_probe:
            yield from _find_links_in_block(build_sets, sets, percent)
        else:
            build_sets = list(sets)


def _find_links_in_block(
    build_sets: Sequence[_SetRecord], probe_sets: Iterable[_SetRecord], percent: int
) -> Iterator[tuple]:
    """Match against a bitmap index of the build sets, summing a probe's element bitmaps to get intersection sizes."""
    sizes = np.array([len(record.elements) for record in build_sets])
    elements, codes = np.unique(
        np.concatenate([record.elements for record in build_sets]), return_inverse=True
    )
    bitmaps = np.zeros((len(elements), (len(build_sets) + 7) // 8), np.uint8)
    for i, set_codes in enumerate(np.split(codes, sizes.cumsum()[:-1])):
        bitmaps[set_codes, i // 8] |= 128 >> i % 8
    label_by_component = {record.component: i for i, record in enumerate(build_sets)}
    labels = np.array([label_by_component[record.component] for record in build_sets])

    for probe in probe_sets:
        indices = elements.searchsorted(probe.elements).clip(max=len(elements) - 1)
        membership = np.unpackbits(
            bitmaps[indices[elements[indices] == probe.elements]],
            axis=1,
            count=len(build_sets),
        )
        overlaps = membership.sum(axis=0, dtype=np.uint32).astype(np.int64)
        match_indices = np.flatnonzero(
            overlaps * (100 + percent) >= (sizes + len(probe.elements)) * percent
        )
        if len(match_indices):
            matched_labels, first_indices = np.unique(
                labels[match_indices], return_index=True
            )
            matches = (build_sets[i] for i in match_indices[first_indices])
            yield from (
                (probe.id, record.id)
                for record in matches
                if record.component != probe.component
            )
            # These build sets are now connected through this probe, so later probes need a link to only one of them.
            labels[np.isin(labels, matched_labels)] = matched_labels[0]
