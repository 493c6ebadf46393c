"""Fuzzy matching against a dictionary within Levenshtein distance 1, without pairwise comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    col,
    explode,
    floor,
    greatest,
    left,
    lit,
    overlay,
    right,
    sequence,
    struct,
    when,
    xxhash64,
)

from valuerank.operators.joins import join_dimension
from valuerank.scratch import materialize

# Sentinel position used to index a text with no character deleted.
_NO_EDIT_POSITION = -1
_NUM_SEGMENTS = 5


def find_closest_entries(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return the closest dictionary ``entry`` and its edit ``distance`` (0 or 1) for each distinct ``text``.

    Both inputs are compared on ``text``. An insertion, deletion or substitution costs 1, and ties go to the
    smallest entry. Unmatched texts are dropped.

    A single edit changes only one segment, so the text outside it is a blocking key that cheaply prunes both
    sides. The remaining entries are indexed by each single-character deletion in that segment. Only the smallest
    entry is kept per join key, so the join does not fan out even when many texts share a key.
    """
    length = F.length("text")
    entries = _explode_segments(dictionary, array(length))
    queries = _explode_segments(
        df.select("text").distinct(), sequence(greatest(length - 1, lit(0)), length + 1)
    )
    blocking_keys = materialize(queries.select("outside").distinct())
    entries = materialize(
        join_dimension(entries, blocking_keys, ["outside"], "left_semi")
    )
    queries = join_dimension(
        queries, entries.select("outside").distinct(), ["outside"], "left_semi"
    )

    deletion_index = (
        _explode_positions(entries)
        .groupBy("place", "rest")
        .agg(F.min("entry").alias("entry"))
    )
    matches = _build_probe_keys(_explode_positions(queries)).join(
        deletion_index, ["place", "rest"]
    )
    return (
        matches.groupBy("text")
        .agg(F.min(struct("distance", "entry")).alias("best"))
        .select("text", "best.*")
    )


def _build_probe_keys(queries: DataFrame) -> DataFrame:
    """Build the join key for entries of the given ``length`` that differ from the query only at ``place``.

    For an insertion, the query's deletion variant equals the full entry. For a deletion, the full query equals
    the entry's deletion variant. For a substitution, both have the same deletion variant.
    """
    length_diff = F.length("text") - col("length")
    return queries.select(
        "text",
        (col("place") != _NO_EDIT_POSITION).cast("bigint").alias("distance"),
        when(length_diff > 0, _NO_EDIT_POSITION).otherwise(col("place")).alias("place"),
        when(length_diff < 0, col("text")).otherwise(col("rest")).alias("rest"),
    )


def _explode_segments(df: DataFrame, entry_lengths: Column) -> DataFrame:
    """Explode to one row per entry ``length`` and segment, with a hash of the text ``outside`` that segment."""
    length = col("length")
    segment = col("segment")
    start, end = (
        floor(length * boundary / _NUM_SEGMENTS).cast("int")
        for boundary in (segment, segment + 1)
    )
    blocking_key = xxhash64(
        length, segment, left("text", start), right("text", length - end)
    )
    return (
        df.withColumn("length", explode(entry_lengths))
        .withColumn("segment", explode(sequence(lit(0), lit(_NUM_SEGMENTS - 1))))
        .select(
            *df.columns,
            "length",
            start.alias("start"),
            end.alias("end"),
            blocking_key.alias("outside"),
        )
    )


def _explode_positions(segments: DataFrame) -> DataFrame:
    """Explode to one row per segment position (``place``), with the text minus that character (``rest``)."""
    text, position = col("text"), col("place")
    variant = when(position == _NO_EDIT_POSITION, text).otherwise(
        overlay(text, lit(""), position + 1, lit(1))
    )
    positions = array_prepend(sequence("start", "end"), _NO_EDIT_POSITION)
    return segments.withColumn("place", explode(positions)).withColumn("rest", variant)
