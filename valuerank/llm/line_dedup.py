"""Remove exact and near-duplicate lines across a corpus, using only built-in Spark functions.

This is an exact set-similarity join on the distinct words of each line:

1. Deduplicate identical lines, keeping the first occurrence.
2. Sort words by ascending frequency and build an inverted index on each line's prefix (its rarest words).
3. Use one semi-join to keep the postings with a candidate match under the length, positional and bitmap filters.
4. Verify candidates on their actual words: first against the earliest line indexed under one of their words, which
   resolves large near-duplicate clusters with one check per line, then, if needed, against all earlier candidates.

Word hashes are used only for filtering, so a hash collision never removes a line. The bitmap filter follows
Sandes, Teodoro and Melo, "Bitmap filter: speeding up exact set similarity joins" (2020).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    array_size,
    bit_count,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    contains,
    explode,
    expr,
    floor,
    inline_outer,
    isnotnull,
    lit,
    log2,
    lower,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from valuerank.functions.columns import any_of
from valuerank.llm.jaccard import JaccardThreshold, with_other_prefix
from valuerank.llm.tables import (
    pack_rows,
    read_corpus_table,
    unpack_rows,
    text_variant_key,
)
from valuerank.operators.joins import join_dimension
from valuerank.scratch import Workspace, materialize
from valuerank.session import parallelism, temporary_setting

# All words are counted in a fixed number of hash slots. Any consistent word ordering gives the same matches.
_SLOT_BITS = 18
_SLOTS = 2**_SLOT_BITS

# A word is common if its postings alone could fill much of a task, given that prefixes hold a fifth of the words.
_COMMON_WORD_TASK_FRACTION = 0.05

# Lines with at least this many words use a 128-bit bitmap instead of a 64-bit one.
_WIDE_BITMAP_WORDS = 80

# A posting's join key is its token followed by this many bits for its length bucket.
_LENGTH_BUCKET_BITS = 20

# Lets AQE replace a sort-merge join with a shuffled hash join when all partitions of one side are below this size.
_SHUFFLED_HASH_JOIN_CONF = (
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold",
    "64m",
)

# A task collects lists for up to this many documents in a hash table before falling back to sort-based aggregation.
_SORT_FALLBACK_CONF = (
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold",
    50_000,
)

# Sizes Spark's fast aggregation hash map to fit every slot.
_FAST_HASH_MAP_CONF = "spark.sql.codegen.aggregate.fastHashMap.capacityBit", _SLOT_BITS

# Plans built with ANSI mode off skip overflow checks, which 64-bit sizes and hashes do not need.
_DISABLE_ANSI_CONF = "spark.sql.ansi.enabled", False

_DOCUMENT_KEY = ["variant", "doc_id", "has_id"]
_POSTING_COLUMNS = ("id", "bits", "half_bits", "size_and_position")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with duplicate lines removed, along with the removed line numbers."""
    return remove_repeated_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def remove_repeated_lines(documents: DataFrame, percent: int = 80) -> DataFrame:
    """Remove lines from each ``text`` that are similar to any earlier line, even one that is itself removed.

    Lines are split on line feeds and ordered by ``doc_id`` (nulls first), then position. Two lines are similar if the
    Jaccard similarity of their lower-cased word sets is at least ``percent``. Lines without words are always kept.

    Every row is returned with ``n_lines`` (the original line count) and ``removed_lines`` (zero-based), overwriting
    any columns with those names. A null text stays null and has no lines. Rows with the same id and text are treated
    as one document and get the same result; different texts with the same id are ordered by their hash.
    """
    retained = _retained_line_numbers(
        documents.select(*_document_key_columns(), "text"), JaccardThreshold(percent)
    )

    def get_line(index: Column) -> Column:
        return col("lines")[index]

    indices = sequence(lit(0), array_size("lines") - 1)
    removed = F.filter(
        array_except(indices, coalesce("listed", array())),
        lambda index: get_line(index).rlike(r"\S"),
    )
    deduplicated_text = array_join(
        transform(array_except(indices, "gone"), get_line), "\n"
    )
    # A partition's line numbers are far smaller than its texts, and a hash join avoids sorting the texts.
    joined = pack_rows(documents, *_document_key_columns()).join(
        retained.hint("shuffle_hash"), _DOCUMENT_KEY, "left"
    )
    return unpack_rows(
        joined.select("*", _split_lines("row.text")).withColumn(
            "gone", coalesce(removed, array())
        ),
        {
            "text": when(F.size("gone") > 0, deduplicated_text).otherwise(
                col("row.text")
            ),
            "n_lines": coalesce(array_size("lines"), lit(0)).cast("bigint"),
            "removed_lines": col("gone"),
        },
    )


def _retained_line_numbers(texts: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Return each document's line numbers as ``listed``, excluding exact and near duplicates of earlier lines."""
    spark = texts.sparkSession
    with Workspace(spark) as workspace:
        distinct = workspace.save(_distinct_lines(texts), compressed=False)
        with temporary_setting(spark, *_FAST_HASH_MAP_CONF):
            levels = workspace.save(_frequency_levels(distinct))
        with temporary_setting(spark, *_DISABLE_ANSI_CONF):
            candidates = _find_candidate_postings(
                _build_line_profiles(distinct, levels, threshold), threshold
            )
        candidates = workspace.save(
            candidates.join(distinct.select("id", "place"), "id"), compressed=False
        )
        with temporary_setting(spark, *_SHUFFLED_HASH_JOIN_CONF), temporary_setting(
            spark, *_SORT_FALLBACK_CONF
        ):
            duplicates = _find_duplicate_positions(
                candidates, texts, threshold, workspace
            ).withColumn("goes", lit(True))
            flagged = distinct.select("place").unionByName(
                duplicates, allowMissingColumns=True
            )
            retained = array_except(
                collect_list("line"), collect_list(when(col("goes"), col("line")))
            )
            return materialize(
                _group_by_document(flagged).agg(retained.alias("listed"))
            )


def _document_key_columns() -> list[Column]:
    return [
        text_variant_key(),
        coalesce("doc_id", lit(0)).alias("doc_id"),
        isnotnull("doc_id").alias("has_id"),
    ]


def _split_lines(text_col: str) -> Column:
    """Split text into a ``lines`` array. The generator stops Spark from inlining the split into per-line lambdas."""
    return explode(array(split(text_col, "\n"))).alias("lines")


def _split_words(line: str) -> Column:
    """Split on whitespace, keeping empty strings. Most lines only need the much faster split on a literal space."""
    has_other_whitespace = any_of(
        contains(col(line).cast("binary"), lit(bytes([code]))) for code in b"\t\v\f\r"
    )
    return split(lower(line), when(has_other_whitespace, r"\s").otherwise(" "))


def _words_in_common(line: str, other_line: str) -> Column:
    return array_remove(
        array_intersect(_split_words(line), _split_words(other_line)), ""
    )


def _group_by_document(lines: DataFrame) -> GroupedData:
    """Repartition and group by document. Its lines span partitions, so map-side aggregation would save nothing."""
    return (
        lines.select("*", "place.*")
        .drop("place")
        .repartition(*_DOCUMENT_KEY)
        .groupBy(*_DOCUMENT_KEY)
    )


def _distinct_lines(texts: DataFrame) -> DataFrame:
    """Return each distinct line's ``id``, first occurrence (``place``) and distinct word hashes (``words``)."""
    lines = texts.select(
        *_DOCUMENT_KEY, posexplode(split("text", "\n")).alias("line", "text")
    )
    position = struct("has_id", "doc_id", "variant", "line")
    # The hash comes first so that grouping rarely has to compare texts.
    first_occurrences = lines.groupBy(xxhash64("text"), "text").agg(
        F.min(position).alias("place")
    )
    word_hashes = array_except(
        transform(_split_words("text"), lambda word: xxhash64(word)),
        array(xxhash64(lit(""))),
    )
    # Words are deduplicated on the full 64-bit hash. The filters need only the low 32 bits, which a non-ANSI cast keeps.
    with temporary_setting(texts.sparkSession, *_DISABLE_ANSI_CONF):
        truncated_hashes = word_hashes.cast("array<int>").alias("words")
        return first_occurrences.select(
            monotonically_increasing_id().alias("id"), "place", truncated_hashes
        )


def _build_line_profiles(
    lines: DataFrame, levels: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Compute the word count, bitmap and token ``prefix`` (rarest first) for each line that contains words."""
    size = F.size("words")

    def to_token(word: Column) -> Column:
        # Spark sorts arrays of non-nullable elements without boxing.
        return coalesce(
            shiftleft(col("levels")[word.bitwiseAND(_SLOTS - 1)], 33) + word, lit(0)
        )

    # A scalar subquery sends the fixed-size lookup table to each task once, without inlining it in the plan.
    with_levels = lines.filter(size > 0).withColumn("levels", levels.scalar())
    return with_levels.select(
        "id",
        size.alias("size"),
        _parity_bitmap(lambda word: lit(1)).alias("bits"),
        when(
            size >= _WIDE_BITMAP_WORDS,
            _parity_bitmap(lambda word: shiftrightunsigned(word, 31)),
        ).alias("half_bits"),
        F.slice(
            sort_array(transform("words", to_token)), 1, threshold.prefix_length(size)
        ).alias("prefix"),
    )


def _frequency_levels(lines: DataFrame) -> DataFrame:
    """Return one row of ``levels``: each slot's log frequency, offset so that only common words are positive."""
    spark = lines.sparkSession
    words = lines.coalesce(spark.sparkContext.defaultParallelism).select(
        explode("words").alias("word")
    )
    observed_counts = words.groupBy(
        col("word").bitwiseAND(_SLOTS - 1).alias("slot")
    ).count()
    pseudocounts = spark.range(_SLOTS, numPartitions=1).select("id", lit(1))
    counts = (
        observed_counts.union(pseudocounts)
        .groupBy("slot")
        .agg(F.sum("count").alias("count"))
    )
    common_threshold = 1 + _COMMON_WORD_TASK_FRACTION * (
        F.sum("count") - _SLOTS
    ) / parallelism(spark)
    table = counts.agg(
        sort_array(collect_list(struct("slot", "count"))).alias("slots"),
        common_threshold.alias("common"),
    )
    levels = transform(
        "slots", lambda slot: ceil(8 * log2(slot["count"] / col("common")))
    )
    return table.select(levels.alias("levels"))


def _parity_bitmap(is_included: Callable[[Column], Column]) -> Column:
    """Build a 64-bit bitmap in which a bit is set if an odd number of the included words hash to it."""

    def toggle_bit(bits: Column, word: Column) -> Column:
        return bits.bitwiseXOR(
            call_function("shiftleft", is_included(word).cast("bigint"), word)
        )

    return aggregate("words", lit(0).cast("bigint"), toggle_bit)


def _is_candidate_pair(
    threshold: JaccardThreshold, left_prefix: str = "", right_prefix: str = "other_"
) -> Column:
    """Check whether two postings pass all filters. Each differing bitmap bit implies a word found in only one line."""
    (size, position), (other_size, other_position) = _unpack_size_and_position(
        left_prefix
    ), _unpack_size_and_position(right_prefix)
    bits_xor, half_bits_xor = (
        col(left_prefix + name).bitwiseXOR(col(right_prefix + name))
        for name in ("bits", "half_bits")
    )
    wide_hamming_distance = coalesce(
        bit_count(half_bits_xor) + bit_count(bits_xor.bitwiseXOR(half_bits_xor)), lit(0)
    )
    return (
        threshold.differences_allow(bit_count(bits_xor), size, other_size)
        & threshold.lengths_allow(size, other_size)
        & threshold.positions_allow(size, position, other_size, other_position)
        & threshold.differences_allow(wide_hamming_distance, size, other_size)
    )


def _unpack_size_and_position(col_prefix: str = "") -> tuple[Column, Column]:
    """Unpack the line size and prefix position, which share one integer to keep the large postings table compact."""
    packed = col(col_prefix + "size_and_position")
    return shiftright(packed, 32), packed.bitwiseAND(2**32 - 1)


def _find_candidate_postings(
    profiles: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Return the postings that may match another line.

    Postings for rare words are joined within power-of-two length buckets. A line that could match longer lines in
    the next bucket is also indexed there, using the shorter prefix those matches need. Postings for common words
    are salted across all buckets and bypass the filters to avoid skew.
    """
    size, token = col("size"), col("token")
    own_bucket, last_bucket = (
        floor(log2(length + 0.01))
        for length in (size, size * (100 / threshold.percent))
    )
    short_prefix = F.slice(
        "prefix", 1, threshold.prefix_length_for(size, F.pow(2, "lane").cast("bigint"))
    )
    indexed_prefix = when(col("lane") == own_bucket, col("prefix")).otherwise(
        short_prefix
    )
    bucket = when(token < 0, col("lane")).otherwise(
        pmod(F.hash("id"), lit(2**_LENGTH_BUCKET_BITS))
    )
    postings = (
        profiles.withColumn("lane", explode(sequence(own_bucket, last_bucket)))
        .select("*", posexplode(indexed_prefix).alias("position", "token"))
        .withColumn(
            "size_and_position", shiftleft(size.cast("bigint"), 32) + col("position")
        )
        # A single join key enables radix sort. The columns must be non-nullable for both sides to reuse one shuffle.
        .select(
            *_POSTING_COLUMNS,
            (shiftleft(token, _LENGTH_BUCKET_BITS) + bucket).alias("key"),
        )
        .fillna(0, ["id", "bits", "size_and_position", "key"])
    )
    is_candidate = expr("own.key >= 0") | (
        _is_candidate_pair(threshold, "own.", "other.") & expr("own.id != other.id")
    )
    candidates = postings.alias("own").join(
        postings.alias("other"), expr("own.key = other.key") & is_candidate, "left_semi"
    )
    return candidates.select(
        *_POSTING_COLUMNS, shiftright("key", _LENGTH_BUCKET_BITS).alias("token")
    )


def _find_duplicate_positions(
    candidates: DataFrame,
    texts: DataFrame,
    threshold: JaccardThreshold,
    workspace: Workspace,
) -> DataFrame:
    """Return the position (``place``) of every candidate line that is similar to an earlier line."""
    positions = workspace.save(
        candidates.select(
            "id", _unpack_size_and_position()[0].alias("size"), "place"
        ).distinct()
    )
    by_document = _group_by_document(positions).agg(
        collect_list(struct("id", "size", "line")).alias("listed")
    )
    candidate_texts = texts.join(
        by_document.hint("shuffle_hash"), _DOCUMENT_KEY
    ).dropDuplicates(_DOCUMENT_KEY)
    entries_with_text = transform(
        "listed", lambda entry: entry.withField("elements", col("lines")[entry.line])
    )
    lines = candidate_texts.select("listed", _split_lines("text")).select(
        inline_outer(entries_with_text)
    )
    lines = workspace.save(lines.drop("line"), compressed=False)

    is_candidate = _is_candidate_pair(threshold) & (col("other_place") < col("place"))
    earliest = (
        candidates.groupBy("token")
        .agg(min_by(struct("*"), "place").alias("leader"))
        .select("leader.*")
    )
    earliest_pairs = join_dimension(
        candidates,
        workspace.save(with_other_prefix(earliest, "token"), compressed=False),
        ["token"],
    ).filter(is_candidate)
    closest_pairs = earliest_pairs.groupBy("id").agg(
        min_by("other_id", expr("bit_count(bits ^ other_bits)")).alias("other_id")
    )
    first_pass_matches = workspace.save(
        threshold.verify(workspace.save(closest_pairs), lines, _words_in_common)
    )

    unmatched = workspace.save(
        candidates.join(first_pass_matches, "id", "left_anti"), compressed=False
    )
    pairs = (
        join_dimension(with_other_prefix(candidates, "token"), unmatched, ["token"])
        .filter(is_candidate)
        .select("id", "other_id")
    )
    matches = first_pass_matches.union(
        threshold.verify(workspace.save(pairs.distinct()), lines, _words_in_common)
    )
    return positions.join(matches, "id", "left_semi").select("place")
