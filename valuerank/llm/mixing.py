"""Mix the sources of a corpus according to target weights.

Each source gets a word budget, filled first by full epochs over the source and then by weighted sampling without
replacement (Efraimidis and Spirakis, 2006). Each document gets an exponentially distributed key divided by its
quality, and documents are selected in key order until their cumulative word count reaches the remaining budget.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    length,
    lit,
    log,
    log2,
    nanvl,
    regexp_count,
    regexp_replace,
    sequence,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from valuerank.functions.columns import number_array
from valuerank.llm.tables import pack_rows, read_corpus_table, unpack_rows
from valuerank.operators.joins import join_dimension
from valuerank.operators.ranking import with_row_number
from valuerank.scratch import Workspace, materialize
from valuerank.session import parallelism

_MIN_QUALITY = 1e-9
_MAX_QUALITY = 1e9


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word contribution to a corpus-sized mix, with round-robin source weights of 1, 2, 3."""
    documents = read_corpus_table(spark, data_dir, "documents")
    planned = plan_mix(documents, assign_round_robin_weights(documents))
    return planned.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def assign_round_robin_weights(
    documents: DataFrame, weights: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign ``weights`` round-robin to the sources in code point order, nulls last."""
    sources = with_row_number(
        documents.select("source").distinct(), [asc_nulls_last("source")], "place"
    )
    weight_index = ((col("place") - 1) % len(weights)).cast("int")
    return sources.select("source", number_array(weights)[weight_index].alias("weight"))


def prose_ratio(text: Column | str = "text") -> Column:
    """Return the fraction of characters that are letters or whitespace, as a cheap quality score."""
    return 1 - try_divide(length(regexp_replace(text, r"[\p{L}\s]+", "")), length(text))


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    quality: Column | None = None,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add each document's word count (``size``), number of ``copies`` in the mix and words contributed (``taken``).

    The total budget is ``share`` times the corpus word count, split by ``weights`` (source, weight). Each ``target``
    is capped at ``max_epochs`` times ``source_size``, with the excess going to other sources. Documents are never
    truncated, so a source misses its target by at most half a document. ``quality`` defaults to ``prose_ratio``.

    Null is treated as a regular source. Sources without a positive weight and texts that are null or have no words
    get no copies. Documents with null or zero quality are sampled last. Duplicate rows all count and are sampled
    together. New columns overwrite any with the same name. The result is independent of input partitioning and order.
    """
    size = (
        regexp_count(coalesce("text", lit("")), lit(r"[^\x20\x09-\x0D]+"))
        .cast("bigint")
        .alias("size")
    )
    key = _sampling_key(prose_ratio() if quality is None else quality, seed).alias(
        "key"
    )
    with Workspace(documents.sparkSession) as workspace:
        sampling_keys = workspace.save(documents.select("source", size, key))
        source_sizes = sampling_keys.groupBy("source").agg(
            F.sum("size").alias("source_size")
        )
        source_weights = weights.groupBy(col("source").alias("weighed")).agg(
            F.max(_clip_lower("weight", 0)).alias("weight")
        )
        sources = source_sizes.join(
            source_weights, col("source").eqNullSafe(col("weighed")), "left"
        ).fillna({"weight": 0})
        targets = _with_word_budgets(
            workspace.save(sources.drop("weighed")), share, max_epochs
        )
        source_plans = materialize(
            join_dimension(
                targets,
                _find_sampling_cutoffs(sampling_keys, targets, workspace),
                ["source"],
                "left",
            )
        )

    is_sampled = expr("key < last_key OR (key = last_key AND takes_last)")
    copies = when(
        col("size") > 0, col("epochs") + when(is_sampled, 1).otherwise(0)
    ).otherwise(0)
    output_cols = {name: col(name) for name in ("size", "source_size", "target")}
    planned = join_dimension(
        pack_rows(documents, "source", size, key), source_plans, ["source"]
    )
    return unpack_rows(
        planned, {**output_cols, "copies": copies, "taken": copies * col("size")}
    )


def explode_epochs(planned: DataFrame) -> DataFrame:
    """Build the mix by repeating each ``plan_mix`` row ``copies`` times, with a one-based ``epoch`` number."""
    return planned.filter("copies > 0").withColumn(
        "epoch", explode(sequence(lit(1), "copies"))
    )


def _clip_lower(value: Column | str, lower_bound: float) -> Column:
    return greatest(nanvl(value, lit(0.0)), lit(float(lower_bound)))


def _sampling_key(quality: Column, seed: int) -> Column:
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 12) + 0.5
    ) / 2**52
    return -log(uniform) / least(
        _clip_lower(quality.cast("double"), _MIN_QUALITY), lit(_MAX_QUALITY)
    )


def _with_word_budgets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Allocate word budgets by weight, iteratively redistributing the excess from capped to uncapped sources."""
    size = col("source_size")
    weight = col("weight")
    max_words = size * max_epochs
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight > max_words
        remaining_budget = F.sum(size) * share - F.sum(
            when(is_capped, max_words).otherwise(0)
        )
        next_words_per_weight = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            break
        words_per_weight = next_words_per_weight
    target = least(weight * words_per_weight, max_words.cast("double"))
    epochs = floor(target / greatest(size, lit(1)))
    remainder = target - epochs * size
    return sources.select(
        "source",
        size,
        target.alias("target"),
        epochs.alias("epochs"),
        remainder.alias("rest"),
    )


def _find_sampling_cutoffs(
    sampling_keys: DataFrame, targets: DataFrame, workspace: Workspace
) -> DataFrame:
    """Find the sampling key at which each source's cumulative word count exceeds its remaining budget.

    The cumulative sum is computed first over narrow key buckets, then over the individual keys in the bucket that
    contains the cutoff. This avoids sorting an entire source in one task.
    """
    bucketed = sampling_keys.withColumn(
        "slice", floor(log2("key") * parallelism(sampling_keys.sparkSession))
    )
    bucket_sizes = bucketed.groupBy("source", "slice").agg(F.sum("size").alias("size"))
    budgets = join_dimension(
        workspace.save(bucket_sizes), targets.select("source", "rest"), ["source"]
    )
    cutoff_bucket_rows = join_dimension(
        bucketed,
        workspace.save(_filter_cutoff_rows(budgets, "slice").drop("size")),
        ["source", "slice"],
    )
    cutoffs = _filter_cutoff_rows(
        cutoff_bucket_rows.groupBy("source", "rest", "key").agg(
            F.sum("size").alias("size")
        ),
        "key",
    )
    include_cutoff = 2 * col("rest") >= col("size")
    return workspace.save(
        cutoffs.select(
            "source", col("key").alias("last_key"), include_cutoff.alias("takes_last")
        )
    )


def _filter_cutoff_rows(df: DataFrame, order_col: str) -> DataFrame:
    preceding_words = F.sum("size").over(
        Window.partitionBy("source").orderBy(order_col)
    ) - col("size")
    return df.withColumn("rest", col("rest") - preceding_words).filter(
        "rest >= 0 AND rest < size"
    )
