"""Stability of the value ranking, estimated by bootstrap resampling of the scores.

Each replicate resamples the whole score table with replacement and recomputes every value; prices stay fixed.
A model with no sampled scores is excluded from that replicate. All replicates run together as one job.
"""

from __future__ import annotations

import math
import statistics
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    isnotnull,
    lit,
    monotonically_increasing_id,
    percentile,
    rint,
    stddev_samp,
    transform,
)

from valuerank.functions.numbers import COMPARISON_PLACES, round_for_comparison
from valuerank.operators.column_ranks import rank_correlations, rank_quantiles
from valuerank.operators.ranking import with_average_rank, with_rank
from valuerank.operators.resampling import PoissonResampler, Resampler
from valuerank.operators.slicing import cut_points
from valuerank.plans.metrics import COST, VALUE, rated_models
from valuerank.schema import BENCHMARKS
from valuerank.scratch import materialize
from valuerank.session import run_concurrently
from valuerank.sources.tables import Tables, read_table, read_tables

REPLICATES = 200
MAX_MODELS_PER_SLICE = 1_000_000

_PERCENTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


class ValueBootstrap:
    """Bootstrap analysis of the value ranking of paid, rated models.

    With ``poisson``, each score gets an independent Poisson(1) weight, so a replicate's sample size only
    approximates the table's row count. A seed of None gives different samples on every run.
    """

    def __init__(
        self, tables: Tables, seed: int | None = 0, poisson: bool = False
    ) -> None:
        scores = tables.benchmarks.select("model_id", "score")
        paid = rated_models(tables).filter(isnotnull(VALUE))

        def build_resampler() -> Resampler | PoissonResampler:
            if poisson:
                return PoissonResampler(tables.benchmarks, BENCHMARKS.key, seed)
            return Resampler(scores, scores.columns, seed)

        self._resampler, self._baseline = run_concurrently(
            scores.sparkSession,
            build_resampler,
            lambda: materialize(
                paid.select("model_id", COST, round_for_comparison(VALUE).alias(VALUE))
            ),
        )
        self._model_count = self._baseline.count()

    def correlations(self, count: int = REPLICATES, first: int = 1) -> DataFrame:
        """Return each replicate's model count and the Spearman correlation of its values with the baseline.

        ``draw_count`` equals the table's row count by construction, and is null with Poisson weights.
        """
        correlations = rank_correlations(
            self._values(self._tagged_by_position, first, count), self._cuts
        )
        replicate_ids = self._baseline.sparkSession.range(count, numPartitions=1).toDF(
            "column"
        )
        return replicate_ids.join(correlations, "column", "left").select(
            (col("column") + first).alias("replicate"),
            lit(self._resampler.draw_count).cast("bigint").alias("draw_count"),
            coalesce("cells", lit(0)).alias("model_count"),
            col("correlation").alias("spearman"),
        )

    def rank_intervals(self, count: int = REPLICATES) -> DataFrame:
        """Return each model's baseline rank and its rank percentiles across the replicates that include it."""
        baseline = with_rank(self._baseline, VALUE, "value_rank")
        baseline = materialize(
            baseline.withColumn("tag", monotonically_increasing_id())
        )
        quantiles = {
            f"rank_{name}": quantile for name, quantile in _PERCENTILES.items()
        }
        intervals = rank_quantiles(
            self._values(baseline, 1, count), self._cuts, quantiles
        )
        return baseline.join(intervals, "tag", "left").select(
            "model_id",
            "value_rank",
            coalesce("cells", lit(0)).alias("replicate_count"),
            *quantiles,
        )

    def until_stable(
        self, batch_size: int = 20, max_std_error: float = 1e-4, limit: int = REPLICATES
    ) -> DataFrame:
        """Run replicates in batches until the mean correlation converges or ``limit`` replicates have run.

        The mean has converged when its standard error is at most ``max_std_error``.
        """
        correlations, progress = [], []
        for round_no, completed in enumerate(range(0, limit, batch_size), 1):
            count = min(batch_size, limit - completed)
            batch_rows = (
                self.correlations(count, first=completed + 1)
                .select("spearman")
                .dropna()
                .collect()
            )
            correlations += [row.spearman for row in batch_rows]
            sample_size = len(correlations)
            mean = statistics.fmean(correlations) if sample_size else None
            std_error = (
                statistics.stdev(correlations) / math.sqrt(sample_size)
                if sample_size > 1
                else None
            )
            converged = std_error is not None and std_error <= max_std_error
            progress.append((round_no, completed + count, mean, std_error, converged))
            if converged:
                break
        schema = "round_no bigint, n_boot bigint, mean_spearman double, std_error double, converged boolean"
        return self._baseline.sparkSession.createDataFrame(progress, schema)

    @cached_property
    def _tagged_by_position(self) -> DataFrame:
        """The baseline with a ``tag`` column holding the centered average rank, doubled to make it an integer."""
        tag = (2 * col("position") - (self._model_count + 1)).cast("bigint")
        return materialize(
            with_average_rank(self._baseline, VALUE, "position").withColumn("tag", tag)
        )

    @cached_property
    def _cuts(self) -> list[float]:
        """Range partition boundaries for replicates too large for one task, estimated from the first replicate."""
        if self._model_count <= MAX_MODELS_PER_SLICE:
            return []
        first_replicate = materialize(
            self._values(self._baseline, 1, 1).select(col("values")[0].alias(VALUE))
        )
        return cut_points(
            first_replicate,
            col(VALUE),
            math.ceil(self._model_count / MAX_MODELS_PER_SLICE),
        )

    def _values(self, baseline: DataFrame, first: int, count: int) -> DataFrame:
        """Add a ``values`` array with each model's value in ``count`` replicates.

        Values are scaled by ``10**COMPARISON_PLACES`` and rounded to the nearest integer.
        """
        if count < 1:
            raise ValueError(f"A bootstrap needs at least one replicate, not {count}.")
        means = self._resampler.group_means(
            "model_id", "score", range(first, first + count)
        )
        values = transform(
            "means", lambda mean: rint(mean / col(COST) * 10.0**COMPARISON_PLACES)
        )
        return means.join(baseline, "model_id").withColumn("values", values)


def summarize_correlations(correlations: DataFrame) -> DataFrame:
    """Aggregate all replicates into one summary row. Null correlations count only toward ``n_boot``."""
    return correlations.agg(
        F.count("*").alias("n_boot"),
        avg("spearman").alias("mean_spearman"),
        stddev_samp("spearman").alias("std_spearman"),
        *(
            percentile("spearman", quantile).alias(name)
            for name, quantile in _PERCENTILES.items()
        ),
    )


def bootstrap_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each score is drawn in one seeded bootstrap sample of the same size as the table."""
    scores = read_table(spark, data_dir, "benchmarks").select("id", "model_id")
    return Resampler(scores, ["id"], seed=0).times_drawn()


def bootstrap_rank_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Spearman correlation between resampled and baseline value scores for each of 200 replicates."""
    return ValueBootstrap(read_tables(spark, data_dir)).correlations()


def bootstrap_rank_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a bootstrap confidence interval for each model's value rank."""
    return ValueBootstrap(read_tables(spark, data_dir)).rank_intervals()


def poisson_bootstrap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the stability of the value ranking across 200 Poisson bootstrap replicates."""
    return summarize_correlations(
        ValueBootstrap(read_tables(spark, data_dir), poisson=True).correlations()
    )


def bootstrap_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stability estimate after each batch of 20 replicates, stopping early on convergence."""
    return ValueBootstrap(read_tables(spark, data_dir)).until_stable()
