"""Adjust model scores for benchmark difficulty and source bias.

Ridge regression decomposes a score's residual from its benchmark's mean into the model's *ability* and the
source's *bias*. Abilities have a closed form given the biases, which leaves one linear equation per source.
The system is solved by preconditioned conjugate gradients, with every vector stored in a DataFrame. A *link*
aggregates the scores that one source reported for one model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from valuerank.errors import ValueRankError
from valuerank.operators.joins import join_dimension
from valuerank.plans.metrics import SCORE
from valuerank.scratch import materialize
from valuerank.sources.tables import read_table

# Ridge penalties: each estimate is shrunk towards 0 by this many pseudo-observations.
MODEL_PRIOR = 1
SOURCE_PRIOR = 10

_MAX_STEPS = 500


class ScoreAdjustment:
    """Abilities and biases fitted to a score table, each within ``tolerance`` points of the exact solution."""

    def __init__(self, benchmarks: DataFrame, tolerance: float = 1e-3) -> None:
        score_aggs = count("*").alias("scores"), F.sum("score").alias("total")
        benchmark_stats = (
            benchmarks.groupBy("benchmark_name").agg(*score_aggs).collect()
        )
        self._overall_mean = sum(row.total for row in benchmark_stats) / max(
            sum(row.scores for row in benchmark_stats), 1
        )
        benchmark_means = (
            when(col("benchmark_name") == row.benchmark_name, row.total / row.scores)
            for row in benchmark_stats
        )
        residual = F.sum(col("score") - coalesce(*benchmark_means, lit(0.0))).alias(
            "residual"
        )
        links = materialize(
            benchmarks.groupBy("model_id", "source_url").agg(*score_aggs, residual)
        )
        # Cache the links partitioned by model, so iterations avoid shuffling them when the sources can be broadcast.
        self._links = (
            links.repartition("model_id").sortWithinPartitions("model_id").persist()
        )
        try:
            self._sources = self._solve(tolerance)
        finally:
            self._links.unpersist()

    def model_scores(self) -> DataFrame:
        """Return each model's unadjusted mean score and its adjusted score (the overall mean plus its ability)."""
        ability = F.sum(col("residual") - col("scores") * col("bias")) / (
            F.sum("scores") + MODEL_PRIOR
        )
        return (
            self._links_with(self._sources, "bias")
            .groupBy("model_id")
            .agg(
                F.sum("scores").alias("score_count"),
                (F.sum("total") / F.sum("scores")).alias(SCORE),
                (ability + self._overall_mean).alias("adjusted_score"),
            )
        )

    def source_biases(self) -> DataFrame:
        """Return each source's bias: how many points it reports above what the same models score elsewhere."""
        return self._sources.select("source_url", "score_count", "bias")

    def _solve(self, tolerance: float) -> DataFrame:
        cg_residual = col("gap")
        direction = col("direction")
        matvec = col("effect")
        preconditioned_residual = cg_residual / col("diagonal")
        sources = materialize(
            self._equations().withColumns({"bias": lit(0.0), "direction": lit(0.0)})
        )
        previous_sq_norm = float("inf")
        for _ in range(_MAX_STEPS):
            # The error in any bias is bounded by the largest ratio of an equation's absolute residual to its row sum.
            error_bound, sq_norm = sources.agg(
                F.max(F.abs(cg_residual) / col("row_sum")),
                F.sum(cg_residual * preconditioned_residual),
            ).first()
            if error_bound is None or error_bound <= tolerance:
                return sources
            sources = sources.withColumn(
                "direction",
                preconditioned_residual + direction * (sq_norm / previous_sq_norm),
            )
            sources = materialize(self._with_effect(sources))
            step_size = sq_norm / sources.agg(F.sum(direction * matvec)).first()[0]
            updates = {
                "bias": col("bias") + step_size * direction,
                "gap": cg_residual - step_size * matvec,
            }
            sources = sources.withColumns(updates).drop("effect")
            previous_sq_norm = sq_norm
        raise ValueRankError(f"The source biases did not settle in {_MAX_STEPS} steps.")

    def _equations(self) -> DataFrame:
        """Return the diagonal entry, row sum and residual at zero bias (``gap``) of each source's equation."""
        score_count = col("scores")
        return (
            self._links.withColumns(
                {
                    "gap": _residual_after_ability(col("residual")),
                    "row_sum": _residual_after_ability(score_count),
                    "diagonal": score_count * (1 - _link_weight()),
                }
            )
            .groupBy("source_url")
            .agg(
                F.sum(score_count).alias("score_count"),
                F.sum("gap").alias("gap"),
                (F.sum("row_sum") + SOURCE_PRIOR).alias("row_sum"),
                (F.sum("diagonal") + SOURCE_PRIOR).alias("diagonal"),
            )
        )

    def _with_effect(self, sources: DataFrame) -> DataFrame:
        """Add ``effect``, the matrix-vector product of the system matrix and the search ``direction``."""
        unregularized_matvec = (
            self._links_with(sources, "direction")
            .withColumn(
                "effect", _residual_after_ability(col("scores") * col("direction"))
            )
            .groupBy("source_url")
            .agg(F.sum("effect").alias("effect"))
        )
        matvec = col("effect") + SOURCE_PRIOR * col("direction")
        return sources.join(unregularized_matvec, "source_url").withColumn(
            "effect", matvec
        )

    def _links_with(self, sources: DataFrame, column: str) -> DataFrame:
        return join_dimension(
            self._links, sources.select("source_url", column), ["source_url"]
        )


def _link_weight() -> Column:
    """Return a link's weight in its model's ability. A model has at most one link per benchmark and day."""
    return col("scores") / (
        F.sum("scores").over(Window.partitionBy("model_id")) + MODEL_PRIOR
    )


def _residual_after_ability(link_total: Column) -> Column:
    """Return ``link_total`` minus the part explained by the model's ability."""
    return link_total - _link_weight() * F.sum(link_total).over(
        Window.partitionBy("model_id")
    )


def adjusted_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's score, adjusted for benchmark difficulty and source bias."""
    return ScoreAdjustment(read_table(spark, data_dir, "benchmarks")).model_scores()


def source_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many points each source reports above or below other sources for the same models."""
    return ScoreAdjustment(read_table(spark, data_dir, "benchmarks")).source_biases()
