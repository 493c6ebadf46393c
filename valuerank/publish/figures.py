"""Per-model metrics shared by the outputs of a job."""

from __future__ import annotations

from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from valuerank.functions.market import CATEGORIES, TIER_BOUNDS, Categories, TierBounds
from valuerank.functions.numbers import stable_mean
from valuerank.plans import metrics
from valuerank.plans.metrics import COST, SCORE, SPEED, SUMMARY_COLUMNS
from valuerank.schema import BENCHMARK_NAMES
from valuerank.scratch import materialize
from valuerank.sources.tables import Tables


class Figures:
    """Per-model metrics for a snapshot of the tables, computed in one pass and materialized on first access."""

    def __init__(
        self,
        tables: Tables,
        categories: Categories = CATEGORIES,
        tier_bounds: TierBounds = TIER_BOUNDS,
    ) -> None:
        self.tables = tables
        self.categories = categories
        self.tier_bounds = tier_bounds
        self._written: DataFrame | None = None
        self._lock = Lock()

    @property
    def rated(self) -> DataFrame:
        return metrics.with_value(self._scored_models().filter(isnotnull(COST))).select(
            *SUMMARY_COLUMNS
        )

    @property
    def by_category(self) -> DataFrame:
        return metrics.explode_category_means(
            self._scored_models().select("model_id", "provider", "model_name", "means")
        )

    @property
    def matrix(self) -> DataFrame:
        return self._scored_models().select(
            "model_id", *map(str.lower, BENCHMARK_NAMES), "provider"
        )

    def _scored_models(self) -> DataFrame:
        with self._lock:
            if self._written is None:
                scores = self.tables.benchmarks.groupBy("model_id").agg(
                    stable_mean("score").alias(SCORE),
                    metrics.category_means(self.categories),
                    *metrics.latest_scores(),
                )
                models = self.tables.models.select(
                    "model_id", "provider", "model_name", SPEED
                )
                costs = metrics.current_prices(self.tables.pricing).select(
                    "model_id", COST
                )
                self._written = materialize(
                    scores.join(models, "model_id").join(costs, "model_id", "left")
                )
            return self._written
