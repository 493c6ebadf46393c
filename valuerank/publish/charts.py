"""Write the comparison chart datasets and their provider legends."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit

from valuerank.operators.ranking import with_row_number
from valuerank.operators.selection import union_all
from valuerank.plans import charts
from valuerank.publish.figures import Figures
from valuerank.session import map_concurrently
from valuerank.sources.store import Draft, Version
from valuerank.sources.tables import read_tables, create_temp_store

logger = logging.getLogger(__name__)

LEGENDS = "legends"


class Chart(NamedTuple):
    dataset: str
    build: Callable[[Figures], DataFrame]


CHARTS = {
    "01": Chart(
        "provider_value_mean", lambda metrics: charts.build_provider_bars(metrics.rated)
    ),
    "02": Chart(
        "speed_cost_points", lambda metrics: charts.build_scatter(metrics.rated)
    ),
    "03": Chart(
        "value_score_bars", lambda metrics: charts.build_value_bars(metrics.rated)
    ),
    "04": Chart("heatmap_cells", lambda metrics: charts.build_heatmap(metrics.matrix)),
    "05": Chart(
        "category_podium", lambda metrics: charts.build_podium(metrics.by_category)
    ),
}


def publish_charts(
    metrics: Figures, draft: Draft, chart_ids: Iterable[str] = tuple(CHARTS)
) -> Version:
    """Write the requested chart datasets, leaving the others unchanged. Unknown ids are skipped with a warning.

    The version's manifest lists every dataset; its ``charts_written`` mark lists those written by this run.
    """
    requested_ids = set(chart_ids)
    if unknown_ids := requested_ids - set(CHARTS):
        logger.warning(
            "No chart has the id %s; skipping", ", ".join(sorted(unknown_ids))
        )
    selected = {
        chart_id: chart
        for chart_id, chart in CHARTS.items()
        if chart_id in requested_ids
    }
    map_concurrently(
        draft.spark,
        selected.values(),
        lambda chart: draft.replace(chart.dataset, chart.build(metrics)),
    )
    if selected or LEGENDS not in draft:
        draft.replace(LEGENDS, _build_legends(draft))
    draft.marks["charts_written"] = {
        chart_id: chart.dataset for chart_id, chart in selected.items()
    }
    return draft.publish()


def _build_legends(version: Version) -> DataFrame:
    """Return each provider's alphabetical position and row count within each saved chart."""
    chart_dfs = (
        version.read(chart.dataset).select(lit(chart_id).alias("chart_id"), "provider")
        for chart_id, chart in CHARTS.items()
        if chart.dataset in version
    )
    empty_df = version.spark.range(0).select(
        lit("").alias("chart_id"), lit("").alias("provider")
    )
    entries = (
        union_all([empty_df, *chart_dfs])
        .groupBy("chart_id", "provider")
        .agg(count("*").alias("row_count"))
    )
    numbered = with_row_number(entries, ["chart_id", "provider"], "entry_no")
    chart_offsets = broadcast(
        numbered.groupBy("chart_id").agg(F.min("entry_no").alias("first_no"))
    )
    position = (col("entry_no") - col("first_no") + 1).alias("legend_position")
    return numbered.join(chart_offsets, "chart_id").select(
        "chart_id", "provider", position, "row_count"
    )


def chart_datasets_export(
    spark: SparkSession,
    data_dir: str,
    chart_ids: Iterable[str] = ("01", "02", "03", "04", "05", "06"),
) -> DataFrame:
    """Write the requested chart datasets, skipping unknown ids such as 06, and return their legends."""
    metrics = Figures(read_tables(spark, data_dir))
    return publish_charts(metrics, create_temp_store(spark).draft(), chart_ids).read(
        LEGENDS
    )
