"""Export a named result as sorted CSV to a stable path for downstream tools."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from valuerank.errors import ReportError
from valuerank.operators.ranking import with_row_number
from valuerank.operators.selection import union_all
from valuerank.plans.charts import select_category_leaders
from valuerank.plans.prices import list_costs_over_time
from valuerank.plans.stability import ValueBootstrap, summarize_correlations
from valuerank.publish.figures import Figures
from valuerank.publish.reports import REPORTS, sort_report
from valuerank.scratch import scratch_path
from valuerank.session import map_concurrently
from valuerank.sources.csv import read_csv, write_csv
from valuerank.sources.files import Location
from valuerank.sources.tables import read_tables

RESULTS: dict[str, Callable[[Figures], DataFrame]] = {
    **REPORTS,
    "model_summary": lambda metrics: metrics.rated,
    "benchmark_matrix": lambda metrics: metrics.matrix,
    "price_timeline": lambda metrics: list_costs_over_time(
        metrics.tables.pricing, metrics.tables.models
    ),
    "category_top3": lambda metrics: select_category_leaders(metrics.by_category),
    "bootstrap_report": lambda metrics: summarize_correlations(
        ValueBootstrap(metrics.tables).correlations()
    ),
}


def export_result(metrics: Figures, name: str, output_dir: str) -> DataFrame:
    """Write a full result to the directory ``output_dir/name``, replacing any previous export, and read it back.

    Every file has a header. Reading the files in name order yields the records in the report's sort order.
    """
    if name not in RESULTS:
        raise ReportError(
            f"There is no result named {name}. Choose from: {', '.join(RESULTS)}."
        )
    result = sort_report(RESULTS[name](metrics), name, metrics.categories)
    target_dir = Location(result.sparkSession, output_dir) / name
    staging_dir = target_dir.staging_folder()
    write_csv(result, str(staging_dir))
    staging_dir.take_place_of(target_dir)
    return read_csv(
        result.sparkSession, str(target_dir), result.schema.toNullable().toDDL()
    )


def with_file_order_position(df: DataFrame) -> DataFrame:
    """Add a ``position`` column ordered by file name, then row order. ``df`` must be read directly from CSV files."""
    order_columns = {
        "_file": col("_metadata.file_name"),
        "_place": monotonically_increasing_id(),
    }
    return with_row_number(
        df.withColumns(order_columns), list(order_columns), "position"
    ).drop(*order_columns)


def ordered_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the value ranking, model summary and category leaders, and return their records numbered in file order."""
    metrics = Figures(read_tables(spark, data_dir))
    output_dir = scratch_path(spark, "export")
    metric_cols = {
        "value_score_ranking": "value_score",
        "model_summary": "value_score",
        "category_top3": "score",
    }

    def export_report(name: str) -> DataFrame:
        df = export_result(metrics, name, output_dir)
        records = with_file_order_position(
            df.select("model_id", "provider", col(metric_cols[name]).alias("figure"))
        )
        return records.select(
            lit(name).alias("report"), "position", "model_id", "provider", "figure"
        )

    return union_all(map_concurrently(spark, metric_cols, export_report).values())
