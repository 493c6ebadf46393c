"""Export the six reports for the website.

Each section is a directory of JSON Lines files with rows of the form ``{"position": 1, "record": {...}}``. The
position lets readers restore a section's sort order even though it is written by multiple tasks.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    isnull,
    lit,
    map_values,
    size,
    struct,
    when,
)

from valuerank.functions.numbers import is_finite
from valuerank.operators.ranking import with_rank_and_position, with_row_number
from valuerank.operators.selection import union_all
from valuerank.publish.figures import Figures
from valuerank.publish.reports import RANKINGS, REPORTS, report_sort_order
from valuerank.session import map_concurrently
from valuerank.sources.store import Draft, Version
from valuerank.sources.tables import read_tables, create_temp_store


def publish_site(
    metrics: Figures, draft: Draft, saved_reports: Version | None = None
) -> Version:
    """Overwrite the site export with one section per report. Nulls are written explicitly and dates use ISO format.

    Reports are read from ``saved_reports`` if provided, and computed from ``metrics`` otherwise.
    """

    def build_numbered_report(name: str) -> DataFrame:
        sort_keys = report_sort_order(name, metrics.categories)
        if saved_reports is not None:
            return with_row_number(saved_reports.read(name), sort_keys, "position")
        if name not in RANKINGS:
            return with_row_number(REPORTS[name](metrics), sort_keys, "position")
        *group_keys, _, tiebreaker = sort_keys
        return REPORTS[name](
            metrics, partial(with_rank_and_position, groups=group_keys, ties=tiebreaker)
        )

    def write_section(name: str) -> None:
        section = build_numbered_report(name)
        record = struct(
            *(
                _json_value(column, sql_type)
                for column, sql_type in section.drop("position").dtypes
            )
        )
        draft.replace(name, section.select("position", record.alias("record")), "json")

    map_concurrently(draft.spark, REPORTS, write_section)
    return draft.publish()


def read_records(site: Version) -> DataFrame:
    """Read every exported record as raw JSON, along with its model id, field count and null count."""
    reader = site.spark.read.schema("position bigint, record string")
    records = union_all(
        reader.json(site.paths(name)).withColumn("section", lit(name))
        for name in REPORTS
    )
    fields = col("members")
    return records.withColumn(
        "members", from_json("record", "map<string, string>")
    ).select(
        "section",
        "position",
        fields["model_id"].alias("model_id"),
        size(fields).cast("bigint").alias("field_count"),
        size(F.filter(map_values(fields), isnull)).cast("bigint").alias("null_count"),
        "record",
    )


def _json_value(name: str, sql_type: str) -> Column:
    """Replace NaN and infinity with null in a double column, since JSON cannot represent them."""
    return (
        when(is_finite(name), col(name)).alias(name)
        if sql_type == "double"
        else col(name)
    )


def site_data_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the six reports as sections of ordered JSON records and read them back."""
    return read_records(
        publish_site(
            Figures(read_tables(spark, data_dir)), create_temp_store(spark).draft()
        )
    )
