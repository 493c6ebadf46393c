"""Command-line interface. Each job takes its paths as options and exits with status 0 or 1."""

from __future__ import annotations

import argparse
import logging
import pkgutil
from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from valuerank.errors import ValueRankError
from valuerank.functions.market import CATEGORIES, TIER_BOUNDS, Categories, TierBounds
from valuerank.ingest.append import append_lines
from valuerank.ingest.feed_audit import count_violations
from valuerank.ingest.incremental import catch_up_by_year
from valuerank.ingest.merge import merge_feed
from valuerank.ingest.reload import reload_atomically, reload_good_lines
from valuerank.ingest.replay import replay_quarantine
from valuerank.ingest.retire import retire_unlisted
from valuerank.plans.explore import count_rows, run_sql
from valuerank.plans.profile import profile_columns
from valuerank.plans.stability import REPLICATES
from valuerank.publish.charts import CHARTS, publish_charts
from valuerank.publish.evaluation import publish_evaluation
from valuerank.publish.export import RESULTS, export_result
from valuerank.publish.figures import Figures
from valuerank.publish.refresh import refresh, refresh_from_csv
from valuerank.publish.reports import REPORTS, sort_report, publish_reports
from valuerank.publish.site import publish_site
from valuerank.schema import BENCHMARKS, MODELS, PRICING, TABLES, Table
from valuerank.session import build_session, map_concurrently
from valuerank.sources.csv import parse_by_position, read_lines, read_records
from valuerank.sources.store import FORMAT_OPTIONS, Draft, Store, Version
from valuerank.sources.tables import (
    Tables,
    register_tables,
    read_feeds,
    read_table,
    read_stored_tables,
)
from valuerank.streaming import prices, scores, totals
from valuerank.streaming.runner import read_feed_stream

logger = logging.getLogger(__name__)

_TABLES = {table.name: table for table in TABLES}

# Maps each live table to the function that starts its streaming query and the tables whose feeds it reads.
_STREAMS = {
    "scores": (scores.start_score_ingest, [BENCHMARKS]),
    "benchmark-leaders": (scores.start_benchmark_leaders, [BENCHMARKS]),
    "value-scores": (scores.start_value_scores, [BENCHMARKS, PRICING]),
    "latest-pricing": (prices.start_latest_pricing, [PRICING]),
    "price-cut-alerts": (prices.start_price_cut_alerts, [PRICING]),
    "weekly-scores": (totals.start_weekly_category_scores, [BENCHMARKS]),
    "feed-health": (totals.start_feed_health, [BENCHMARKS]),
}

_OPTIONS = {
    "--store": {
        "required": True,
        "help": "folder of the store that holds models, benchmarks and pricing",
    },
    "--output": {"required": True, "help": "folder in which the results are published"},
    "--data": {
        "required": True,
        "help": "folder of Parquet tables and feeds, each named NAME.parquet",
    },
    **{
        f"--{name}": {"required": True, "help": f"CSV file, folder or glob of {name}"}
        for name in _TABLES
    },
    "--input": {"required": True, "help": "CSV file, folder or glob"},
    "--table": {"required": True, "choices": _TABLES},
    "--multi-line": {
        "action": "store_true",
        "help": "allow line breaks in quoted fields; one task per file",
    },
    "--by-name": {
        "action": "store_true",
        "help": "bind fields by each file's header, not by position",
    },
    "--category": {
        "action": "append",
        "metavar": "NAME=BENCHMARK,...",
        "help": "replaces the usual categories",
    },
    "--tier-bounds": {
        "nargs": 2,
        "type": float,
        "default": TIER_BOUNDS,
        "metavar": ("BUDGET", "MID"),
    },
    "--format": {"choices": FORMAT_OPTIONS, "default": "parquet"},
    "--fixed-paths": {
        "action": "store_true",
        "help": "publish each result as OUTPUT/COMMAND/NAME, not in versions",
    },
    "--show": {
        "type": int,
        "default": 20,
        "metavar": "ROWS",
        "help": "rows to print of each result",
    },
    "--save": {
        "metavar": "FOLDER",
        "help": "write the whole result to this new folder instead of printing",
    },
    "--ids": {"nargs": "+", "default": list(CHARTS), "help": "the charts to write"},
    "--replicates": {"type": int, "default": REPLICATES},
    "--seed": {"type": int, "default": 0},
    "--run-id": {
        "required": True,
        "help": "names this run; give the same id again to resume it",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, such as '5 minutes'; otherwise stop when caught up",
    },
    "statement": {"help": "Spark SQL over models, benchmarks and pricing"},
    "query": {"help": "a query's module and name, such as plans.reports.best_per_tier"},
    "folder": {"help": "a store, or the output folder of another command"},
    "name": {"help": "the dataset's name"},
    "result": {"help": f"one of: {', '.join(RESULTS)}"},
    "live_table": {"choices": _STREAMS},
}


def _load(spark: SparkSession, args: Namespace) -> None:
    """Atomically replace the three stored tables from CSV files."""

    def read_csv(table: Table) -> DataFrame:
        path = getattr(args, table.name)
        if args.multi_line:
            return read_records(spark, path, table)
        return parse_by_position(read_lines(spark, path), table)

    records = Tables(*map_concurrently(spark, TABLES, read_csv).values())
    reload_atomically(records, Store(spark, args.store).draft()).raise_if_refused()
    count_rows(_read_stored_tables(spark, args)).show()


def _salvage(spark: SparkSession, args: Namespace) -> None:
    """Replace the three stored tables with the valid CSV lines, and quarantine the rest."""
    outcomes = reload_good_lines(
        _read_csv_lines(spark, args), Store(spark, args.store).draft()
    )
    outcomes.groupBy("table_name", "outcome").count().orderBy(
        "table_name", "outcome"
    ).show(50)


def _adopt(spark: SparkSession, args: Namespace) -> None:
    """Initialize a store from Parquet tables that already meet its constraints, without copying them."""
    register_tables(Store(spark, args.store), args.data)


def _append(spark: SparkSession, args: Namespace) -> None:
    """Append the valid CSV lines to a stored table, and quarantine the rest."""
    append_lines(
        read_lines(spark, args.input),
        _TABLES[args.table],
        Store(spark, args.store).draft(),
        args.by_name,
    )


def _audit(spark: SparkSession, args: Namespace) -> None:
    """Validate the feeds against the store's constraints, and fail on any violation."""
    count_violations(
        read_feeds(spark, args.data),
        _read_stored_tables(spark, args).models,
        strict=True,
    )


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert new and corrected rows from a table's feed into the store."""
    table = _TABLES[args.table]
    merge_feed(
        read_table(spark, args.data, table.feed_name),
        table,
        Store(spark, args.store).draft(),
    )


def _replay(spark: SparkSession, args: Namespace) -> None:
    """Revalidate quarantined scores and prices, and merge those that now pass."""
    outcomes = replay_quarantine(Store(spark, args.store).draft())
    outcomes.groupBy("table_name", "outcome").count().orderBy(
        "table_name", "outcome"
    ).show()


def _retire(spark: SparkSession, args: Namespace) -> None:
    """Archive models missing from the model feed, which must be a full snapshot."""
    version = retire_unlisted(
        read_table(spark, args.data, MODELS.feed_name), Store(spark, args.store).draft()
    )
    count_rows(read_stored_tables(version)).show()


def _profile(spark: SparkSession, args: Namespace) -> None:
    """Profile every column of the stored tables."""
    _save_or_show(
        profile_columns(_read_stored_tables(spark, args)).orderBy(
            "table_name", "column_name"
        ),
        args,
    )


def _export(spark: SparkSession, args: Namespace) -> None:
    """Save one result as CSV in OUTPUT/RESULT, sorted for display, and print its first rows."""
    metrics = _build_figures(spark, args)
    sort_report(
        export_result(metrics, args.result, args.output),
        args.result,
        metrics.categories,
    ).show(args.show)


def _reports(spark: SparkSession, args: Namespace) -> None:
    """Save the six standard reports and print the first rows of each."""
    metrics = _build_figures(spark, args)
    published = publish_reports(metrics, _create_output_draft(spark, args), args.format)
    for name in REPORTS:
        print(name)
        sort_report(published.read(name), name, metrics.categories).show(args.show)
    _print_locations(published)


def _charts(spark: SparkSession, args: Namespace) -> None:
    """Save the datasets for the comparison charts."""
    _print_locations(
        publish_charts(
            _build_figures(spark, args), Store(spark, args.output).draft(), args.ids
        )
    )


def _site(spark: SparkSession, args: Namespace) -> None:
    """Export the six reports as JSON for the web site."""
    _print_locations(
        publish_site(_build_figures(spark, args), _create_output_draft(spark, args))
    )


def _evaluate(spark: SparkSession, args: Namespace) -> None:
    """Measure how stable the value ranking is, and save the summary as CSV."""
    _print_locations(
        publish_evaluation(
            _read_stored_tables(spark, args),
            _create_output_draft(spark, args),
            args.replicates,
            args.seed,
        )
    )


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Refresh the store, reports, chart data and site export from the feeds in one resumable run."""
    feeds = read_feeds(spark, args.data)
    _print_locations(
        refresh(
            feeds,
            args.output,
            args.run_id,
            _parse_categories(args),
            TierBounds(*args.tier_bounds),
        )
    )


def _refresh_csv(spark: SparkSession, args: Namespace) -> None:
    """Refresh the store, reports, chart data and site export at fixed paths from CSV files in one resumable run."""
    lines = _read_csv_lines(spark, args)
    _print_locations(
        refresh_from_csv(
            lines, args.output, _parse_categories(args), TierBounds(*args.tier_bounds)
        )
    )


def _summarize(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the per-model summary from the feeds, one batch per arrival year."""
    feeds = (
        read_table(spark, args.data, table.feed_name) for table in (BENCHMARKS, PRICING)
    )
    source = Store(spark, args.store).latest()
    version = f"{source.store.location} version {source.number}"
    catch_up_by_year(
        read_stored_tables(source), *feeds, Store(spark, args.output), version
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Stream the feeds into a live table, resuming where the last run stopped."""
    start_query, tables = _STREAMS[args.live_table]
    feeds = (read_feed_stream(spark, args.data, table) for table in tables)
    store = Store(spark, args.store)
    start_query(
        *feeds,
        lambda: store.latest().read(MODELS.name),
        Store(spark, args.output),
        args.every,
    ).awaitTermination()


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL statement over the stored tables."""
    _save_or_show(run_sql(_read_stored_tables(spark, args), args.statement), args)


def _dataset(spark: SparkSession, args: Namespace) -> None:
    """Read a dataset, such as a quarantine or live table, from any store or output folder."""
    _save_or_show(Store(spark, args.folder).latest().read(args.name), args)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run any of the library's queries on a data folder. Reports are sorted for display."""
    query = pkgutil.resolve_name(f"valuerank.{args.query}")
    _save_or_show(sort_report(query(spark, args.data), query.__name__), args)


_MARKET_OPTIONS = ("--category", "--tier-bounds")
_RESULT_OPTIONS = ("--show", "--save", "--format")
_CSV_FILE_OPTIONS = ("--models", "--benchmarks", "--pricing")

_COMMANDS = {
    "load": (_load, *_CSV_FILE_OPTIONS, "--store", "--multi-line"),
    "salvage": (_salvage, *_CSV_FILE_OPTIONS, "--store"),
    "adopt": (_adopt, "--data", "--store"),
    "append": (_append, "--table", "--input", "--store", "--by-name"),
    "audit": (_audit, "--data", "--store"),
    "merge": (_merge, "--table", "--data", "--store"),
    "replay": (_replay, "--store"),
    "retire": (_retire, "--data", "--store"),
    "profile": (_profile, "--store", *_RESULT_OPTIONS),
    "export": (_export, "result", "--store", "--output", "--show", *_MARKET_OPTIONS),
    "reports": (
        _reports,
        "--store",
        "--output",
        "--fixed-paths",
        "--format",
        "--show",
        *_MARKET_OPTIONS,
    ),
    "charts": (_charts, "--store", "--output", "--ids", *_MARKET_OPTIONS),
    "site": (_site, "--store", "--output", "--fixed-paths", *_MARKET_OPTIONS),
    "evaluate": (
        _evaluate,
        "--store",
        "--output",
        "--fixed-paths",
        "--replicates",
        "--seed",
    ),
    "refresh": (_refresh, "--data", "--output", "--run-id", *_MARKET_OPTIONS),
    "refresh-csv": (_refresh_csv, *_CSV_FILE_OPTIONS, "--output", *_MARKET_OPTIONS),
    "summarize": (_summarize, "--data", "--store", "--output"),
    "stream": (_stream, "live_table", "--data", "--store", "--output", "--every"),
    "sql": (_sql, "statement", "--store", *_RESULT_OPTIONS),
    "dataset": (_dataset, "folder", "name", *_RESULT_OPTIONS),
    "query": (_query, "query", "--data", *_RESULT_OPTIONS),
}


def main(argv: Sequence[str] | None = None) -> int:
    try:
        args = _build_parser().parse_args(argv)
    except SystemExit as exc:
        return 1 if exc.code else 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("valuerank").setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except Exception as error:
        logger.error(
            "%s failed: %s",
            args.command,
            error,
            exc_info=not isinstance(error, ValueRankError),
        )
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="valuerank",
        description="Price-performance analytics for language models.",
        epilog="@FILE stands for the arguments in that file, one per line.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, *options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def _read_stored_tables(spark: SparkSession, args: Namespace) -> Tables:
    return read_stored_tables(Store(spark, args.store).latest())


def _read_csv_lines(spark: SparkSession, args: Namespace) -> Tables:
    return Tables(
        **map_concurrently(
            spark, _TABLES, lambda name: read_lines(spark, getattr(args, name))
        )
    )


def _create_output_draft(spark: SparkSession, args: Namespace) -> Draft:
    if args.fixed_paths:
        return Store(spark, f"{args.output}/{args.command}").fixed_path_draft()
    return Store(spark, args.output).draft()


def _parse_categories(args: Namespace) -> Categories:
    category_specs = (spec.partition("=") for spec in args.category or ())
    return {
        name: benchmarks.split(",") for name, _, benchmarks in category_specs
    } or CATEGORIES


def _build_figures(spark: SparkSession, args: Namespace) -> Figures:
    return Figures(
        _read_stored_tables(spark, args),
        _parse_categories(args),
        TierBounds(*args.tier_bounds),
    )


def _save_or_show(result: DataFrame, args: Namespace) -> None:
    if args.save:
        result.write.options(**FORMAT_OPTIONS[args.format]).save(args.save, args.format)
    else:
        result.show(args.show)


def _print_locations(published: Version) -> None:
    for name in sorted(published.datasets):
        print(f"{name}: {', '.join(published.paths(name))}")
