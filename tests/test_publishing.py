import json
from pathlib import Path

import pandas as pd
import pytest

from tests.support import (
    assert_same_records,
    collect_dicts,
    run_duckdb_query,
    collect_tuples,
    write_data_dir,
)
from valuerank.errors import MissingInputError, ReportError
from valuerank.publish import charts, export, refresh, reports, site
from valuerank.publish.evaluation import BOOTSTRAP_REPORT, publish_evaluation
from valuerank.publish.figures import Figures
from valuerank.schema import TABLES
from valuerank.sources.store import Store
from valuerank.sources.tables import (
    read_delivered_lines,
    read_feeds,
    read_tables,
    create_temp_store,
)

SECTION_SORT_KEYS = {
    "value_score_ranking": lambda row: row["value_rank"],
    "best_per_tier": lambda row: ["budget", "mid", "premium"].index(row["price_tier"]),
    "category_rankings": lambda row: (
        ["coding", "reasoning", "math"].index(row["category"]),
        row["category_rank"],
    ),
    "price_evolution": lambda row: (
        row["provider"],
        row["model_id"],
        row["effective_date"],
    ),
    "speed_vs_cost": lambda row: row["efficiency_rank"],
    "top_model_per_benchmark": lambda row: row["benchmark_name"],
}


@pytest.fixture(scope="module")
def figures(spark, odd_dir):
    return Figures(read_tables(spark, odd_dir))


def stop(*_):
    raise OSError("stopped")


def test_report_failure_names_report_and_publishes_nothing(
    spark, figures, tmp_path, monkeypatch
):
    monkeypatch.setitem(reports.REPORTS, "category_rankings", stop)
    store = Store(spark, str(tmp_path))
    with pytest.raises(ReportError, match="category_rankings"):
        reports.publish_reports(figures, store.draft())
    assert {path.name for path in tmp_path.iterdir()} == {
        "value_score_ranking",
        "best_per_tier",
    }
    with pytest.raises(MissingInputError):
        store.latest()


def test_csv_reports_are_sorted_in_display_order(spark, figures, tmp_path):
    reports.publish_reports(figures, Store(spark, str(tmp_path)).draft(), "csv")
    part_files = sorted(tmp_path.glob("best_per_tier/*/*.csv"))
    assert list(pd.concat(map(pd.read_csv, part_files))["price_tier"]) == [
        "budget",
        "mid",
        "premium",
    ]


def test_only_requested_charts_are_written(spark, figures, caplog):
    store = create_temp_store(spark)
    first = charts.publish_charts(figures, store.draft(), ["02", "05"])
    second = charts.publish_charts(figures, store.draft(), ["02", "99"])
    assert "99" in caplog.text
    assert set(second.datasets) == {
        "speed_cost_points",
        "category_podium",
        charts.LEGENDS,
    }
    assert second.marks["charts_written"] == {"02": "speed_cost_points"}
    assert second.paths("category_podium") == first.paths("category_podium")
    assert second.paths("speed_cost_points") != first.paths("speed_cost_points")


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_site_export_round_trips_all_reports_in_order(request, cluster_like, tables):
    data_dir = request.getfixturevalue(tables)
    exported = sorted(
        collect_dicts(site.site_data_export(cluster_like, data_dir)),
        key=lambda row: row["position"],
    )
    for section, sort_key in SECTION_SORT_KEYS.items():
        expected = sorted(
            run_duckdb_query(data_dir, section),
            key=lambda row, sort_key=sort_key: (sort_key(row), row["model_id"]),
        )
        rows = [row for row in exported if row["section"] == section]
        for position, (row, expected_row) in enumerate(
            zip(rows, expected, strict=True), 1
        ):
            assert list(json.loads(row["record"]).items()) == list(
                json.loads(json.dumps(expected_row, default=str)).items()
            )
            assert (row["position"], row["model_id"]) == (
                position,
                expected_row["model_id"],
            )
            assert (row["field_count"], row["null_count"]) == (
                len(expected_row),
                list(expected_row.values()).count(None),
            )


def test_evaluation_writes_single_csv_with_header(cluster_like, odd_dir):
    draft = create_temp_store(cluster_like).draft()
    published = publish_evaluation(
        read_tables(cluster_like, odd_dir), draft, replicates=7
    )
    (file,) = Path(published.paths(BOOTSTRAP_REPORT)[0].removeprefix("file:")).glob(
        "*.csv"
    )
    header, summary = file.read_text().splitlines()
    assert header == "n_boot,mean_spearman,std_spearman,p10,p50,p90"
    assert summary.startswith("7,0.")


def test_interrupted_refresh_resumes_from_failed_stage(
    spark, odd_dir, tmp_path, monkeypatch
):
    feeds = read_feeds(spark, odd_dir)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(refresh, "publish_site", stop)
        refresh.refresh(feeds, str(tmp_path), "monday")

    monkeypatch.setattr(refresh, "reload_from_feeds", stop)
    ranking_df = (
        refresh.refresh(feeds, str(tmp_path), "monday")
        .read("value_score_ranking")
        .select("record.*")
    )
    expected = run_duckdb_query(odd_dir, "end_to_end_refresh")
    assert_same_records(collect_dicts(ranking_df.select(*expected[0])), expected)
    stages = [
        Store(spark, str(tmp_path / name)).latest()
        for name in ("store", "reports", "charts", "site")
    ]
    assert [(stage.number, len(stage.datasets)) for stage in stages] == [(1, 6)] * 4

    with pytest.raises(OSError, match="stopped"):
        refresh.refresh(feeds, str(tmp_path), "tuesday")


def test_requesting_only_unknown_charts_warns_and_returns_no_legend(
    spark, odd_dir, caplog
):
    assert charts.chart_datasets_export(spark, odd_dir, ["06"]).isEmpty()
    assert "06" in caplog.text


def read_saved_csv(directory):
    return pd.concat(
        pd.read_csv(file, dtype=str, keep_default_na=False)
        for file in sorted(directory.glob("*.csv"))
    )


@pytest.mark.parametrize(
    "name", ["value_score_ranking", "benchmark_matrix", "price_timeline"]
)
def test_export_round_trips_all_values(figures, odd_dir, tmp_path, name):
    assert_same_records(
        collect_dicts(export.export_result(figures, name, str(tmp_path))),
        run_duckdb_query(odd_dir, name),
    )


def test_export_overwrites_only_target_result(spark, figures, empty_dir, tmp_path):
    for name in ("model_summary", "best_per_tier"):
        export.export_result(figures, name, str(tmp_path))
    export.export_result(
        Figures(read_tables(spark, empty_dir)), "model_summary", str(tmp_path)
    )
    assert read_saved_csv(tmp_path / "model_summary").empty
    assert list(read_saved_csv(tmp_path / "best_per_tier")["price_tier"]) == [
        "budget",
        "mid",
        "premium",
    ]
    with pytest.raises(ReportError, match="no result named other"):
        export.export_result(figures, "other", str(tmp_path))


def test_csv_refresh_exports_reports_matching_loaded_tables(
    spark, small_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(refresh, "scratch_path", lambda *_: f"{tmp_path}/out")
    actual = sorted(collect_tuples(refresh.csv_to_site_refresh(spark, small_dir)))
    snapshot = Store(spark, f"{tmp_path}/out/store").latest()
    rows_by_table = {
        table.name: collect_tuples(snapshot.read(table.name).select(table.columns))
        for table in TABLES
    }
    loaded_dir = write_data_dir(tmp_path, **rows_by_table)
    metric_columns = (
        "value_score",
        "value_score",
        "category_score",
        "pct_change_from_prev",
        "speed_per_dollar",
        "score",
    )
    for (section, sort_key), metric_column in zip(
        SECTION_SORT_KEYS.items(), metric_columns, strict=True
    ):
        report = sorted(
            run_duckdb_query(loaded_dir, section),
            key=lambda row, sort_key=sort_key: (sort_key(row), row["model_id"]),
        )
        expected = [
            (position, row["model_id"], row["provider"], row[metric_column])
            for position, row in enumerate(report, 1)
        ]
        assert [row[1:] for row in actual if row[0] == section] == expected != []
        assert list(read_saved_csv(tmp_path / "out/reports" / section)["model_id"]) == [
            row["model_id"] for row in report
        ]


def test_csv_refresh_resumes_on_same_input_and_restarts_on_changed_input(
    spark, odd_dir, tmp_path, monkeypatch
):
    lines = read_delivered_lines(spark, odd_dir)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(refresh, "publish_site", stop)
        refresh.refresh_from_csv(lines, str(tmp_path))

    for completed_stage in ("reload_good_lines", "publish_reports", "publish_charts"):
        monkeypatch.setattr(refresh, completed_stage, stop)
    refresh.refresh_from_csv(
        lines._replace(models=lines.models.repartition(3)), str(tmp_path)
    )
    assert all(
        any(tmp_path.glob(f"site/{section}/*.json")) for section in SECTION_SORT_KEYS
    )
    assert any(tmp_path.glob("charts/heatmap_cells/*.parquet"))
    with pytest.raises(OSError, match="stopped"):
        refresh.refresh_from_csv(
            lines._replace(pricing=lines.pricing.replace("", "changed")), str(tmp_path)
        )
