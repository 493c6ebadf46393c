"""Test the reports on small datasets with known results."""

from datetime import date

import pytest
from pyspark.errors import AnalysisException

from tests.support import (
    create_df,
    model,
    price_row,
    score,
    collect_tuples,
    write_data_dir,
)
from valuerank.errors import ConstraintError
from valuerank.plans import explore, metrics, prices, reports
from valuerank.schema import BENCHMARK_NAMES
from valuerank.sources.tables import read_tables

# Per model: speed, scores on the four benchmarks, and price history as (effective date, input price, output price).
SIX_MODELS = {
    "s1": (
        110,
        (88.7, 90.2, 76.6, 53.6),
        [("2024-05-13", 10, 30), ("2024-11-01", 5, 15), ("2025-01-15", 2.5, 10)],
    ),
    "s2": (
        85,
        (88.3, 92.0, 78.3, 59.4),
        [("2024-06-20", 3, 15), ("2024-10-22", 3, 15), ("2024-12-01", 3, 15)],
    ),
    "s3": (
        95,
        (85.9, 84.1, 67.7, 46.2),
        [("2024-02-15", 7, 21), ("2024-05-01", 3.5, 10.5), ("2024-06-01", 1.25, 5)],
    ),
    "s4": (
        75,
        (79.5, 81.7, 50.4, 36.8),
        [("2024-04-18", 0.9, 0.9), ("2024-08-01", 0.59, 0.79)],
    ),
    "s5": (
        90,
        (84.0, 89.0, 69.0, 48.0),
        [("2024-02-01", 8, 24), ("2024-07-24", 4, 12)],
    ),
    "s6": (
        70,
        (75.0, 72.0, 55.0, 38.0),
        [("2024-03-01", 3, 15), ("2024-06-01", 3, 15), ("2024-09-01", 3, 15)],
    ),
}


@pytest.fixture(scope="module")
def six_dir(tmp_path_factory):
    models, scores, pricing = [], [], []
    for name, (speed, results, history) in SIX_MODELS.items():
        models.append(model(name, name.upper(), speed))
        scores += [
            score(name, *result)
            for result in zip(BENCHMARK_NAMES, results, strict=True)
        ]
        pricing += [
            price_row(name, in_cost, out_cost, date.fromisoformat(day))
            for day, in_cost, out_cost in history
        ]
    return write_data_dir(
        tmp_path_factory.mktemp("six"),
        models=models,
        benchmarks=scores,
        pricing=pricing,
    )


def collect_sorted(df, *columns):
    return sorted(collect_tuples(df.select(*columns)))


def test_value_ranking(spark, six_dir):
    df = reports.value_score_ranking(spark, six_dir)
    assert collect_sorted(
        df,
        "value_rank",
        "model_id",
        "avg_benchmark_score",
        "avg_cost_per_1m",
        "value_score",
    ) == [
        (1, "s4", 62.1, 0.69, 90.0),
        (2, "s3", 70.98, 3.125, 22.712),
        (3, "s1", 77.28, 6.25, 12.364),
        (4, "s5", 72.5, 8.0, 9.0625),
        (5, "s2", 79.5, 9.0, 8.8333),
        (6, "s6", 60.0, 9.0, 6.6667),
    ]


def test_best_per_tier(spark, six_dir):
    df = reports.best_per_tier(spark, six_dir)
    assert collect_sorted(df, "price_tier", "model_id") == [
        ("budget", "s4"),
        ("mid", "s3"),
        ("premium", "s1"),
    ]


def test_category_rankings(spark, six_dir):
    rows = collect_sorted(
        reports.category_rankings(spark, six_dir),
        "category",
        "category_rank",
        "model_id",
        "category_score",
    )
    assert [rank for _, rank, _, _ in rows] == [1, 2, 3, 4, 5, 6] * 3
    assert [row[2:] for row in rows] == [
        *(
            ("s2", 92.0),
            ("s1", 90.2),
            ("s5", 89.0),
            ("s3", 84.1),
            ("s4", 81.7),
            ("s6", 72.0),
        ),
        *(
            ("s2", 78.3),
            ("s1", 76.6),
            ("s5", 69.0),
            ("s3", 67.7),
            ("s6", 55.0),
            ("s4", 50.4),
        ),
        *(
            ("s2", 73.85),
            ("s1", 71.15),
            ("s3", 66.05),
            ("s5", 66.0),
            ("s4", 58.15),
            ("s6", 56.5),
        ),
    ]


def test_price_evolution(spark, six_dir):
    rows = collect_sorted(
        reports.price_evolution(spark, six_dir),
        "model_id",
        "price_version",
        "pct_change_from_prev",
    )
    assert {
        name: [change for model_id, _, change in rows if model_id == name]
        for name in SIX_MODELS
    } == {
        "s1": [None, -50.0, -37.5],
        "s2": [None, 0.0, 0.0],
        "s3": [None, -50.0, -55.36],
        "s4": [None, -23.33],
        "s5": [None, -50.0],
        "s6": [None, 0.0, 0.0],
    }


def test_speed_vs_cost(spark, six_dir):
    assert collect_sorted(
        reports.speed_vs_cost(spark, six_dir),
        "efficiency_rank",
        "model_id",
        "speed_per_dollar",
    ) == [
        (1, "s4", 108.6957),
        (2, "s3", 30.4),
        (3, "s1", 17.6),
        (4, "s5", 11.25),
        (5, "s2", 9.4444),
        (6, "s6", 7.7778),
    ]


def test_top_model_per_benchmark(spark, six_dir):
    leaders = collect_sorted(
        reports.top_model_per_benchmark(spark, six_dir), "benchmark_name", "model_id"
    )
    assert leaders == [
        ("GPQA", "s2"),
        ("HumanEval", "s2"),
        ("MATH", "s2"),
        ("MMLU", "s1"),
    ]


def test_ties_share_rank_and_free_models_rank_last(spark, odd_dir):
    ranking = collect_sorted(
        reports.value_score_ranking(spark, odd_dir),
        "value_rank",
        "model_id",
        "value_score",
    )
    assert ranking[:2] == [(1, "e1", 46.6667), (1, "e2", 46.6667)]
    assert ranking[2][0] == 3
    assert ranking[-1] == (len(ranking), "e4", None)
    assert not {"e6", "e7"} & {model_id for _, model_id, _ in ranking}


def test_duplicate_top_scores_are_preserved(spark, odd_dir):
    leaders = collect_sorted(
        reports.top_model_per_benchmark(spark, odd_dir), "benchmark_name", "model_id"
    )
    assert leaders.count(("MATH", "e6")) == 2


def test_price_timeline_is_sorted_by_date(cluster_like, small_dir):
    dates = [
        row.effective_date
        for row in prices.price_timeline(cluster_like, small_dir).collect()
    ]
    assert dates == sorted(dates)


def test_strict_pivot_rejects_duplicate_benchmarks(spark, six_dir, odd_dir):
    clean_tables = read_tables(spark, six_dir)
    duplicate_tables = read_tables(spark, odd_dir)
    assert (
        metrics.pivot_latest_scores(
            clean_tables.benchmarks, clean_tables.models, strict=True
        ).count()
        == 6
    )
    with pytest.raises(ConstraintError, match="has 2 scores"):
        metrics.pivot_latest_scores(
            duplicate_tables.benchmarks, duplicate_tables.models, strict=True
        )


def value_models_from_minimal_dfs(spark, price_rows, strict=False):
    price_schema = "model_id string, input_cost_per_1m double, output_cost_per_1m double, effective_date string"
    return metrics.rate_unvalidated_models(
        create_df(spark, "model_id string", [("m1",), ("m2",), ("m3",)]),
        create_df(
            spark, "model_id string, score bigint", [("m1", 80), ("m2", 60), ("m3", 50)]
        ),
        create_df(spark, price_schema, price_rows),
        strict,
    )


def test_value_from_frames_accepts_minimal_schemas(spark):
    price_rows = [
        ("m1", 0.5, 0.5, "2024-01-01"),
        ("m2", 1, 1, "2024-01-01"),
        ("m3", 0, 0, "2024-01-01"),
    ]
    result_df = value_models_from_minimal_dfs(spark, price_rows, strict=True)
    assert collect_sorted(result_df, "model_id", "value_score") == [
        ("m1", 160.0),
        ("m2", 60.0),
        ("m3", None),
    ]


def test_value_from_frames_rejects_unparseable_dates_when_strict(spark):
    with pytest.raises(ConstraintError, match="TBD"):
        value_models_from_minimal_dfs(spark, [("m1", 1, 1, "TBD")], strict=True)


def test_adhoc_sql_runs_user_queries(spark, six_dir):
    query = "SELECT count(*) FROM pricing JOIN models USING (model_id)"
    assert collect_tuples(explore.adhoc_sql(spark, six_dir, query)) == [(16,)]
    with pytest.raises(AnalysisException):
        explore.adhoc_sql(spark, six_dir, "SELECT nothing FROM models")
