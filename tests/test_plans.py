"""Tests for the physical plan properties that the main reports rely on at scale."""

import re

import pytest

from valuerank.ingest import feed_audit
from valuerank.learning import price_cuts
from valuerank.operators.resampling import PoissonResampler, Resampler
from valuerank.plans import charts, deliveries, history, metrics, reports
from valuerank.sources.tables import read_tables


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode=mode)
        return capsys.readouterr().out

    return capture_plan


def test_summary_shuffles_each_table_once_and_prunes_columns(
    cluster_like, small_dir, plan_of
):
    summary_df = metrics.model_summary(cluster_like, small_dir)
    assert plan_of(summary_df).count("Exchange") == 3
    read_schemas = re.findall("ReadSchema: (.*)", plan_of(summary_df, "formatted"))
    assert "struct<model_id:string,score:double>" in read_schemas
    assert not any("source_url" in schema for schema in read_schemas)


def test_as_of_filter_is_pushed_down_to_scans(spark, small_dir, plan_of):
    as_of_tables = history.filter_tables_as_of(
        read_tables(spark, small_dir), history.COMPARISON_DAY
    )
    plan = plan_of(metrics.rated_models(as_of_tables), "formatted")
    assert "LessThanOrEqual(recorded_date,2024-12-31)" in plan
    assert "LessThanOrEqual(effective_date,2024-12-31)" in plan


def test_price_cut_examples_read_only_recent_scores(spark, small_dir, plan_of):
    examples_df = price_cuts.price_cut_examples(
        read_tables(spark, small_dir), price_cuts.FORECAST_START, quarters=4
    )
    assert "GreaterThanOrEqual(recorded_date,2024-01-03)" in plan_of(
        examples_df, "formatted"
    )


@pytest.mark.parametrize("resampler", [Resampler, PoissonResampler])
def test_replicate_batch_shuffles_once_without_global_sort(
    cluster_like, small_dir, plan_of, resampler
):
    scores_df = read_tables(cluster_like, small_dir).benchmarks
    plan = plan_of(
        resampler(scores_df, ["id"], seed=0).group_means(
            "model_id", "score", range(1, 21)
        )
    )
    assert re.findall(r"Exchange (\w+)", plan) == ["hashpartitioning"]


def test_best_per_tier_applies_window_group_limit_before_shuffle(
    cluster_like, small_dir, plan_of
):
    assert re.search(
        "WindowGroupLimit .* Partial",
        plan_of(reports.best_per_tier(cluster_like, small_dir)),
    )


@pytest.mark.parametrize(
    "query",
    [
        reports.value_score_ranking,
        reports.category_rankings,
        reports.price_evolution,
        charts.value_score_bars,
        deliveries.average_rank,
        deliveries.scores_at_price_in_force,
        feed_audit.orphan_rows,
    ],
)
def test_plan_has_no_single_partition_broadcast_cartesian_or_python_nodes(
    cluster_like, small_dir, plan_of, query
):
    assert not re.search(
        "SinglePartition|Broadcast|Cartesian|Python",
        plan_of(query(cluster_like, small_dir)),
    )
