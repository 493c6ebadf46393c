"""Test that every query expressible in plain SQL matches its reference SQL run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_same_records, collect_dicts, run_duckdb_query
from valuerank.ingest import (
    feed_audit,
    incremental,
    merge,
    plausibility,
    replay,
    retire,
)
from valuerank.plans import (
    alternatives,
    charts,
    currency,
    deliveries,
    distributions,
    estimates,
    explore,
    history,
    metrics,
    prices,
    profile,
    reports,
    sensitivity,
)
from valuerank.publish import export, refresh
from valuerank.publish import charts as chart_jobs
from valuerank.publish import reports as report_jobs
from valuerank.streaming import prices as price_streams
from valuerank.streaming import scores as score_streams
from valuerank.streaming import totals as total_streams

QUERIES = [
    feed_audit.check_foreign_keys,
    feed_audit.constraint_audit,
    feed_audit.duplicate_keys,
    feed_audit.orphan_rows,
    feed_audit.source_scorecard,
    incremental.incremental_model_summary,
    merge.upsert_models,
    merge.upsert_prices,
    plausibility.price_unit_errors,
    plausibility.provider_name_variants,
    plausibility.relisted_models,
    replay.quarantine_replay,
    retire.retire_delisted_models,
    alternatives.cheapest_substitute,
    alternatives.cost_quality_speed_frontier,
    alternatives.upgrade_chains,
    charts.category_podium,
    charts.category_top3,
    charts.heatmap_cells,
    charts.provider_value_mean,
    charts.speed_cost_points,
    charts.value_score_bars,
    currency.value_ranking_in_usd,
    deliveries.average_rank,
    deliveries.cap_at_percentile,
    deliveries.configured_category_rankings,
    deliveries.enrich_scores_with_model,
    deliveries.minmax_normalize,
    deliveries.score_outliers,
    deliveries.scores_at_price_in_force,
    distributions.benchmark_rank_correlations,
    distributions.provider_tier_rollup,
    distributions.provider_value_stats,
    distributions.quality_convergence,
    distributions.spearman_metric_correlations,
    estimates.most_submitted_models,
    explore.adhoc_sql,
    explore.distinct_providers,
    explore.table_head_tail,
    explore.table_row_counts,
    history.benchmark_record_history,
    history.cost_of_quality_by_month,
    history.monthly_value_leaders,
    history.provider_price_index,
    history.value_ranking_as_of,
    metrics.avg_benchmark_score,
    metrics.benchmark_matrix,
    metrics.category_avg,
    metrics.latest_pricing,
    metrics.model_summary,
    metrics.value_score_from_frames,
    prices.price_change_since_launch,
    prices.price_tier_transitions,
    prices.price_timeline,
    prices.price_validity_periods,
    prices.provider_price_trend,
    profile.store_column_profile,
    reports.best_per_tier,
    reports.category_rankings,
    reports.price_evolution,
    reports.speed_vs_cost,
    reports.top_model_per_benchmark,
    reports.value_score_ranking,
    sensitivity.composite_value_index,
    sensitivity.leave_one_benchmark_out,
    sensitivity.token_mix_sensitivity,
    chart_jobs.chart_datasets_export,
    export.ordered_report_export,
    refresh.end_to_end_refresh,
    report_jobs.report_catalog,
    price_streams.stream_latest_pricing,
    price_streams.stream_price_cut_alerts,
    score_streams.stream_benchmark_leaders,
    score_streams.stream_score_ingest,
    score_streams.stream_value_scores,
    total_streams.stream_feed_health,
    total_streams.stream_weekly_category_scores,
]


@pytest.fixture(scope="module")
def inputs(spark, cluster_like, sample_dir, odd_dir, empty_dir):
    return {
        "sample": (spark, sample_dir),
        "odd": (cluster_like, odd_dir),
        "empty": (spark, empty_dir),
    }


@pytest.fixture(scope="module")
def results(request, inputs):
    """Yield futures for the selected test cases, run concurrently because a single case leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_query(query, tables):
        return collect_dicts(query(*inputs[tables]))

    pool = ThreadPoolExecutor(4)
    yield {
        (case["query"], case["tables"]): pool.submit(run_query, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_reference_sql(query, tables, inputs, results):
    _, data_dir = inputs[tables]
    assert_same_records(
        results[query, tables].result(), run_duckdb_query(data_dir, query.__name__)
    )
