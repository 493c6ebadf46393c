"""Test the distributed bootstrap against a local NumPy/pandas reference implementation."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    create_df,
    model,
    price_row,
    score,
    run_duckdb_query,
    collect_tuples,
    write_data_dir,
)
from valuerank.operators.resampling import Draws, Resampler, poisson_weights
from valuerank.plans import stability
from valuerank.plans.stability import ValueBootstrap, summarize_correlations
from valuerank.publish.evaluation import bootstrap_report
from valuerank.sources.tables import Tables, read_tables


def load_baseline(data_dir):
    return (
        pd.DataFrame(run_duckdb_query(data_dir, "model_summary"))
        .set_index("model_id")
        .dropna()
    )


def replicate_values(scores, weights, baseline):
    totals = (
        pd.DataFrame({"sum": scores["score"] * weights, "count": weights})
        .groupby(scores["model_id"])
        .sum()
    )
    return (
        (totals["sum"] / totals["count"] / baseline["avg_cost_per_1m"])
        .reindex(baseline.index)
        .round(9)
    )


def correlation(values, baseline):
    return values.rank().corr(baseline["value_score"].round(9).rank())


@pytest.fixture(scope="module")
def plain_run(small_dir):
    """Return the baseline and the value scores of 200 replicates (one per column), computed without Spark."""
    scores = pd.read_parquet(f"{small_dir}/benchmarks.parquet")
    baseline = load_baseline(small_dir)
    weights = np.random.default_rng(7).multinomial(
        len(scores), np.full(len(scores), 1 / len(scores)), 200
    )
    return baseline, pd.concat(
        [replicate_values(scores, row, baseline) for row in weights], axis=1
    )


@pytest.fixture(scope="module")
def correlations(spark, small_dir):
    return (
        stability.bootstrap_rank_stability(spark, small_dir)
        .toPandas()
        .sort_values("replicate")
    )


@pytest.mark.parametrize("total", [1, 63, 64, 1000, 3_000_001])
def test_weights_across_blocks_sum_to_row_count(total):
    draws = Draws(total, seed=0)
    blocks = range(math.ceil(total / draws.block_rows))
    weights = np.hstack([list(draws.weights(block, range(1, 4))) for block in blocks])
    assert weights.shape == (3, total)
    assert weights.sum(axis=1).tolist() == [total] * 3


def test_poisson_weights_are_independent_across_rows_and_replicates():
    hashes = np.random.default_rng(0).integers(-(2**63), 2**63, 3000)
    weights = np.array(
        [poisson_weights(hashes, replicate) for replicate in range(1, 3001)]
    )
    freqs = np.bincount(weights.ravel())[:4] / weights.size
    assert freqs == pytest.approx(
        [1 / math.e / math.factorial(weight) for weight in range(4)], abs=0.001
    )
    assert [weights.sum(axis).var() for axis in (0, 1)] == pytest.approx(
        [3000, 3000], rel=0.1
    )


def test_block_draw_counts_have_expected_mean_and_variance():
    draws = Draws(6400, seed=0)
    draw_counts = np.array(
        [weights.sum() for weights in draws.weights(5, range(1, 4001))]
    )
    assert draw_counts.mean() == pytest.approx(draws.block_rows, rel=0.01)
    assert draw_counts.var() == pytest.approx(draws.block_rows, rel=0.1)


def test_resample_is_uniform_and_matches_table_size(spark, sample_dir):
    resample_pdf = stability.bootstrap_resample(spark, sample_dir).toPandas()
    assert sorted(resample_pdf["id"]) == sorted(
        pd.read_parquet(f"{sample_dir}/benchmarks.parquet")["id"]
    )
    assert resample_pdf["times_drawn"].sum() == len(resample_pdf)
    freqs = [
        (resample_pdf["times_drawn"] == draw_count).mean() for draw_count in (0, 1, 2)
    ]
    assert freqs == pytest.approx(
        [1 / math.e, 1 / math.e, 0.5 / math.e], abs=3 / math.sqrt(len(resample_pdf))
    )


def test_draws_depend_on_seed_not_partitioning(
    spark, cluster_like, small_dir, correlations, monkeypatch
):
    monkeypatch.setattr(stability, "MAX_MODELS_PER_SLICE", 20)
    repartitioned = Tables(
        *(df.repartition(7) for df in read_tables(cluster_like, small_dir))
    )
    same_seed_pdf = (
        ValueBootstrap(repartitioned, seed=0)
        .correlations(3, first=5)
        .toPandas()
        .sort_values("replicate")
    )
    np.testing.assert_allclose(same_seed_pdf, correlations[4:7], rtol=1e-12)
    other_seed_row = (
        ValueBootstrap(read_tables(spark, small_dir), seed=1).correlations(1).first()
    )
    assert other_seed_row.spearman != pytest.approx(
        correlations["spearman"].iloc[0], rel=1e-9
    )


def test_replicate_matches_reference_for_same_draws(spark, small_dir, correlations):
    scores = read_tables(spark, small_dir).benchmarks.select("model_id", "score")
    baseline = load_baseline(small_dir)
    resample_pdf = (
        Resampler(scores, scores.columns, seed=0).times_drawn(replicate=2).toPandas()
    )
    values = replicate_values(resample_pdf, resample_pdf["times_drawn"], baseline)
    expected = [2, len(resample_pdf), values.count(), correlation(values, baseline)]
    assert list(correlations.iloc[1]) == pytest.approx(expected, rel=1e-12)


def test_correlation_distribution_matches_reference(correlations, plain_run):
    baseline, values = plain_run
    assert list(correlations["replicate"]) == list(range(1, 201))
    for name, reference in (
        ("spearman", values.apply(correlation, args=[baseline])),
        ("model_count", values.count()),
    ):
        assert correlations[name].mean() == pytest.approx(
            reference.mean(), abs=reference.std() / 2
        )
        assert 0.7 < correlations[name].std() / reference.std() < 1.4


def test_saved_report_summarizes_same_replicates(spark, small_dir, correlations):
    spearman = correlations["spearman"]
    expected = [
        200,
        spearman.mean(),
        spearman.std(),
        *spearman.quantile([0.1, 0.5, 0.9]),
    ]
    assert list(bootstrap_report(spark, small_dir).first()) == pytest.approx(
        expected, rel=1e-9
    )


def test_poisson_bootstrap_approximates_exact_summary(spark, small_dir, correlations):
    summary = stability.poisson_bootstrap_report(spark, small_dir).first()
    exact = correlations["spearman"]
    assert summary.n_boot == 200
    assert summary[1:] == pytest.approx(
        [exact.mean(), exact.std(), *exact.quantile([0.1, 0.5, 0.9])], abs=exact.std()
    )


def test_rank_intervals_match_reference(spark, small_dir, plain_run):
    baseline, values = plain_run
    actual = (
        stability.bootstrap_rank_intervals(spark, small_dir)
        .toPandas()
        .set_index("model_id")
    )
    assert set(actual.index) == set(baseline.index)
    actual, ranks = actual.loc[baseline.index], values.rank(
        method="min", ascending=False
    )
    assert list(actual["value_rank"]) == list(
        baseline["value_score"].round(9).rank(method="min", ascending=False)
    )
    assert actual["replicate_count"].mean() == pytest.approx(
        ranks.count(axis=1).mean(), rel=0.01
    )
    bands = {"rank_p10": (0, 0.25), "rank_p50": (0.35, 0.65), "rank_p90": (0.75, 1)}
    within_band = [
        actual[name].between(*(ranks.quantile(q, axis=1) for q in band))
        for name, band in bands.items()
    ]
    assert np.all(within_band, axis=0).mean() >= 0.9


def test_replicates_are_added_until_convergence_or_limit(
    spark, small_dir, correlations
):
    bootstrap = ValueBootstrap(read_tables(spark, small_dir))
    spearman = correlations["spearman"]
    assert collect_tuples(bootstrap.until_stable(max_std_error=0, limit=30)) == [
        (
            1,
            20,
            pytest.approx(spearman[:20].mean()),
            pytest.approx(spearman[:20].sem()),
            False,
        ),
        (
            2,
            30,
            pytest.approx(spearman[:30].mean()),
            pytest.approx(spearman[:30].sem()),
            False,
        ),
    ]
    assert [
        row.converged for row in bootstrap.until_stable(max_std_error=1).collect()
    ] == [True]


def test_invariant_ranking_converges_in_first_round(spark, tmp_path):
    names = ["low", "middle", "high"]
    dates = [date(2024, 1, day) for day in range(1, 31)]
    scores = [
        score(name, "MATH", 10 * level, day)
        for level, name in enumerate(names, 1)
        for day in dates
    ]
    prices = [price_row(name, 1, 1) for name in names]
    data_dir = write_data_dir(
        tmp_path,
        models=[model(name) for name in names],
        benchmarks=scores,
        pricing=prices,
    )
    assert collect_tuples(stability.bootstrap_until_stable(spark, data_dir)) == [
        (1, 20, 1.0, 0.0, True)
    ]


def test_null_correlations_count_only_toward_n_boot(spark):
    summary = summarize_correlations(
        create_df(spark, "spearman double", [(1,), (0.5,), (None,), (0,)])
    ).first()
    assert list(summary) == pytest.approx([4, 0.5, 0.5, 0.1, 0.5, 0.9])


def test_replicates_with_null_correlation_are_preserved(spark, empty_dir, tmp_path):
    one_model_dir = write_data_dir(
        tmp_path,
        models=[model("m")],
        benchmarks=[score("m", "MATH", 5)],
        pricing=[price_row("m", 1, 1)],
    )
    for data_dir, size in ((empty_dir, 0), (one_model_dir, 1)):
        bootstrap = ValueBootstrap(read_tables(spark, data_dir))
        assert sorted(collect_tuples(bootstrap.correlations(2))) == [
            (1, size, size, None),
            (2, size, size, None),
        ]
        assert (
            collect_tuples(bootstrap.rank_intervals(2)) == [("m", 1, 2, 1, 1, 1)] * size
        )
