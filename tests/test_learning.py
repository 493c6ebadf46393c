"""Validate fitted models against reference solutions and held-out data."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, explode, length, lit, rand, when

from tests.support import (
    create_df,
    model,
    price_row,
    score,
    run_duckdb_query,
    collect_tuples,
    write_data_dir,
)
from valuerank.learning import (
    adjustment,
    capability,
    fair_price,
    missing_scores,
    price_cuts,
    segments,
)
from valuerank.operators.moments import compute_moments
from valuerank.operators.statistics import pearson
from valuerank.plans.history import filter_tables_as_of
from valuerank.plans.sensitivity import composite_value_index
from valuerank.scratch import materialize
from valuerank.sources.tables import read_tables

RATED = (
    "model_id string, avg_cost_per_1m double, avg_benchmark_score double, "
    "tokens_per_second double, context_window_tokens bigint"
)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def to_pandas_by_model(df):
    return df.toPandas().set_index("model_id").sort_index()


def rated_models(data_dir):
    return (
        pd.DataFrame(run_duckdb_query(data_dir, "rated_models"))
        .set_index("model_id")
        .sort_index()
    )


def read_score_matrix(data_dir):
    return pd.read_parquet(f"{data_dir}/benchmarks.parquet").pivot_table(
        "score", "model_id", "benchmark_name"
    )


@pytest.mark.parametrize(
    "query",
    [
        adjustment.adjusted_model_scores,
        adjustment.source_bias,
        capability.general_capability_index,
        fair_price.fair_price_regression,
        missing_scores.missing_score_prediction,
        price_cuts.price_cut_prediction,
        segments.model_segments,
    ],
)
def test_empty_tables_return_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_adjusted_scores_match_ridge_solution(cluster_like, data_dir):
    scores = pd.read_parquet(f"{data_dir}/benchmarks.parquet")
    residual = scores["score"] - scores.groupby("benchmark_name")["score"].transform(
        "mean"
    )
    counts = pd.crosstab(scores["model_id"], scores["source_url"]).to_numpy()
    lhs = np.block(
        [[np.diag(counts.sum(1) + 1), counts], [counts.T, np.diag(counts.sum(0) + 10)]]
    )
    rhs = np.concatenate(
        [residual.groupby(scores[name]).sum() for name in ("model_id", "source_url")]
    )
    model_effects, biases = np.split(np.linalg.solve(lhs, rhs), [len(counts)])

    fitted = adjustment.ScoreAdjustment(read_tables(cluster_like, data_dir).benchmarks)
    actual = to_pandas_by_model(fitted.model_scores())
    np.testing.assert_allclose(
        actual["adjusted_score"], scores["score"].mean() + model_effects, atol=1e-3
    )
    np.testing.assert_allclose(
        actual.iloc[:, :2], scores.groupby("model_id")["score"].agg(["size", "mean"])
    )
    np.testing.assert_allclose(
        fitted.source_biases().toPandas().sort_values("source_url")["bias"],
        biases,
        atol=1e-3,
    )


def test_fair_prices_match_least_squares_fit(spark, data_dir):
    paid_models = rated_models(data_dir).query("avg_cost_per_1m > 0")
    log_features = np.log(paid_models[["tokens_per_second", "context_window_tokens"]])
    design_matrix = np.column_stack(
        [np.ones(len(paid_models)), paid_models["avg_benchmark_score"], log_features]
    )
    fitted = np.exp(
        design_matrix
        @ np.linalg.lstsq(design_matrix, np.log(paid_models["avg_cost_per_1m"]))[0]
    )
    actual = to_pandas_by_model(fair_price.fair_price_regression(spark, data_dir))
    np.testing.assert_allclose(actual["fair_cost"], fitted, rtol=1e-9)
    np.testing.assert_allclose(
        actual["price_ratio"], paid_models["avg_cost_per_1m"] / fitted, rtol=1e-9
    )


def test_regression_handles_constant_and_collinear_predictors(spark):
    rated_df = create_df(
        spark,
        RATED,
        [
            (f"m{size}", 0.1 * size, 70.1, 3.0 * size, 1000 * size)
            for size in range(1, 30)
        ],
    )
    assert list(
        to_pandas_by_model(fair_price.estimate_fair_prices(rated_df))["price_ratio"]
    ) == pytest.approx([1] * 29)


def test_detects_constant_column_across_partitions(spark):
    df = materialize(
        spark.range(49 * 7, numPartitions=7).select(
            lit(1.0).alias("constant"), rand(0).alias("x")
        )
    )
    np.testing.assert_allclose(
        compute_moments(df, ["constant", "x"]).correlation, [[0, 0], [0, 1]]
    )
    assert df.agg(pearson("constant", "x")).first()[0] is None


def test_capability_index_matches_first_principal_component(spark, sample_dir):
    complete_cases = read_score_matrix(sample_dir).dropna()
    standardized = (
        (complete_cases - complete_cases.mean()) / complete_cases.std()
    ).to_numpy()
    _, singular_values, components = np.linalg.svd(standardized, full_matrices=False)
    actual = to_pandas_by_model(capability.general_capability_index(spark, sample_dir))
    np.testing.assert_allclose(
        actual["capability_index"],
        100 + 10 * standardized @ np.abs(components[0]),
        rtol=1e-9,
    )
    np.testing.assert_allclose(
        actual["explained_share"],
        singular_values[0] ** 2 / np.sum(singular_values**2),
        rtol=1e-9,
    )


def squared_distances(points, centroids):
    return np.square(points[:, None] - centroids[None]).sum(axis=2)


def converged_k_means_cost(points, rng):
    centroids = rng.choice(points, 5, replace=False)
    for _ in range(200):
        centroids = (
            pd.DataFrame(points)
            .groupby(squared_distances(points, centroids).argmin(1))
            .mean()
            .to_numpy()
        )
    return squared_distances(points, centroids).min(1).sum()


def test_segments_are_compact_ordered_by_cost_and_deterministic(
    spark, cluster_like, data_dir
):
    rated = rated_models(data_dir)
    features = np.log(rated[["tokens_per_second", "context_window_tokens"]]).assign(
        score=rated["avg_benchmark_score"], cost=np.log1p(rated["avg_cost_per_1m"])
    )
    features = (features - features.mean()) / features.std()
    actual = to_pandas_by_model(segments.model_segments(spark, data_dir))
    mean_costs = rated["avg_cost_per_1m"].groupby(actual["segment"]).mean()
    assert list(mean_costs.index) == [1, 2, 3, 4, 5]
    assert mean_costs.is_monotonic_increasing

    points = features.to_numpy()
    rng = np.random.default_rng(0)
    sq_dists = squared_distances(
        points, features.groupby(actual["segment"]).mean().to_numpy()
    )
    np.testing.assert_allclose(
        actual["distance"] ** 2,
        sq_dists[np.arange(len(points)), actual["segment"] - 1],
        atol=1e-9,
    )
    assert np.mean(sq_dists.argmin(1) + 1 == actual["segment"]) >= 0.99
    assert np.sum(actual["distance"] ** 2) <= 1.05 * min(
        converged_k_means_cost(points, rng) for _ in range(10)
    )
    pd.testing.assert_frame_equal(
        to_pandas_by_model(segments.model_segments(cluster_like, data_dir)), actual
    )


def test_rare_models_form_singleton_segments(spark):
    rated_df = create_df(
        spark, RATED, [(f"m{i}", max(5 - i, 1), 50, 10, 8) for i in range(50_000)]
    )
    sizes_df = segments.segment_models(rated_df).groupBy("segment").count()
    assert sorted(collect_tuples(sizes_df)) == [
        (1, 49_996),
        (2, 1),
        (3, 1),
        (4, 1),
        (5, 1),
    ]


@pytest.mark.parametrize("first_outlier", [0, 70_001])
def test_outliers_in_large_uniform_dataset_form_separate_segment(spark, first_outlier):
    features = np.random.default_rng(0).uniform(size=(100_000, 3)).tolist()
    outliers = range(first_outlier, first_outlier + 10)
    rows = [
        (
            f"m{i}",
            np.expm1(cost),
            quality,
            np.exp(speed),
            2**33 if i in outliers else 8192,
        )
        for i, (cost, quality, speed) in enumerate(features)
    ]
    sizes_df = (
        segments.segment_models(create_df(spark, RATED, rows))
        .groupBy("segment")
        .count()
    )
    assert min(row["count"] for row in sizes_df.collect()) == 10


@pytest.fixture(scope="module")
def noisy_constant_dir(tmp_path_factory):
    """Write a dataset where every score is 45.3, but averaging three of them introduces floating-point error."""
    names = [f"m{i}" for i in range(12)]
    days = [date(2024, 1, day) for day in (1, 2, 3)]
    scores = [
        score(name, "GPQA", 45.3, day)
        for name in names
        for day in days[: 3 if name in names[::3] else 1]
    ]
    prices = [
        price_row(name, 1 + i % 2 * 8, 1 + i % 2 * 8) for i, name in enumerate(names)
    ]
    return write_data_dir(
        tmp_path_factory.mktemp("noise"),
        models=map(model, names),
        benchmarks=scores,
        pricing=prices,
    )


def test_feature_scaling_does_not_amplify_rounding_error(spark, noisy_constant_dir):
    np.testing.assert_allclose(
        to_pandas_by_model(fair_price.fair_price_regression(spark, noisy_constant_dir))[
            "fair_cost"
        ],
        3,
    )
    assert set(
        to_pandas_by_model(composite_value_index(spark, noisy_constant_dir))[
            "quality_norm"
        ]
    ) == {0.5}
    assert set(
        to_pandas_by_model(segments.model_segments(spark, noisy_constant_dir))[
            "segment"
        ]
    ) == {1, 2}


def test_near_constant_benchmark_has_zero_weight(spark, noisy_constant_dir):
    constant_df = read_tables(spark, noisy_constant_dir).benchmarks
    other_benchmarks = explode(lit(["MMLU", "HumanEval", "MATH"]))
    varying_df = constant_df.withColumn("benchmark_name", other_benchmarks).withColumn(
        "score", length("model_id") * 10.0
    )
    np.testing.assert_allclose(
        to_pandas_by_model(
            capability.compute_capability_index(constant_df.union(varying_df))
        )["explained_share"],
        1,
    )


def test_missing_score_prediction_outperforms_mean_baseline(spark, sample_dir):
    actual = missing_scores.missing_score_prediction(spark, sample_dir).toPandas()
    pivoted = actual.pivot(index="model_id", columns="benchmark_name")
    observed = read_score_matrix(sample_dir)
    np.testing.assert_allclose(pivoted["observed_score"], observed)
    assert actual["predicted_score"].between(0, 100).all()
    predictions = pivoted["predicted_score"], observed.mean()
    rmse, baseline_rmse = (
        np.sqrt(np.nanmean((prediction - observed) ** 2)) for prediction in predictions
    )
    assert rmse <= 0.75 * baseline_rmse


def test_score_prediction_has_no_target_leakage(spark, small_dir):
    tables = read_tables(spark, small_dir)
    target = tables.benchmarks.first()
    is_target = (col("model_id") == target.model_id) & (
        col("benchmark_name") == target.benchmark_name
    )
    predictions = set()
    for value in (col("score"), lit(33.0), lit(0.0)):
        modified_df = tables.benchmarks.withColumn(
            "score", when(is_target, value).otherwise(col("score"))
        )
        predictions.add(
            missing_scores.predict_scores(modified_df, tables.models)
            .where(is_target)
            .first()
            .predicted_score
        )
    assert len(predictions) == 1


def test_predicts_price_cuts_for_holdout_quarter(spark, sample_dir):
    actual = to_pandas_by_model(price_cuts.price_cut_prediction(spark, sample_dir))
    changes = pd.DataFrame(run_duckdb_query(sample_dir, "price_moves")).astype(
        {"effective_date": str, "launch_date": str}
    )
    changes = changes[changes["launch_date"] < "2025-07-01"]
    is_cut = changes["avg_cost_per_1m"].round(9) < changes["previous_cost"].round(9)
    was_cut = (
        (is_cut & changes["effective_date"].between("2025-07-01", "2025-09-30"))
        .groupby(changes["model_id"])
        .any()
    )
    assert actual["was_cut"].to_dict() == was_cut.to_dict()

    probability = actual["cut_probability"]
    roc_auc = (probability.rank()[was_cut].mean() - (was_cut.sum() + 1) / 2) / (
        ~was_cut
    ).sum()
    assert roc_auc >= 0.75
    assert probability.mean() == pytest.approx(was_cut.mean(), abs=0.05)


def test_price_cut_prediction_has_no_lookahead_bias(spark, data_dir):
    tables = read_tables(spark, data_dir)
    as_of_tables = filter_tables_as_of(tables, date(2025, 6, 30))
    full, as_of = (
        to_pandas_by_model(price_cuts.predict_price_cuts(inputs))
        for inputs in (tables, as_of_tables)
    )
    assert full["cut_probability"].between(0, 1).all()
    assert full["cut_probability"].to_dict() == as_of["cut_probability"].to_dict()
