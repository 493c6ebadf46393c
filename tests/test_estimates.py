"""Test that approximate aggregations stay within their documented error bounds."""

import pandas as pd
import pytest

from tests.support import run_duckdb_query
from valuerank.plans import estimates
from valuerank.schema import BENCHMARK_NAMES


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def feed(data_dir):
    feed_pdf = pd.read_parquet(f"{data_dir}/score_feed.parquet")
    return feed_pdf[feed_pdf["benchmark_name"].isin(BENCHMARK_NAMES)]


def test_score_quantiles(spark, data_dir, feed):
    valid_pdf = feed[feed["score"].between(0, 100)]
    actual = estimates.approx_score_quantiles(spark, data_dir).collect()
    assert len(actual) == 4 * valid_pdf["benchmark_name"].nunique()
    for benchmark, percentile, count, score in actual:
        scores = valid_pdf["score"][valid_pdf["benchmark_name"] == benchmark]
        assert count == len(scores)
        assert score in set(scores)
        assert (scores < score).sum() - 1 <= (percentile + 0.1) / 100 * count
        assert (scores <= score).sum() + 1 >= (percentile - 0.1) / 100 * count


def test_value_percentiles(spark, data_dir):
    result_pdf = (
        estimates.approx_value_percentile(spark, data_dir)
        .toPandas()
        .sort_values("value_score")
    )
    assert len(result_pdf) == sum(
        row["value_score"] is not None
        for row in run_duckdb_query(data_dir, "model_summary")
    )
    exact_percentiles = 100 * result_pdf["value_score"].round(9).rank(
        method="max", pct=True
    )
    assert list(result_pdf["value_percentile"]) == pytest.approx(
        list(exact_percentiles), abs=0.2
    )
    assert result_pdf["value_percentile"].is_monotonic_increasing


def test_model_coverage(cluster_like, data_dir, feed):
    valid_pdf = feed[feed["model_id"].fillna("") != ""]
    valid_pdf = valid_pdf.assign(
        month=[
            received_at.date().replace(day=1)
            for received_at in valid_pdf["received_at"]
        ]
    )
    actual = estimates.approx_model_coverage(cluster_like, data_dir).collect()
    assert len(actual) == valid_pdf.groupby(["benchmark_name", "month"]).ngroups
    for benchmark, month, row_count, monthly_models, cumulative_models in actual:
        group_pdf = valid_pdf[valid_pdf["benchmark_name"] == benchmark]
        assert row_count == (group_pdf["month"] == month).sum()
        assert monthly_models == pytest.approx(
            group_pdf["model_id"][group_pdf["month"] == month].nunique(), rel=0.03
        )
        assert cumulative_models == pytest.approx(
            group_pdf["model_id"][group_pdf["month"] <= month].nunique(), rel=0.03
        )
