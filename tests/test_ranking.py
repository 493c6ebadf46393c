import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc_nulls_last, lit, when

from tests.support import create_df, collect_tuples
from valuerank.operators import ranking, slicing
from valuerank.operators.column_ranks import rank_correlations, rank_quantiles
from valuerank.operators.ranking import with_average_rank, with_rank, with_row_number
from valuerank.operators.selection import top_n_per_group, latest_per_key, top_ranked
from valuerank.operators.statistics import exact_quantiles


@pytest.fixture(scope="module")
def values():
    """Data with many ties, a hot value in a third of the rows, adjacent doubles, infinities, nulls and a null group."""
    rng = np.random.default_rng(0)
    edge_values = [0.0, -0.0, math.inf, -math.inf, math.nan, 0.3, 0.1 + 0.2] * 150
    x = np.concatenate(
        [rng.normal(size=1000).round(2), np.full(1000, 0.5), edge_values]
    )
    return pd.DataFrame(
        {"id": range(len(x)), "group": rng.choice(["a", "b", None], len(x)), "x": x}
    )


@pytest.fixture(params=["spark", "cluster_like"])
def rows(request, values):
    session = request.getfixturevalue(request.param)
    return create_df(
        session, "id bigint, group string, x double", values.itertuples(index=False)
    ).repartition(5)


def grouped(values, by):
    return values.groupby(by, dropna=False)["x"] if by else values["x"]


def collect_in_id_order(df, column):
    return df.toPandas().sort_values("id")[column].to_numpy()


@pytest.mark.parametrize("by", [[], ["group"]])
def test_rank_matches_pandas(rows, values, by):
    expected = grouped(values, by).rank(
        method="min", ascending=False, na_option="bottom"
    )
    np.testing.assert_array_equal(
        collect_in_id_order(with_rank(rows, "x", "rank", by), "rank"), expected
    )


@pytest.mark.parametrize("by", [[], ["group"]])
def test_average_rank_matches_pandas(rows, values, by):
    ranked_df = with_average_rank(rows, "x", "rank", by)
    np.testing.assert_array_equal(
        collect_in_id_order(ranked_df, "rank"), grouped(values, by).rank()
    )


def test_sampled_cut_points_split_large_input_evenly(spark, monkeypatch):
    monkeypatch.setattr(slicing, "MAX_UNSAMPLED_BYTES", 0)
    cuts = slicing.cut_points(
        spark.range(1_000_000), col("id").cast("double"), slices=10
    )
    assert cuts == pytest.approx(range(100_000, 1_000_001, 100_000), abs=50_000)


def test_unbalanced_cut_points_do_not_affect_ranks(rows, values, monkeypatch):
    monkeypatch.setattr(ranking, "cut_points", lambda *_: [2.0, 2.005, 50.0])
    ranked_df = with_average_rank(rows, "x", "rank")
    np.testing.assert_array_equal(
        collect_in_id_order(ranked_df, "rank"), values["x"].rank()
    )


@pytest.mark.parametrize("hot", [7.0, None])
def test_rank_spreads_hot_value_across_partitions(cluster_like, hot):
    x = when(col("id") % 10 == 0, col("id").cast("double")).otherwise(lit(hot))
    ranked_df = with_rank(
        cluster_like.range(30_000, numPartitions=30).withColumn("x", x), "x", "rank"
    )
    assert max(ranked_df.rdd.glom().map(len).collect()) < 18_000


def test_row_numbers_are_consecutive_in_sort_order(rows, values):
    numbered_df = with_row_number(
        rows, [desc_nulls_last("group"), "id"], "number", after=10
    )
    expected = values.sort_values(["group", "id"], ascending=[False, True])["id"]
    assert sorted(collect_tuples(numbered_df.select("number", "id"))) == list(
        enumerate(expected, 11)
    )


def test_rows_can_be_numbered_without_sorting(rows, values):
    assert sorted(
        collect_in_id_order(with_row_number(rows, [], "number"), "number")
    ) == list(range(1, len(values) + 1))


@pytest.mark.parametrize("window_limit", [10, 100_000])
def test_quantiles_are_exact_for_groups_of_any_size(
    rows, values, window_limit, monkeypatch
):
    monkeypatch.setattr(ranking, "MAX_WINDOW_VALUES", window_limit)
    probabilities = {"low": 0.0, "p13": 0.13, "median": 0.5, "p97": 0.97, "high": 1.0}
    actual = exact_quantiles(
        rows.where("abs(x) < 100"), "x", probabilities, ["group"]
    ).collect()
    assert len(actual) == 3
    for group, count, *quantiles in actual:
        group_values = values["x"][
            (values["group"].fillna("") == (group or "")) & np.isfinite(values["x"])
        ]
        assert count == len(group_values)
        assert quantiles == pytest.approx(
            np.quantile(group_values, list(probabilities.values()))
        )


@pytest.mark.parametrize("cuts", [[], [0.0, 3.0, 3.5, 17.0]])
def test_matrix_columns_are_ranked_exactly(cluster_like, cuts):
    rng = np.random.default_rng(6)
    matrix_pdf = pd.DataFrame(rng.choice([*range(20), *[3] * 10, math.nan], (500, 6)))
    matrix_pdf[5], matrix_pdf.loc[7] = 3.0, math.nan
    rows = [
        (tag, [None if math.isnan(cell) else cell for cell in row])
        for tag, *row in matrix_pdf.itertuples()
    ]
    matrix_df = cluster_like.createDataFrame(
        rows, "tag bigint, values array<double>"
    ).repartition(5)

    expected = [
        *matrix_pdf.loc[:, :4].rank().corrwith(matrix_pdf.index.to_series()),
        None,
    ]
    assert sorted(collect_tuples(rank_correlations(matrix_df, cuts))) == [
        (column, matrix_pdf[column].count(), pytest.approx(correlation))
        for column, correlation in enumerate(expected)
    ]
    ranks = matrix_pdf.rank(method="min", ascending=False).dropna(how="all")
    np.testing.assert_allclose(
        sorted(
            collect_tuples(rank_quantiles(matrix_df, cuts, {"p90": 0.9, "p10": 0.1}))
        ),
        np.column_stack(
            [
                ranks.index,
                ranks.count(axis=1),
                *ranks.quantile([0.9, 0.1], axis=1).to_numpy(),
            ]
        ),
    )


def test_top_ranked_keeps_ties_and_leaves_rank_gaps(spark):
    df = create_df(
        spark,
        "group string, x double",
        [("a", x) for x in (9, 9, 8, 8, 8, 7)] + [("b", 1)],
    )
    top_df = top_ranked(df, col("x"), "rank", ["group"], worst_rank=3)
    assert sorted(collect_tuples(top_df)) == [("a", 8, 3)] * 3 + [("a", 9, 1)] * 2 + [
        ("b", 1, 1)
    ]


def test_deduplicates_to_one_row_per_key(spark):
    df = create_df(
        spark,
        "note string, key string, at bigint",
        [("z", "a", 1), (None, "a", 2), ("y", "b", 1)],
    )
    assert set(collect_tuples(latest_per_key(df, ["key"], ["at"]))) == {
        (None, "a", 2),
        ("y", "b", 1),
    }
    assert set(collect_tuples(top_n_per_group(df, ["key"], ["at"]))) == {
        ("z", "a", 1),
        ("y", "b", 1),
    }


def test_matrix_ranking_bounds_shuffle_bytes_per_cell(cluster_like, tmp_path, shuffled):
    values_expr = "transform(sequence(1, 50), place -> double(pmod(xxhash64(id, place), 100000000000))) AS values"
    matrix_df = cluster_like.range(8000, numPartitions=2).selectExpr(
        "xxhash64(id) AS tag", values_expr
    )
    medians_df = rank_quantiles(matrix_df, [5e10], {"p50": 0.5})
    medians_df.write.parquet(f"{tmp_path}/medians")
    assert shuffled["bytes"] < 9 * 8000 * 50
    ranks = pd.DataFrame(dict(matrix_df.collect())).rank(
        axis=1, method="min", ascending=False
    )
    assert {
        row.tag: row.p50 for row in medians_df.collect()
    } == ranks.median().to_dict()
