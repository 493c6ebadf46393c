import pytest

from tests.support import NAN, create_df, collect_tuples
from valuerank.operators.statistics import spearman, with_percentile_cap, with_minmax
from valuerank.plans.distributions import describe_by_provider


def numbers(spark, *values):
    return create_df(spark, "x double", [(value,) for value in values])


def test_percentile_cap_clips_upper_tail_only_and_keeps_missing_values(spark):
    capped_df = with_percentile_cap(
        numbers(spark, 1, 2, 3, 4, 100, None, NAN), "x", "capped"
    )
    assert [row.capped for row in capped_df.collect()] == pytest.approx(
        [1, 2, 3, 4, 61.6, None, None]
    )


def test_percentile_cap_rejects_out_of_range_percentile(spark):
    with pytest.raises(ValueError, match="0 to 100"):
        with_percentile_cap(numbers(spark, 1), "x", "capped", percentile=101)


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ((10, 20, 30, None), [0, 0.5, 1, None]),
        ((7, 7, None, NAN), [0.5] * 4),
        ((None, NAN), [None, None]),
    ],
)
def test_minmax(spark, values, expected):
    assert [
        row.scaled
        for row in with_minmax(numbers(spark, *values), {"scaled": "x"}).collect()
    ] == expected


@pytest.mark.parametrize(
    ("a", "b", "expected"),
    [
        ((1, 2, 2, 4, None, 7, 3), (3, 1, None, 9, 4, 9, 2), 0.683339),
        ((1, None), (2, 3), None),
        ((1, 2, 3), (5, 5, 5), None),
    ],
)
def test_spearman_ranks_before_dropping_incomplete_pairs(spark, a, b, expected):
    pairs_df = create_df(spark, "a double, b double", zip(a, b, strict=True))
    assert spearman(pairs_df, "a", "b") == pytest.approx(expected, abs=1e-6)


def test_describe_by_provider_accepts_arbitrary_column(spark):
    df = create_df(
        spark,
        "provider string, x double",
        [("A", 12), ("A", 15), ("B", 1), ("C", NAN), (None, 1)],
    )
    assert sorted(collect_tuples(describe_by_provider(df, "x"))) == [
        ("A", 13.5, 13.5, pytest.approx(2.1213, abs=1e-4), 2),
        ("B", 1, 1, None, 1),
        ("C", None, None, None, 0),
    ]
