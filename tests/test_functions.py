import csv
import io
import math
import random
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col, lit, size

from tests.support import NAN, create_df
from valuerank.functions.dates import month_end, epoch_month, parse_day, utc_day
from valuerank.functions.market import (
    TierBounds,
    benchmark_category,
    label_sort_key,
    price_tier,
)
from valuerank.functions.numbers import (
    label,
    nan_to_null,
    pct_change,
    ratio,
    round_for_display,
    stable_mean,
    stable_sum,
)
from valuerank.functions.text import parse_value, split_record, url_host

X = "x"


@pytest.fixture
def check(cluster_like):
    """Return a helper asserting that an expression over column ``x`` maps each input to its expected output."""

    def assert_expression(expression, sql_type, expected):
        df = create_df(cluster_like, f"x {sql_type}", [(value,) for value in expected])
        assert [row[0] for row in df.select(expression).collect()] == list(
            expected.values()
        )

    return assert_expression


def test_rounds_half_away_from_zero_despite_floating_point_error(check):
    check(
        round_for_display(X, 2),
        "double",
        {70.975: 70.98, 70.97499999999999: 70.98, -0.125: -0.13, 1e300: 1e300},
    )


def test_labels_have_fixed_decimals_and_no_separators(check):
    check(
        label(X, 1),
        "double",
        {0.25: "0.3", 12345678.0: "12345678.0", 92.05: "92.1", None: None},
    )


def test_division_by_zero_returns_null(check):
    check(ratio(lit(80), X), "double", {0.5: 160.0, 0.0: None, None: None})
    check(
        pct_change(lit(5), X), "double", {10.0: -50.0, 5.0: 0.0, 0.0: None, None: None}
    )


def test_nan_becomes_null(check):
    check(nan_to_null(X), "double", {NAN: None, None: None, math.inf: math.inf})


def test_stable_sum_is_exact_under_any_partitioning(spark):
    rng = random.Random(1)
    values = [round(rng.uniform(0, 100), 1) for _ in range(5000)]
    df = create_df(spark, "x double", [(value,) for value in values])
    assert {
        df.repartition(partitions).agg(stable_sum(X)).first()[0]
        for partitions in (1, 3, 7)
    } == {math.fsum(values)}


def test_stable_mean_skips_nulls_and_keeps_infinity(spark):
    df = create_df(
        spark,
        "key string, x double",
        [("a", 1.0), ("a", None), ("b", None), ("c", math.inf), ("c", 1.0)],
    )
    assert dict(df.groupBy("key").agg(stable_mean(X)).collect()) == {
        "a": 1.0,
        "b": None,
        "c": math.inf,
    }


def test_parse_day_accepts_only_valid_iso_dates(check):
    invalid_dates = (
        "2023-02-29",
        "2024-3-7",
        "2024-03",
        " 2024-03-07",
        "2024-03-07\n",
        "0000-01-01",
        "",
        None,
    )
    check(
        parse_day(X),
        "string",
        {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid_dates)},
    )


def test_utc_day_ignores_session_time_zone(check):
    timestamps = (
        datetime(2024, 12, 31, 23, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 5, tzinfo=UTC),
    )
    check(
        utc_day(X),
        "timestamp",
        {timestamp: timestamp.date() for timestamp in timestamps},
    )


def test_epoch_month_converts_to_month_end(check):
    month_ends = {
        date(2024, 2, 1): date(2024, 2, 29),
        date(1950, 1, 9): date(1950, 1, 31),
    }
    check(month_end(epoch_month(X)), "date", month_ends)


def test_price_tier_upper_bounds_are_inclusive(check):
    check(
        price_tier(X),
        "double",
        {
            0.0: "budget",
            1.5000000000001: "budget",
            1.51: "mid",
            5.0: "mid",
            5.01: "premium",
        },
    )
    check(
        price_tier(X, TierBounds(10, 20)), "double", {10.0: "budget", 21.0: "premium"}
    )


def test_benchmarks_map_to_categories_by_exact_name(check):
    check(
        benchmark_category(X),
        "string",
        {"HumanEval": "coding", "GPQA": "reasoning", "math": "other", None: "other"},
    )
    check(
        benchmark_category(X, {"own": ["MATH", "New"]}),
        "string",
        {"New": "own", "MMLU": "other"},
    )


def test_unlisted_labels_sort_last(check):
    check(label_sort_key(X, ["b", "a"]), "string", {"b": 1, "a": 2, "c": 3, None: 3})


def test_numeric_parsing_is_strict(check):
    invalid_doubles = ("1d", " 1", "NaN", "Infinity", "1e999", "0x10", "71.5%", "")
    check(
        parse_value(col(X), "double"),
        "string",
        {"-1.5": -1.5, "1.0E-4": 1e-4, **dict.fromkeys(invalid_doubles)},
    )
    integer_cases = {"007": 7, str(2**63 - 1): 2**63 - 1, str(2**63): None, "1.0": None}
    check(parse_value(col(X), "bigint"), "string", integer_cases)


def test_split_record_round_trips_csv_writer_output(check):
    rng, expected = random.Random(2), {}
    for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL) * 200:
        fields = ["".join(rng.choices('a ,"\\é', k=rng.randrange(4))) for _ in range(3)]
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
        expected[buffer.getvalue()] = fields
    check(split_record(X), "string", expected)


def test_split_record_rejects_malformed_quoting_and_handles_long_lines(check):
    check(
        split_record(X),
        "string",
        dict.fromkeys(['"a', 'a"b,c', '"a"b', ' "a"', '"a" ,b', '"""']),
    )
    check(
        size(split_record(X)),
        "string",
        {'"' + 'a""' * 200_000 + '",b': 2, '"a",' * 50_000: 50_001},
    )


def test_url_host_is_extracted_without_normalization(check):
    invalid_cases = dict.fromkeys(
        ["ftp://a", " https://a", "HTTP://a", None], "(unknown)"
    )
    valid_cases = {
        "https://A.example:1/x": "A.example:1",
        "http://a?b/c": "a",
        "http://": "",
    }
    check(url_host(X), "string", valid_cases | invalid_cases)
