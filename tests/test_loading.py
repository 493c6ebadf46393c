"""Tests for full reloads and appends from CSV."""

import pytest

from tests import plain_loader
from tests.support import (
    JAN,
    assert_same_records,
    create_df,
    make_line_rows,
    collect_dicts,
    run_duckdb_query,
    collect_tuples,
)
from valuerank.errors import ConstraintError, MissingInputError
from valuerank.ingest import append, reload
from valuerank.ingest.quarantine import line_quarantine_name
from valuerank.schema import BENCHMARKS, LINES_SCHEMA, MODELS, PRICING, TABLES
from valuerank.sources.csv import (
    parse_by_position,
    read_csv,
    read_lines,
    read_records,
    write_csv,
)
from valuerank.sources.store import Draft
from valuerank.sources.tables import (
    Tables,
    register_tables,
    read_delivered_lines,
    read_tables,
    create_temp_store_from_dir,
    create_temp_store,
)

VALID_LINES = {
    "models": ["m,A,Name,1,2024-01-01,1,0.1"],
    "benchmarks": ["m,MMLU,0,u,2024-01-01", "m,MATH,100,u,2024-01-01"],
    "pricing": ["m,0,0,USD,2024-01-01,u"],
}


@pytest.fixture(params=["sample", "odd", "empty"])
def delivery(request, spark, cluster_like):
    return (cluster_like if request.param == "odd" else spark), request.getfixturevalue(
        f"{request.param}_dir"
    )


def parse_tables(spark, lines_by_table):
    line_dfs = (
        create_df(
            spark,
            LINES_SCHEMA,
            make_line_rows(file=["header", *lines_by_table[table.name]]),
        )
        for table in TABLES
    )
    return Tables(*map(parse_by_position, line_dfs, TABLES))


@pytest.fixture(scope="module")
def loaded_store(spark):
    store = create_temp_store(spark)
    assert reload.reload_atomically(
        parse_tables(spark, VALID_LINES), store.draft()
    ).loaded
    return store


# Synthetic lines that deliberately fail validation.
@pytest.mark.parametrize(
    ("table", "bad_lines", "faults"),
    [
        ("models", ["n,A,N,1,2024-01-01,0,1", "n,A,N,1,2024-01-01,1,0"], {"range": 2}),
        (
            "models",
            ["n,,N,1,2024-01-01,1,1", "m,B,N,1,2024-01-01,1,1"],
            {"missing": 1, "duplicate": 1},
        ),
        (
            "benchmarks",
            ["m,GPQA,-0.1,u,2024-01-01", "m,GPQA,100.1,u,2024-01-02"],
            {"range": 2},
        ),
        (
            "benchmarks",
            ["m,mmlu,1,u,2024-01-01", "M,MMLU,1,u,2024-01-01"],
            {"domain": 1, "orphan": 1},
        ),
        (
            "benchmarks",
            ["m,MMLU,1,v,2024-01-01", "m,MMLU,1,u,2024-13-01"],
            {"duplicate": 1, "malformed": 1},
        ),
        (
            "pricing",
            ["m,1,-1,USD,2024-01-02,u", "m,1,1,,2024-01-03,u"],
            {"range": 1, "missing": 1},
        ),
        (
            "pricing",
            ["m,1,1,EUR,2024-01-01,u", "x,1,1,USD,2024-01-01,u"],
            {"duplicate": 1, "orphan": 1},
        ),
    ],
)
def test_any_invalid_record_aborts_atomic_reload(
    spark, loaded_store, table, bad_lines, faults
):
    invalid_tables = parse_tables(
        spark, VALID_LINES | {table: VALID_LINES[table] + bad_lines}
    )
    report = reload.reload_atomically(invalid_tables, loaded_store.draft())
    assert {name: counts for name, counts in report.faults.items() if counts} == {
        table: faults
    }
    assert report.rows_read[table] == len(VALID_LINES[table]) + len(bad_lines)
    assert loaded_store.latest().number == 1
    with pytest.raises(ConstraintError, match=table):
        report.raise_if_refused()


def test_interrupted_reload_preserves_previous_tables(spark, odd_dir, monkeypatch):
    store = create_temp_store_from_dir(spark, odd_dir)
    original_replace = Draft.replace

    def fail_on_prices(draft, name, df):
        if name == "pricing":
            raise OSError("disk lost")
        original_replace(draft, name, df)

    monkeypatch.setattr(Draft, "replace", fail_on_prices)
    with pytest.raises(OSError, match="disk lost"):
        reload.reload_atomically(parse_tables(spark, VALID_LINES), store.draft())
    assert_same_records(
        collect_dicts(store.latest().read("models")),
        run_duckdb_query(odd_dir, "FROM models"),
    )


def test_csv_round_trip_preserves_values(delivery, tmp_path):
    session, data_dir = delivery
    for table, df in read_tables(session, data_dir).by_table():
        write_csv(df.select(table.columns), str(tmp_path / table.name))
    store = create_temp_store(session)
    exported = Tables(
        *(read_records(session, str(tmp_path / table.name), table) for table in TABLES)
    )
    assert reload.reload_atomically(exported, store.draft()).loaded
    for table in TABLES:
        stored_rows = collect_dicts(store.latest().read(table.name))
        if table.is_fact:
            assert sorted(row.pop("id") for row in stored_rows) == list(
                range(1, len(stored_rows) + 1)
            )
        assert_same_records(
            stored_rows,
            run_duckdb_query(
                data_dir, f"SELECT {', '.join(table.columns)} FROM {table.name}"
            ),
        )


def test_multiline_csv_flags_wrong_field_counts(spark, tmp_path):
    (tmp_path / "scores.csv").write_text(
        'h\nm,MMLU,1,"a\nb",2024-01-01\n\nm,MMLU,1,u\nm,MMLU,1,u,2024-01-01,x\n'
    )
    rows = read_records(spark, str(tmp_path), BENCHMARKS).collect()
    assert [(row.source_url, row.malformed) for row in rows] == [
        ("a\nb", False),
        (None, True),
        (None, True),
    ]


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    for name in "ab":
        (tmp_path / f"{name}.csv").write_bytes(
            "".join(f"{name}{number}\r\n" for number in range(1, 901)).encode()
        )
    lines = sorted(
        collect_tuples(read_lines(session, f"{tmp_path}/*.csv").drop("file_name"))
    )
    assert lines == [
        (900 * i + n, n, f"{name}{n}")
        for i, name in enumerate("ab")
        for n in range(1, 901)
    ]


def test_read_csv_supports_inferred_and_explicit_schemas(spark, tmp_path):
    (tmp_path / "any.csv").write_text('name,size\n"a, ""b""",7\n')
    assert collect_tuples(read_csv(spark, str(tmp_path))) == [('a, "b"', 7)]
    assert collect_tuples(
        read_csv(spark, str(tmp_path), "name string, size string")
    ) == [('a, "b"', "7")]
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path), "size string, name string").collect()


def test_missing_file_raises_error(spark, tmp_path):
    with pytest.raises(MissingInputError):
        read_lines(spark, str(tmp_path / "absent.csv"))
    with pytest.raises(MissingInputError):
        read_records(spark, f"{tmp_path}/*.csv", MODELS)


def test_each_line_is_loaded_or_quarantined(delivery):
    session, data_dir = delivery
    store = create_temp_store(session)
    report_rows = collect_tuples(
        reload.reload_good_lines(read_delivered_lines(session, data_dir), store.draft())
    )
    model_ids = set()
    for table in TABLES:
        lines = plain_loader.read_raw_lines(data_dir, table)
        records = plain_loader.by_position(lines, table)
        outcomes = plain_loader.outcomes(records, table, model_ids)
        assert sorted(row[1:] for row in report_rows if row[0] == table.name) == list(
            outcomes.items()
        )

        loaded = [
            records[line_id]
            for line_id, outcome in outcomes.items()
            if outcome == "loaded"
        ]
        model_ids |= {row["model_id"] for row in loaded}
        expected = (
            [{"id": row_id} | row for row_id, row in enumerate(loaded, 1)]
            if table.is_fact
            else loaded
        )
        assert_same_records(collect_dicts(store.latest().read(table.name)), expected)

        classified_lines = [
            (*list(line.values())[1:], outcomes[line["line_id"]])
            for line in plain_loader.data_lines(lines)
        ]
        quarantined = collect_tuples(store.latest().read(line_quarantine_name(table)))
        assert sorted(quarantined) == sorted(
            line for line in classified_lines if line[-1] != "loaded"
        )


def test_line_outcome_is_first_validation_error(spark, odd_dir):
    outcomes_df = reload.full_reload_quarantine(spark, odd_dir).filter(
        "table_name = 'benchmarks' AND line_id <= 9"
    )
    expected = [
        "range",
        "loaded",
        "duplicate",
        "loaded",
        "domain",
        "orphan",
        "orphan",
        "malformed",
    ]
    assert [row.outcome for row in outcomes_df.orderBy("line_id").collect()] == expected


def test_reload_overwrites_previous_load(spark, odd_dir):
    store, row_counts = create_temp_store(spark), []
    for _ in range(2):
        reload.reload_good_lines(read_delivered_lines(spark, odd_dir), store.draft())
        row_counts.append(
            {
                name: store.latest().read(name).count()
                for name in store.latest().datasets
            }
        )
    assert row_counts[0] == row_counts[1]


def expected_appended_rows(data_dir, table, parse_lines):
    records = parse_lines(plain_loader.read_raw_lines(data_dir, table), table)
    model_ids = {row["model_id"] for row in run_duckdb_query(data_dir, "FROM models")}
    outcomes = plain_loader.outcomes(
        records, table, model_ids, run_duckdb_query(data_dir, f"FROM {table.name}")
    )
    return {
        line_id: records[line_id]
        for line_id, outcome in outcomes.items()
        if outcome == "loaded"
    }


def test_appends_scores_by_position_and_continues_id_sequence(delivery):
    _, data_dir = delivery
    first_id = run_duckdb_query(
        data_dir, "SELECT coalesce(max(id), 0) + 1 AS id FROM benchmarks"
    )[0]["id"]
    rows = expected_appended_rows(
        data_dir, BENCHMARKS, plain_loader.by_position
    ).values()
    expected = [{"id": row_id} | row for row_id, row in enumerate(rows, first_id)]
    assert_same_records(
        collect_dicts(append.csv_positional_append(*delivery)), expected
    )


def test_appends_prices_by_column_name(delivery):
    rows = expected_appended_rows(delivery[1], PRICING, plain_loader.by_name)
    expected = [row | {"line_id": line_id} for line_id, row in rows.items()]
    assert_same_records(
        collect_dicts(append.csv_named_column_append(*delivery)), expected
    )


def test_file_append_is_idempotent(spark, odd_dir):
    store = create_temp_store_from_dir(spark, odd_dir)
    lines_df = read_delivered_lines(spark, odd_dir).pricing
    before = set(collect_tuples(store.latest().read("pricing")))
    for expected_count in (2, 0):
        assert (
            append.append_lines(lines_df, PRICING, store.draft(), by_name=True).count()
            == expected_count
        )
        after = collect_tuples(store.latest().read("pricing"))
        assert before < set(after)
        assert len({row[0] for row in after}) == len(after) == len(before) + 2
        reasons = sorted(
            row.reason
            for row in store.latest().read(line_quarantine_name(PRICING)).collect()
        )
        assert reasons == [
            "duplicate",
            "duplicate",
            "header",
            "header",
            "malformed",
            "missing",
            "range",
        ]


def test_dataframe_append_is_atomic(spark, odd_dir):
    store = create_temp_store_from_dir(spark, odd_dir)
    scores_df = create_df(
        spark,
        "a string, b string, c bigint, d string, e date",
        [("e7", "MATH", 5, "u", JAN)],
    )
    assert append.append_frame(scores_df, BENCHMARKS, store.draft()) == 1
    with pytest.raises(ConstraintError, match="1 duplicate"):
        append.append_frame(scores_df, BENCHMARKS, store.draft())

    price_schema = "source_url string, model_id string, effective_date string, input_cost_per_1m double, output_cost_per_1m double"
    prices_df = create_df(spark, price_schema, [("u", "e6", "2024-01-01", 1e-7, 2)])
    assert (
        append.append_frame(prices_df, PRICING, store.draft(), prices_df.columns) == 1
    )
    stored_df = store.latest().read("pricing").filter("model_id = 'e6'").drop("id")
    assert collect_tuples(stored_df) == [("e6", 1e-7, 2, "USD", JAN, "u")]


def test_file_can_be_appended_again_after_reregistering_tables(spark, odd_dir):
    store = create_temp_store(spark)
    lines_df = create_df(
        spark, LINES_SCHEMA, make_line_rows(file=["header", "e1,MATH,1,u,2020-01-01"])
    )
    for _ in range(2):
        assert (
            append.append_lines(
                lines_df, BENCHMARKS, register_tables(store, odd_dir).draft()
            ).count()
            == 1
        )
