"""Test data builders and result assertions. All models, providers and URLs are fictional."""

import math
from datetime import UTC, date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from valuerank.sources.tables import SCHEMAS
from valuerank.sql_statements import load_sql_statements

NAN = math.nan
URL = "https://lab.example/results"
JAN, JUNE = date(2024, 1, 1), date(2024, 6, 1)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def arrow_table(schema, rows):
    fields = [field.split() for field in schema.split(", ")]
    rows = list(rows)
    return pa.table(
        {
            name: pa.array([row[index] for row in rows], _ARROW_TYPES[dtype])
            for index, (name, dtype) in enumerate(fields)
        }
    )


def create_df(spark, schema, rows):
    return spark.createDataFrame(arrow_table(schema, rows))


def write_data_dir(folder, **rows_by_table):
    """Write each table to ``folder`` as Parquet. Omitted tables are empty, and fact tables get generated IDs."""
    Path(folder).mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        rows = rows_by_table.get(name, [])
        if name in ("benchmarks", "pricing"):
            rows = [(2 * index, *row) for index, row in enumerate(rows, 1)]
        pq.write_table(arrow_table(schema, rows), f"{folder}/{name}.parquet")
    return str(folder)


def model(
    model_id,
    provider="A",
    speed=100.0,
    released=date(2023, 1, 1),
    context=2048,
    name=None,
):
    return (
        model_id,
        provider,
        name or f"Model {model_id}",
        "v1",
        released,
        context,
        speed,
    )


def score(model_id, benchmark, value, recorded_date=JAN, source=URL):
    return model_id, benchmark, value, source, recorded_date


def price_row(
    model_id, input_cost, output_cost, effective_date=JAN, currency="USD", source=URL
):
    return model_id, input_cost, output_cost, currency, effective_date, source


def make_feed_row(feed_id, row, received_at="2024-07-01T23:30"):
    values = (value.isoformat() if isinstance(value, date) else value for value in row)
    return feed_id, *values, datetime.fromisoformat(received_at).replace(tzinfo=UTC)


def make_line_rows(**files):
    numbered_lines = [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]
    return [(line_id, *line) for line_id, line in enumerate(numbered_lines, 1)]


def collect_tuples(df):
    return [tuple(row) for row in df.collect()]


def run_duckdb_query(data_dir, statement):
    """Run raw SQL or one of the library's named statements in DuckDB and return the rows as dictionaries."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(load_sql_statements().get(statement, statement))
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def collect_dicts(df):
    return df.toArrow().to_pylist()


def assert_same_records(actual, expected):
    """Assert that the records match within floating-point tolerance, ignoring row order."""
    assert len(actual) == len(expected)
    float_columns = {
        name
        for row in [*actual, *expected]
        for name, value in row.items()
        if isinstance(value, float)
    }

    def sort_key(row):
        exact_values = [
            repr(row[name])
            for name in sorted(row)
            if name not in float_columns and name != "received_at"
        ]
        return exact_values, [
            math.inf if row[name] is None else round(row[name], 6)
            for name in sorted(float_columns)
        ]

    def values_match(a, b):
        return (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            if type(a) is type(b) is float
            else a == b
        )

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key), strict=True
    ):
        assert list(actual_row) == list(expected_row)
        assert all(
            values_match(actual_row[name], expected_row[name]) for name in expected_row
        ), f"{actual_row} != {expected_row}"


def edge_case_tables():
    """Build a small dataset with ties, zero-cost models, missing data, boundary values and invalid input rows."""
    models = [
        model("e1"),
        model("e2", speed=50.0, name='Two, "quoted" \\ édition\nsecond line '),
        model("e3", "B", released=date(2023, 4, 1), context=2**40),
        model("e4", "C", 80.0, name="#one\rtwo\r\nthree"),
        model("e5", "B", 60.0, date(2023, 3, 31)),
        model("e6", "D", 10.0),
        model("e7", "D", 10.0),
        model("E1", "a", released=date(2023, 6, 1)),
        model("e1 ", "A ", name="NA"),
        model("e-8-\U0001f600", "B", released=date(2023, 9, 1)),
        model("e-9-\uff21", "B", released=date(2024, 9, 1)),
    ]
    tied_scores = (("MMLU", 80.0), ("GPQA", 40.0), ("HumanEval", 90.0))
    scores = [
        *(
            score(model_id, name, value)
            for model_id in ("e1", "e2")
            for name, value in tied_scores
        ),
        score("e3", "MMLU", 70.0, JUNE),
        score("e3", "MMLU", 50.0),
        score("e4", "MATH", 50.0),
        score("e5", "MATH", 90.0),
        score("e6", "MATH", 95.0),
        score("e6", "MATH", 95.0, JUNE),
        score("E1", "GPQA", 0.0, date(2021, 5, 5)),
        score("e1 ", "GPQA", 0.25, date(2026, 2, 1), "other"),
        score("e-8-\U0001f600", "HumanEval", 92.05, date(2024, 12, 31)),
        score("e-9-\uff21", "HumanEval", 100.0, date(2025, 1, 1)),
    ]
    prices = [
        price_row("e1", 1.0, 2.0, JUNE),
        price_row("e1", 2.0, 4.0),
        price_row("e2", 1.0, 2.0),
        price_row("e2", 1.0, 2.0, JUNE),
        price_row("e2", 1.0, 2.0, date(2024, 6, 30), "usd"),
        price_row("e3", 0.0, 0.0),
        price_row("e3", 4.0, 6.0, JUNE),
        price_row("e4", 0.0, 0.0),
        price_row("e5", 4.0, 8.0, currency="Eur "),
        price_row("e7", 1.0, 1.0),
        price_row("E1", 9.0, 9.0, date(2020, 1, 1)),
        price_row("E1", 0.1, 0.2, date(2021, 1, 1)),
        price_row("E1", 0.15, 0.15, date(2025, 8, 1)),
        price_row("e1 ", 3.0, 3.0, date(2030, 1, 1), "GBP"),
        price_row("e-8-\U0001f600", 5.0, 5.0, date(2024, 12, 31), "GBP"),
        price_row("e-9-\uff21", 6.0, 6.0),
        price_row("e-9-\uff21", 5.0, 5.0, date(2025, 9, 30)),
    ]
    invalid_dates = (
        None,
        "",
        "TBD",
        "2024-02-30",
        "2024-3-7",
        " 2024-01-01",
        "2024-01-01\n",
        "2024-01-01T00:00:00",
    )
    model_rows = [
        *models[:5],
        model("e1", speed=120.0),
        model("e1", speed=NAN),
        model("e2", context=0),
        model("new", "E"),
        *(model(invalid_id) for invalid_id in (None, "")),
        *(model("e3", released=day) for day in invalid_dates),
    ]
    score_rows = [
        *scores[:9],
        score("e1", "HumanEval", 100.0),
        score("e1", "HumanEval", 85.0),
        *(
            score("e1", "HumanEval", invalid_score)
            for invalid_score in (None, NAN, -0.1, 100.1)
        ),
        *(
            score("e2", "MATH", value, date(2024, 3, day))
            for day, value in enumerate((61, 60, 62, 60, 9, 63), 1)
        ),
        *(
            score(unknown_id, "MMLU", 80.0)
            for unknown_id in (None, "", "new", "E2", "e_1")
        ),
        *(score("e5", name, 7.0) for name in (None, "", "mmlu", "MMLU ", "Extra")),
        score("e5", "Extra", None),
        score("e5", "Unscored", NAN),
        *(score("e5", "GPQA", 1.0, day) for day in invalid_dates),
        *(
            score("e4", "GPQA", 2.0, source=source)
            for source in (None, "", "by hand", "http://", "http://b?c/d")
        ),
    ]
    price_rows = [
        *prices[:9],
        price_row("e5", 3.2, 6.4, JUNE),
        price_row("e2", 0.5, 0.5, JUNE),
        price_row("e2", 1.0, 2.0, JUNE),
        *(
            price_row("e1", invalid_cost, 1.0, date(2025, 1, 1))
            for invalid_cost in (None, NAN, -1.0)
        ),
        *(price_row(unknown_id, 1.0, 1.0) for unknown_id in (None, "", "new")),
        *(price_row("e4", 1.0, 1.0, day) for day in invalid_dates),
        price_row("e3", 1.0, 1.0, date(2025, 1, 1), currency=""),
        price_row("e7", 1000.0, 1000.0, JUNE),
    ]

    def build_feed(rows):
        timestamps = (
            "2023-12-31T23:59:59.999999",
            "2024-01-01T00:00",
            "2024-02-01T12:00",
        )
        feed_rows = [
            make_feed_row(10 * index, row, timestamps[index % 3])
            for index, row in enumerate(rows, 1)
        ]
        return (feed_rows + feed_rows[::4])[::-1]

    return {
        "models": models,
        "benchmarks": scores,
        "pricing": prices,
        "model_feed": build_feed(model_rows),
        "score_feed": build_feed(score_rows),
        "price_feed": build_feed(price_rows),
        "category_map": [
            ("broad", ["MMLU", "GPQA", "MMLU"]),
            ("narrow", ["MMLU", None, "Extra"]),
            ("blank", []),
            ("unset", None),
        ],
        "exchange_rates": [
            (1, "EUR", date(2022, 1, 3), 1.2),
            (5, " eur ", date(2023, 12, 1), 1.1),
            (2, "EUR", date(2023, 12, 1), 9.0),
            *(
                (rate_id, "EUR", JAN, rate)
                for rate_id, rate in enumerate((None, NAN, math.inf, 0.0, -1.0), 6)
            ),
            (11, "EUR", None, 7.0),
            (12, None, JAN, 7.0),
            (13, "USD", JAN, 7.0),
            (14, "GBP", date(2025, 1, 1), 1.3),
        ],
        **_edge_case_files(),
    }


def _edge_case_files():
    # Synthetic CSV files with deliberately corrupted lines.
    return {
        "models_csv": make_line_rows(
            first=[
                "\ufeffmodel_id,provider,model_name,version,release_date,context_window_tokens,tokens_per_second",
                'e1,"A, Ltd.","say ""hi"" \\",007,2023-01-01,4294967296,1.5',
                '"e2"," B ","NA","1","2023-01-01","1","2"',
                "",
                "e1,A,again,1,2023-01-01,1,1",
                'e3,"",empty,1,2023-01-01,1,1',
                "e4,A,slow,1,2023-01-01,1,0",
                "e5,A,huge,1,2023-01-01,9223372036854775808,1",
                "e5,A,half,1,2023-01-01,1.5,1",
                'e6,"A,open,1,2023-01-01,1,1',
                'e6,A"s,stray,1,2023-01-01,1,1',
                'e6,"A"s,stray,1,2023-01-01,1,1',
                "e7,A,short,1,2023-01-01,1",
                "e7,A,long,1,2023-01-01,1,1,",
                " ",
            ],
            bare=["MODEL_ID,notes"],
            broken=['"model_id,provider', "e8,A,fine,1,2023-01-01,1,1"],
        ),
        "benchmarks_csv": make_line_rows(
            first=[
                "anything",
                "e1,MMLU,101,u,2024-05-05",
                "e1,MMLU,100,u,2024-05-05",
                "e1,MMLU,0,u,2024-05-05",
                "e1,MMLU,1,u,2024-01-01",
                "e1,mmlu,1,u,2024-05-06",
                "e4,MATH,1,u,2024-05-06",
                "nobody,MATH,1,u,2024-05-06",
                *(
                    f"e2,MATH,{text},u,2024-05-07"
                    for text in ("n/a", "71.5%", "NaN", "1d", " 1", "", "-1")
                ),
                "e2,MATH,1,u,2024-02-30",
                "model_id,benchmark_name,score,source_url,recorded_date",
            ],
            second=[
                "model_id,benchmark_name,score,source_url,recorded_date",
                'e2,GPQA,"0.5","u,v",2024-02-29',
            ],
        ),
        "pricing_csv": make_line_rows(
            usual=[
                "\ufeffmodel_id,input_cost_per_1m,output_cost_per_1m,currency,effective_date,source_url",
                "e1,0,0,EUR,2025-01-01,u",
                "e1,1,1,,2025-01-02,u",
                "e1,-1,1,USD,2025-01-03,u",
                "e1,1,1,USD,2024-01-01,u",
            ],
            reordered=[
                'notes,source_url,effective_date,output_cost_per_1m,"input_cost_per_1m",model_id',
                ",u,2025-01-01,2,1,e1",
                ",u,2025-01-01,2.5,1,e2",
                "u,2025-01-02,2,1,e2",
            ],
            upper=[
                "MODEL_ID,INPUT_COST_PER_1M,OUTPUT_COST_PER_1M,CURRENCY,EFFECTIVE_DATE,SOURCE_URL",
                "e2,1,1,USD,2025-02-01,u",
            ],
            blank=["", "e2,1,1,USD,2025-03-01,u"],
        ),
    }
