"""Helpers for building small test corpora. All texts, sources and URLs are synthetic."""

import random
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from valuerank.llm.tables import SCHEMAS

WORD = re.compile(r"[^\x20\x09-\x0D]+")

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "array<double>": pa.list_(pa.float32()),
}

# Column names that collide with the operators' internal columns or require escaping.
CLASHING_NAMES = (
    "row",
    "id",
    "size",
    "key",
    "score",
    "variant",
    "result",
    "lines",
    "copies",
    "_salt",
    "a.b`c",
)


def random_words(seed, count, vocabulary=10**6):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def random_text(seed, count, vocabulary=10**6):
    return " ".join(random_words(seed, count, vocabulary))


def mutate_text(text, seed, num_edits):
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def table(name, rows):
    fields = [field.split() for field in SCHEMAS[name].split(", ")]
    schema = pa.schema({field: _ARROW_TYPES[dtype] for field, dtype in fields})
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=False)) for row in rows], schema
    )


def create_corpus_df(spark, name, rows):
    """Create a DataFrame with the named corpus table's schema. Omitted trailing columns are filled with nulls."""
    return spark.createDataFrame(table(name, rows))


def with_clashing_columns(df):
    return df.selectExpr(
        "*", *(f"'own' AS `{name.replace('`', '``')}`" for name in CLASHING_NAMES)
    )


def write_data_dir(folder, **rows_by_table):
    for name in SCHEMAS:
        pq.write_table(
            table(name, rows_by_table.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


def read_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_duckdb_query(data_dir, query):
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return sorted(conn.sql(query).fetchall())


def held_out_precision_recall(predictions, data_dir, label_col):
    """Return precision and recall on the labelled held-out documents."""
    labels_by_id = {
        row["doc_id"]: row[label_col] for row in read_rows(data_dir, "labels")
    }
    pairs = [
        (row.predicted, labels_by_id[row.doc_id])
        for row in predictions
        if row.held_out and row.doc_id in labels_by_id
    ]
    true_positives = pairs.count((1, 1))
    return true_positives / (true_positives + pairs.count((1, 0))), true_positives / (
        true_positives + pairs.count((0, 1))
    )
