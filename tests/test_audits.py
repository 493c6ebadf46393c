import logging
import random
import re
from collections import Counter

import pytest

from tests import plain_loader
from tests.support import (
    assert_same_records,
    create_df,
    collect_dicts,
    run_duckdb_query,
    collect_tuples,
)
from valuerank.errors import ConstraintError
from valuerank.ingest import feed_audit, file_audit, repair
from valuerank.schema import MODELS, TABLES
from valuerank.sources.csv import parse_by_position
from valuerank.sources.tables import read_feeds, read_table

TYPE_PATTERNS = {
    "empty_count": "",
    "integer_count": r"-?\d+",
    "decimal_count": r"-?\d+\.\d+",
    "text_count": r"(?s).*",
}


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_typed_scan_matches_reference_parser(spark, data_dir):
    lines = plain_loader.read_raw_lines(data_dir, MODELS)
    records = plain_loader.by_position(lines, MODELS)
    expected = [
        {
            "file_name": line["file_name"],
            "line_no": line["line_no"],
            **(records[line["line_id"]] or dict.fromkeys(MODELS.columns)),
            "malformed": records[line["line_id"]] is None,
        }
        for line in plain_loader.data_lines(lines)
    ]
    assert_same_records(
        collect_dicts(file_audit.csv_typed_scan(spark, data_dir)), expected
    )


def test_strict_scan_reports_first_malformed_line(spark, odd_dir):
    with pytest.raises(ConstraintError, match="Line 8 of first"):
        parse_by_position(read_table(spark, odd_dir, "models_csv"), MODELS, strict=True)


def reference_profile(values):
    type_counts = Counter(
        next(
            kind
            for kind, pattern in TYPE_PATTERNS.items()
            if re.fullmatch(pattern, value)
        )
        for value in values
    )
    empty_count, integer_count, decimal_count, text_count = (
        type_counts[kind] for kind in TYPE_PATTERNS
    )
    inferred_type = (
        "string"
        if text_count or empty_count == len(values)
        else "double" if decimal_count else "bigint"
    )
    return empty_count, integer_count, decimal_count, text_count, inferred_type


def test_schema_audit_matches_reference_profiles(spark, data_dir):
    expected = []
    for table in TABLES:
        lines = plain_loader.read_raw_lines(data_dir, table)
        for file_name, header in plain_loader.file_headers(lines).items():
            file_lines = (
                line["line_text"]
                for line in plain_loader.data_lines(lines)
                if line["file_name"] == file_name
            )
            rows = [
                fields
                for fields in map(plain_loader.split, file_lines)
                if fields and len(fields) == len(header)
            ]
            for index, name in enumerate(header):
                matches_schema = table.columns[index : index + 1] == [name]
                profile = reference_profile([row[index] for row in rows])
                expected.append(
                    (table.name, file_name, index + 1, name, matches_schema, *profile)
                )
    assert sorted(
        collect_tuples(file_audit.csv_schema_audit(spark, data_dir))
    ) == sorted(expected)


def test_strict_audits_report_feed_and_violated_rule(spark, odd_dir, empty_dir):
    models_df = read_table(spark, odd_dir, "models")
    assert (
        feed_audit.count_violations(
            read_feeds(spark, empty_dir), models_df, strict=True
        ).count()
        == 29
    )
    with pytest.raises(
        ConstraintError, match="2 rows of score_feed break range on score"
    ):
        feed_audit.count_violations(read_feeds(spark, odd_dir), models_df, strict=True)
    with pytest.raises(ConstraintError, match="name no stored model"):
        feed_audit.count_orphans(read_feeds(spark, odd_dir), models_df, strict=True)


def test_orphans_are_counted_per_feed(spark, odd_dir, caplog):
    with caplog.at_level(logging.INFO, "valuerank"):
        feed_audit.orphan_rows(spark, odd_dir)
    assert caplog.messages == [
        "score_feed has 6 orphan rows",
        "price_feed has 4 orphan rows",
    ]


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(
                min(previous_row[j] + 1, row[-1] + 1, previous_row[j - 1] + (x != y))
            )
    return row[-1]


def reference_suggestions(incoming_ids, known_ids):
    def normalize(text):
        return re.sub("[A-Z]", lambda match: match[0].lower(), text.strip(" ")).replace(
            "_", "-"
        )

    entries = [(normalize(model_id), model_id) for model_id in known_ids]
    expected = []
    for incoming_id, count in Counter(incoming_ids).items():
        if incoming_id and incoming_id not in known_ids:
            normalized_id = normalize(incoming_id)
            # A single edit leaves at least one half of the string unchanged, so prefilter on prefix or suffix.
            prefix, suffix = (
                normalized_id[: len(normalized_id) // 2],
                normalized_id[len(normalized_id) // 2 :],
            )
            candidates = (
                (key, model_id)
                for key, model_id in entries
                if key.startswith(prefix) or key.endswith(suffix)
            )
            scored_candidates = [
                (edit_distance(normalized_id, key), model_id)
                for key, model_id in candidates
            ]
            distance, model_id = min(
                (match for match in scored_candidates if match[0] <= 1),
                default=(None, None),
            )
            expected.append((incoming_id, count, model_id, distance))
    return sorted(expected)


def test_suggestions_match_reference_for_many_similar_ids(cluster_like):
    rng = random.Random(4)
    ids = [
        "".join(rng.choices("aAb_- É\U0001f600", k=rng.randrange(7)))
        for _ in range(1500)
    ]
    incoming_ids = [None, *ids[100:]]
    known_ids = set(ids[:150]) - {""}
    dfs = (
        create_df(cluster_like, "model_id string", [(value,) for value in values])
        for values in (incoming_ids, known_ids)
    )
    assert sorted(
        collect_tuples(repair.suggest_model_ids(*dfs))
    ) == reference_suggestions(incoming_ids, known_ids)


def test_orphan_id_suggestions_match_reference(spark, data_dir):
    feed_rows = run_duckdb_query(
        data_dir,
        "SELECT model_id FROM score_feed UNION ALL SELECT model_id FROM price_feed",
    )
    known_ids = {row["model_id"] for row in run_duckdb_query(data_dir, "FROM models")}
    expected = reference_suggestions([row["model_id"] for row in feed_rows], known_ids)
    assert (
        sorted(collect_tuples(repair.orphan_id_suggestions(spark, data_dir)))
        == expected
    )
