"""Pure-Python, line-by-line reference loader used to verify the Spark loaders."""

import csv
import re
from datetime import date

from tests.support import run_duckdb_query

BENCHMARKS = ("MMLU", "HumanEval", "MATH", "GPQA")

_TYPE_PARSERS = {
    "string": (r"(?s).*", str),
    "bigint": (r"-?\d{1,18}", int),
    "double": (r"-?\d+(\.\d+)?", float),
    "date": (r"\d{4}-\d\d-\d\d", date.fromisoformat),
}


def read_raw_lines(data_dir, table):
    return run_duckdb_query(
        data_dir, f"SELECT * FROM {table.lines_name} ORDER BY line_id"
    )


def data_lines(lines):
    return [line for line in lines if line["line_no"] > 1 and line["line_text"]]


def file_headers(lines):
    header_lines = {
        line["file_name"]: line["line_text"].removeprefix("\ufeff")
        for line in lines
        if line["line_no"] == 1
    }
    return {
        file_name: split(text)
        for file_name, text in header_lines.items()
        if split(text)
    }


def split(text):
    """Split a CSV line into fields, or return None if they do not serialize back to the original line."""
    fields = next(csv.reader([text]), [])
    remaining = text + ","
    for field in fields:
        serialized = (
            '"' + field.replace('"', '""') + '",'
            if remaining.startswith('"') or '"' in field
            else field + ","
        )
        if not remaining.startswith(serialized):
            return None
        remaining = remaining.removeprefix(serialized)
    return fields


def parse_typed_record(raw_values, table):
    """Parse raw field values into a typed dictionary, or return None if the record is malformed."""
    if raw_values is None or len(raw_values) != len(table.fields):
        return None
    record = {}
    for text, field in zip(raw_values, table.fields, strict=True):
        pattern, convert = _TYPE_PARSERS[field.type]
        try:
            record[field.name] = (
                convert(re.fullmatch(pattern, text)[0]) if text else None
            )
        except (TypeError, ValueError):
            return None
    return record


def by_position(lines, table):
    return {
        line["line_id"]: parse_typed_record(split(line["line_text"]), table)
        for line in data_lines(lines)
    }


def by_name(lines, table):
    headers, records = file_headers(lines), {}
    for line in data_lines(lines):
        header = headers.get(line["file_name"], [])
        raw_values = split(line["line_text"]) or []
        values_by_column = {"currency": "USD"} | dict(
            zip(header, raw_values, strict=False)
        )
        ordered_values = [
            values_by_column[name] for name in table.columns if name in values_by_column
        ]
        records[line["line_id"]] = (
            parse_typed_record(ordered_values, table)
            if len(raw_values) == len(header)
            else None
        )
    return records


def outcomes(records, table, model_ids, existing_rows=()):
    seen_keys = {tuple(row[name] for name in table.key) for row in existing_rows}
    statuses = {}
    for line_id, record in records.items():
        statuses[line_id] = _rejection_reason(record, table, model_ids)
        if statuses[line_id] is None:
            key = tuple(record[name] for name in table.key)
            statuses[line_id] = "duplicate" if key in seen_keys else "loaded"
            seen_keys.add(key)
    return statuses


def _rejection_reason(record, table, model_ids):
    if record is None:
        return "malformed"
    if None in record.values():
        return "missing"
    model_specs = record.get("context_window_tokens", 1), record.get(
        "tokens_per_second", 1
    )
    prices = record.get("input_cost_per_1m", 0), record.get("output_cost_per_1m", 0)
    if (
        min(model_specs) <= 0
        or min(prices) < 0
        or not 0 <= record.get("score", 0) <= 100
    ):
        return "range"
    if record.get("benchmark_name", "MMLU") not in BENCHMARKS:
        return "domain"
    return "orphan" if table.is_fact and record["model_id"] not in model_ids else None
