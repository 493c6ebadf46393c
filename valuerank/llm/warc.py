"""Write web pages to deduplicated WARC archives, read archives and resolve their revisit records.

Each payload is stored once, in a response record. Duplicate captures become revisit records that reference that
response. Deduplication groups by payload digest and uses only header fields to choose the response.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    lit,
    octet_length,
    sha1,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from valuerank.llm.tables import read_corpus_table
from valuerank.llm.warc_records import (
    Record,
    normalize_digest,
    compress_record,
    format_digest,
    parse_archive,
)
from valuerank.operators.joins import join_dimension
from valuerank.scratch import materialize, scratch_path
from valuerank.sources.files import Location

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_DEFAULT_URI = "about:blank"
_UNSAFE_URI_CHARS = re.compile(r"[\x00-\x20\x7f<>]")

_COMPRESSION_LEVEL = 3
_RECORDS_PER_BATCH = 512

_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "refers_to_record": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages to scratch space, read them back and report how each was stored."""
    archive_dir = scratch_path(spark, "archives")
    write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    records = resolve_revisits(read_archives(spark, archive_dir, with_payloads=False))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 1000,
    date: datetime | None = None,
    records_per_file: int = 2000,
) -> None:
    """Write one record with generated headers for each row of ``pages`` (page_id, url, html) to a new directory.

    Among duplicate payloads of at least ``min_revisit_bytes``, the largest ``page_id`` is written as the response and
    the rest as revisits. Null HTML becomes an empty payload, a missing URL becomes ``about:blank``, and null ids
    sort lowest. Duplicate rows produce duplicate records. Other columns are ignored.

    The ``.warc.gz`` files are committed by Spark's built-in writer, so task retries leave no duplicates.
    """
    payload = coalesce("html", lit("")).cast("binary")
    captures = pages.select(
        "page_id", "url", payload.alias("payload"), sha1(payload).alias("digest")
    )
    originals = (
        captures.where(octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(struct("page_id", "url")).alias("original"), count("*").alias("count")
        )
    )
    joined_df = join_dimension(
        captures,
        materialize(originals.where("count > 1").drop("count")),
        ["digest"],
        "left",
    )
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _RECORDS_PER_BATCH):
                rows = batch.slice(start, _RECORDS_PER_BATCH).to_pylist()
                yield pa.record_batch(
                    {
                        "value": [
                            _strip_trailing_null_byte(
                                _serialize_record(timestamp, **row)
                            )
                            for row in rows
                        ]
                    }
                )

    lines = joined_df.mapInArrow(serialize_batches, "value binary").select(
        col("value").cast("string")
    )
    lines.write.option("maxRecordsPerFile", records_per_file).text(
        output_dir, compression="none", lineSep="\0"
    )
    Location(pages.sparkSession, output_dir).change_extensions(".txt", ".warc.gz")


def read_archives(
    spark: SparkSession, path: str, with_payloads: bool = True
) -> DataFrame:
    """Read response and revisit records from plain or gzipped archives. Revisit payloads are left null.

    ``payload_digest`` is unprefixed lowercase hex, and is computed for responses that do not declare one. Each task
    loads one whole compressed file at a time, so files must fit in task memory. A corrupt file fails the job.
    """
    schema = (
        _RECORD_SCHEMA
        if with_payloads
        else _RECORD_SCHEMA.remove(_RECORD_SCHEMA.get_field_index("payload"))
    )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for content in (content for batch in batches for content in batch["content"]):
            for record in parse_archive(content.as_py()):
                if record.fields.get("warc-type") in ("response", "revisit"):
                    rows.append(_record_to_row(record))
                if len(rows) == _RECORDS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows = []
        yield pa.RecordBatch.from_pylist(rows, schema)

    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("content")
        .mapInArrow(parse_batches, from_arrow_schema(schema))
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Enrich each revisit from ``read_archives`` with its response's payload, size and page id (``refers_to``).

    Revisits are joined on payload digest to the response with the largest ``page_id``. These columns stay null
    for unmatched revisits.
    """
    records = materialize(records)
    payload_cols = [
        name for name in ("payload_bytes", "payload") if name in records.columns
    ]
    responses, revisits = (
        records.where(col("record_type") == kind) for kind in ("response", "revisit")
    )
    revisit_digests = materialize(revisits.select("payload_digest").distinct())
    originals = (
        join_dimension(
            responses.select("payload_digest", "page_id", *payload_cols),
            revisit_digests,
            ["payload_digest"],
            "left_semi",
        )
        .groupBy("payload_digest")
        .agg(
            F.max("page_id").alias("refers_to"),
            *(first(name).alias(name) for name in payload_cols),
        )
    )
    resolved_df = join_dimension(
        revisits.drop(*payload_cols), materialize(originals), ["payload_digest"], "left"
    )
    return responses.unionByName(resolved_df, allowMissingColumns=True)


def _serialize_record(
    timestamp: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    original: dict | None,
) -> bytes:
    def build_record_id(page_id: int | None, url: str | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {page_id} {digest} {timestamp}').urn}>"

    is_revisit = original not in (None, {"page_id": page_id, "url": url})
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(page_id, url),
        "WARC-Date": timestamp,
        "WARC-Target-URI": _escape_uri(url),
        "WARC-Payload-Digest": format_digest(digest),
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": build_record_id(**original),
            "WARC-Refers-To-Target-URI": _escape_uri(original["url"]),
            "WARC-Refers-To-Date": timestamp,
            "WARC-Truncated": "length",
        }
    return compress_record(
        fields,
        _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if is_revisit else payload),
        _COMPRESSION_LEVEL,
    )


def _escape_uri(url: str | None) -> str:
    return _UNSAFE_URI_CHARS.sub(lambda match: quote(match[0]), url or _DEFAULT_URI)


def _strip_trailing_null_byte(member: bytes) -> bytes:
    """Strip a gzip member's trailing null byte, which Spark's text writer restores as the line separator.

    This is the most significant byte of the uncompressed size. It is nonzero for records of 16 MiB or more, so
    an empty member is appended to those first.
    """
    return (member if member[-1] == 0 else member + gzip.compress(b"", mtime=0))[:-1]


def _record_to_row(record: Record) -> dict:
    fields = record.fields
    payload = record.payload if fields["warc-type"] == "response" else None
    digest = normalize_digest(fields.get("warc-payload-digest"))
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields["warc-type"],
        "page_id": int(fields["page-id"]) if "page-id" in fields else None,
        "url": fields.get("warc-target-uri", _DEFAULT_URI).strip("<>"),
        "date": fields.get("warc-date"),
        "refers_to_record": fields.get("warc-refers-to"),
        "payload_digest": (
            digest if digest or payload is None else hashlib.sha1(payload).hexdigest()
        ),
        "payload_bytes": None if payload is None else len(payload),
        "payload": payload,
    }


ARCHIVE_ROUND_TRIP_SQL = """
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM (
    SELECT *, CASE WHEN payload_bytes >= 1000
                   THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
    FROM (SELECT page_id, coalesce(html, '') AS payload, strlen(payload) AS payload_bytes,
                 sha1(payload) AS payload_digest FROM pages)
)
"""
