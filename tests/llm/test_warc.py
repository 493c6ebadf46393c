import gzip
import hashlib
import zlib
from collections import Counter
from datetime import UTC, datetime

import pytest

from tests.llm.support import (
    create_corpus_df,
    random_text,
    run_duckdb_query,
    with_clashing_columns,
    write_data_dir,
)
from tests.support import collect_tuples
from valuerank.llm import warc
from valuerank.llm.warc_records import format_digest, parse_archive

# Synthetic payload that mimics a WARC record boundary.
WARC_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0é" * 40


@pytest.fixture(scope="module")
def copies_dir(tmp_path_factory):
    payloads = (
        [random_text(1, 300)] * 40
        + ["é" * 500, "x" * 999, "", None, WARC_LIKE_PAYLOAD] * 2
        + [random_text(2, 300)]
    )
    pages = [
        (index * 37 % 101 - 50, f"https://site.example/{index}", payload)
        for index, payload in enumerate(payloads)
    ]
    return write_data_dir(tmp_path_factory.mktemp("pages"), pages=pages)


@pytest.fixture
def no_pages_dir(tmp_path):
    return write_data_dir(tmp_path)


@pytest.mark.parametrize("tables", ["small_dir", "copies_dir", "no_pages_dir"])
def test_archive_round_trip_matches_reference_sql(request, cluster_like, tables):
    data_dir = request.getfixturevalue(tables)
    result_df = warc.archive_round_trip(cluster_like, data_dir)
    assert sorted(collect_tuples(result_df)) == run_duckdb_query(
        data_dir, warc.ARCHIVE_ROUND_TRIP_SQL
    )


def test_round_trip_preserves_payloads(spark, tmp_path):
    large_payload = "long page " * 1_700_000
    rows = [
        (1, "a b\r\nX: y", WARC_LIKE_PAYLOAD),
        (2, None, WARC_LIKE_PAYLOAD),
        (2, None, WARC_LIKE_PAYLOAD),
        (None, "é", WARC_LIKE_PAYLOAD),
        (3, "u", large_payload),
    ]
    warc.write_archives(
        with_clashing_columns(create_corpus_df(spark, "pages", rows)),
        f"{tmp_path}/out",
        records_per_file=2,
    )
    actual = warc.resolve_revisits(
        warc.read_archives(spark, f"{tmp_path}/out")
    ).collect()
    assert Counter(
        (row.page_id, row.url, row.refers_to, row.payload.decode()) for row in actual
    ) == {
        (1, "a%20b%0D%0AX:%20y", 2, WARC_LIKE_PAYLOAD): 1,
        (2, "about:blank", None, WARC_LIKE_PAYLOAD): 2,
        (None, "é", 2, WARC_LIKE_PAYLOAD): 1,
        (3, "u", None, large_payload): 1,
    }


def test_writes_one_valid_warc_record_per_gzip_member(spark, tmp_path):
    payload = random_text(1, 300)
    pages_df = create_corpus_df(
        spark,
        "pages",
        [(1, "https://a.example/", payload), (2, "https://b.example/", payload)],
    )
    warc.write_archives(
        pages_df.coalesce(1), f"{tmp_path}/out", date=datetime(2025, 1, 2, tzinfo=UTC)
    )
    remaining = b"".join(file.read_bytes() for file in tmp_path.glob("out/*.warc.gz"))
    headers_by_type = {}
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        header_bytes, _, block = decompressor.decompress(remaining).partition(
            b"\r\n\r\n"
        )
        version, *lines = header_bytes.decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines)
        assert (decompressor.eof, version, block[int(headers["Content-Length"]) :]) == (
            True,
            "WARC/1.1",
            b"\r\n\r\n",
        )
        assert (payload.encode() in block) == (headers["WARC-Type"] == "response")
        remaining, headers_by_type[headers["WARC-Type"]] = (
            decompressor.unused_data,
            headers,
        )
    response = headers_by_type["response"]
    revisit = headers_by_type["revisit"]
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert (
        revisit["WARC-Refers-To-Target-URI"]
        == response["WARC-Target-URI"]
        == "https://b.example/"
    )
    assert revisit["WARC-Payload-Digest"] == response["WARC-Payload-Digest"]
    assert revisit["WARC-Date"] == "2025-01-02T00:00:00Z"


def make_raw_warc_record(record_type, block, *headers):
    return "\r\n".join(
        [
            "WARC/1.0",
            f"warc-type: {record_type}",
            *headers,
            f"Content-Length: {len(block)}",
            "",
            block,
            "",
            "",
        ]
    )


def test_resolves_revisits_across_third_party_archives(spark, tmp_path):
    digest = hashlib.sha1(b"hello").hexdigest()
    response = make_raw_warc_record(
        "response", "HTTP/1.0 200 OK\n\nhello", "Content-Type:", " application/http"
    )
    declared_digests = format_digest(digest), "sha1:0"
    revisits = [
        make_raw_warc_record("revisit", "", f"WARC-Payload-Digest: {value}")
        for value in declared_digests
    ]
    (tmp_path / "a.warc").write_bytes(
        (make_raw_warc_record("warcinfo", "made: up") + response).encode()
    )
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress("".join(revisits).encode()))
    result_df = warc.resolve_revisits(warc.read_archives(spark, str(tmp_path)))
    assert sorted(
        collect_tuples(result_df.select("record_type", "payload_digest", "payload"))
    ) == [
        ("response", digest, b"hello"),
        ("revisit", "0", None),
        ("revisit", digest, b"hello"),
    ]


# Synthetic, deliberately corrupted archives.
@pytest.mark.parametrize(
    "content",
    [make_raw_warc_record("response", "hello")[:-6], "WARC/1.1\r\nWARC-Ty", "<html>"],
)
def test_parse_archive_raises_on_corrupt_input(content):
    with pytest.raises(ValueError, match="WARC record"):
        list(parse_archive(content.encode()))
