"""Serialize and parse individual records of the WARC 1.1 web archive format (ISO 28500)."""

from __future__ import annotations

import base64
import gzip
import io
import re
from collections.abc import Iterator, Mapping
from typing import NamedTuple

_GZIP_MAGIC = b"\x1f\x8b"
_HTTP_HEADER_END = re.compile(rb"\r?\n\r?\n")
_BASE32_SHA1 = re.compile(r"sha1:([a-z2-7]{32})")


class Record(NamedTuple):
    """A WARC record: header fields keyed by lowercase name, and the content block."""

    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block without any HTTP headers. Transfer and content encodings are not decoded."""
        if (
            not self.fields.get("content-type", "")
            .lower()
            .startswith("application/http")
        ):
            return self.block
        header_end = _HTTP_HEADER_END.search(self.block)
        return self.block[header_end.end() :] if header_end else b""


def compress_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize a record as a separate gzip member so that readers can seek to it. Null fields are omitted."""
    field_lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    header = f"WARC/1.1\r\n{field_lines}Content-Length: {len(block)}\r\n\r\n"
    return gzip.compress(header.encode() + block + b"\r\n\r\n", level, mtime=0)


def parse_archive(content: bytes) -> Iterator[Record]:
    """Yield the records of a plain or gzipped archive, raising an error if it is corrupt or truncated."""
    stream = io.BytesIO(content)
    if content.startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    while version := stream.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record, found {version[:40]!r}.")
        fields, name = {}, ""
        while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if line[0] in " \t" and name:
                fields[name] = f"{fields[name]} {line.strip()}".lstrip()
            else:
                name, _, value = line.partition(":")
                name = name.lower()
                fields[name] = value.strip(" \t")
        length = fields.get("content-length", "")
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise ValueError(
                f"The WARC record {fields.get('warc-record-id')} is cut short."
            )
        yield Record(fields, block)


def format_digest(hex_sha1: str) -> str:
    return "sha1:" + base64.b32encode(bytes.fromhex(hex_sha1)).decode()


def normalize_digest(digest: str | None) -> str | None:
    """Normalize a Base32 or hex SHA-1 digest to unprefixed lowercase hex. Other algorithms keep their prefix."""
    if digest and (base32_match := _BASE32_SHA1.fullmatch(digest.lower())):
        return base64.b32decode(base32_match[1], casefold=True).hex()
    return digest and digest.lower().removeprefix("sha1:")
