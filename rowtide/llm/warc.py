"""Write web pages to WARC 1.1 archives and read them back.

Each record is a separate gzip member, so it can be read directly from its offset. Identical
payloads are deduplicated: one capture is stored as a ``response``, and the others as ``revisit``
records that refer to it and keep only their HTTP headers.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import timedelta
from itertools import chain
from typing import NamedTuple, get_type_hints
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    nullif,
    sha2,
    struct,
    unhex,
    unix_seconds,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from rowtide.functions.times import EPOCH
from rowtide.llm import arrays, files
from rowtide.store.folders import staged

PLACEHOLDER_URL = "about:blank"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_DOUBLE_CRLF = b"\r\n\r\n"
_GZIP_WBITS = 31
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")
_CHUNK_BYTES = 2**22


class Capture(NamedTuple):
    """Metadata of an archived record. The payload size and digest describe the full payload."""

    page_id: int | None
    url: str
    timestamp: str
    record_type: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    file: str
    offset: int
    length: int


CAPTURE_SCHEMA = pa.schema(
    (name, pa.string() if field_type is str else pa.int64())
    for name, field_type in get_type_hints(Capture).items()
)


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: Column,
    min_revisit_bytes: int = 0,
    file_bytes: int = 2**28,
) -> DataFrame:
    """Write a record for each row of ``page_id``, ``url`` and ``html``, and return the manifest.

    Among identical payloads of at least ``min_revisit_bytes``, the row with the largest ``page_id``
    becomes the response. Ties are broken by capture time, then URL; rows that match on all three
    are written as duplicate records. Null html becomes an empty payload, a null URL becomes
    ``about:blank``, a null time becomes the Unix epoch, and a null id sorts lowest. Whitespace in
    URLs is percent-encoded. Other columns are ignored.

    Args:
        captured_at: The capture timestamp, truncated to seconds.
        file_bytes: Size in bytes at which a task rolls over to a new archive.
    """
    folder = files.resolve_output_folder(pages.sparkSession, path)
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    url = nullif(make_valid_utf8(col("url").cast("string")), lit(""))
    capture = struct(
        col("page_id").cast("long").alias("page_id"),
        coalesce(unix_seconds(captured_at), lit(0)).alias("seconds"),
        coalesce(url, lit(PLACEHOLDER_URL)).alias("url"),
    )
    # Deduplicate payloads by SHA-256, because SHA-1 collisions can be crafted.
    captures = pages.select(capture.alias("own"), payload.alias("payload"))
    captures = captures.withColumn("content", unhex(sha2("payload", 256)))
    originals = (
        captures.where(F.length("payload") >= min_revisit_bytes)
        .select("content", "own")
        .groupBy("content")
        .agg(F.max("own").alias("original"), count("*").alias("copies"))
        .where("copies > 1")
    )
    with staged(originals) as originals:
        refers_to = when(col("own") != col("original"), col("original")).alias(
            "original"
        )
        records = captures.join(originals, "content", "left").select(
            "own", refers_to, "payload"
        )
        written_files = records.mapInArrow(
            lambda batches: _write(batches, folder, file_bytes),
            "file string, n_records long, n_bytes long",
        )
        files.commit(written_files, folder)
    return files.read_manifest(pages.sparkSession, folder)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read each record's :class:`Capture` fields and ``payload``, which is null for revisits."""
    folder, manifest = files.distribute_manifest(spark, path)
    schema = CAPTURE_SCHEMA.append(pa.field("payload", pa.binary()))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for name in (name for batch in batches for name in batch["file"].to_pylist()):
            for capture, payload in read_records(folder, name):
                rows.append((*capture, payload))
                buffered_bytes += capture.length + len(payload or b"")
                if buffered_bytes >= _CHUNK_BYTES:
                    yield arrays.to_record_batch(rows, schema)
                    rows, buffered_bytes = [], 0
        if rows:
            yield arrays.to_record_batch(rows, schema)

    return manifest.mapInArrow(read_partition, from_arrow_schema(schema))


def read_records(
    folder: str, name: str, offset: int = 0
) -> Iterator[tuple[Capture, bytes | None]]:
    """Yield the captures and payloads in one archive, starting at ``offset``.

    Raises:
        ValueError: If a record is corrupt.
    """
    with files.open_file(folder, name) as source:
        for start, length, record in _iter_gzip_members(source, offset):
            warc_header, _, block = record.partition(_DOUBLE_CRLF)
            fields = _parse_headers(warc_header)
            if fields["warc-type"] not in ("response", "revisit"):
                continue
            http_header, _, payload = block[: int(fields["content-length"])].partition(
                _DOUBLE_CRLF
            )
            size, digest = len(payload), fields["warc-payload-digest"].removeprefix(
                "sha1:"
            )
            if fields["warc-type"] == "revisit":
                size, payload = int(_parse_headers(http_header)["content-length"]), None
            elif _payload_digest(payload) != digest:
                raise ValueError(
                    f"the payload at {start} in {name} does not match its digest"
                )
            page_id, refers_to = (
                int(fields[field]) if field in fields else None
                for field in ("warc-page-id", "warc-refers-to-page-id")
            )
            url_and_timestamp = fields["warc-target-uri"], re.sub(
                r"\D", "", fields["warc-date"]
            )
            record_info = fields["warc-type"], refers_to, size, digest
            yield Capture(
                page_id, *url_and_timestamp, *record_info, name, start, length
            ), payload


def _write(
    batches: Iterator[pa.RecordBatch], folder: str, limit: int
) -> Iterator[pa.RecordBatch]:
    chunks = arrays.split_batches(batches, _CHUNK_BYTES, "payload")
    rows = (row for chunk in chunks for row in chunk.to_pylist())
    for first_row in rows:
        name, sink = files.create(folder, ".warc.gz")
        with sink:
            n_records, n_bytes = 0, sink.write(
                _build_warcinfo_record(name, first_row["own"])
            )
            for row in chain([first_row], rows):
                n_records, n_bytes = n_records + 1, n_bytes + sink.write(
                    _build_capture_record(**row)
                )
                if n_bytes >= limit:
                    break
        yield pa.record_batch(
            {"file": [name], "n_records": [n_records], "n_bytes": [n_bytes]}
        )


def _build_warcinfo_record(name: str, first_capture: dict) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>",
        "WARC-Date": _format_warc_date(first_capture),
        "WARC-Filename": name,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        fields, b"software: rowtide\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_capture_record(own: dict, original: dict | None, payload: bytes) -> bytes:
    digest = _payload_digest(payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(own, digest),
        "WARC-Date": _format_warc_date(own),
        "WARC-Target-URI": _escape_target_uri(own),
        "WARC-Page-ID": own["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest),
            "WARC-Refers-To-Date": _format_warc_date(original),
            "WARC-Refers-To-Target-URI": _escape_target_uri(original),
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    return _build_gzip_member(
        fields,
        _HTTP_HEADER_TEMPLATE % len(payload)
        + _DOUBLE_CRLF
        + (b"" if original else payload),
    )


def _build_gzip_member(fields: dict, block: bytes) -> bytes:
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    header = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}".encode()
    return zlib.compress(
        b"".join((header, _DOUBLE_CRLF, block, _DOUBLE_CRLF)), wbits=_GZIP_WBITS
    )


def _iter_gzip_members(
    source: pa.NativeFile, offset: int
) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    source.seek(offset)
    buffer = b""
    while buffer := buffer or source.read(2**15):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        length = 0
        while not decompressor.eof:
            if not (buffer := buffer or source.read(2**15)):
                raise ValueError(f"the archive ends within the record at {offset}")
            try:
                parts.append(decompressor.decompress(buffer))
            except zlib.error as error:
                raise ValueError(f"the record at {offset} is damaged") from error
            length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        yield offset, length, b"".join(parts)
        offset += length


def _parse_headers(header: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in header.decode().split("\r\n")[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in pairs}


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(capture: dict, digest: str) -> str:
    """Return a deterministic record id.

    The id is stable across retries, and a revisit can derive it without reading the response.
    """
    name = f"{capture['url']} {capture['seconds']} {capture['page_id']} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _format_warc_date(capture: dict) -> str:
    return (EPOCH + timedelta(seconds=capture["seconds"])).isoformat() + "Z"


def _escape_target_uri(capture: dict) -> str:
    return _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), capture["url"])
