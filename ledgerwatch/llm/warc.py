"""Write pages to WARC archives (``.warc.gz``) and read archives with one task per file.

Tasks stream the files through Arrow's file systems (shared mounts, HDFS, S3, GCS), so an archive may be far larger
than an executor's memory.
"""

import io
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerwatch.llm.staging import materialize_lookup, materialize
from ledgerwatch.llm.warc_format import Record, digest, encode_record, read_records
from ledgerwatch.llm.words import slice_by_bytes, text_bytes

_ARCHIVE_BYTES = 1 << 30
_BUFFER_BYTES = 1 << 22
_BATCH_ROWS = 2_000
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_PLACEHOLDER_URL = "about:invalid"
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "fault": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    archive_bytes: int = _ARCHIVE_BYTES,
) -> DataFrame:
    """Write one WARC record per row to new files in ``output_dir``.

    Returns a manifest with each file's ``path``, ``n_records`` and ``n_bytes``. Use it to read the files: it lists only
    the output of successful tasks, whereas the directory may also contain orphaned files from a lost executor. Files
    roll over once they reach ``archive_bytes``.

    Payloads are deduplicated: among pages with identical HTML, the one with the largest ID is stored as a response and
    the others as revisit records that refer to it. Null IDs sort lowest, ties are broken by URL, and duplicate rows are
    all written. Null HTML becomes an empty payload. A null URL is read back as null, and control characters and spaces
    in URLs are percent-encoded. Pages are never split across records. Other columns are ignored, and empty input
    produces no files.
    """
    date = (
        (captured_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    page = F.struct(
        F.col("page_id").cast("bigint").alias("id"),
        F.col("url").cast("string").alias("url"),
    )
    captures = pages.select(page.alias("page"), text_bytes("html")).withColumn(
        "content", _content_key()
    )
    originals = captures.groupBy("content").agg(
        F.max("page").alias("original"), F.count("*").alias("n")
    )
    originals = materialize_lookup(
        originals.where("n > 1").drop("n"),
        "repeated-payloads",
        F.coalesce(F.octet_length("original.url"), F.lit(0)),
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for chunk in slice_by_bytes(batch["html"])
            for row in batch[chunk].to_pylist()
        )
        records = (
            _encode_page_record(row["page"], row["original"], row["html"], date)
            for row in rows
        )
        for first in records:
            yield pa.RecordBatch.from_pylist(
                [_write_archive(chain([first], records), output_dir, archive_bytes)]
            )

    joined = captures.join(originals, "content", "left").drop("content")
    return materialize(
        joined.mapInArrow(
            write_partition, "path string, n_records bigint, n_bytes bigint"
        ),
        "archives",
    )


def list_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively list the ``path`` of every archive under ``input_dir``, for use when there is no manifest."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return reader.load(input_dir).select("path")


def read_archives(
    archives: DataFrame, *, payloads: bool = True, strict: bool = False
) -> DataFrame:
    """Read the files in the ``path`` column into one row per record, validating framing and digests.

    A corrupt record has ``fault`` set to ``bad_gzip``, ``bad_header``, ``bad_length`` or ``bad_digest``, and reading
    continues with the next record; ``strict=True`` raises an error instead. A revisit record has no ``payload``, but
    reports the size and digest of the original. With ``payloads=False``, payloads are validated but not returned. Null
    paths are skipped, duplicate paths are read once, and empty files produce no rows.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                yield from _to_record_batches(_read_archive(path, payloads, strict))

    paths = materialize(archives.select("path").dropna().distinct(), "archive-paths")
    return paths.repartitionByRange(max(paths.count(), 1), "path").mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def _content_key() -> Column:
    """Return the payload's deduplication key, using SHA-256 because SHA-1 has known collisions."""
    return F.unhex(F.sha2("html", 256))


def _encode_page_record(
    page: Mapping, original: Mapping | None, payload: bytes, date: str
) -> bytes:
    payload_digest = digest(payload)
    http_header = _HTTP_HEADER_TEMPLATE % len(payload)
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _make_record_id(page, payload_digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _format_target_uri(page),
        "WARC-Payload-Digest": f"sha1:{payload_digest}",
        "Page-ID": page["id"],
        "Content-Type": "application/http;msgtype=response",
    }
    if original in (None, page):
        return encode_record(headers, http_header + payload)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(original, payload_digest, date),
        "WARC-Refers-To-Target-URI": _format_target_uri(original),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["id"],
    }
    return encode_record(headers | revisit_headers, http_header)


def _make_record_id(page: Mapping, payload_digest: str, date: str) -> str:
    """Build a deterministic record ID, so that another task can recompute it when writing a revisit record."""
    name = f"{page['id']} {page['url']} {payload_digest} {date}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _format_target_uri(page: Mapping) -> str:
    return (
        _PLACEHOLDER_URL
        if page["url"] is None
        else re.sub(r"[\x00-\x20\x7F]", lambda match: quote(match[0]), page["url"])
    )


def _write_archive(
    records: Iterator[bytes], output_dir: str, archive_bytes: int
) -> dict:
    """Write records to a temporary file, stopping once it reaches ``archive_bytes``, and rename it on completion."""
    file_system, location = _resolve_filesystem(output_dir)
    name = f"{uuid.uuid4().hex}.warc.gz"
    n_records = n_bytes = 0
    file_system.create_dir(location)
    with file_system.open_output_stream(
        f"{location}/{name}.open", None, _BUFFER_BYTES
    ) as stream:
        for record in records:
            n_records, n_bytes = n_records + 1, n_bytes + stream.write(record)
            if n_bytes >= archive_bytes:
                break
    file_system.move(f"{location}/{name}.open", f"{location}/{name}")
    return {"path": f"{output_dir}/{name}", "n_records": n_records, "n_bytes": n_bytes}


def _read_archive(path: str, payloads: bool, strict: bool) -> Iterator[dict]:
    file_system, location = _resolve_filesystem(path)
    with file_system.open_input_file(location) as file:
        for record in read_records(io.BufferedReader(file, _BUFFER_BYTES)):
            if strict and record.fault:
                raise ValueError(
                    f"{path} is damaged at byte {record.offset}: {record.fault}."
                )
            yield {
                "path": path,
                **_record_to_row(record),
                "payload": record.payload if payloads else None,
            }


def _record_to_row(record: Record) -> dict:
    get_header = record.headers.get
    if record.payload is None:
        size = _parse_int64(record.http_headers.get("content-length"))
        payload_digest = get_header("warc-payload-digest", "").partition(":")[2] or None
    else:
        size = len(record.payload)
        payload_digest = digest(record.payload)
    return {
        "offset": record.offset,
        "fault": record.fault,
        "record_type": get_header("warc-type"),
        "record_id": get_header("warc-record-id"),
        "url": (
            None
            if get_header("warc-target-uri") == _PLACEHOLDER_URL
            else get_header("warc-target-uri")
        ),
        "page_id": _parse_int64(get_header("page-id")),
        "refers_to": _parse_int64(get_header("refers-to-page-id")),
        "refers_to_record": get_header("warc-refers-to"),
        "payload_bytes": size,
        "payload_digest": payload_digest,
    }


def _parse_int64(text: str | None) -> int | None:
    return (
        int(text)
        if text
        and re.fullmatch(r"-?[0-9]{1,19}", text)
        and -(2**63) <= int(text) < 2**63
        else None
    )


def _to_record_batches(rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for row in rows:
        buffer.append(row)
        n_bytes += len(row["payload"] or b"")
        if len(buffer) >= _BATCH_ROWS or n_bytes >= _BUFFER_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
            buffer, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style path (unescaped, possibly ``s3a:`` or ``s3n:``) to an Arrow file system and path."""
    has_scheme = re.match(r"\w+:/", path)
    return FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", path), safe=":/@") if has_scheme else path
    )
