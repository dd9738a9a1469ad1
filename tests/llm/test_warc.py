import base64
import gzip
import hashlib
import io
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from ledgerwatch.llm import queries
from ledgerwatch.llm.warc import list_archives, read_archives, write_archives
from ledgerwatch.llm.warc_format import encode_record, read_records
from tests.llm.corpus import (
    FORCE_SHUFFLE_CONF,
    to_multiset,
    generate_text,
    read_stored_rows,
    create_df_with_extra_columns,
)
from tests.support import configured


def create_pages_df(spark, rows):
    return create_df_with_extra_columns(
        spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string()
    )


def get_payload_length_and_digest(html):
    payload = (html or "").encode()
    return len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_job_round_trips_every_page(spark, small_dir):
    rows = read_stored_rows(small_dir, "pages", "page_id", "url", "html")
    max_id_by_html = {html: page_id for page_id, _, html in sorted(rows)}
    type_and_ref_by_id = {
        page_id: (
            ("response", None)
            if max_id_by_html[html] == page_id
            else ("revisit", max_id_by_html[html])
        )
        for page_id, _, html in rows
    }
    expected = Counter(
        (
            page_id,
            *get_payload_length_and_digest(html),
            *type_and_ref_by_id[page_id],
            url,
        )
        for page_id, url, html in rows
    )
    assert to_multiset(queries.warc_round_trip(spark, small_dir)) == expected


def test_edge_case_pages_round_trip_losslessly(spark, tmp_path):
    # Synthetic payload that mimics a WARC record boundary.
    boundary_payload = "é\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\x00"
    long_payload = generate_text(1, 300_000)
    rows = [
        (1, None, None),
        (2, "a b\r\nX: y", ""),
        (3, "u", boundary_payload),
        (3, "u", boundary_payload),
        (None, "v", boundary_payload),
    ]
    rows += [(-4, "w", long_payload), *((n, f"hot/{n}", "same") for n in range(10, 60))]
    with configured(spark, FORCE_SHUFFLE_CONF):
        archives_df = write_archives(
            create_pages_df(spark, rows),
            f"file:{tmp_path}/my crawl",
            archive_bytes=4000,
        )
        records = read_archives(archives_df, strict=True).collect()

    payload_by_id = {row.record_id: row.payload for row in records}
    restored = Counter(
        (row.page_id, payload_by_id[row.refers_to_record or row.record_id].decode())
        for row in records
    )
    assert restored == Counter((page_id, html or "") for page_id, _, html in rows)
    assert Counter(row[9:11] for row in records) == Counter(
        get_payload_length_and_digest(html) for *_, html in rows
    )
    revisits = {
        row.page_id: row.refers_to for row in records if row.record_type == "revisit"
    }
    assert revisits == {1: 2, None: 3} | dict.fromkeys(range(10, 59), 59)
    assert {row.url for row in records if row.page_id in (1, 2)} == {
        None,
        "a%20b%0D%0AX:%20y",
    }

    files = list((tmp_path / "my crawl").iterdir())
    assert len(files) == archives_df.count() > 3
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n") for file in files
    )
    assert read_archives(list_archives(spark, str(tmp_path))).count() == len(rows)


def test_reader_reports_corrupt_records_and_continues():
    # Each record is deliberately corrupted in a different way.
    valid_record = encode_record(
        {"WARC-Type": "resource"}, random.Random(1).randbytes(100_000) + b"tail"
    )
    decompressed = gzip.decompress(valid_record)
    corrupt_cases = [
        (gzip.compress(decompressed.replace(b"tail", b"tale")), "bad_digest"),
        (encode_record({"WARC-Payload-Digest": "sha1:AAAA"}, b"x"), "bad_digest"),
        (gzip.compress(decompressed.replace(b"100004", b"100003")), "bad_length"),
        (gzip.compress(decompressed.replace(b"100004", b"100005")), "bad_length"),
        (gzip.compress(b"no record"), "bad_header"),
        (gzip.compress(decompressed.replace(b"100004", b"9" * 5000)), "bad_header"),
        (valid_record[:500] + b"flipped" + valid_record[507:], "bad_gzip"),
        (b"junk \x1f\x8b\x08 junk", "bad_gzip"),
        (valid_record[:40_000], "bad_gzip"),
    ]
    archive = (
        b"".join(member + valid_record for member, _ in corrupt_cases)
        + valid_record[:-1]
    )
    records = list(read_records(io.BytesIO(archive)))
    expected = [value for _, fault in corrupt_cases for value in (fault, None)]
    assert [record.fault for record in records] == [*expected, "bad_gzip"]
    assert all(
        archive.startswith(valid_record, record.offset)
        for record in records
        if record.fault is None
    )


def test_reads_record_from_third_party_writer():
    block = b"HTTP/1.0 200 OK\r\nServer: x\r\n\r\nhello"
    header = (
        "WARC/1.0\r\nwarc-type: response\r\ncontent-type: application/http;\r\n msgtype=response\r\n"
        f"warc-payload-digest: sha256:{hashlib.sha256(b'hello').hexdigest()}\r\ncontent-length: {len(block)}\r\n\r\n"
    )
    (record,) = read_records(
        io.BytesIO(gzip.compress(header.encode() + block + b"\r\n\r\n"))
    )
    assert (record.fault, record.payload, record.http_headers) == (
        None,
        b"hello",
        {"server": "x"},
    )


def test_empty_input_yields_no_records_and_strict_mode_raises_on_corruption(
    spark, tmp_path
):
    assert (
        read_archives(
            write_archives(create_pages_df(spark, []), str(tmp_path))
        ).collect()
        == []
    )
    (tmp_path / "broken.warc.gz").write_bytes(b"not gzip")
    with pytest.raises(PythonException, match="damaged at byte 0"):
        read_archives(list_archives(spark, str(tmp_path)), strict=True).collect()
