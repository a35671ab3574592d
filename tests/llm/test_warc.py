"""Tests for WARC I/O and the content-addressed archive, using synthetic valid and corrupt records."""

import base64
import gzip
import hashlib
import random
import zlib
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import archive, warc
from ledgerlens.sources.files import InputError
from tests.llm.corpora import assert_rows_equal, generate_text

PAGES_SCHEMA = "page_id long, url string, html string, digest string, payload string"
FETCHED_AT = datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC)
HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nserver:  made-up \xe9\r\n\r\n"
HTTP_BODY = b"\xff\xfe binary\r\n\r\nWARC/1.0\r\nContent-Length: 3\r\n\r\n\r"


def build_warc_record(record_type: str, block: bytes, *fields: str) -> bytes:
    lines = [
        "WARC/1.0",
        f"warc-type:{record_type}",
        *fields,
        f"content-length:  {len(block)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def build_http_record(
    record_type: str, block: bytes, declared_for: bytes = HTTP_BODY
) -> bytes:
    digest = base64.b32encode(hashlib.sha1(declared_for).digest()).decode()
    content_type = "Content-Type: application/http;msgtype=response"
    return build_warc_record(
        record_type, block, content_type, f"WARC-Payload-Digest: sha1:{digest}"
    )


THIRD_PARTY_RECORDS = [
    build_warc_record("warcinfo", b"software: other\r\n\r\nmore"),
    build_http_record("response", HTTP_HEADERS + HTTP_BODY),
    build_http_record("response", HTTP_HEADERS + HTTP_BODY),
    build_http_record("revisit", HTTP_HEADERS),
    build_http_record("revisit", HTTP_HEADERS, declared_for=b"in another crawl"),
    build_warc_record("resource", HTTP_BODY),
    build_warc_record("resource", b""),
]


def serialize_records(records):
    return records.select(F.concat(*warc.RECORD_PARTS, F.lit(b"\r\n\r\n")))


def test_pages_round_trip_through_warc_and_archive(any_spark, make_frame, tmp_path):
    page, rng = generate_text(1, 40), random.Random(1)
    rows = [(n, f"http://example.org/{n}", page) for n in range(40, 0, -1)]
    rows += [(41, None, "é" * 50), (42, "a b\r\nX: y", "é" * 50), (43, "", "x" * 99)]
    rows += [
        (44, "u", "x" * 99),
        (45, "u", None),
        (46, "u", ""),
        (None, "u", page),
        rows[0],
    ]
    rows += [(-47, "u", "long " * 400_000)]
    rows += [(n, "u", "".join(rng.choices("\r\n", k=30))) for n in range(100, 160)]
    records = warc.page_records(make_frame(any_spark, rows, PAGES_SCHEMA), FETCHED_AT)
    warc.write_warc(records, f"{tmp_path}/warc")
    archive.store_records(
        warc.read_warc(any_spark, f"{tmp_path}/warc"), f"{tmp_path}/archive"
    )
    restored = archive.restore_records(any_spark, f"{tmp_path}/archive")

    assert_rows_equal(
        serialize_records(restored), map(tuple, serialize_records(records).collect())
    )
    original_page_ids = {**dict.fromkeys(range(2, 41), 1), 42: 41}
    assert_rows_equal(
        restored.select(
            *map(warc.page_id_in, ("WARC-Record-ID", "WARC-Refers-To")), "content"
        ),
        [
            (page_id, original_page_ids.get(page_id), (html or "").encode())
            for page_id, _, html in rows
        ],
    )
    stored_payloads = pq.read_table(f"{tmp_path}/archive/payloads")[
        "content"
    ].to_pylist()
    assert sorted(stored_payloads) == sorted(
        {(html or "").encode() for _, _, html in rows}
    )


def test_writes_standard_warc_format(spark, make_frame, tmp_path):
    pages = make_frame(spark, [(7, "http://example.org/a b", "é")], PAGES_SCHEMA)
    warc.write_warc(warc.page_records(pages, FETCHED_AT), f"{tmp_path}/warc")
    (file,) = tmp_path.glob("warc/*.warc.gz")
    digest = hashlib.sha256("é".encode()).hexdigest()
    assert gzip.decompress(file.read_bytes()).decode().split("\r\n") == [
        "WARC/1.1",
        "WARC-Type: response",
        f"WARC-Record-ID: <urn:x-page:7:{digest}>",
        "WARC-Date: 2024-05-06T07:08:09Z",
        "WARC-Target-URI: http://example.org/a%20b",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        "Content-Length: 80",
        "",
        "HTTP/1.1 200 OK",
        "Content-Type: text/html; charset=utf-8",
        "Content-Length: 2",
        "",
        "é",
        "",
        "",
    ]


def test_each_record_starts_a_new_gzip_member(spark, make_frame, tmp_path):
    rows = [
        (1, "u", None),
        (2, "u", generate_text(2, 500)),
        (3, "u", "long " * 3_500_000),
        (4, "u", "x"),
    ]
    records = warc.page_records(
        make_frame(spark, rows, PAGES_SCHEMA), FETCHED_AT
    ).coalesce(1)
    warc.write_warc(records, f"{tmp_path}/warc")
    (file,) = tmp_path.glob("warc/part-*")
    remaining, members = file.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(remaining))
        assert decompressor.eof
        remaining = decompressor.unused_data
    assert [member.startswith(b"WARC/") for member in members] == [
        True,
        True,
        True,
        False,
        True,
    ]
    assert b"".join(members) == b"".join(
        content for (content,) in serialize_records(records).collect()
    )
    assert (tmp_path / "warc/_SUCCESS").exists()


def test_uncompressed_file_larger_than_split_size_is_read_in_full(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    (tmp_path / "crawl.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS * 200))
    records = warc.read_warc(session, str(tmp_path))
    assert_rows_equal(
        serialize_records(records),
        [(original,) for original in THIRD_PARTY_RECORDS * 200],
    )


def test_third_party_files_are_restored_byte_for_byte(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.warc.gz").write_bytes(
        b"".join(map(gzip.compress, THIRD_PARTY_RECORDS[:3]))
    )
    (tmp_path / "in/b.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS[3:]))
    archive.store_records(
        warc.read_warc(spark, f"{tmp_path}/in"), f"{tmp_path}/archive"
    )
    restored = archive.restore_records(spark, f"{tmp_path}/archive")
    assert_rows_equal(
        serialize_records(restored), [(original,) for original in THIRD_PARTY_RECORDS]
    )
    revisits = restored.filter(warc.header_field("WARC-Type") == "revisit")
    assert_rows_equal(revisits.select("content"), [(HTTP_BODY,), (None,)])
    assert len(pq.read_table(f"{tmp_path}/archive/payloads")) == 3


def test_incremental_crawl_stores_only_new_payloads_and_resolves_revisits(
    spark, tmp_path
):
    crawls = {
        "first": THIRD_PARTY_RECORDS[1:2],
        "other": [build_warc_record("resource", HTTP_BODY)],
        "later": [*THIRD_PARTY_RECORDS[1:4], build_warc_record("resource", b"new")],
    }
    previous_archives = [f"{tmp_path}/first", f"{tmp_path}/other"]
    for name, records in crawls.items():
        (tmp_path / f"{name}.warc").write_bytes(b"".join(records))
        crawl = warc.read_warc(spark, f"{tmp_path}/{name}.warc")
        archive.store_records(
            crawl, f"{tmp_path}/{name}", previous_archives if name == "later" else ()
        )
    restored = archive.restore_records(spark, f"{tmp_path}/later", previous_archives)
    assert pq.read_table(f"{tmp_path}/later/payloads")["content"].to_pylist() == [
        b"new"
    ]
    assert_rows_equal(
        serialize_records(restored), [(original,) for original in crawls["later"]]
    )
    assert_rows_equal(
        restored.select("content"),
        [(HTTP_BODY,), (HTTP_BODY,), (HTTP_BODY,), (b"new",)],
    )


@pytest.mark.parametrize("size", [1, 7, 10_000])
def test_parsing_is_independent_of_chunk_size(size):
    data = b"".join(THIRD_PARTY_RECORDS)
    parsed = warc.parse_records(
        data[offset : offset + size] for offset in range(0, len(data), size)
    )
    assert [b"".join(parts) + b"\r\n\r\n" for parts in parsed] == THIRD_PARTY_RECORDS


@pytest.mark.parametrize(
    "data, message",
    [
        (THIRD_PARTY_RECORDS[1][:-9], "cut off"),
        (b"<html>\r\n\r\n", "not the start"),
        (
            build_warc_record("resource", b"abc").replace(b"abc", b"abcd"),
            "Content-Length",
        ),
        (build_http_record("response", HTTP_HEADERS + b"tampered"), "declared digest"),
    ],
)
def test_malformed_files_raise_warc_error(data, message):
    with pytest.raises(warc.WarcError, match=message):
        list(warc.parse_records([data]))


def test_restore_rejects_corrupt_or_incomplete_archive(spark, make_frame, tmp_path):
    schema = "warc_header binary, http_header binary, payload binary"
    records = make_frame(spark, [(None, None, b"ok")], schema)
    with pytest.raises(InputError):
        archive.restore_records(spark, f"{tmp_path}/sound")
    archive.store_records(records, f"{tmp_path}/sound")
    (tmp_path / "damaged/payloads").mkdir(parents=True)
    (tmp_path / "damaged/headers").symlink_to(tmp_path / "sound/headers")
    payloads = pq.read_table(f"{tmp_path}/sound/payloads")
    tampered = payloads.set_column(1, "content", pa.array([b"no"]))
    pq.write_table(tampered, tmp_path / "damaged/payloads/part.parquet")
    with pytest.raises(Exception, match="Damaged or missing payload"):
        archive.restore_records(spark, f"{tmp_path}/damaged").collect()


def test_empty_input_produces_empty_archive(spark, make_frame, tmp_path):
    warc.write_warc(
        warc.page_records(make_frame(spark, [], PAGES_SCHEMA), FETCHED_AT),
        f"{tmp_path}/warc",
    )
    archive.store_records(
        warc.read_warc(spark, f"{tmp_path}/warc"), f"{tmp_path}/archive"
    )
    assert archive.restore_records(spark, f"{tmp_path}/archive").collect() == []
