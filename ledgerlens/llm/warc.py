"""Build, write and read WARC 1.1 records (ISO 28500).

A DataFrame of records has three binary columns: ``warc_header``, ``http_header`` (empty unless the
record contains an HTTP message), and ``payload``. Both headers include their trailing blank line.
Concatenating the columns and appending two CRLFs gives the exact serialized record.
"""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.batches import BATCH_BYTES, batch_udf, prepare_session
from ledgerlens.llm.documents import utf8_bytes
from ledgerlens.llm.scratch import materialize
from ledgerlens.operators.joins import lookup_join
from ledgerlens.sources import files

RECORD_PARTS = ["warc_header", "http_header", "payload"]
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_LINE_END = "\r\n"
_BLANK_LINE = b"\r\n\r\n"
_HEADER_FIELD_PATTERN = r"(?i)\r\n{}:[ \t]*([^\r]*)"
_LENGTH, _CONTENT_TYPE, _TYPE, _DIGEST, _TRUNCATED = (
    re.compile(_HEADER_FIELD_PATTERN.format(name).encode())
    for name in (
        "Content-Length",
        "Content-Type",
        "WARC-Type",
        "WARC-Payload-Digest",
        "WARC-(?:Truncated|Segment-Number)",
    )
)

# A gzip member ends with its uncompressed size, whose last byte is zero below 16 MiB. Spark's text
# writer appends a separator to every row, so the separator is used to supply that byte.
_LAST_MEMBER_BYTE = b"\0"
_MAX_MEMBER_BYTES = (1 << 24) - 1
# On individual pages, the default compression level takes 50% longer and saves only about 1%.
_GZIP = {"level": 4, "wbits": 31}

# Record boundaries cannot be detected mid-file, so use a passthrough codec to stop Spark from
# splitting files. The shaded Hadoop client bundled with Spark uses a prefixed config key.
_UNSPLIT_PLAIN_FILES = {
    "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
    "io.compress.passthrough.extension": ".warc",
    "org.apache.hadoop.shaded.io.compress.passthrough.extension": ".warc",
}

Record = tuple[bytes, bytes, bytes]


class WarcError(ValueError):
    """Raised when a file is not valid WARC, is truncated, or has a payload digest mismatch."""


def header_field(name: str) -> Column:
    """Extract a field value from ``warc_header``, or null if it is missing or empty."""
    value = F.regexp_extract(
        F.col("warc_header").cast("string"), _HEADER_FIELD_PATTERN.format(name), 1
    )
    return F.nullif(F.trim(value), F.lit(""))


def page_id_in(field: str) -> Column:
    """Extract the page id from a header field holding a record id from ``page_records``."""
    return F.regexp_extract(header_field(field), r"^<urn:x-page:(-?\d+):", 1).try_cast(
        "long"
    )


def page_records(
    pages: DataFrame, fetched_at: datetime, min_revisit_bytes: int = 100
) -> DataFrame:
    """Build one record per row (``page_id``, ``url``, ``html``), with the HTML as the payload.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id gets
    a response record, and the others get revisit records that refer to it and have no payload.

    Null HTML becomes an empty payload, and a null URL becomes ``about:blank``. Whitespace and
    control characters in a URL become ``%20``. Pages with a null id always get a response record.
    Duplicate rows produce duplicate records.
    """
    df = pages.select("page_id", "url", utf8_bytes("html").alias("payload"))
    df = df.withColumn("digest", F.sha2("payload", 256))
    originals = (
        df.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.max("page_id").alias("latest"))
        .filter("original < latest")
        .drop("latest")
    )
    df = lookup_join(df, materialize(originals, "revisited"), "digest")

    is_revisit = F.coalesce(F.col("page_id") > F.col("original"), F.lit(False))
    http_fields = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.length("payload"),
    }
    df = df.withColumns(
        {
            "http_header": _build_header("HTTP/1.1 200 OK", http_fields),
            "payload": F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")),
        }
    )
    url = F.coalesce(F.nullif("url", F.lit("")), F.lit("about:blank"))
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": F.lit(f"{fetched_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": F.regexp_replace(url, r"[\x00-\x20\x7F]", "%20"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id("original")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length("http_header") + F.length("payload"),
    }
    return df.withColumn("warc_header", _build_header("WARC/1.1", warc_fields)).select(
        *RECORD_PARTS
    )


def write_warc(records: DataFrame, output_dir: str) -> None:
    """Write the records verbatim to a new ``output_dir``, one ``*.warc.gz`` file per partition.

    Each record is compressed separately, as the standard recommends, so that other tools can index
    the files and seek to a record by offset. The success marker is written last.
    """
    spark = records.sparkSession
    parts = (F.coalesce(part, F.lit(b"")) for part in RECORD_PARTS)
    gzip_members = batch_udf(_gzip_batch, "binary")(
        F.concat(*parts, F.lit(_BLANK_LINE))
    )
    writer = records.select(gzip_members.cast("string")).write
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    writer.text(output_dir, compression="none", lineSep=_LAST_MEMBER_BYTE.decode())
    files.change_suffix(spark, output_dir, ".txt", ".warc.gz")
    files.write_bytes(spark, f"{output_dir}/{files.SUCCESS_MARKER}", b"")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the records of all WARC files at ``path`` and validate their payload digests.

    Files must be named ``*.warc``, or ``*.gz`` if compressed per file or per record. Each file is
    streamed by a single task, so there is no size limit. A malformed file fails the job with a
    ``WarcError`` that includes its path.
    """
    prepare_session(spark)
    reader = spark.read.options(**_UNSPLIT_PLAIN_FILES)
    chunks = reader.text(
        path, lineSep=_BLANK_LINE.decode(), pathGlobFilter="*.{gz,warc}"
    ).select(
        F.col("_metadata.file_path").alias("path"),
        F.concat(F.col("value").cast("binary"), F.lit(_BLANK_LINE)).alias("content"),
    )
    return chunks.mapInArrow(
        _parse_partition, ", ".join(f"{part} binary" for part in RECORD_PARTS)
    )


def parse_records(chunks: Iterable[bytes]) -> Iterator[Record]:
    """Split one file's bytes into records by Content-Length, regardless of payload content."""
    buffer, header, end = bytearray(), b"", 0
    for chunk in chunks:
        buffer += chunk
        while len(buffer) >= end + len(_BLANK_LINE):
            if header:
                if not buffer.startswith(_BLANK_LINE, end):
                    raise WarcError(
                        "a record does not end where its Content-Length says"
                    )
                yield _split_block(header, bytes(buffer[len(header) : end]))
                del buffer[: end + len(_BLANK_LINE)]
                header, end = b"", 0
            elif (separator_idx := buffer.find(_BLANK_LINE)) >= 0:
                header = bytes(buffer[: separator_idx + len(_BLANK_LINE)])
                length = _get_header_value(_LENGTH, header)
                if not (header.startswith(b"WARC/") and length.isdigit()):
                    raise WarcError(f"{header[:40]!r} is not the start of a record")
                end = len(header) + int(length)
            else:
                break
    if buffer:
        raise WarcError("the last record is cut off")


def _record_id(id_column: str) -> Column:
    return F.expr(
        f"'<urn:x-page:' || coalesce(string({id_column}), '') || ':' || digest || '>'"
    )


def _build_header(start_line: str, fields: dict[str, Column]) -> Column:
    """Build a binary header column, omitting null fields."""
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat_ws(_LINE_END, F.lit(start_line), *lines, F.lit(_LINE_END)).cast(
        "binary"
    )


def _gzip_batch(records: pa.Array) -> list[bytes]:
    return [
        _gzip_record(record).removesuffix(_LAST_MEMBER_BYTE)
        for record in records.to_pylist()
    ]


def _gzip_record(record: bytes) -> bytes:
    starts = range(0, len(record), _MAX_MEMBER_BYTES)
    return b"".join(
        zlib.compress(record[start : start + _MAX_MEMBER_BYTES], **_GZIP)
        for start in starts
    )


def _parse_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    records, buffered_bytes = [], 0
    for path, rows in groupby(chunks, itemgetter(0)):
        try:
            for record in parse_records(content for _, content in rows):
                records.append(record)
                buffered_bytes += sum(map(len, record))
                if buffered_bytes >= BATCH_BYTES:
                    yield _to_record_batch(records)
                    records, buffered_bytes = [], 0
        except WarcError as error:
            raise WarcError(f"In {path}, {error}") from None
    if records:
        yield _to_record_batch(records)


def _to_record_batch(records: list[Record]) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(part, pa.binary()) for part in zip(*records)], RECORD_PARTS
    )


def _get_header_value(field: re.Pattern, header: bytes) -> bytes:
    field_match = field.search(header)
    return field_match[1].strip().lower() if field_match else b""


def _split_block(header: bytes, block: bytes) -> Record:
    is_http = _get_header_value(_CONTENT_TYPE, header).startswith(b"application/http")
    separator_idx = block.find(_BLANK_LINE) if is_http else -1
    payload_start = separator_idx + len(_BLANK_LINE) if separator_idx >= 0 else 0
    is_complete = _get_header_value(
        _TYPE, header
    ) != b"revisit" and not _get_header_value(_TRUNCATED, header)
    if is_complete and (separator_idx >= 0 or not is_http):
        _check_digest(
            block[payload_start:], _get_header_value(_DIGEST, header).decode("latin-1")
        )
    return header, block[:payload_start], block[payload_start:]


def _check_digest(payload: bytes, expected_digest: str) -> None:
    algorithm, _, value = expected_digest.replace("-", "").partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, payload).digest()
        base32 = base64.b32encode(digest).decode().lower()
        if value.rstrip("=") not in (digest.hex(), base32.rstrip("=")):
            raise WarcError(
                f"a payload does not have its declared digest {expected_digest}"
            )
