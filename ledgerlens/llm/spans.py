"""Remove byte spans from documents.

A spans table holds the document identity columns plus ``start`` (inclusive) and ``end`` (exclusive)
offsets into the original UTF-8 bytes. Spans may be overlapping, adjacent or duplicated.
"""

from collections.abc import Iterable
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.batches import batch_udf
from ledgerlens.llm.documents import IDENTITY_COLUMNS, join_result_column, utf8_bytes

_REMOVAL_RESULT_TYPE = (
    "struct<kept: binary, removed: array<struct<start: long, end: long>>>"
)


def build_span_removal_report(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove ``spans`` at exact byte offsets, even mid-character, and report the result.

    Returns:
        One row per input row, with ``doc_id``, ``n_bytes``, the ``kept`` bytes, the merged
        ``removed`` spans at their original offsets, their total size in bytes (``n_removed``) and
        their count (``n_spans``).
    """
    joined, doc_spans = _join_spans(documents, spans)
    result = joined.select(
        "doc_id",
        F.length(utf8_bytes()).cast("long").alias("n_bytes"),
        _remove_spans(doc_spans, whole_characters=False).alias("cut"),
    )
    return result.selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(cut.kept) as n_removed",
        "bigint(size(cut.removed)) as n_spans",
        "cut.kept",
        "cut.removed",
    )


def remove_document_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove ``spans`` from each document's ``text``, keeping the same columns.

    Characters only partially covered by a span are kept, so the text remains valid UTF-8.
    ``n_chars`` is updated if present. Documents whose text is entirely removed are dropped;
    those that were already null or empty are unchanged.
    """
    joined, doc_spans = _join_spans(documents, spans)
    remaining_text = _remove_spans(doc_spans, whole_characters=True)["kept"].cast(
        "string"
    )
    result = joined.withColumn(
        "text", F.when(doc_spans.isNull(), F.col("text")).otherwise(remaining_text)
    )
    if "n_chars" in documents.columns:
        new_length = F.length("text").cast(documents.schema["n_chars"].dataType)
        length_if_unchanged = F.when(doc_spans.isNull(), F.col("n_chars"))
        result = result.withColumn("n_chars", length_if_unchanged.otherwise(new_length))
    return result.filter(doc_spans.isNull() | (F.col("text") != "")).drop(doc_spans)


def _join_spans(documents: DataFrame, spans: DataFrame) -> tuple[DataFrame, Column]:
    spans_by_doc = spans.groupBy(*IDENTITY_COLUMNS).agg(
        F.collect_set(F.array("start", "end")).alias("spans")
    )
    return join_result_column(documents, spans_by_doc, "spans")


def _remove_spans(spans: Column, whole_characters: bool) -> Column:
    removal_udf = batch_udf(
        partial(_remove_spans_batch, whole_characters=whole_characters),
        _REMOVAL_RESULT_TYPE,
    )
    # Mark the UDF nondeterministic so Spark does not inline it into every filter and projection
    # that uses its result.
    return removal_udf.asNondeterministic()(utf8_bytes(), F.flatten(spans))


def _remove_spans_batch(
    texts: pa.Array, spans: pa.Array, whole_characters: bool
) -> list[tuple]:
    results = []
    for data, offsets in zip(texts.to_pylist(), spans.to_pylist()):
        merged_spans = _merge_spans(zip(offsets[::2], offsets[1::2])) if offsets else []
        if whole_characters:
            merged_spans = [
                _trim_to_utf8_boundaries(data, start, end)
                for start, end in merged_spans
            ]
        boundaries = [
            0,
            *(offset for span in merged_spans for offset in span),
            len(data),
        ]
        remaining_bytes = b"".join(
            data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        results.append((remaining_bytes, merged_spans))
    return results


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def _trim_to_utf8_boundaries(data: bytes, start: int, end: int) -> tuple[int, int]:
    """Shrink a span until neither offset points to a UTF-8 continuation byte."""
    while start < end and data[start] & 0xC0 == 0x80:
        start += 1
    while start < end < len(data) and data[end] & 0xC0 == 0x80:
        end -= 1
    return start, end
