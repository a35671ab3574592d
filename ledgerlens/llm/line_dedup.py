"""Hash-based deduplication of lines and paragraphs across a corpus.

Line-level hashing misses a duplicate passage embedded in an otherwise unique line, so texts can
also be hashed in overlapping windows that cross line breaks. Windows are selected by content alone
(Schleimer et al., "Winnowing", 2003), so all copies of a passage have some windows in common.
"""

import re
import unicodedata
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import arrays
from ledgerlens.llm.batches import batch_udf
from ledgerlens.llm.documents import (
    IDENTITY_COLUMNS,
    build_identity_columns,
    utf8_bytes,
)
from ledgerlens.llm.scratch import materialize
from ledgerlens.llm.words import WordBatch
from ledgerlens.operators.joins import lookup_join

UNIT_DELIMITERS = {
    "line": re.compile(rb"\n"),
    "paragraph": re.compile(rb"\n(?:[ \t\r]*+\n)++"),
}

_WHITESPACE_BYTES = b" \t\n\r\v\f"


def find_duplicate_units(
    documents: DataFrame,
    unit: str = "line",
    min_bytes: int = 1,
    rank: Column | None = None,
    passage_words: int | None = None,
) -> DataFrame:
    """Find duplicate lines or paragraphs, excluding the first occurrence of each.

    Units are compared by a 128-bit digest of their normalized text (Unicode NFKC, case folded,
    whitespace removed). Occurrences are ordered by ascending ``rank``, ``doc_id`` and offset.

    Null and empty texts produce no units, and long texts are not truncated. Rows with a null id
    are ignored. Duplicate rows count as a single document and are not matched against each other;
    different texts that share an id are ordered by their hash.

    Args:
        unit: ``line``, or ``paragraph`` for text separated by blank lines.
        min_bytes: Minimum normalized length to deduplicate. The default skips only blank units.
        rank: Expression over ``documents`` that determines which copy is kept. Nulls sort last.
        passage_words: If set, also detect duplicate passages of this many words within and
            across otherwise distinct units. Fewer than half this many words are left at either
            end of a passage. Duplicates of up to half this many words are only reported if they
            are a whole unit. A window that overlaps its own first occurrence is kept.

    Returns:
        Spans for ``spans.remove_document_spans`` or ``spans.build_span_removal_report``. Each
        covers one unit with its trailing line breaks, or one passage window. ``kept_doc_id`` and
        ``kept_start`` locate the first occurrence.
    """
    if unit not in UNIT_DELIMITERS:
        raise ValueError(f"unit must be one of {', '.join(UNIT_DELIMITERS)}")
    if passage_words is not None and passage_words < 2:
        raise ValueError("passage_words must be at least 2")
    digest_fn = partial(
        _digest_batch,
        unit=unit,
        min_bytes=max(min_bytes, 1),
        passage_words=passage_words,
    )
    units = _explode_units(documents, F.lit(0) if rank is None else rank, digest_fn)
    repeated_units = _filter_repeated_digests(materialize(units, "units"))

    first_span = F.min(
        F.struct(
            _corpus_position("start").alias("first"),
            _corpus_position("end").alias("after"),
        )
    )
    first_occurrences = materialize(
        repeated_units.groupBy("digest").agg(first_span.alias("kept")), "earliest-units"
    )
    duplicates = (
        lookup_join(
            repeated_units,
            first_occurrences,
            "digest",
            "inner",
            salt_on=["doc_id", "start"],
        )
        .filter(_corpus_position("start") >= F.col("kept.after"))
        .select(*IDENTITY_COLUMNS, "start", "end", "kept.first")
        .selectExpr(
            "* except (first)", "first.doc_id as kept_doc_id", "first.at as kept_start"
        )
    )
    return materialize(duplicates, "repeated-units", repeated_units, first_occurrences)


def _explode_units(
    documents: DataFrame, rank: Column, digest_fn: Callable[[pa.Array], pa.Array]
) -> DataFrame:
    """Explode documents to one row per unit, computing the text hash and rank once per document."""
    digest_udf = batch_udf(
        digest_fn, "array<struct<start: int, end: int, digest: binary>>"
    )
    # Mark the UDF nondeterministic so Spark does not re-evaluate it to filter out empty arrays.
    units = digest_udf.asNondeterministic()(utf8_bytes()).alias("units")
    with_units = documents.filter("doc_id is not null").select(
        *build_identity_columns(), rank.alias("rank"), units
    )
    return with_units.select(*IDENTITY_COLUMNS, "rank", F.inline("units"))


def _filter_repeated_digests(units: DataFrame) -> DataFrame:
    """Keep units with a non-unique digest. Counting is much cheaper than ranking every unit."""
    repeated_digests = (
        units.groupBy("digest").count().filter("count > 1").select("digest")
    )
    repeated_digests = materialize(repeated_digests, "shared-digests")
    repeated_units = lookup_join(
        units, repeated_digests, "digest", "left_semi", salt_on=["doc_id", "start"]
    )
    return materialize(repeated_units, "recurring-units", units, repeated_digests)


def _corpus_position(offset_column: str) -> Column:
    """Build a corpus-wide sort key for a byte offset within a document."""
    is_unranked = F.isnull("rank").alias("is_unranked")
    return F.struct(
        is_unranked, "rank", *IDENTITY_COLUMNS, F.col(offset_column).alias("at")
    )


def _digest_batch(
    texts: pa.Array, unit: str, min_bytes: int, passage_words: int | None
) -> pa.Array:
    words = WordBatch(texts)
    contents = texts.to_pylist()
    offsets = arrays.lengths_to_offsets([len(data) + 1 for data in contents])
    ranges = []
    for offset, data in zip(offsets.tolist(), contents):
        boundaries = [
            offset + match.end() for match in UNIT_DELIMITERS[unit].finditer(data)
        ]
        ranges += zip([offset, *boundaries], [*boundaries, offset + len(data)])
    if passage_words:
        ranges = sorted({*ranges, *_select_passage_spans(words, passage_words)})

    span_offsets, digests = [], []
    for start, end in ranges:
        normalized = _normalize_text(words.data[start:end])
        if len(normalized) >= min_bytes:
            span_offsets += start, end
            digests.append(xxhash.xxh3_128_digest(normalized))
    span_offsets = np.array(span_offsets, np.int64).reshape(-1, 2).T
    text_indices = np.searchsorted(offsets, span_offsets[0], side="right") - 1
    start, end = np.ascontiguousarray(span_offsets - offsets[text_indices], np.int32)
    digest = pa.array(digests, pa.binary())
    return arrays.build_struct_lists(
        text_indices, len(texts), start=start, end=end, digest=digest
    )


def _select_passage_spans(
    words: WordBatch, passage_words: int
) -> list[tuple[int, int]]:
    """Return the byte ranges selected by winnowing.

    In each run of ``passage_words`` words, select the window of ``passage_words // 2 + 1`` words
    with the lowest hash.
    """
    text_indices, word_positions = arrays.enumerate_segments(np.diff(words.bounds))
    passage_starts = np.flatnonzero(
        text_indices[: 1 - passage_words] == text_indices[passage_words - 1 :]
    )
    if not len(passage_starts):
        return []
    window_size = passage_words // 2 + 1
    num_candidates = passage_words - window_size + 1
    bigram_hashes = words.shingle_hashes(2)[2]
    prefix_sums = np.insert(np.cumsum(bigram_hashes), 0, 0)
    window_sums = prefix_sums[window_size - 1 :] - prefix_sums[: 1 - window_size]
    hashes = arrays.mix_hashes(
        window_sums * arrays.GOLDEN_RATIO_64, bigram_hashes[: len(window_sums)]
    )

    keys = hashes << 32 | np.arange(len(hashes), dtype=np.uint64)
    min_keys = arrays.sliding_minimum(keys, num_candidates)[passage_starts]
    starts = (min_keys[arrays.changes(min_keys)] & 0xFFFFFFFF).astype(np.int64)
    # Drop nearby windows with the same hash, or periodic text would produce one per period.
    starts = starts[
        arrays.changes(
            text_indices[starts],
            hashes[starts],
            word_positions[starts] // num_candidates,
        )
    ]
    return list(
        zip(
            words.starts[starts].tolist(), words.ends[starts + window_size - 1].tolist()
        )
    )


def _normalize_text(data: bytes) -> bytes:
    if not data.isascii():
        text = unicodedata.normalize("NFKC", data.decode(errors="surrogateescape"))
        data = text.casefold().encode(errors="surrogateescape")
    return data.lower().translate(None, _WHITESPACE_BYTES)
