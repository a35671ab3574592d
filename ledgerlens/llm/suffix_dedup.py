"""Exact substring deduplication using suffix arrays.

A global suffix array would need several times the corpus size in memory or shuffle. Instead:

1. Split texts into content-defined runs (see ``anchors``). Equal substrings have equal anchors, so
   a run with a unique anchor contains no duplicates and its bytes are never shuffled.
2. Shuffle the remaining runs by anchor into blocks of about a megabyte.
3. Sort each block's suffixes bucket by bucket with a difference cover (see ``suffix_sort``).
   Equal substrings are then adjacent, and all but the first occurrence are duplicates.

A skewed anchor with too many bytes for one block is salted across several. The first occurrences
within each of those blocks then go through another pass, with longer anchors to distinguish them.
Hashes are only used for partitioning; every duplicate is confirmed by comparing bytes.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import anchors, arrays, suffix_sort
from ledgerlens.llm.batches import map_batches, map_groups
from ledgerlens.llm.documents import (
    IDENTITY_COLUMNS,
    IDENTITY_SCHEMA,
    build_identity_columns,
    utf8_bytes,
)
from ledgerlens.llm.scratch import materialize
from ledgerlens.operators.joins import lookup_join, union_all

_PIECE_KEY_COLUMNS = [*IDENTITY_COLUMNS, "start"]
_PIECE_KEY_SCHEMA = f"{IDENTITY_SCHEMA}, start int"


def find_duplicate_spans(
    documents: DataFrame, min_bytes: int = 100, max_anchor_bytes: int = 2 << 20
) -> DataFrame:
    """Find the spans covered by substrings of ``min_bytes`` that also occur earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id``, or at a lower offset in the same
    document, even if the two occurrences overlap. Substrings never cross document boundaries.

    Null, empty and short texts produce no spans, and long texts are not truncated. Rows with a
    null id cannot be ordered and are skipped. Duplicate rows count as one document and do not
    match each other; different texts with the same id are ordered by hash.

    Args:
        max_anchor_bytes: Maximum bytes of text per anchor to sort in a single block.

    Returns:
        A DataFrame of spans for ``spans.remove_document_spans`` or
        ``spans.build_span_removal_report``.
    """
    if not anchors.MIN_ANCHOR_BYTES <= min_bytes <= anchors.MAX_WINDOW_BYTES:
        raise ValueError(
            f"min_bytes must be from {anchors.MIN_ANCHOR_BYTES} to {anchors.MAX_WINDOW_BYTES}"
        )
    if max_anchor_bytes < 4 * min_bytes:
        raise ValueError("max_anchor_bytes must be at least four times min_bytes")

    pieces = documents.filter("doc_id is not null").select(
        *build_identity_columns(), F.lit(0).alias("start"), utf8_bytes().alias("data")
    )
    span_dfs = []
    for anchor_bytes in _anchor_lengths(min_bytes):
        candidates = _find_candidate_runs(
            pieces, min_bytes, anchor_bytes, max_anchor_bytes
        )
        runs = map_batches(
            _deduplicate_and_join_runs(pieces, candidates),
            _extract_runs,
            f"{_PIECE_KEY_SCHEMA}, block long, is_dealt boolean, data binary",
        )
        block_results = map_groups(
            runs,
            "block",
            partial(_find_block_duplicates, window=min_bytes),
            f"{_PIECE_KEY_SCHEMA}, end int, data binary",
        )
        block_results = materialize(block_results, "repeats", candidates)
        span_dfs.append(block_results.filter("data is null").drop("data"))
        pieces = block_results.filter("data is not null").drop("end")
        if pieces.isEmpty():
            return union_all(span_dfs)


def _anchor_lengths(window: int) -> Iterator[int]:
    """Return the anchor length for each pass.

    Short anchors produce fewer runs. Full-window anchors leave one distinct substring per block,
    which guarantees termination.
    """
    lengths = chain([window // 3, window * 4 // 5], repeat(window))
    return (max(length, anchors.MIN_ANCHOR_BYTES) for length in lengths)


def _find_candidate_runs(
    pieces: DataFrame, window: int, anchor_bytes: int, max_anchor_bytes: int
) -> DataFrame:
    """Collect each piece's ``runs`` that may contain a duplicate, with their assigned blocks.

    ``is_repeated`` flags pieces that appear in multiple rows.
    """
    runs = map_batches(
        pieces,
        partial(_find_anchors_batch, window=window, anchor_bytes=anchor_bytes),
        f"{_PIECE_KEY_SCHEMA}, runs array<struct<anchor long, offset int, length int, recurs boolean>>",
    )
    staged = materialize(runs, "anchors")
    runs = staged.select(*_PIECE_KEY_COLUMNS, F.inline("runs"))
    shared_anchors = (
        runs.groupBy("anchor")
        .agg(
            F.expr("sum(if(recurs, 2, 1)) as places"), F.sum("length").alias("n_bytes")
        )
        .filter("places > 1")
        .select(
            "anchor",
            F.ceil(F.col("n_bytes") / max_anchor_bytes).cast("int").alias("blocks"),
        )
    )
    shared_anchors = materialize(shared_anchors, "shared-anchors")

    salt_columns = ["doc_id", "start", "offset"]
    block = F.xxhash64("anchor", F.pmod(F.xxhash64(*salt_columns), "blocks")).alias(
        "block"
    )
    run = F.struct("offset", "length", block, F.expr("blocks > 1 as is_dealt"))
    candidates = lookup_join(
        runs, shared_anchors, "anchor", "inner", salt_on=salt_columns
    )
    candidates = candidates.groupBy(*_PIECE_KEY_COLUMNS).agg(
        F.collect_set(run).alias("runs"), F.count("*").alias("n")
    )
    candidates = candidates.selectExpr(
        *_PIECE_KEY_COLUMNS, "runs", "n > size(runs) as is_repeated"
    )
    return materialize(candidates, "shared-runs", staged, shared_anchors)


def _deduplicate_and_join_runs(pieces: DataFrame, candidates: DataFrame) -> DataFrame:
    """Join pieces to their runs, dropping duplicate rows that would all hash to the same blocks."""
    unique_pieces = pieces.join(
        candidates.filter("not is_repeated"), _PIECE_KEY_COLUMNS
    )
    duplicates = candidates.filter("is_repeated")
    if duplicates.isEmpty():
        return unique_pieces
    return unique_pieces.unionByName(
        pieces.join(duplicates, _PIECE_KEY_COLUMNS).dropDuplicates(_PIECE_KEY_COLUMNS)
    )


def _find_anchors_batch(pieces: pa.RecordBatch, window: int, anchor_bytes: int) -> list:
    runs = anchors.find_anchor_runs(
        *arrays.flatten_binary(pieces["data"]), window, anchor_bytes
    )
    run_lists = arrays.build_struct_lists(
        runs.text,
        len(pieces),
        anchor=runs.anchor,
        offset=runs.offset.astype(np.int32),
        length=runs.length.astype(np.int32),
        recurs=runs.anchor_recurs,
    )
    return [*pieces.select(_PIECE_KEY_COLUMNS).columns, run_lists]


def _extract_runs(pieces: pa.RecordBatch) -> list:
    parent_indices = pieces["runs"].value_parent_indices().to_numpy()
    runs = pieces["runs"].flatten()
    offsets = runs.field("offset").to_numpy()
    data, bounds = arrays.flatten_binary(pieces["data"])
    starts = bounds[parent_indices] + offsets
    ends = starts + runs.field("length").to_numpy()
    return [
        *pieces.select(IDENTITY_COLUMNS).take(parent_indices).columns,
        pieces["start"].to_numpy()[parent_indices] + offsets,
        runs.field("block"),
        runs.field("is_dealt"),
        [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
    ]


def _find_block_duplicates(runs: pa.RecordBatch, window: int) -> list:
    """Return duplicate spans (null ``data``) and spans that need another pass (with ``data``)."""
    runs = runs.sort_by([(name, "ascending") for name in _PIECE_KEY_COLUMNS])
    doc_ranks = np.cumsum(
        arrays.changes(*(runs[name].to_numpy() for name in IDENTITY_COLUMNS))
    )
    run_starts = runs["start"].to_numpy()

    # Dictionary-encode so identical runs are sorted only once, using the earliest corpus position.
    encoded = runs["data"].dictionary_encode()
    dict_indices = encoded.indices.to_numpy()
    run_positions = (doc_ranks << 32) + run_starts
    data, bounds = arrays.flatten_binary(encoded.dictionary)
    first_runs = np.unique(dict_indices, return_index=True)[1]
    first_occurrences = _find_first_occurrences(
        data, bounds, run_positions[first_runs], window
    )

    run_ids, offsets = arrays.enumerate_segments(
        np.diff(bounds)[dict_indices] - window + 1
    )
    positions = bounds[dict_indices][run_ids] + offsets
    is_duplicate = run_positions[run_ids] + offsets > first_occurrences[positions]

    start_idx, end_idx = arrays.find_segment_bounds(
        arrays.changes(run_ids, is_duplicate)
    )
    should_emit = (
        is_duplicate[start_idx]
        | runs["is_dealt"].to_numpy(zero_copy_only=False)[run_ids[start_idx]]
    )
    lengths = (end_idx - start_idx + window - 1)[should_emit]
    start_idx = start_idx[should_emit]
    starts = run_starts[run_ids[start_idx]] + offsets[start_idx]
    spans = zip(
        is_duplicate[start_idx].tolist(),
        positions[start_idx].tolist(),
        lengths.tolist(),
    )
    unresolved_data = [
        None if is_dup else data[pos : pos + length] for is_dup, pos, length in spans
    ]
    return [
        *runs.select(IDENTITY_COLUMNS).take(run_ids[start_idx]).columns,
        starts,
        starts + lengths,
        unresolved_data,
    ]


def _find_first_occurrences(
    data: bytes, bounds: np.ndarray, run_positions: np.ndarray, window: int
) -> np.ndarray:
    """Map each window's start offset to the corpus position of its first occurrence."""
    run_ids, offsets = arrays.enumerate_segments(np.diff(bounds) - window + 1)
    positions = bounds[run_ids] + offsets
    corpus_positions = np.zeros(len(data), np.int64)
    corpus_positions[positions] = run_positions[run_ids] + offsets
    windows = arrays.sliding_byte_view(data, f"S{window}")
    for suffixes in suffix_sort.iter_sorted_buckets(data, positions, window):
        starts, ends = arrays.find_segment_bounds(arrays.changes(windows[suffixes]))
        corpus_positions[suffixes] = np.repeat(
            np.minimum.reduceat(corpus_positions[suffixes], starts), ends - starts
        )
    return corpus_positions
