"""Tests for token chunking and sequence packing."""

import math
import os
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerlens.llm import queries, tokens
from ledgerlens.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    pack_sequences,
)
from ledgerlens.llm.tokens import CachingTokenizer, tokenize_into_pieces
from tests.llm.corpora import (
    assert_rows_equal,
    build_edge_case_rows,
    generate_text,
    read_sample_rows,
)

EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0́aZİΣé1.,'😀\0",
    "'s",
    "'LL",
    "<|endoftext|>",
    "word",
]


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}"


def compute_expected_chunks(
    tokenizer_file: str, rows: list[tuple], size: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    chunks = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(token_ids), size):
            chunk = token_ids[start : start + size]
            chunks.append((doc_id, start // size, start, len(chunk), chunk.tobytes()))
    return chunks


def validate_sequence_lengths(packed_rows: list, capacity: int) -> list[int]:
    """Assert that every sequence is contiguous and within capacity; return the sorted lengths."""
    lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: (row.offset, row.length or 0)):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length or 0
    assert max(lengths.values()) <= capacity
    return sorted(lengths.values())


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(monkeypatch, name):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_WORDS", 20)
    path = Path(os.environ["TOKENIZER_DIR"], name)
    encoder = CachingTokenizer(path.read_bytes())
    tokenizer = Tokenizer.from_file(str(path))

    @settings(deadline=None, max_examples=300)
    @given(st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join))
    def assert_token_ids_match(text):
        token_ids = np.frombuffer(encoder.encode(text.encode()), "<u4")
        assert (
            token_ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        )

    assert_token_ids_match()


def test_long_runs_without_spaces_are_not_cached(tokenizer_file):
    encoder = CachingTokenizer(Path(tokenizer_file).read_bytes())
    encoder.encode(b"short " + "中文".encode() * 500)
    assert (
        b"short" in encoder and max(map(len, encoder)) <= tokens.MAX_CACHED_WORD_BYTES
    )


def test_best_fit_assigns_item_to_fullest_bin_that_fits():
    bin_ids, offsets = best_fit_decreasing(np.array([1, 4, 5, 7]), 10)
    assert (bin_ids.tolist(), offsets.tolist()) == ([2, 2, 2, 3], [9, 5, 0, 0])


def test_best_fit_rejects_item_exceeding_capacity():
    with pytest.raises(ValueError, match="capacity"):
        best_fit_decreasing(np.array([11]), 10)


def test_underfilled_bins_are_merged_hierarchically_across_pools(spark, make_frame):
    rng = random.Random(1)
    rows = [(n, rng.randint(1, 30), "size", "item", -1) for n in range(400)]
    rows += [(400, None, "size", "item", -1), (401, 1000, "size", "item", -1)] * 2
    chunks_df = make_frame(
        spark, rows, "n long, length int, size string, item string, offset int"
    )
    packed_df = pack_sequences(chunks_df, capacity=1000, min_fill=0.9, pool_items=12)
    assert_rows_equal(
        packed_df.drop("sequence_id", "offset"), [row[:4] for row in rows]
    )
    lengths = validate_sequence_lengths(packed_df.collect(), 1000)
    assert len(lengths) <= math.ceil(sum(lengths) / 1000) + 2


def test_sequences_contain_exact_token_ids_of_their_chunks(
    make_documents, tokenizer_file
):
    rows = [
        (1, generate_text(1, 5000)),
        (2, "a " * 63),
        (3, "a " * 64),
        *build_edge_case_rows(),
    ]
    packed_df = pack_sequences(
        tokenize_into_pieces(make_documents(rows), tokenizer_file, 1, 64), 64
    )
    assert_rows_equal(
        packed_df.drop("sequence_id", "offset"),
        compute_expected_chunks(tokenizer_file, rows, 64),
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    packed_rows = packed_df.collect()
    assert validate_sequence_lengths(packed_rows, 64) == sorted(
        len(row.ids) // 4 for row in sequences.values()
    )
    for chunk in packed_rows:
        sequence = sequences[chunk.sequence_id]
        assert sequence.ids[4 * chunk.offset :].startswith(chunk.ids)
        assert sequence.doc_ids[sequence.offsets.index(chunk.offset)] == chunk.doc_id


def test_empty_input_returns_no_sequences(make_documents):
    assert queries.pack_documents(make_documents([]), with_ids=True).collect() == []


def test_query_packs_sample_near_optimally(spark, small_export, tokenizer_file):
    rows = read_sample_rows(small_export, "documents", "doc_id", "text")
    chunks = compute_expected_chunks(tokenizer_file, rows, 4096)
    expected = [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks]
    packed_df = queries.best_fit_packing(spark, small_export)
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), expected)
    lengths = validate_sequence_lengths(packed_df.collect(), 4096)
    assert len(lengths) <= math.ceil(sum(lengths) / 4096) + 1
