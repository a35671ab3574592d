"""Tests for SimHash fingerprints, Golay blocking keys and near-duplicate grouping."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import golay, queries, simhash, words
from ledgerlens.llm.simhash import (
    drop_near_duplicates,
    simhash_fingerprint,
    find_near_duplicate_groups,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_rows_equal,
    build_edge_case_rows,
    generate_text,
    read_sample_rows,
)

UNSIGNED_FINGERPRINT_EXPR = "cast(conv(hex(fingerprint), 16, 10) as decimal(20,0))"


def all_share_blocking_key(
    fingerprint: int, variants: np.ndarray, max_distance: int
) -> bool:
    _, base_keys = golay.generate_fuzzy_keys(np.array([fingerprint]), max_distance)
    row_indices, keys = golay.generate_fuzzy_keys(variants, max_distance)
    return len(np.unique(row_indices[np.isin(keys, base_keys)])) == len(variants)


def test_each_word_has_one_or_six_nearby_codewords():
    codewords = golay.find_nearby_codewords(np.arange(1 << 11))
    counts = np.bincount((codewords >= 0).sum(axis=1))
    assert counts.tolist() == [0, 1 + 23 + 253, 0, 0, 0, 0, 1771]


def test_fingerprints_within_two_bits_share_blocking_key():
    bits = np.int64(1) << np.arange(64)
    flip_masks = np.array([0, *bits, *(a | b for a, b in combinations(bits, 2))])
    for fingerprint in np.random.default_rng(1).integers(-(1 << 63), 1 << 63, 60):
        assert all_share_blocking_key(fingerprint, fingerprint ^ flip_masks, 2)


def test_fingerprints_within_five_bits_share_blocking_key_when_configured():
    rng = np.random.default_rng(2)
    flip_masks = np.bitwise_or.reduce(
        np.int64(1) << rng.integers(0, 64, (2000, 5)), axis=1
    )
    for fingerprint in rng.integers(-(1 << 63), 1 << 63, 10):
        assert all_share_blocking_key(fingerprint, fingerprint ^ flip_masks, 5)


def test_fingerprint_is_independent_of_chunk_size(monkeypatch):
    monkeypatch.setattr(words, "CHUNK_BYTES", 5)
    texts = [generate_text(1, 200), "two" + " " * 30 + "words", "one two three"]
    actual = simhash._fingerprint_batch(pa.array([text.encode() for text in texts]), 3)
    assert actual.view(np.uint64).tolist() == list(map(brute_force.simhash, texts))


def test_single_shingle_fingerprint_equals_shingle_hash(make_documents):
    documents = make_documents([(1, " Größe\tOF\nÉ ")])
    assert documents.select(
        simhash_fingerprint() == F.xxhash64(F.lit("größe of É"))
    ).first()[0]


@pytest.mark.parametrize("max_distance, slice_rows", [(2, 3), (4, 512), (3, 8)])
def test_groups_match_brute_force(
    spark_at_scale, make_documents, max_distance, slice_rows
):
    rows = [
        (n, f"{generate_text(n % 3, 150)} {generate_text(n, n % 5)}")
        for n in range(120)
    ] + build_edge_case_rows()
    expected = brute_force.cluster_by_simhash(rows, max_distance)
    assert 3 < len({row[2] for row in expected}) < len({row[1] for row in expected})
    documents = make_documents(rows, spark_at_scale)
    groups = find_near_duplicate_groups(documents, 3, max_distance, slice_rows)
    assert_rows_equal(
        groups.selectExpr("doc_id", UNSIGNED_FINGERPRINT_EXPR, "component_id"), expected
    )


def test_splitting_skewed_bucket_into_tiles_preserves_all_close_pairs(
    spark, make_frame
):
    fingerprints = [value << 54 for value in range(-512, 512, 3)]
    schema = "bucket long, fingerprint long, node long"
    entries = make_frame(spark, [(1, value, value) for value in fingerprints], schema)
    skewed_buckets = make_frame(spark, [(1, 100)], "bucket long, n_entries long")
    tiles = simhash._split_skewed_buckets(entries, skewed_buckets).groupBy("tile")
    tile_members = [
        sorted(nodes) for _, nodes in tiles.agg(F.collect_list("node")).collect()
    ]
    close_pairs = {
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % (1 << 64)).bit_count() <= 2
    }
    assert {
        pair for nodes in tile_members for pair in combinations(nodes, 2)
    } == close_pairs
    assert sum(map(len, tile_members)) == 65 * len(fingerprints)


def test_dedup_keeps_one_unmodified_document_per_group(make_documents):
    long_text = generate_text(1, 3000) * 60
    rows = [
        (1, long_text),
        (2, long_text.replace("ka", "KA")),
        (3, generate_text(2, 50)),
        *build_edge_case_rows(),
    ]
    documents = make_documents(rows)
    expected = documents.filter("doc_id is null or doc_id not in (2, 9001, 9002)")
    assert_rows_equal(drop_near_duplicates(documents), map(tuple, expected.collect()))


def test_empty_input_returns_no_groups(make_documents):
    assert find_near_duplicate_groups(make_documents([])).collect() == []


def test_query_matches_brute_force_on_sample_data(spark, small_export):
    groups = brute_force.cluster_by_simhash(
        read_sample_rows(small_export, "documents", "doc_id", "text"), 2
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in groups
    ]
    assert_rows_equal(queries.simhash_near_dedup(spark, small_export), expected)
