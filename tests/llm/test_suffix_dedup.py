"""Tests for suffix sorting, anchor selection and duplicate span removal."""

from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlens.llm import queries, suffix_dedup, suffix_sort
from ledgerlens.llm.anchors import find_anchor_runs
from ledgerlens.llm.arrays import lengths_to_offsets
from ledgerlens.llm.spans import remove_document_spans, build_span_removal_report
from ledgerlens.llm.suffix_dedup import find_duplicate_spans
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_rows_equal,
    build_edge_case_rows,
    generate_text,
    read_sample_rows,
)

repetitive_bytes = st.lists(
    st.sampled_from([b"a", b"b", b"\0", b"\xff", b"ab" * 30, b"a" * 70]), max_size=25
).map(b"".join)


def build_dedup_report(documents, **options):
    return build_span_removal_report(
        documents, find_duplicate_spans(documents, **options)
    ).drop("removed")


def test_difference_cover_generates_all_residues():
    cover = suffix_sort.DIFFERENCE_COVER
    period = suffix_sort.PERIOD
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@settings(deadline=None, max_examples=60)
@given(repetitive_bytes, st.sampled_from([8, 33, 100, 5000]), st.integers(1, 3))
def test_concatenated_buckets_form_suffix_array(data, depth, stride):
    positions = np.arange(0, len(data), stride)
    buckets = suffix_sort.iter_sorted_buckets(
        data, positions, depth, bucket_suffixes=40
    )
    suffixes = [start for bucket in buckets for start in bucket.tolist()]
    prefixes = [data[start : start + depth].ljust(depth, b"\0") for start in suffixes]
    assert sorted(suffixes) == positions.tolist()
    assert prefixes == sorted(prefixes)


@settings(deadline=None, max_examples=60)
@given(st.lists(repetitive_bytes, min_size=1, max_size=4), st.sampled_from([8, 13, 24]))
def test_runs_cover_each_window_once_and_equal_windows_share_anchor(
    texts, anchor_bytes
):
    runs = find_anchor_runs(
        b"".join(texts), lengths_to_offsets(list(map(len, texts))), 24, anchor_bytes
    )
    covered, anchors_by_window = [], defaultdict(set)
    for text_index, offset, length, anchor, _ in zip(*runs):
        for start in range(offset, offset + length - 23):
            covered.append((text_index, start))
            anchors_by_window[texts[text_index][start : start + 24]].add(anchor)
    assert covered == [
        (n, pos) for n, text in enumerate(texts) for pos in range(len(text) - 23)
    ]
    assert all(len(anchors) == 1 for anchors in anchors_by_window.values())


def test_matches_brute_force_on_edge_cases(make_documents):
    passage = generate_text(1, 40).encode("ascii", "ignore").decode()
    rows = [
        (5, f"<{passage}>"),
        (1, f"[{passage[:100]}]"),
        (7, f"({passage[120:219]})"),
        (8, f"{generate_text(2, 30)} | {generate_text(2, 30)}"),
        (10, generate_text(3, 30) + passage[:60]),
        (11, passage[60:120] + generate_text(4, 30)),
        (12, "x" * 101),
        (13, "ab" * 20_000 + generate_text(5, 12_000) + passage),
        *build_edge_case_rows(),
    ]
    expected = brute_force.remove_duplicate_spans(rows, 100)
    assert [row[2] for row in expected[:3]] == [100, 0, 0]
    assert expected[6] == (12, 101, 100, 1, b"x")
    assert_rows_equal(build_dedup_report(make_documents(rows)), expected)


def test_redistributing_hot_anchors_preserves_result(spark_at_scale, make_documents):
    line = "a line that very many texts hold"
    rows = [
        (n, f"{generate_text(n % 7, 3)} {line} {generate_text(n % 11, 4)}")
        for n in range(60)
    ]
    rows += [(n, generate_text(99, 20)) for n in range(100, 160)]
    actual = build_dedup_report(
        make_documents(rows, spark_at_scale), min_bytes=40, max_anchor_bytes=400
    )
    assert_rows_equal(actual, brute_force.remove_duplicate_spans(rows, 40))


def test_span_removal_preserves_schema_and_utf8_boundaries(make_documents):
    shared = "s" + generate_text(1, 30) + "s"
    rows = [(1, f"ä{shared}é"), (2, f"Ĥ{shared}è end"), (3, shared), (4, None), (5, "")]
    documents = make_documents(rows).withColumn("n_chars", F.lit(-1))
    deduplicated = remove_document_spans(documents, find_duplicate_spans(documents))
    assert deduplicated.dtypes == documents.dtypes
    assert_rows_equal(
        deduplicated.select("doc_id", "text", "n_chars", "spans"),
        [
            (*rows[0], -1, "spans"),
            (2, "Ĥè end", 6, "spans"),
            (4, None, -1, "spans"),
            (5, "", -1, "spans"),
        ],
    )


def test_empty_input_returns_empty_report(make_documents):
    assert build_dedup_report(make_documents([])).collect() == []


def test_rejects_min_bytes_too_small_to_anchor(make_documents):
    with pytest.raises(ValueError, match="min_bytes"):
        find_duplicate_spans(make_documents([]), min_bytes=3)


def test_query_matches_brute_force_on_sample_data(spark, small_export):
    rows = read_sample_rows(small_export, "documents", "doc_id", "text")
    reference_rows = brute_force.remove_duplicate_spans(rows, 100)
    expected = [(*row[:4], brute_force.sha256(row[4])) for row in reference_rows]
    assert any(row[2] for row in expected)
    assert_rows_equal(queries.suffix_array_dedup(spark, small_export), expected)


def test_duplicate_rows_spanning_blocks_count_as_one_document(
    make_documents, monkeypatch
):
    monkeypatch.setattr(suffix_dedup, "_anchor_lengths", lambda window: [window] * 3)
    text = generate_text(1, 30)
    documents = make_documents([(1, text)] * 50 + [(2, text)] * 2)
    report = build_span_removal_report(
        documents, find_duplicate_spans(documents, max_anchor_bytes=400)
    )
    expected = [(1, 0)] * 50 + [(2, len(text.encode()))] * 2
    assert_rows_equal(report.select("doc_id", "n_removed"), expected)
