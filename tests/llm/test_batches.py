"""Tests for the batching, union-find and tokenization helpers shared by the kernels."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlens.llm import batches
from ledgerlens.llm.buckets import UnionFind
from ledgerlens.llm.words import WordBatch
from tests.llm import brute_force


@settings(deadline=None)
@given(st.lists(st.integers(0, 5)).map(sorted), st.integers(1, 6))
def test_rebatching_does_not_split_groups(keys, batch_size):
    rows = pa.record_batch({"key": pa.array(keys, pa.int64())})
    input_batches = [rows[i : i + batch_size] for i in range(0, len(keys), batch_size)]
    rebatched = [
        batch["key"].to_pylist()
        for batch in batches._rebatch_by_group(input_batches, "key")
    ]
    assert all(rebatched) and sum(rebatched, []) == keys
    assert sum(len(set(batch)) for batch in rebatched) == len(set(keys))


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=25))
def test_union_find_root_is_smallest_node_in_component(edges):
    union_find = UnionFind(20)
    for edge_batch in (edges[::2], edges[1::2]):
        union_find.link(*np.array(edge_batch, np.int64).reshape(-1, 2).T)
    assert dict(enumerate(union_find.roots)) == brute_force.find_connected_components(
        range(20), edges
    )


@settings(deadline=None)
@given(st.lists(st.text("aZ9é_ ,\n\0😀", max_size=12), min_size=1, max_size=5))
def test_word_batch_matches_per_text_tokenization(texts):
    expected = [brute_force.tokenize(text) for text in texts]
    vocabulary = sorted(set(sum(expected, [])))
    words = WordBatch(pa.array([text.encode() for text in texts]))
    assert np.diff(words.bounds).tolist() == list(map(len, expected))
    assert [vocabulary[i] for i in words.indices_in(vocabulary)] == sum(expected, [])
