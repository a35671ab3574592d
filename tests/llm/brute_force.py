"""Brute-force reference implementations, too slow for use outside tests."""

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import combinations, groupby

import xxhash


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def remove_duplicate_spans(rows: Sequence[tuple], size: int) -> list[tuple]:
    """Return (ID, byte count, removed byte count, removed span count, retained bytes) per row."""
    seen, removed_by_row = set(), defaultdict(set)
    for row in sorted({row for row in rows if row[0] is not None and row[1]}):
        data = row[1].encode()
        for start in range(len(data) - size + 1):
            if data[start : start + size] in seen:
                removed_by_row[row].update(range(start, start + size))
            seen.add(data[start : start + size])
    results = []
    for row in rows:
        data, removed = (row[1] or "").encode(), removed_by_row[row]
        n_spans = sum(
            is_removed
            for is_removed, _ in groupby(i in removed for i in range(len(data)))
        )
        retained = bytes(byte for i, byte in enumerate(data) if i not in removed)
        results.append((row[0], len(data), len(removed), n_spans, retained))
    return results


def simhash(text: str | None, size: int = 3) -> int:
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        tokens[i : i + size] for i in range(max(len(tokens) - size + 1, bool(tokens)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(shingle), seed=42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def cluster_by_simhash(rows: Sequence[tuple], max_distance: int) -> list[tuple]:
    """Return (ID, unsigned fingerprint, component ID) per row."""
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in rows]
    rows_with_id = [row for row in fingerprints if row[0] is not None]
    edges = (
        (left_id, right_id)
        for (left_id, left_hash), (right_id, right_hash) in combinations(
            rows_with_id, 2
        )
        if (left_hash ^ right_hash).bit_count() <= max_distance
    )
    component_ids = find_connected_components(
        (doc_id for doc_id, _ in rows_with_id), edges
    )
    return [
        (doc_id, fingerprint, component_ids.get(doc_id))
        for doc_id, fingerprint in fingerprints
    ]


def compute_contamination(
    rows: Sequence[tuple], items: Sequence[tuple], size: int = 10
) -> list[tuple]:
    """Return (ID, word count, matched word count, comma-separated matched item IDs) per row."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        tokens = tokenize(text)
        for start in range(max(len(tokens) - size + 1, bool(tokens))):
            ngram_index[tuple(tokens[start : start + size])].add(item_id)
    lengths = {len(ngram) for ngram in ngram_index}
    results = []
    for doc_id, text in rows:
        tokens = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(tokens) - length + 1):
                if item_ids := ngram_index.get(tuple(tokens[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        results.append(
            (
                doc_id,
                len(tokens),
                len(hit_positions),
                ",".join(sorted(map(str, matched_ids - {None}))),
            )
        )
    return results
