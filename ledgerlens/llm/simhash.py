"""Near-duplicate detection with SimHash (Charikar, 2002), using Golay codes as join keys.

Fingerprints are deduplicated before the search, so a group of exact copies costs one row. They are
then bucketed by fuzzy key (see ``golay``) and compared by Hamming distance. No match is missed, and
each task emits only enough edges to connect each group. For distances of up to two bits, the work
grows linearly with cluster size, even when a large cluster skews a key.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import golay
from ledgerlens.llm.batches import batch_udf, map_batches, map_groups
from ledgerlens.llm.buckets import (
    UnionFind,
    find_skewed_buckets,
    assign_tiles,
    plan_tiles,
)
from ledgerlens.llm.documents import (
    IDENTITY_COLUMNS,
    build_identity_columns,
    utf8_bytes,
    without,
)
from ledgerlens.llm.scratch import materialize
from ledgerlens.llm.words import iter_word_chunks
from ledgerlens.operators.graphs import connected_components
from ledgerlens.operators.joins import lookup_join

HASH_SEED = 42


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    slice_rows: int = 512,
) -> DataFrame:
    """Transitively group documents whose fingerprints differ by at most ``max_distance`` bits.

    Texts with no words, including nulls, have fingerprint zero and so form one group. Long texts
    are not truncated. Duplicate rows get identical results. Rows with a null id have no group.

    Args:
        slice_rows: Keys with more fingerprints than this are split across multiple tasks.

    Returns:
        One row per input row, with its identity columns, 64-bit ``fingerprint`` and
        ``component_id`` (the smallest ``doc_id`` in its group).
    """
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {golay.MAX_DISTANCE}")
    fingerprints = documents.select(
        *build_identity_columns(),
        simhash_fingerprint(shingle_words).alias("fingerprint"),
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    distinct = fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    distinct = materialize(distinct.filter("node is not null"), "distinct-fingerprints")

    components = connected_components(
        _find_similarity_links(distinct, max_distance, slice_rows)
    )
    groups = distinct.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return lookup_join(fingerprints, groups, "fingerprint").selectExpr(
        *IDENTITY_COLUMNS,
        "fingerprint",
        "if(doc_id is null, null, component_id) as component_id",
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return the lowest-id document of each group and all rows with a null id, unchanged."""
    groups = find_near_duplicate_groups(documents, shingle_words, max_distance)
    duplicates = groups.filter("doc_id != component_id").select(*IDENTITY_COLUMNS)
    return without(documents, materialize(duplicates, "near-duplicates"))


def simhash_fingerprint(shingle_words: int = 3, column: str = "text") -> Column:
    """Compute a text's SimHash as the strict bitwise majority of its word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z is lowercased. Shingles are weighted by
    frequency. A text with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    return batch_udf(partial(_fingerprint_batch, size=shingle_words), "long")(
        utf8_bytes(column)
    )


def _fingerprint_batch(texts: pa.Array, size: int) -> np.ndarray:
    bit_votes = np.zeros((len(texts), 64), np.int64)
    for votes, data in zip(bit_votes, texts.to_pylist()):
        for shingles in _iter_shingle_chunks(data.lower(), size):
            hashes = b"".join(map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED)))
            bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
            votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(bits)
    return np.packbits(bit_votes > 0).view(">i8").astype(np.int64)


def _iter_shingle_chunks(data: bytes, size: int) -> Iterator[Iterator[bytes]]:
    """Yield a text's shingles in chunks of bounded size."""
    words: list[bytes] = []
    word_count = 0
    for chunk in iter_word_chunks(data):
        words = words[max(len(words) - size + 1, 0) :] + chunk
        word_count += len(chunk)
        yield map(b" ".join, zip(*(words[offset:] for offset in range(size))))
    if 0 < word_count < size:
        yield iter([b" ".join(words)])


def _find_similarity_links(
    distinct: DataFrame, max_distance: int, slice_rows: int
) -> DataFrame:
    entries = map_batches(
        distinct,
        partial(_generate_keys_batch, max_distance=max_distance),
        "bucket long, fingerprint long, node long",
    )
    if max_distance <= 2:
        tiles = _split_skewed_buckets(entries, find_skewed_buckets(entries, slice_rows))
    else:
        entries = entries.withColumn("clique", F.lit(None).cast("int"))
        tiles = assign_tiles(entries, plan_tiles(entries, slice_rows), "fingerprint")
    verify_candidates = partial(_link_tiles, max_distance=max_distance)
    return materialize(
        map_groups(tiles, "tile", verify_candidates, "node long, root long"), "links"
    )


def _split_skewed_buckets(entries: DataFrame, skewed_buckets: DataFrame) -> DataFrame:
    """Assign one ``tile`` per unskewed bucket and re-key skewed entries by one-bit neighborhood.

    Two fingerprints within Hamming distance 2 are both within distance 1 of a common value. Each
    skewed entry is therefore replicated to its own fingerprint and its 64 single-bit flips, which
    limits each resulting tile to 65 entries.
    """
    with_counts = lookup_join(
        entries, skewed_buckets, "bucket", salt_on=["fingerprint"]
    )
    unskewed_tiles = with_counts.filter("n_entries is null").selectExpr(
        "bucket as tile", "fingerprint", "node"
    )
    skewed_entries = (
        with_counts.filter("n_entries is not null")
        .select("fingerprint", "node")
        .distinct()
    )
    flip_masks = F.expr(
        "array_append(transform(sequence(0, 63), bit -> shiftleft(1L, bit)), 0L)"
    )
    neighbor_tiles = skewed_entries.withColumn(
        "flip", F.explode(flip_masks)
    ).selectExpr("xxhash64(fingerprint ^ flip) as tile", "fingerprint", "node")
    return unskewed_tiles.unionByName(neighbor_tiles).withColumn("side", F.lit(0))


def _generate_keys_batch(distinct: pa.RecordBatch, max_distance: int) -> list:
    row_indices, keys = golay.generate_fuzzy_keys(
        distinct["fingerprint"].to_numpy(), max_distance
    )
    return [
        keys,
        distinct["fingerprint"].take(row_indices),
        distinct["node"].take(row_indices),
    ]


def _link_tiles(entries: pa.RecordBatch, max_distance: int) -> list:
    """Compare entries pairwise within each tile and return ``(node, root)`` edges.

    Each iteration compares entries ``lag`` rows apart, vectorized across all tiles.
    """
    tiles, sides, fingerprints = (
        entries[name].to_numpy() for name in ("tile", "side", "fingerprint")
    )
    nodes, node_indices = np.unique(entries["node"].to_numpy(), return_inverse=True)
    tile_ends = np.searchsorted(tiles, tiles, side="right")
    union_find = UnionFind(len(nodes))
    left = np.arange(len(tiles))
    for lag in count(1):
        left = left[left + lag < tile_ends[left]]
        if not len(left):
            break
        right = left + lag
        distance = np.bitwise_count(
            (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
        )
        is_match = (distance <= max_distance) & (sides[left] + sides[right] == 0)
        union_find.link(node_indices[left[is_match]], node_indices[right[is_match]])
    roots = nodes[union_find.roots]
    return [nodes[nodes != roots], roots[nodes != roots]]
