"""Near-duplicate embedding detection using cross-polytope LSH and cosine verification.

Identical vectors are deduplicated into one weighted vector. In each hash table, every vector has
one home bucket and probes a few buckets (see ``cross_polytope``). A pair is a candidate when the
later vector probes the earlier one's home bucket, and is counted only in the first table where
that happens. Pairs are therefore never written or shuffled: a task returns one count and one link
per vector. Tables are processed sequentially, so only one table's shuffle is on disk at a time.

A dense cluster that skews a bucket is verified against its centre (see ``cliques``). Its members
are then compared only with vectors outside the cluster, so its cost is linear in its size.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.arrays import (
    changes,
    group_embeddings_by_dimension,
    find_segment_bounds,
)
from ledgerlens.llm.batches import batch_udf, map_groups
from ledgerlens.llm.buckets import (
    UnionFind,
    find_skewed_buckets,
    assign_tiles,
    plan_tiles,
)
from ledgerlens.llm.cliques import ClusterCentres
from ledgerlens.llm.cross_polytope import HashFamily, plan_family
from ledgerlens.llm.scratch import materialize
from ledgerlens.operators.graphs import connected_components
from ledgerlens.operators.joins import lookup_join, union_all

_DIGEST_COLUMNS = ["digest", "second_digest"]
_LINKS_SCHEMA = "node long, digest long, n_links long, root long"


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.93,
    within: str | None = None,
    recall: float = 0.9995,
    probes: int = 4,
    bucket_rows: int = 256,
    sample_rows: int = 2048,
) -> DataFrame:
    """Link rows (``vec_id``, ``embedding``) whose cosine similarity is at least ``min_cosine``.

    Every link meets the threshold in double precision. Rows with a null id are never linked, nor
    are vectors that are null, empty, zero, or have a null or non-finite component. Vectors of
    different dimensions are not compared. Repeated rows count as duplicates of each other.

    Args:
        within: A column that must be equal, and not null, in linked rows.
        recall: Probability of finding a pair exactly at the threshold, regardless of row count.
            More similar pairs have higher recall.
        probes: Number of buckets each vector probes per table.
        bucket_rows: Maximum mean bucket size. Heavily skewed buckets are split into tiles.
        sample_rows: Maximum number of vectors collected from skewed buckets to find the centres of
            dense clusters. A smaller sample loses no links; it only saves fewer comparisons.

    Returns:
        One row per input row with ``vec_id``, ``n_links`` (number of other rows linked directly),
        ``component_id`` (smallest id in the connected component) and ``kept`` (whether the row
        has that id).
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1):
        raise ValueError("min_cosine and recall must lie between 0 and 1")
    if min(probes, bucket_rows, sample_rows) < 1:
        raise ValueError("probes, bucket_rows and sample_rows must be at least 1")
    keyed_df = _add_scope_and_digest(
        embeddings, F.lit(0) if within is None else F.col(within)
    )
    distinct_df = (
        keyed_df.filter("digest is not null")
        .groupBy("scope", *_DIGEST_COLUMNS, "embedding")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )
    distinct_df = materialize(distinct_df, "distinct-vectors")
    scope_stats_df = distinct_df.groupBy("scope").agg(
        F.expr("count(*) n"), F.expr("max(size(embedding)) d")
    )
    max_rows, dimensions = scope_stats_df.agg(F.max("n"), F.max_by("d", "n")).first()
    family = plan_family(
        max_rows or 0, dimensions or 1, min_cosine, recall, probes, bucket_rows
    )
    hash_vectors = batch_udf(
        partial(_assign_buckets_batch, family=family), "array<long>"
    )
    hashed_df = materialize(
        distinct_df.withColumn("codes", hash_vectors("embedding")), "codes", distinct_df
    )
    hashed_df = _assign_cliques(hashed_df, min_cosine, 2 * bucket_rows, sample_rows)

    links_df = _find_similarity_links(
        hashed_df, family, min_cosine, slice_rows=2 * probes * bucket_rows
    )
    link_counts_df = links_df.groupBy("node", "digest").agg(
        F.sum("n_links").alias("n_links")
    )
    results_df = (
        hashed_df.join(link_counts_df, ["node", "digest"], "left")
        .join(connected_components(links_df.select("node", "root")), "node", "left")
        .selectExpr(
            *_DIGEST_COLUMNS,
            "coalesce(n_links, 0) + copies - 1 as n_links",
            "coalesce(component, node) as component",
        )
    )
    return lookup_join(
        keyed_df.select("vec_id", *_DIGEST_COLUMNS), results_df, _DIGEST_COLUMNS
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) as n_links",
        "coalesce(component, vec_id) as component_id",
        "coalesce(component = vec_id, true) as kept",
    )


def _add_scope_and_digest(embeddings: DataFrame, label: Column) -> DataFrame:
    """Add a ``scope`` key shared by comparable rows and a 128-bit digest, null for invalid rows."""
    df = embeddings.select(
        F.col("vec_id").cast("long"), "embedding", label.alias("label")
    )
    is_valid = F.expr(
        "vec_id is not null and label is not null and exists(embedding, x -> x != 0)"
        " and forall(embedding, x -> x is not null and abs(x) < double('infinity'))"
    )
    scope = F.xxhash64("label", F.size("embedding"))
    digests = (
        F.when(is_valid, F.xxhash64(F.lit(name), scope, "embedding")).alias(name)
        for name in _DIGEST_COLUMNS
    )
    return df.select("vec_id", "embedding", scope.alias("scope"), *digests)


def _assign_cliques(
    hashed_df: DataFrame, min_cosine: float, skew_threshold: int, sample_rows: int
) -> DataFrame:
    """Add a nullable ``clique`` id, based on first-table buckets over ``skew_threshold`` rows."""
    bucketed_df = hashed_df.withColumn("bucket", F.xxhash64("scope", F.col("codes")[0]))
    skewed_df = find_skewed_buckets(bucketed_df, skew_threshold)
    if n_skewed_rows := skewed_df.agg(F.sum("n_entries")).first()[0]:
        sampled_df = bucketed_df.filter(
            F.pmod("digest", F.lit(math.ceil(n_skewed_rows / sample_rows))) == 0
        )
        sample = lookup_join(
            sampled_df, skewed_df, "bucket", "left_semi", salt_on=["digest"]
        )
        sample = sample.select("scope", "embedding").limit(sample_rows).toArrow()
        centres = ClusterCentres(
            *(column.combine_chunks() for column in sample.columns), min_cosine
        )
        if centres.count:
            clique = batch_udf(centres.cliques, "int")("scope", "embedding")
            return materialize(
                hashed_df.withColumn("clique", clique), "cliques", hashed_df
            )
    return hashed_df.withColumn("clique", F.lit(None).cast("int"))


def _build_clique_links(hashed_df: DataFrame) -> DataFrame:
    """Link each clique member to all the others. The sample size bounds the broadcast."""
    members_df = hashed_df.filter("clique is not null")
    totals_df = members_df.groupBy("clique").agg(
        F.sum("copies").alias("n"), F.min("node").alias("root")
    )
    linked_df = members_df.join(F.broadcast(totals_df), "clique")
    return linked_df.selectExpr("node", "digest", "n - copies as n_links", "root")


def _find_similarity_links(
    hashed_df: DataFrame, family: HashFamily, min_cosine: float, slice_rows: int
) -> DataFrame:
    def explode_probes(table: int) -> DataFrame:
        codes = F.slice("codes", table * family.probes + 1, family.probes)
        return hashed_df.select(
            "*", F.posexplode(codes).alias("probe", "code")
        ).selectExpr(
            f"xxhash64(scope, {table}, code) as bucket",
            "probe = 0 as resides",
            "node",
            "digest",
            "copies",
            "clique",
            "embedding",
        )

    tile_plan = plan_tiles(
        union_all(map(explode_probes, range(family.tables))), slice_rows
    )
    link_dfs = [_build_clique_links(hashed_df)]
    for table in range(family.tables):
        tiles_df = assign_tiles(explode_probes(table), tile_plan, "digest")
        verify = partial(_link_tiles, family=family, table=table, min_cosine=min_cosine)
        link_dfs.append(
            materialize(map_groups(tiles_df, "tile", verify, _LINKS_SCHEMA), "links")
        )
    return union_all(link_dfs)


def _assign_buckets_batch(
    embeddings: pa.ListArray, family: HashFamily
) -> list[np.ndarray]:
    codes = np.empty((len(embeddings), family.tables * family.probes), np.int64)
    for rows, vectors in group_embeddings_by_dimension(embeddings):
        codes[rows] = np.hstack(
            [family.buckets(vectors, table) for table in range(family.tables)]
        )
    return list(codes)


def _link_tiles(
    entries: pa.RecordBatch, family: HashFamily, table: int, min_cosine: float
) -> list:
    entries = entries.sort_by(
        [(name, "ascending") for name in ("tile", "node", "digest")]
    )
    nodes, digests, copies = (
        entries[name].to_numpy() for name in ("node", "digest", "copies")
    )
    n_links = np.zeros(len(entries), np.int64)
    union_find = UnionFind(len(entries))
    for rows, vectors in group_embeddings_by_dimension(entries["embedding"]):
        metadata = entries.select(["tile", "side", "resides", "clique"]).take(rows)
        home_rows, probe_rows = _find_similar_pairs(metadata, vectors, min_cosine)
        for earlier_table in range(table):
            home_rows, probe_rows = _exclude_found_pairs(
                family, earlier_table, vectors, home_rows, probe_rows
            )
        home_rows = rows[home_rows]
        probe_rows = rows[probe_rows]
        np.add.at(n_links, home_rows, copies[probe_rows])
        np.add.at(n_links, probe_rows, copies[home_rows])
        union_find.link(home_rows, probe_rows)
    is_linked = n_links > 0
    return [
        nodes[is_linked],
        digests[is_linked],
        n_links[is_linked],
        nodes[union_find.roots[is_linked]],
    ]


def _find_similar_pairs(
    metadata: pa.RecordBatch, vectors: np.ndarray, min_cosine: float
) -> np.ndarray:
    """Return each tile's (home row, later probe row) pairs that meet the threshold.

    Pairs within the same clique are excluded.
    """
    # Null clique ids are converted to NaN, so they never compare equal.
    tiles, sides, is_home, cliques = (
        field.to_numpy(zero_copy_only=False) for field in metadata.columns
    )
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    pairs = [np.empty((2, 0), np.int32)]
    for home_rows, probe_rows in _iter_comparison_blocks(tiles, sides, is_home):
        cosines = vectors[home_rows] @ vectors[probe_rows].T
        cosines /= np.sqrt(
            np.outer(squared_norms[home_rows], squared_norms[probe_rows])
        )
        is_new = (home_rows[:, None] < probe_rows) & (
            cliques[home_rows, None] != cliques[probe_rows]
        )
        row, column = np.nonzero(is_new & (cosines >= min_cosine))
        pairs.append(np.array([home_rows[row], probe_rows[column]], np.int32))
    return np.hstack(pairs)


def _iter_comparison_blocks(
    tiles: np.ndarray, sides: np.ndarray, is_home: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the home-bucket rows on each side of each tile, with all rows on the opposite side."""
    for start, end in zip(*find_segment_bounds(changes(tiles))):
        home_rows = start + np.flatnonzero(is_home[start : end - 1])
        for side in set(sides[home_rows].tolist()):
            opposite_rows = start + np.flatnonzero(sides[start:end] == -side)
            yield home_rows[sides[home_rows] == side], opposite_rows


def _exclude_found_pairs(
    family: HashFamily,
    table: int,
    vectors: np.ndarray,
    home_rows: np.ndarray,
    probe_rows: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Filter out the pairs already found in hash table ``table``."""
    is_paired = np.zeros(len(vectors), bool)
    is_paired[home_rows] = is_paired[probe_rows] = True
    codes = np.zeros((len(vectors), family.probes), np.int64)
    codes[is_paired] = family.buckets(vectors[is_paired], table)
    home_codes = codes[home_rows, 0]
    is_new = np.all(
        [probe_codes[probe_rows] != home_codes for probe_codes in codes.T], axis=0
    )
    return home_rows[is_new], probe_rows[is_new]
