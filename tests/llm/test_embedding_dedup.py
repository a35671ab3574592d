"""Tests for cross-polytope LSH and near-duplicate vector detection."""

import math

import numpy as np
import pyarrow as pa
import pytest

from ledgerlens.llm import queries
from ledgerlens.llm.buckets import assign_tiles, plan_tiles
from ledgerlens.llm.cliques import ClusterCentres
from ledgerlens.llm.cross_polytope import plan_family, rotate
from ledgerlens.llm.embedding_dedup import find_near_duplicate_vectors
from tests.llm import brute_force
from tests.llm.corpora import assert_rows_equal, read_sample_rows

SCHEMA = "vec_id long, embedding array<double>, label int, node string, digest string"


def generate_vector_pairs(
    cosine: float, count: int, dimensions: int = 64
) -> tuple[np.ndarray, np.ndarray]:
    bases = np.linalg.qr(np.random.default_rng(3).normal(size=(count, dimensions, 2)))[
        0
    ]
    return bases[:, :, 0], bases @ [cosine, math.sqrt(1 - cosine**2)]


def deduplicate_brute_force(rows: list[tuple]) -> list[tuple]:
    ids, vectors, labels = (
        np.array([row[field] for row in rows]) for field in range(3)
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    component_ids = brute_force.find_connected_components(
        ids, ids[np.argwhere(adjacency)]
    )
    return [
        (n, n_matches - 1, component_ids[n], component_ids[n] == n)
        for n, n_matches in zip(ids, adjacency.sum(axis=1))
    ]


def test_rotation_preserves_angles():
    left, right = (
        rotate(vectors, (1,))
        for vectors in generate_vector_pairs(0.5, 20, dimensions=100)
    )
    assert np.allclose((left * right).sum(axis=1) / (left * left).sum(axis=1), 0.5)


@pytest.mark.parametrize(
    "rows, polytopes", [(10_000, 1), (1_000_000, 2), (100_000_000, 3)]
)
def test_recall_at_threshold_holds_across_dataset_sizes(rows, polytopes):
    family = plan_family(rows, 64, 0.93, recall=0.99, probes=4, bucket_rows=256)
    left, right = generate_vector_pairs(0.93, 1000)
    collisions = [
        (family.buckets(left, table)[:, :1] == family.buckets(right, table)).any(axis=1)
        for table in range(family.tables)
    ]
    assert family.polytopes == polytopes
    assert np.any(collisions, axis=0).mean() >= 0.98


@pytest.mark.parametrize("bucket_rows", [256, 4])
def test_degrees_and_components_match_brute_force(
    spark_at_scale, make_frame, bucket_rows
):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 64))
    vectors = [centres[n % 40] + rng.normal(size=64) * 0.26 for n in range(200)]
    vectors += [centres[0] + rng.normal(size=64) * 0.03 for _ in range(150)]
    vectors += [centres[2] + rng.normal(size=64) * 0.19 for _ in range(80)]
    vectors += [vectors[1]] * 30 + [vectors[200]] * 5
    rows = [(1000 - n, vector.tolist(), n % 7 // 5) for n, vector in enumerate(vectors)]
    embeddings_df = make_frame(spark_at_scale, rows, SCHEMA)
    result_df = find_near_duplicate_vectors(
        embeddings_df, within="label", bucket_rows=bucket_rows
    )
    assert_rows_equal(result_df, deduplicate_brute_force(rows))


def test_clique_contains_tight_cluster_and_no_pairs_below_threshold():
    rng = np.random.default_rng(5)
    noise_scales = np.repeat([0.05, 0.17, 0.2, 0.3, 9], 200)[:, None]
    vectors = np.ones(64) + noise_scales * rng.normal(size=(1000, 64))
    scopes = pa.array([7, 8] * 500)
    embeddings = pa.array(vectors.tolist())
    cliques = ClusterCentres(scopes[::3], embeddings[::3], 0.93).cliques(
        scopes, embeddings
    )

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    same_clique = (cliques[:, None] == cliques).filled(False)
    assert (unit_vectors @ unit_vectors.T)[same_clique].min() >= 0.93
    assert same_clique[:200:2, :200:2].all() and not same_clique[::2, 1::2].any()
    assert cliques.mask[800:].all()


def test_clique_members_pair_only_with_non_members_in_same_bucket(spark, make_frame):
    rows = [(1, n, 5) for n in range(300)] + [
        (1, 300, None),
        (1, 301, None),
        (1, 302, 6),
    ]
    rows += [(2, n, 5) for n in range(1000, 1300)]
    entries_df = make_frame(spark, rows, "bucket long, node long, clique int")
    tiled_rows = assign_tiles(
        entries_df, plan_tiles(entries_df, slice_rows=10), "node"
    ).collect()
    candidate_pairs = [
        (left.node, right.node)
        for left in tiled_rows
        for right in tiled_rows
        if left.tile == right.tile
        and left.side == -right.side
        and left.node < right.node
    ]
    assert len(tiled_rows) == 300 + 3 * 31
    assert sorted(candidate_pairs) == sorted(
        (left, right) for right in (300, 301, 302) for left in range(right)
    )


def test_invalid_vectors_have_no_matches(spark, make_frame):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (None, [1.0, 2.0], 1)]
    rows += [(22, [1.0, 2.0, 0.0], 1), (23, [1.0, 2.0], 2), (24, [-1.0, -2.0], 1)]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [
        (30, [1e300, 2e300], 1),
        (31, [1e-300, 2e-300], 1),
        *[(32, [1.0, 2.1], 1)] * 2,
    ]
    duplicates = [
        (30, 3, 30, True),
        (31, 3, 30, False),
        (32, 3, 30, False),
        (32, 3, 30, False),
    ]
    result_df = find_near_duplicate_vectors(
        make_frame(spark, rows, SCHEMA), within="label"
    )
    assert_rows_equal(result_df, singletons + duplicates)


def test_empty_input_returns_no_components(spark, make_frame):
    assert find_near_duplicate_vectors(make_frame(spark, [], SCHEMA)).collect() == []


def test_query_matches_brute_force_on_sample(spark, small_export):
    rows = read_sample_rows(small_export, "embeddings", "vec_id", "embedding", "label")
    assert_rows_equal(
        queries.embedding_near_dedup(spark, small_export), deduplicate_brute_force(rows)
    )
