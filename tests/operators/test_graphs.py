import random

import numpy as np
import pytest

from ledgerlens.operators.graphs import connected_components, personalized_pagerank
from ledgerlens.operators.staging import scratch_path, scratch_scope
from ledgerlens.sources import files


def find_components_by_label_propagation(edges) -> dict[int, int]:
    valid_edges = [edge for edge in edges if None not in edge and edge[0] != edge[1]]
    labels = {node: node for edge in valid_edges for node in edge}
    while unconverged_edges := [
        edge for edge in valid_edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for src, dst in unconverged_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def test_connected_components_handles_chains_hubs_self_loops_and_nulls(
    spark_at_scale, make_frame
):
    shuffled = random.Random(4).sample(range(1000, 1150), 150)
    edges = [
        *((node, node + 1) for node in range(-50, 100)),
        *zip(shuffled, shuffled[1:]),
        *((5150, leaf) for leaf in range(5000, 5300)),
        *[(9001, 9000), (9000, 9001), (9500, 9500), (9600, None)],
    ]
    actual = connected_components(
        make_frame(spark_at_scale, edges, "a long, b long")
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        find_components_by_label_propagation(edges).items()
    )


def test_pagerank_matches_dense_power_iteration(any_spark, make_frame):
    rng = np.random.default_rng(5)
    num_nodes = 40
    steps = 7
    weights = rng.integers(1, 9, (num_nodes, num_nodes)) * (
        rng.random((num_nodes, num_nodes)) < 0.04
    )
    weights[0, 1:30] = 1
    seeds = np.where(np.arange(num_nodes) % 8 == 0, 0.2, 0.0)

    out_weights = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), seeds
    )
    expected = seeds
    for _ in range(steps):
        expected = 0.15 * seeds + 0.85 * expected @ transition_matrix

    edges = [(int(a), int(b), int(weights[a, b])) for a, b in zip(*weights.nonzero())]
    ranks = personalized_pagerank(
        make_frame(any_spark, edges, "node long, target long, weight long"),
        make_frame(
            any_spark, list(enumerate(seeds.tolist())), "node long, seed double"
        ),
        damping=0.85,
        steps=steps,
    )
    assert [row.rank for row in sorted(ranks.collect())] == pytest.approx(
        expected, abs=1e-14
    )


def test_only_final_iteration_checkpoint_is_retained(spark):
    with scratch_scope(spark):
        components = connected_components(
            spark.range(8).selectExpr("id", "id + 1 as next")
        )
        scratch_dir = scratch_path(spark, "unused").rpartition("/")[0]
        assert len(files.glob_paths(spark, f"{scratch_dir}/*")) == 1
        assert components.filter("component = 0").count() == 9
