"""Graph algorithms built on joins and aggregations, without collecting adjacency lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.numbers import safe_divide, null_to_zero
from ledgerlens.operators.joins import lookup_join, repeated_join, union_all
from ledgerlens.operators.staging import restage, stage

# Staging costs a write, but a longer lineage is slower to optimize and to recompute on failure.
_STEPS_PER_STAGE = 5

_NODE = ["node", "is_restart"]


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the minimum node id in that component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Each step reconnects neighbours to the minimum node in the
    neighbourhood. The edge count never grows, and long paths halve until each component is a star.

    Args:
        edges: Two columns of node ids. Direction, duplicates, self-loops and edges with a null
            endpoint are ignored.
    """
    oriented = stage(_orient_edges(edges, *edges.columns), "links")
    while not _is_star_forest(oriented):
        oriented = restage(_small_star(oriented), "links", oriented)
        oriented = restage(_large_star(oriented), "links", oriented)
    roots = oriented.selectExpr("low as node", "low as component").distinct()
    return oriented.selectExpr("high as node", "low as component").unionByName(roots)


def _orient_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Return distinct edges directed from the higher node id to the lower."""
    endpoints = [F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")]
    return edges.filter(F.col(src) != F.col(dst)).select(*endpoints).distinct()


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(node_col, "lowest")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's higher neighbours to the minimum node in its neighbourhood."""
    joined = lookup_join(edges, _min_neighbours(edges, "low"), "low")
    return joined.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other lower neighbours to its minimum neighbour."""
    joined = lookup_join(edges, _min_neighbours(edges, "high"), "high")
    return joined.selectExpr(
        "if(low = lowest, high, low) as high", "lowest as low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) as (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        F.expr("bool_or(is_high) and count(*) > 1 as is_unsettled")
    )
    return nodes.filter("is_unsettled").isEmpty()


def personalized_pagerank(
    edges: DataFrame, seeds: DataFrame, damping: float, steps: int
) -> DataFrame:
    """Run weighted personalized PageRank for exactly ``steps`` iterations.

    In each iteration, a node distributes its mass in proportion to its edge weights, or to the
    seeds if it has no outgoing edges. Its new mass is ``damping`` times the incoming mass plus
    ``1 - damping`` times its ``seed`` weight.

    Mass that is distributed by seed weight is held in a virtual "restart" node. Dangling nodes
    link to it, and it links to the seeds' targets. Each iteration therefore needs one join and
    one aggregation, with no separate pass to sum the dangling mass.

    Args:
        edges: Staged ``node``, ``target`` and positive ``weight`` columns, one row per pair.
        seeds: Staged, one row per ``node``, with ``seed`` weights that sum to 1.

    Returns:
        ``seeds`` with each node's ``rank``.
    """
    transitions = _transition_probabilities(edges, seeds)
    restart = seeds.sparkSession.range(1, numPartitions=1).selectExpr(
        "id as node", "true as is_restart"
    )
    teleport = restart.withColumn("mass", F.lit(1 - damping))
    contrib_exprs = [
        "target as node",
        "to_restart as is_restart",
        f"{damping}D * share * mass as mass",
    ]

    masses = restart.withColumn("mass", F.lit(1.0))
    prev_staged = []
    with repeated_join(transitions, _NODE, sized_like=seeds) as join_transitions:
        for step in range(1, steps + 1):
            contribs = join_transitions(masses).selectExpr(*contrib_exprs)
            masses = (
                contribs.unionByName(teleport)
                .groupBy(*_NODE)
                .agg(F.sum("mass").alias("mass"))
            )
            if step % _STEPS_PER_STAGE == 0 or step == steps:
                masses = restage(masses, "ranks", *prev_staged)
                prev_staged = [masses]

    restart_mass = masses.filter("is_restart").select("mass").scalar()
    ranks = seeds.join(masses.filter("not is_restart"), "node", "left")
    rank = null_to_zero("mass") + restart_mass * F.col("seed")
    return ranks.select("node", "seed", rank.alias("rank"))


def _transition_probabilities(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Compute each edge's transition probability (``share``), including restart node edges."""
    out_weights = edges.groupBy("node").agg(F.sum("weight").alias("total_weight"))
    sources = stage(seeds.join(out_weights, "node", "left"), "senders")
    edge_transitions = lookup_join(edges, sources, "node", "inner").select(
        "node",
        "seed",
        "target",
        F.lit(False).alias("to_restart"),
        safe_divide("weight", "total_weight").alias("share"),
    )
    dangling = sources.filter("total_weight is null").selectExpr(
        "node", "seed", "0L as target", "true as to_restart", "1D as share"
    )
    from_nodes = edge_transitions.unionByName(dangling).withColumn(
        "is_restart", F.lit(False)
    )
    from_restart = (
        from_nodes.filter("seed > 0")
        .groupBy("target", "to_restart")
        .agg(F.expr("sum(seed * share) as share"))
        .selectExpr("*", "0L as node", "true as is_restart")
    )
    return stage(union_all([from_nodes.drop("seed"), from_restart]), "transitions")
