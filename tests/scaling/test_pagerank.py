import pytest

from ledgerlens.operators.graphs import personalized_pagerank
from tests.scaling.traffic import rows_moved


def test_additional_iterations_do_not_reshuffle_edges(spark, make_frame):
    session, nodes = spark.newSession(), range(100)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    edge_rows = [(src, dst, 1) for src in nodes for dst in nodes]
    edges = make_frame(session, edge_rows, "node long, target long, weight long")
    seeds = make_frame(
        session, [(node, 0.01) for node in nodes], "node long, seed double"
    )

    def count_edge_shuffles(iterations: int) -> int:
        with rows_moved(session) as stages:
            ranks = personalized_pagerank(edges, seeds, 0.85, iterations).collect()
        assert [row.rank for row in ranks] == pytest.approx([0.01] * 100)
        return sum(stage.shuffled >= len(edge_rows) for stage in stages)

    assert count_edge_shuffles(6) == count_edge_shuffles(2)
