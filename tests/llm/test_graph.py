from random import Random

from pyspark.sql import functions as F

from reelwright.llm.graph import find_cross_component_pairs, find_connected_components
from tests.brute_force import components_of
from tests.support import table, collect_sorted_tuples


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = Random(1)
    chain = rng.sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *((999, n) for n in range(100, 300)), (1000, 1000)]
    edges += [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(120)]
    expected = sorted(
        (node, min(component))
        for node, component in components_of(edges).items()
        if node != min(component)
    )
    assert (
        collect_sorted_tuples(
            find_connected_components(table(spark, edges, "a long, b long")).rows
        )
        == expected
    )


def test_pairs_only_nodes_from_different_components(spark):
    members = [
        *((7, node, 0) for node in range(500)),
        (7, 500, 500),
        (7, 501, 501),
        (8, 1, 0),
        (8, 2, 0),
        (9, 3, 0),
    ]
    members_df = table(spark, members, "bucket long, node long, component long")
    pairs = find_cross_component_pairs(
        members_df,
        may_lead=F.expr("node < 450 or node = 501"),
        may_match=F.expr("lead.node != 7"),
    )
    expected = [
        *((node, 500) for node in range(450) if node != 7),
        *((node, 501) for node in range(501)),
    ]
    assert collect_sorted_tuples(pairs.rows) == sorted(expected)
