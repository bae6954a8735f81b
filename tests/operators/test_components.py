import random
from collections import defaultdict
from itertools import pairwise

from blotter.operators.components import connected_components
from tests.support.compare import rows
from tests.support.records import make_df


def group_by_component(components_df):
    members = defaultdict(list)
    for node, component in rows(components_df, "node", "component"):
        members[component].append(node)
    assert all(component in nodes for component, nodes in members.items())
    return sorted(members.values())


def test_finds_chain_star_ring_and_pair_components(spark):
    nodes = [str(node_id) for node_id in random.Random(2).sample(range(10_000), 400)]
    chain = nodes[:200]
    star = nodes[200:390]
    ring = nodes[390:398]
    pair = nodes[398:]
    edges = [
        *pairwise(chain),
        *((star[0], node) for node in star),
        *pairwise(ring + ring),
        tuple(pair),
    ]
    components_df = connected_components(
        make_df(spark, "source string, target string", edges)
    )
    assert group_by_component(components_df) == sorted(
        map(sorted, [chain, star, ring, pair])
    )


def test_long_chain_forms_single_component(spark):
    components_df = connected_components(
        spark.range(20_000).selectExpr("id AS source", "id + 1 AS target")
    )
    assert group_by_component(components_df) == [list(range(20_001))]


def test_handles_self_loops_duplicate_edges_and_empty_graph(spark):
    edges = [(1, 2), (2, 1), (1, 2), (3, 3)]
    assert group_by_component(
        connected_components(make_df(spark, "source int, target int", edges))
    ) == [[1, 2], [3]]
    assert (
        group_by_component(
            connected_components(make_df(spark, "source int, target int", []))
        )
        == []
    )
