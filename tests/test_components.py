"""Test connected components against a reference union-find implementation."""

import random

from starloom.operators.components import connected_components, link_by_shared_values
from starloom.sources.filesystem import materialize
from tests.support.rows import row_multiset, create_df

EDGE_COLUMNS = {"node": "bigint", "parent": "bigint"}


def get_expected_components(edges):
    parents = {}

    def find_root(node):
        while node in parents:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        if min_root != max_root:
            parents[max_root] = min_root
    return [(node, find_root(node)) for node in parents]


def test_long_chains_and_random_graphs_converge_in_few_iterations(spark):
    rng = random.Random(0)
    shuffled = rng.sample(range(300), 300)
    ascending = range(1000, 1300)
    random_edges = [rng.sample(range(-200, 0), 2) for _ in range(150)]
    pairs = [
        *zip(shuffled, shuffled[1:]),
        *zip(ascending, ascending[1:]),
        *random_edges,
    ]
    edges = [(max(pair), min(pair)) for pair in pairs]
    materialize_calls = []

    def materialize_spy(df):
        materialize_calls.append(df)
        return materialize(df)

    components_df = connected_components(
        create_df(spark, EDGE_COLUMNS, edges), materialize_spy
    )
    assert row_multiset(components_df) == row_multiset(get_expected_components(edges))
    assert len(materialize_calls) <= 14


def test_shared_value_links_ids_without_pairwise_edges(spark):
    df = spark.range(500).selectExpr("id % 250 AS id", "'same' AS name")
    assert row_multiset(link_by_shared_values(df, "id", ["name"])) == row_multiset(
        (n, 0) for n in range(1, 250)
    )
