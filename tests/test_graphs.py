import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql.functions import col

from mirrorlog.operators.dependencies import find_dependent_transactions
from mirrorlog.operators.graphs import (
    connected_components,
    find_cyclic_components,
    find_roots,
    sum_path_weights,
)
from mirrorlog.operators.scratch import ScratchStore
from mirrorlog.session import create_small_df
from tests.comparing import assert_rows

EDGES_SCHEMA = "src int, dst int"
WEIGHTED_EDGES_SCHEMA = "src int, dst int, weight double"


class CountingScratchStore(ScratchStore):
    passes = 0

    def save(self, df):
        self.passes += 1
        return super().save(df)


def find_reachable_nodes(edges: list[tuple], start: int) -> set[int]:
    visited, frontier = set(), {start}
    while frontier:
        frontier = {dst for src, dst in edges if src in frontier} - visited
        visited |= frontier
    return visited


def random_edges(seed: int, num_nodes: int, num_edges: int) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (rng.randrange(num_nodes), rng.randrange(num_nodes)) for _ in range(num_edges)
    ]


def test_find_roots_resolves_long_chain_in_few_passes(spark):
    scratch = CountingScratchStore(spark)
    roots_df = find_roots(
        create_small_df(spark, pairwise(range(201)), EDGES_SCHEMA), scratch
    )
    assert_rows(roots_df, [(node, 200, 200 - node) for node in range(200)])
    assert scratch.passes <= 9


def test_connected_components_match_reachability(either):
    edges = random_edges(1, 60, 45) + [(node, 30) for node in range(40, 60)]
    undirected_edges = edges + [edge[::-1] for edge in edges]
    components = {
        node: find_reachable_nodes(undirected_edges, node) | {node}
        for node in range(60)
    }
    nodes_df = either.range(60).selectExpr("int(id) AS node")
    result_df = connected_components(
        nodes_df, create_small_df(either, edges, EDGES_SCHEMA), ScratchStore(either)
    )
    assert_rows(
        result_df,
        [
            (node, min(component), len(component))
            for node, component in components.items()
        ],
    )


@pytest.mark.parametrize(
    "edges",
    [
        random_edges(2, 40, 55),
        [(1, 2), (2, 1), (2, 0), (0, 5), (5, 6), (6, 5), (6, 7), (7, 7)],
        [(1, 2)],
        [],
    ],
    ids=["random", "a bridge between cycles", "no cycle", "empty"],
)
def test_cyclic_components_match_mutual_reachability(spark, edges):
    reachable = {
        node: find_reachable_nodes(edges, node) for edge in edges for node in edge
    }
    components = {
        node: {other for other in reachable[node] if node in reachable[other]}
        for node in reachable
    }
    result_df = find_cyclic_components(
        create_small_df(spark, edges, EDGES_SCHEMA), ScratchStore(spark)
    )
    assert_rows(
        result_df,
        [
            (node, min(component), len(component))
            for node, component in components.items()
            if component
        ],
    )


def test_sum_path_weights_matches_brute_force(spark):
    edges = [
        (min(edge), max(edge) + 1, 0.5 * (edge[0] % 4))
        for edge in random_edges(3, 10, 22)
    ]
    edges_with_cycle = [(20, 21, 1.0), (20, 0, 1.0), (21, 21, 2.0), (21, 99, 1.0)]

    def enumerate_paths(node: int) -> list[tuple]:
        paths = [
            (leaf, weight * product, length + 1)
            for src, dst, weight in edges
            if src == node
            for leaf, product, length in enumerate_paths(dst)
        ]
        return paths or [(node, 1.0, 0)]

    totals, depths = Counter(), Counter()
    for node in {src for src, _, _ in edges}:
        for leaf, product, length in enumerate_paths(node):
            totals[node, leaf] += product
            depths[node, leaf] = max(depths[node, leaf], length)
    result_df = sum_path_weights(
        create_small_df(spark, edges + edges_with_cycle, WEIGHTED_EDGES_SCHEMA),
        ScratchStore(spark),
    )
    assert_rows(result_df, [(*pair, totals[pair], depths[pair]) for pair in totals])


def test_sum_path_weights_handles_exponentially_many_paths_in_few_passes(spark):
    edges = [(src, dst, 0.5) for src, dst in pairwise(range(61))] * 2
    scratch = CountingScratchStore(spark)
    assert_rows(
        sum_path_weights(create_small_df(spark, edges, WEIGHTED_EDGES_SCHEMA), scratch),
        [(n, 60, 1.0, 60 - n) for n in range(60)],
    )
    assert scratch.passes <= 10


def test_dependency_search_scans_fewer_rows_on_each_hop(spark, monkeypatch):
    row_counts, original_save = [], ScratchStore.save

    def spy_save(scratch, df):
        if {"row", "cdc_start_lsn"} <= set(df.columns):
            row_counts.append(df.count())
        return original_save(scratch, df)

    monkeypatch.setattr(ScratchStore, "save", spy_save)
    writes_df = create_small_df(
        spark,
        [(row_id, row_id + offset) for row_id in range(5) for offset in (0, 1)],
        "row int, cdc_start_lsn int",
    )
    result_df = find_dependent_transactions(
        writes_df, ["row"], col("cdc_start_lsn") == 2
    )
    assert_rows(result_df, [(2, 0), (3, 1), (4, 2), (5, 3)])
    assert row_counts == [10, 5, 3, 1, 0]
