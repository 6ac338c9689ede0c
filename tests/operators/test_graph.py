from random import Random

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from shoplake.operators.graph import breadth_first, connected_components, page_rank
from tests.brute_force import (
    merge_overlapping_sets,
    find_shortest_paths,
    solve_pagerank,
)
from tests.support import assert_same_rows, collect_rows, table


def test_connected_components_on_chain_star_and_random_graph(spark):
    rng = Random(6)
    edges = [(n, n + 1) for n in range(300)] + [(1000, n) for n in range(1001, 1200)]
    edges += [tuple(rng.sample(range(2000, 2200), 2)) for _ in range(110)] * 2
    edges_with_self_loop_df = table(
        spark, [*edges, (9999, 9999)], source="int", target="int"
    )
    components_df = connected_components(edges_with_self_loop_df)
    actual = components_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node"))
    )
    assert sorted(nodes for _, nodes in collect_rows(actual)) == sorted(
        map(sorted, merge_overlapping_sets(edges))
    )


def test_breadth_first_follows_directed_edges_without_depth_limit(spark, monkeypatch):
    writes = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter, "parquet", lambda *args: writes.append(original_write(*args))
    )
    edges = {(n, n + 1) for n in range(18)} | {
        (5, 0),
        (3, 3),
        (0, 50),
        (50, 2),
        (60, 0),
    }
    root_df = table(spark, [(0,)], node="int")
    actual = breadth_first(table(spark, edges, source="int", target="int"), root_df)
    assert_same_rows(
        actual,
        [
            (node, *path_info)
            for node, path_info in find_shortest_paths(edges, 0).items()
        ],
    )
    assert len(writes) < 18


def test_page_rank_handles_rank_sink_dangling_nodes_self_loop_and_isolated_node(spark):
    weights = {(0, n): n for n in range(1, 30)} | {
        (1, 2): 1,
        (2, 1): 1,
        (3, 3): 4,
        (3, 0): 1,
    }
    nodes = list(range(31))
    rows = [(*edge, weight) for edge, weight in weights.items()]
    edges_df = table(spark, rows, source="int", target="int", weight="int")
    scores = dict(
        collect_rows(page_rank(table(spark, zip(nodes), node="int"), edges_df))
    )
    assert scores == pytest.approx(solve_pagerank(nodes, weights), rel=1e-3)
    assert sum(scores.values()) == pytest.approx(1)
