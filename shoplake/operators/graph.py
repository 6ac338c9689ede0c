"""Graph algorithms over a ``(source, target)`` edge table.

Each runs to convergence, with no iteration limit. Intermediate results are materialized to shared
storage, which truncates the lineage and lets a job survive executor loss.
"""

import math
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.skew import join_on_key
from shoplake.sources.scratch import (
    IterationResults,
    materialize,
    new_step_folder,
    stored_result,
)

_LEVELS_PER_PASS = 4
_STEPS_PER_CHECK = 6
_SUM_TOLERANCE = 1e-10


@stored_result
def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` label to each ``node`` that is connected to another node.

    The label is an arbitrary node of the component. Each iteration contracts the graph by mapping
    every node to the lowest-hash node among itself and its neighbours. The graph shrinks by a
    constant factor regardless of topology, so a path of length n takes about log n iterations
    (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    graph = materialize(_to_undirected(edges))
    contractions = []
    while not graph.isEmpty():
        representatives = _select_representatives(graph, seed=len(contractions))
        contractions.append(representatives)
        for endpoint in ("source", "target"):
            graph = join_on_key(
                graph, representatives.toDF(endpoint, "leader"), [endpoint], "inner"
            )
            graph = graph.drop(endpoint).withColumnRenamed("leader", endpoint)
        graph = materialize(_to_undirected(graph))

    labels = graph.toDF("node", "component")
    for representatives in reversed(contractions):
        labels = join_on_key(
            representatives, labels.toDF("leader", "component"), ["leader"], "left"
        )
        labels = labels.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return labels


def _to_undirected(edges: DataFrame) -> DataFrame:
    endpoints = F.least("source", "target"), F.greatest("source", "target")
    canonical_edges = edges.filter(F.col("source") != F.col("target")).select(
        *endpoints
    )
    return canonical_edges.toDF("source", "target").distinct()


def _select_representatives(graph: DataFrame, seed: int) -> DataFrame:
    hashed_endpoints = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("ticket"),
            F.col(endpoint).alias("holder"),
        )
        for endpoint in ("source", "target")
    ]
    return (
        graph.withColumn("node", F.explode(F.array("source", "target")))
        .groupBy("node")
        .agg(F.min(F.least(*hashed_endpoints))["holder"].alias("leader"))
    )


@stored_result
def breadth_first(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Return every ``node`` reachable from ``roots``, with its BFS ``depth`` and ``parent``.

    The parent is the node's smallest predecessor in the previous level. Each iteration expands
    several levels, then prunes the edges that point to visited nodes.
    """
    spark = edges.sparkSession
    null_parent = F.lit(None).cast(edges.schema["source"].dataType)
    visited = roots.select("node", F.lit(0).alias("depth"), null_parent.alias("parent"))
    edges = edges.select("source", "target").distinct()
    checkpoints = IterationResults()
    output_dir = new_step_folder(spark)
    for depth in count(0, _LEVELS_PER_PASS):
        visited = materialize(visited, output_dir / str(depth))
        frontiers = [visited.filter(F.col("depth") == depth)]
        if frontiers[0].isEmpty():
            return spark.read.schema(visited.schema).parquet(
                output_dir.path, recursiveFileLookup=True
            )
        edges = checkpoints.advance(
            edges.join(visited, F.col("target") == F.col("node"), "anti")
        )
        for next_depth in range(depth + 1, depth + _LEVELS_PER_PASS + 1):
            frontiers.append(
                edges.join(frontiers[-1], F.col("source") == F.col("node"), "left_semi")
                .groupBy(F.col("target").alias("node"))
                .agg(F.lit(next_depth).alias("depth"), F.min("source").alias("parent"))
            )
        nearest = F.min(F.struct("depth", "parent")).alias("nearest")
        visited = reduce(DataFrame.union, frontiers[1:]).groupBy("node").agg(nearest)
        visited = visited.select("node", "nearest.*")


@stored_result
def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` to within a relative error of ``tolerance``.

    ``edges`` has one row per node pair, with a positive ``weight``. Teleportation is uniform over
    all nodes, including from dangling nodes.

    The scores are proportional to the solution of ``x = 1 + M x``, where ``M`` is the transition
    matrix scaled by ``damping``. If no node's residual exceeds ``e``, every node is within a
    factor ``1 +- e`` of that solution, which gives the convergence criterion.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("damping must lie in [0, 1) and tolerance must be positive")
    # Use numeric node IDs because every iteration shuffles them. Materialize to keep them stable.
    node_ids = materialize(
        nodes.select(F.monotonically_increasing_id(), "node").toDF("node", "name")
    )
    transitions = materialize(
        _build_transition_edges(node_ids, materialize(edges), damping)
    )

    ranks = node_ids.select("node", F.lit(1.0).alias("value"))
    checkpoints = IterationResults()
    last_max_residual = math.inf
    while True:
        for _ in range(_STEPS_PER_CHECK):
            ranks = _propagate_ranks(transitions, ranks)
        ranks = checkpoints.advance(ranks)

        delta = F.col("value") - F.col("before")
        residual = F.abs(delta) - _SUM_TOLERANCE * F.col("value")
        max_residual, mean_delta, total = ranks.agg(
            F.max(residual), F.avg(delta), F.sum("value")
        ).first()
        if max_residual is None or max_residual <= tolerance / (2 + tolerance):
            scores = ranks.join(node_ids, "node").select("name", F.col("value") / total)
            return scores.toDF("node", "score")
        # Much of the error is in the overall scale, so rescale while that speeds up convergence.
        if max_residual < damping * last_max_residual:
            ranks = ranks.withColumn("value", F.col("value") / (1 - mean_delta))
            last_max_residual = max_residual


def _build_transition_edges(
    node_ids: DataFrame, edges: DataFrame, damping: float
) -> DataFrame:
    """Map edges to numeric node IDs, with the damped transition probability in ``passed``."""
    out_weights = edges.groupBy(F.col("source").alias("name")).agg(F.sum("weight"))
    sources = out_weights.join(node_ids, "name").toDF("source", "leaving", "from")
    transitions = join_on_key(edges, sources, ["source"], "inner")
    transitions = transitions.join(node_ids.toDF("to", "target"), "target")
    transitions = transitions.select(
        "from", "to", damping * F.col("weight") / F.col("leaving")
    )
    # Zero-weight self-loops keep every node in each iteration's result.
    return transitions.union(node_ids.select("node", "node", F.lit(0.0))).toDF(
        "source", "target", "passed"
    )


def _propagate_ranks(transitions: DataFrame, ranks: DataFrame) -> DataFrame:
    """Run one iteration of ``x = 1 + M x``, keeping each node's previous value in ``before``."""
    source_ranks = ranks.selectExpr("node AS source", "value AS sent")
    return (
        join_on_key(transitions, source_ranks, ["source"], "inner")
        .groupBy(F.expr("target AS node"))
        .agg(
            F.expr("1 + sum(sent * passed) AS value"),
            F.expr("max(sent) FILTER (WHERE source = target) AS before"),
        )
    )
