"""Site navigation graph, with pages as nodes and page transitions as edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators import graph
from shoplake.operators.skew import with_share
from shoplake.sources.tables import literal_table


def explode_page_views(logs: DataFrame) -> DataFrame:
    """Return one row per ``page`` view, excluding null and empty paths."""
    return logs.select(F.explode("page_views").alias("page")).filter(
        F.col("page") != ""
    )


def moves(logs: DataFrame) -> DataFrame:
    """Return one row per pair of consecutive pages in a log, as ``source`` and ``target``."""
    return (
        logs.select(
            "user_id", "page_views", F.posexplode("page_views").alias("place", "source")
        )
        .select(
            "user_id", "source", F.get("page_views", F.col("place") + 1).alias("target")
        )
        .filter((F.col("source") != "") & (F.col("target") != ""))
    )


def count_page_transitions(logs: DataFrame) -> DataFrame:
    """Count transitions and visitors per page pair, with its share of the source page's transitions."""
    transition_counts = (
        moves(logs)
        .groupBy(F.col("source").alias("from_page"), F.col("target").alias("to_page"))
        .agg(F.count("*").alias("moves"), F.count_distinct("user_id").alias("visitors"))
    )
    return with_share(transition_counts, ["from_page"], "moves")


def compute_page_ranks(logs: DataFrame) -> DataFrame:
    """Compute the PageRank of every page, weighting edges by transition count."""
    pages = explode_page_views(logs).distinct().toDF("node")
    edges = moves(logs).groupBy("source", "target").agg(F.count("*").alias("weight"))
    return graph.page_rank(pages, edges).toDF("page", "score")


def compute_click_depths(logs: DataFrame, start_page: str = "home") -> DataFrame:
    """Return each page's BFS depth from ``start_page`` and its predecessor; null if unreachable."""
    root = literal_table(logs.sparkSession, [(start_page,)], {"node": "string"})
    shortest_paths = graph.breadth_first(moves(logs), root).toDF(
        "page", "depth", "previous_page"
    )
    return explode_page_views(logs).distinct().join(shortest_paths, "page", "left")
