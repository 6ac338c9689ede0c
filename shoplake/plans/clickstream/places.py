"""Geospatial analysis of visitor locations."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions import log_fields as log
from shoplake.functions.evaluation import once
from shoplake.operators.graph import connected_components
from shoplake.operators.ranking import top_n_per_group, uniform_sample
from shoplake.sources.scratch import materialize

_FORWARD_NEIGHBOURS = ((0, 1), (1, -1), (1, 0), (1, 1))


def with_coordinates(logs: DataFrame) -> DataFrame:
    """Add ``lat`` and ``lon``, dropping logs without numeric coordinates. Ranges are not checked."""
    point = F.struct(log.latitude().alias("lat"), log.longitude().alias("lon"))
    parsed = logs.withColumn("point", once(point)).select(*logs.columns, "point.*")
    return parsed.dropna(subset=["lat", "lon"])


def filter_valid_coordinates(logs: DataFrame) -> DataFrame:
    """Return the logs whose latitude and longitude are within the valid ranges."""
    return with_coordinates(logs).filter((F.abs("lat") <= 90) & (F.abs("lon") <= 180))


def searcher_points(
    logs: DataFrame,
    keywords: Iterable[str] = log.KEYWORDS,
    browsers: Iterable[str] = log.BROWSERS,
) -> DataFrame:
    """Return log coordinates for every matching search keyword and browser pair in a single scan."""
    matches = logs.withColumn(
        "keyword", F.explode(log.matching(keywords, log.searched_for))
    )
    matches = matches.withColumn(
        "browser", F.explode(log.matching(browsers, log.uses_browser))
    )
    return with_coordinates(matches).select(
        "keyword", "browser", "log_id", "lat", "lon"
    )


def _cell(cells_per_degree: Column | int) -> list[Column]:
    return [
        F.floor(F.col(axis) * cells_per_degree).cast("int").alias(f"{axis}_cell")
        for axis in ("lat", "lon")
    ]


def aggregate_by_grid_cell(
    logs: DataFrame, zoom_levels: Iterable[int] = (1, 4, 16)
) -> DataFrame:
    """Count points, visitors and searches per grid cell. Zoom levels are in cells per degree."""
    return (
        filter_valid_coordinates(logs)
        .withColumn("cells_per_degree", F.explode(F.lit(list(zoom_levels))))
        .groupBy("cells_per_degree", *_cell(F.col("cells_per_degree")))
        .agg(
            F.count("*").alias("points"),
            F.count_distinct("user_id").alias("visitors"),
            F.count_if(log.is_event("search")).alias("searches"),
        )
    )


def sample_points(logs: DataFrame, sample_size: int = 10_000) -> DataFrame:
    """Return a deterministic uniform sample of points across all days, sized for map rendering."""
    points = filter_valid_coordinates(logs).select(
        "log_id", log.ingest_date(), "event", "lat", "lon"
    )
    return uniform_sample(points, "log_id", sample_size)


def find_hotspots(
    logs: DataFrame, cells_per_degree: int = 8, min_points: int = 5
) -> DataFrame:
    """Cluster dense cells that share an edge or corner, labelling each cluster by its minimum cell."""
    dense_cells = materialize(
        filter_valid_coordinates(logs)
        .groupBy(F.struct(*_cell(cells_per_degree)).alias("node"))
        .agg(F.count("*").alias("points"))
        .filter(F.col("points") >= min_points)
    )
    neighbours = [
        F.struct(
            (F.col("node.lat_cell") + lat_offset).alias("lat_cell"),
            (F.col("node.lon_cell") + lon_offset).alias("lon_cell"),
        )
        for lat_offset, lon_offset in _FORWARD_NEIGHBOURS
    ]
    edges = (
        dense_cells.select("node", F.explode(F.array(*neighbours)))
        .toDF("source", "target")
        .join(dense_cells.select(F.col("node").alias("target")), "target", "left_semi")
    )
    return (
        dense_cells.join(connected_components(edges), "node", "left")
        .groupBy(F.coalesce("component", "node"))
        .agg(
            F.min("node").alias("least"),
            F.count("*").alias("cell_count"),
            F.sum("points").alias("points"),
        )
        .select("least.*", "cell_count", "points")
    )


def top_keywords_by_region(logs: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the most searched keywords per region, with their share of the region's searches."""
    search_counts = (
        logs.filter(
            log.is_event("search")
            & (F.size("location") >= 3)
            & (log.normalized_keyword() != "")
        )
        .groupBy(
            log.region().alias("region"), log.normalized_keyword().alias("keyword")
        )
        .agg(F.count("*").alias("searches"))
    )
    region_totals = search_counts.groupBy("region").agg(
        F.sum("searches").alias("total")
    )
    return (
        top_n_per_group(
            search_counts,
            ["region"],
            [F.desc("searches"), "keyword"],
            top_n,
            "keyword_rank",
        )
        .join(region_totals, "region")
        .withColumn("share", F.col("searches") / F.col("total"))
        .select("region", "keyword_rank", "keyword", "searches", "share")
    )
