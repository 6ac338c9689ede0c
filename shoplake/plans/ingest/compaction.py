"""Compact the small files written by the streaming job into a few files per day."""

import math
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.log_fields import ingest_date
from shoplake.schemas import SALES, Entity
from shoplake.sources.layout import repartition_for_write
from shoplake.sources.raw_zone import DAY, RawFolder, RawZone
from shoplake.sources.tables import literal_table

TARGET_FILE_BYTES = 256 * 1024 * 1024

_PARTITION_DAY_PATTERN = (
    r"/ingest_(?:hour|period)=(\d{8})\d*/(?:batch_id=[^/]+/)?[^/]+$"
)


class DailyFileStats(NamedTuple):
    """Raw zone file count and total size in bytes for one entity and ingest day."""

    files: int
    size: int


def _list_daily_folders(zone: RawZone, entity: Entity) -> list[RawFolder]:
    """List folders that span at most one day. Monthly folders are already large enough."""
    return [folder for folder in zone.folders(entity) if len(folder.period) >= DAY]


def get_file_stats_by_day(
    zone: RawZone, entity: Entity, folders: list[RawFolder] | None = None
) -> dict[str, DailyFileStats]:
    """Return file count and total size per day (yyyyMMdd) without reading file contents."""
    folders = _list_daily_folders(zone, entity) if folders is None else folders
    if not folders:
        return {}
    files = zone.root.spark.read.format("binaryFile").load(zone.paths(entity, folders))
    files_by_day = files.groupBy(F.regexp_extract("path", _PARTITION_DAY_PATTERN, 1))
    totals = files_by_day.agg(F.count("*"), F.sum("length")).collect()
    return {day: DailyFileStats(file_count, size) for day, file_count, size in totals}


def compact(
    zone: RawZone, entity: Entity, target_bytes: int = TARGET_FILE_BYTES
) -> dict[str, DailyFileStats]:
    """Compact days with too many files for their size and return their pre-compaction stats.

    Lines are copied as raw text, so records are never altered. The new files are swapped in
    atomically at the end, so an interrupted run has no effect. Folders that land during a run are
    left for the next one.
    """
    folders = _list_daily_folders(zone, entity)
    stats = get_file_stats_by_day(zone, entity, folders)
    target_counts = {
        day: math.ceil(stat.size / target_bytes) for day, stat in stats.items()
    }
    plan = {
        day: count
        for day, count in target_counts.items()
        if 0 < count < stats[day].files
    }
    if not plan:
        return {}

    source_folders = [folder for folder in folders if folder.period[:DAY] in plan]
    min_tasks = math.ceil(sum(stats[day].size for day in plan) / target_bytes)
    num_tasks = max(min_tasks, zone.root.spark.sparkContext.defaultParallelism)
    lines = zone.lines(entity, source_folders)
    row_hash = F.xxhash64("value", "block")
    repartitioned = repartition_for_write(
        lines, F.col("ingest_period"), plan, row_hash, num_tasks
    )
    zone.rewrite(entity, source_folders, repartitioned)
    return {day: stats[day] for day in sorted(plan)}


def compact_and_report(
    zone: RawZone, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact sales and report daily file counts with post-compaction control totals."""
    replaced_stats = compact(zone, SALES, target_bytes)
    after = get_file_stats_by_day(zone, SALES)
    before = after | replaced_stats
    file_counts = literal_table(
        zone.root.spark,
        [
            (str(date.fromisoformat(day)), before[day].files, after[day].files)
            for day in before
        ],
        {"ingest_date": "date", "files_before": "bigint", "files_after": "bigint"},
    )
    sales_by_day = zone.read(SALES).groupBy(ingest_date())
    return sales_by_day.agg(
        F.count("*").alias("records"),
        F.count_distinct("sale_id").alias("distinct_sale_ids"),
        F.sum("quantity").alias("units"),
    ).join(file_counts, "ingest_date", "left")
