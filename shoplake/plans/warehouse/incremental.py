"""Incremental refresh, whose cost scales with new data rather than the full history."""

from collections.abc import Sequence
from contextlib import nullcontext
from functools import partial
from itertools import dropwhile

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.times import week_start
from shoplake.operators.merge import deduplicate_by_key
from shoplake.plans.common import run_concurrently, union_by_name
from shoplake.plans.warehouse.store import PROVENANCE_FIELDS, Warehouse
from shoplake.plans.warehouse.summaries import SUMMARIES, Summary
from shoplake.schemas import ENTITIES, Entity
from shoplake.sources.raw_zone import RawFolder, RawZone
from shoplake.sources.scratch import cached
from shoplake.sources.versioned import Version, VersionedTable

_NUM_HASH_PARTITIONS = 16


def get_partition_expr(entity: Entity) -> Column:
    """Return the partition expression: the week if the key has a time column, else a hash bucket."""
    if entity.time_column not in entity.key:
        return F.pmod(F.xxhash64(entity.id_column), F.lit(_NUM_HASH_PARTITIONS))
    event_date = F.regexp_extract(
        entity.time_column, r"\A20\d\d-\d\d-\d\d", 0
    ).try_cast("date")
    return F.coalesce(week_start(event_date).cast("string"), F.lit("undated"))


def load_new_records(
    zone: RawZone, warehouse: Warehouse, entity: Entity
) -> list[RawFolder]:
    """Upsert records from the folders added since the last load, and return those folders.

    Each load ends by writing a manifest of the folders it covered. Compacting those does not
    trigger a reload, but a compacted day is read if it contains records that were never loaded.

    The table keeps the most recently ingested row per key. Null keys compare equal, so loads are
    idempotent and order-independent.
    """

    def merge_latest(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return deduplicate_by_key(
            union_by_name([existing, updates]),
            entity.key,
            [*PROVENANCE_FIELDS, *entity.values],
        )

    manifest_folder = warehouse.root / "loaded" / entity.table
    last_manifest = max(manifest_folder.glob("load-*"), default="")
    loaded_names = (
        set(manifest_folder.read_text(last_manifest).split())
        if last_manifest
        else set()
    )
    folders = zone.folders(entity)
    if new_folders := zone.unread(entity, folders, loaded_names):
        warehouse.fold_changes(entity)
        table = warehouse.tables[entity.table]
        updates = zone.records(entity, new_folders)
        # A partitioned table reads the updates twice. Cache on disk so a backlog uses no memory.
        with (
            cached(updates, StorageLevel.DISK_ONLY)
            if table.is_divided()
            else nullcontext()
        ):
            table.update(updates, merge_latest, get_partition_expr(entity))
        load_number = int(last_manifest.removeprefix("load-") or 0) + 1
        manifest_folder.write_text(
            f"load-{load_number:08d}", "\n".join(folder.name for folder in folders)
        )
    return new_folders


def update_summary(warehouse: Warehouse, summary: Summary) -> None:
    """Aggregate the merged table, reading only the folders added since the last update.

    Table folders are immutable, so a folder's subtotals are reused until it is superseded.
    """
    table = warehouse.tables[summary.entity.table]
    if not table.versions():
        warehouse.tables[summary.table].overwrite(summary.of(table.read()))
        return
    subtotals = VersionedTable(
        warehouse.root / "subtotals" / summary.table,
        {**summary.fields, "folder": "string"},
    )
    label = _make_version_label(table.versions()[-1])
    if not subtotals.last_written_as(label):
        current_folders = set(table.current_folders().values())
        aggregated_versions = _get_aggregated_versions(table, subtotals)
        aggregated_folders = {
            folder
            for folder in current_folders
            if folder.partition("/")[0] in aggregated_versions
        }
        reused_subtotals = subtotals.read().filter(
            F.col("folder").isin(aggregated_folders)
        )
        new_subtotals = summary.of(
            table.read_folders(current_folders - aggregated_folders, "folder"), "folder"
        )
        subtotals.overwrite(reused_subtotals.unionByName(new_subtotals), label)
        subtotals.release_history()
    warehouse.tables[summary.table].overwrite(
        summary.of_subtotals(subtotals.read()), label
    )


def _make_version_label(version: Version) -> str:
    return f"of-{version.name}"


def _get_aggregated_versions(
    table: VersionedTable, subtotals: VersionedTable
) -> set[str]:
    """Return version names through the last aggregated one, or an empty set if it has expired."""
    last_label = {version.label for version in subtotals.versions()[-1:]}
    newest_first = reversed(table.versions())
    aggregated_versions = dropwhile(
        lambda version: _make_version_label(version) not in last_label, newest_first
    )
    return {version.name for version in aggregated_versions}


def refresh_incrementally(
    zone: RawZone, warehouse: Warehouse, entities: Sequence[Entity] = ENTITIES
) -> None:
    """Load new records and update the summaries from the merged tables.

    Safe to rerun after an interruption at any point. The result matches a single full load.
    """

    def refresh_entity(entity: Entity) -> None:
        load_new_records(zone, warehouse, entity)
        for summary in SUMMARIES:
            if summary.entity == entity:
                update_summary(warehouse, summary)

    zone.root.require()
    warehouse.create_tables()
    run_concurrently(
        warehouse.root.spark, [partial(refresh_entity, entity) for entity in entities]
    )
