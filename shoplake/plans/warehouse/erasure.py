"""Erase users from the raw zone, warehouse and log store so that a refresh cannot restore them.

Data containing their rows is rewritten without them. The originals are marked obsolete, along with
earlier versions and orphaned output from failed writes. The library deletes no files: the rows stay
on disk until the owner purges the folders that ``list_obsolete_folders`` returns for each store.
No other writer may run during an erasure.
"""

from collections import defaultdict
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from shoplake.functions.log_fields import ingest_date
from shoplake.plans.clickstream.store import LogStore
from shoplake.plans.common import run_concurrently, union_by_name
from shoplake.plans.search.index import StoredIndex
from shoplake.plans.warehouse.store import Warehouse
from shoplake.schemas import SALES, USERS, Entity
from shoplake.sources.daily_store import DAY_PARTITION_FIELDS
from shoplake.sources.files import Folder
from shoplake.sources.raw_zone import RawZone, extract_folder_name
from shoplake.sources.scratch import materialize_lookup, materialize
from shoplake.sources.versioned import VersionedTable

ENTITIES_WITH_USER_ID = (SALES, USERS)

_LOCATION_COLUMNS = ["table_name", "ingest_date"]


def erase_users(
    users: DataFrame,
    request: Folder,
    zone: RawZone,
    warehouse: Warehouse,
    logs: LogStore,
    index: StoredIndex | None = None,
) -> DataFrame:
    """Remove every row whose ``user_id`` is in ``users``, and return a report per store and day.

    The IDs are first saved to the ``request`` folder. A rerun with that folder erases the saved
    users, even if ``users`` was derived from rows that no longer exist. IDs must match exactly, and
    nulls are ignored. Days and tables without matching rows are not rewritten.
    """
    request_table = VersionedTable(request, {"user_id": "string"})
    request_table.overwrite(
        users.select("user_id").dropna().distinct(), label="requested"
    )
    erased = materialize_lookup(request_table.read())

    before = materialize(
        _count_and_locate(_read_all_stores(zone, warehouse, logs), erased)
    )
    stats_by_table = defaultdict(list)
    for stats in before.collect():
        stats_by_table[stats.table_name].append(stats)

    # Erase the raw zone first, or a refresh after an interrupted run could reload erased rows.
    raw_tasks = [
        partial(_erase_from_raw_zone, zone, e, erased, stats_by_table[f"raw_{e.table}"])
        for e in ENTITIES_WITH_USER_ID
    ]
    log_task = partial(
        _erase_from_logs, logs, index, erased, stats_by_table["site_logs"]
    )
    run_concurrently(request.spark, [*raw_tasks, log_task])
    warehouse_tasks = [
        partial(
            _erase_from_warehouse,
            warehouse,
            entity,
            erased,
            stats_by_table[f"warehouse_{entity.table}"],
        )
        for entity in ENTITIES_WITH_USER_ID
    ]
    run_concurrently(request.spark, warehouse_tasks)

    after = (
        _read_all_stores(zone, warehouse, logs)
        .groupBy(*_LOCATION_COLUMNS)
        .agg(F.count("*").alias("rows_after"))
    )
    report = before.join(
        after,
        [before[name].eqNullSafe(after[name]) for name in _LOCATION_COLUMNS],
        "left",
    )
    columns = (
        *(before[name] for name in _LOCATION_COLUMNS),
        "rows_before",
        "rows_after",
        "users_erased",
    )
    return report.select(*columns).fillna(0, "rows_after")


def _read_all_stores(zone: RawZone, warehouse: Warehouse, logs: LogStore) -> DataFrame:
    """Return each row's user ID, store, ingest date and ``part`` (raw folder or log dataset)."""
    stores = {
        "site_logs": logs.read()
        .select("user_id", *DAY_PARTITION_FIELDS)
        .withColumnRenamed("dataset", "part")
    }
    folder = extract_folder_name(F.input_file_name()).alias("part")
    for entity in ENTITIES_WITH_USER_ID:
        stores[f"raw_{entity.table}"] = zone.read(entity).select(
            "user_id", ingest_date(), folder
        )
        stores[f"warehouse_{entity.table}"] = warehouse.read(entity.table).select(
            "user_id"
        )
    return union_by_name(
        df.withColumn("table_name", F.lit(name)) for name, df in stores.items()
    )


def _count_and_locate(df: DataFrame, erased: DataFrame) -> DataFrame:
    """Count total rows and users to erase per store and day, and locate those users.

    ``parts`` lists all of the day's partitions, and ``parts_hit`` those containing a user to erase.
    """
    flagged = df.join(
        erased.withColumn("erased_id", F.col("user_id")), "user_id", "left"
    )
    row_counts = flagged.groupBy(*_LOCATION_COLUMNS, "part", "erased_id").count()
    return row_counts.groupBy(*_LOCATION_COLUMNS).agg(
        F.sum("count").alias("rows_before"),
        F.count_distinct("erased_id").alias("users_erased"),
        F.collect_set("part").alias("parts"),
        F.collect_set(F.when(F.isnotnull("erased_id"), F.col("part"))).alias(
            "parts_hit"
        ),
    )


def _erase_from_raw_zone(
    zone: RawZone, entity: Entity, erased: DataFrame, found: list[Row]
) -> None:
    """Rewrite affected folders, copying retained lines as text so that no record is altered."""
    user_id = F.from_json("value", "user_id string")["user_id"]
    folders = zone.folders(entity)
    affected_names = {name for stats in found for name in stats.parts_hit}
    # A malformed line parses with a null date and user, but its text may still contain a user ID.
    malformed_names = {
        name for stats in found if stats.ingest_date is None for name in stats.parts
    } - affected_names
    if candidate_folders := [
        folder for folder in folders if folder.name in malformed_names
    ]:
        lines = zone.lines(entity, candidate_folders).withColumn("user_id", user_id)
        matched_folders = lines.join(erased, "user_id").select("folder").distinct()
        affected_names |= {row.folder for row in matched_folders.collect()}
    if affected_folders := [
        folder for folder in folders if folder.name in affected_names
    ]:
        lines = zone.lines(entity, affected_folders).withColumn("user_id", user_id)
        retained_lines = lines.join(erased, "user_id", "left_anti")
        zone.rewrite(
            entity, affected_folders, retained_lines.hint("rebalance", "ingest_period")
        )
    zone.retire_leftovers(entity)


def _erase_from_warehouse(
    warehouse: Warehouse, entity: Entity, erased: DataFrame, found: list[Row]
) -> None:
    warehouse.fold_changes(entity)
    table = warehouse.tables[entity.table]
    if any(stats.users_erased for stats in found):
        table.overwrite(table.read().join(erased, "user_id", "left_anti"))
    table.release_history(versions_kept=1)


def _erase_from_logs(
    logs: LogStore, index: StoredIndex | None, erased: DataFrame, found: list[Row]
) -> None:
    affected_keys = {
        (dataset, stats.ingest_date) for stats in found for dataset in stats.parts_hit
    }
    partitions = [
        partition for partition in logs.days() if partition.key in affected_keys
    ]
    if index:
        index.drop(lambda partition: partition.key in affected_keys)
    logs.replace(partitions, logs.read(partitions).join(erased, "user_id", "left_anti"))
    if index:
        index.catch_up(logs)
