"""Back up the log store to another store, and restore daily partitions from it.

Both operations copy only the logs missing from the target, so they are safe to interrupt and rerun.
"""

from datetime import date
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplake.plans.clickstream.store import LogStore
from shoplake.sources.daily_store import DAY_PARTITION_FIELDS

_RESTORED_BATCH_PREFIX = "restored"


def back_up(
    store: LogStore,
    backup: LogStore,
    start_date: date = date.min,
    end_date: date = date.max,
) -> None:
    """Back up all logs ingested from ``start_date`` to ``end_date``, inclusive."""
    _copy_missing_logs(store, backup, start_date, end_date, "saved")


def restore(
    backup: LogStore, store: LogStore, start_date: date, end_date: date
) -> None:
    """Restore logs from ``start_date`` to ``end_date``, inclusive; existing logs are unchanged."""
    _copy_missing_logs(backup, store, start_date, end_date, _RESTORED_BATCH_PREFIX)


def was_restored() -> Column:
    """Flag logs that were restored from a backup; requires the ``batch_id`` column."""
    return F.col("batch_id").startswith(_RESTORED_BATCH_PREFIX).alias("restored")


def _copy_missing_logs(
    source: LogStore,
    target: LogStore,
    start_date: date,
    end_date: date,
    batch_prefix: str,
) -> None:
    source.root.require()
    source_path, target_path = (
        f"{store.root.hadoop()[1].toString()}/" for store in (source, target)
    )
    if source_path.startswith(target_path) or target_path.startswith(source_path):
        raise ValueError("a backup must lie apart from its store")
    source_partitions = {
        day.key: day
        for day in source.days()
        if start_date <= day.ingest_date <= end_date
    }
    existing_logs = target.read(
        day for day in target.days() if day.key in source_partitions
    )
    missing_logs = source.read(source_partitions.values()).join(
        existing_logs, [*DAY_PARTITION_FIELDS, "log_id"], "left_anti"
    )
    target.append(missing_logs, f"{batch_prefix}-{uuid4().hex[:12]}")
