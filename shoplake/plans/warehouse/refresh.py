"""Daily refresh: merge the entire raw zone into the warehouse and rebuild the summaries."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.merge import deduplicate_by_key, join_for_merge, upsert
from shoplake.plans.common import run_concurrently
from shoplake.plans.warehouse.store import Warehouse
from shoplake.plans.warehouse.summaries import SUMMARIES, Summary
from shoplake.schemas import ENTITIES, Entity
from shoplake.sources.plain_folders import PlainFolders
from shoplake.sources.raw_zone import RawZone
from shoplake.sources.scratch import temporary_steps


def deduplicate(df: DataFrame, entity: Entity) -> DataFrame:
    """Return the latest row per key, with its ``ingest_ts`` and the key's row count as ``copies``.

    The latest row is kept because producers correct a record by resending it. Ties are broken by
    the greatest non-key values, so the result is deterministic.
    """
    latest_df = deduplicate_by_key(
        df, entity.key, ["ingest_ts", *entity.values], copies="copies"
    )
    return latest_df.select(*entity.key, *entity.values, "ingest_ts", "copies")


def merge_records(
    warehouse: Warehouse,
    entity: Entity,
    raw_df: DataFrame,
    run_id: str = "",
    null_keys_match: bool = False,
) -> None:
    """Deduplicate raw records and upsert them into the entity's warehouse table."""
    table = warehouse.tables[entity.table]
    if table.last_written_as(run_id):
        return
    warehouse.fold_changes(entity)
    source_df = deduplicate(raw_df, entity).withColumn(
        "message_id", F.lit(None).cast("bigint")
    )
    with temporary_steps():
        merged_df = upsert(
            table.read(), source_df, entity.key, null_keys_match=null_keys_match
        )
        table.overwrite(merged_df, run_id)


def refresh(
    zone: RawZone | PlainFolders,
    warehouse: Warehouse,
    *,
    run_id: str = "",
    null_keys_match: bool = False,
    summarize_merged: bool = False,
) -> None:
    """Refresh all five warehouse tables from the raw zone.

    Writes are atomic per table, but not across tables. A retry with the same ``run_id`` skips
    completed tables. A missing raw zone root raises an error before anything is written.

    By default, records with a null key column are reinserted on every refresh, as with a SQL
    ``MERGE``, and the summaries aggregate all raw records, including duplicates. Set
    ``null_keys_match`` and ``summarize_merged`` to count each record once instead.
    """

    def merge_entity(entity: Entity) -> None:
        merge_records(warehouse, entity, zone.read(entity), run_id, null_keys_match)

    def rebuild_summary(summary: Summary) -> None:
        entity = summary.entity
        source_df = (
            warehouse.read(entity.table) if summarize_merged else zone.read(entity)
        )
        warehouse.tables[summary.table].overwrite(summary.of(source_df), run_id)

    zone.root.require()
    warehouse.create_tables()
    merge_jobs = [partial(merge_entity, entity) for entity in ENTITIES]
    summary_jobs = [partial(rebuild_summary, summary) for summary in SUMMARIES]
    for jobs in (
        [merge_jobs, summary_jobs] if summarize_merged else [merge_jobs + summary_jobs]
    ):
        run_concurrently(warehouse.root.spark, jobs)


def get_pending_changes(
    target_df: DataFrame, raw_df: DataFrame, entity: Entity
) -> DataFrame:
    """Return a merge's inserts and updates with old and new values, excluding no-op updates."""
    old_cols, new_cols = (
        [f"{prefix}_{name}" for name in entity.values] for prefix in ("old", "new")
    )
    is_insert = F.col("in_old").isNull()
    return (
        join_for_merge(target_df, deduplicate(raw_df, entity), entity.key)
        .filter(
            F.col("in_new") & (is_insert | (F.struct(*old_cols) != F.struct(*new_cols)))
        )
        .select(
            F.when(is_insert, "insert").otherwise("update").alias("change_type"),
            *[F.col(f"new_{name}").alias(name) for name in entity.key],
            *old_cols,
            *new_cols,
        )
    )
