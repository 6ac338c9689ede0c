"""Import hourly folders written by an external program, and reconcile their line counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.times import format_hour
from shoplake.operators.merge import has_non_null_key
from shoplake.operators.skew import join_on_key
from shoplake.plans.common import union_by_name
from shoplake.plans.warehouse.refresh import deduplicate, refresh
from shoplake.plans.warehouse.store import Warehouse
from shoplake.schemas import ENTITIES, INVENTORY, SALES, Entity
from shoplake.sources.plain_folders import PlainFolders
from shoplake.sources.scratch import materialize
from shoplake.sources.tables import literal_table

_UNITS_COLUMN_BY_ENTITY = {SALES: "quantity", INVENTORY: "stock_count"}


def import_folders(
    folders: PlainFolders, warehouse: Warehouse, run_id: str = ""
) -> DataFrame:
    """Refresh the warehouse from the folders, and return a reconciliation report per folder.

    Of a folder's ``lines_read``, those that are the latest for their key count as either matched
    or inserted, and ``units`` sums their quantities. ``table_rows`` is the post-merge row count.
    """
    folders.root.require()
    report = materialize(
        union_by_name(
            _reconcile_import(folders, warehouse, entity) for entity in ENTITIES
        )
    )
    refresh(folders, warehouse, run_id=run_id)
    row_counts = [
        (entity.tag, warehouse.read(entity.table).count()) for entity in ENTITIES
    ]
    schema = {"entity": "string", "table_rows": "bigint"}
    return report.join(
        F.broadcast(literal_table(folders.root.spark, row_counts, schema)), "entity"
    )


def _reconcile_import(
    folders: PlainFolders, warehouse: Warehouse, entity: Entity
) -> DataFrame:
    lines = folders.read(entity)
    stored_keys = (
        warehouse.read(entity.table)
        .select(*entity.key)
        .filter(has_non_null_key(entity.key))
    )
    key_lookup = stored_keys.distinct().withColumn("matched", F.lit(True))
    units = (
        F.col(_UNITS_COLUMN_BY_ENTITY[entity])
        if entity in _UNITS_COLUMN_BY_ENTITY
        else F.lit(None).cast("bigint")
    )
    merge_counts = (
        join_on_key(deduplicate(lines, entity), key_lookup, entity.key, "left")
        .groupBy(format_hour(F.col("ingest_ts")).alias("ingest_hour"))
        .agg(
            F.count("matched").alias("lines_matched"),
            F.count_if(F.isnull("matched")).alias("lines_inserted"),
            F.sum(units).alias("units"),
        )
    )
    read_counts = lines.groupBy("ingest_hour").agg(F.count("*").alias("lines_read"))
    report = read_counts.join(merge_counts, "ingest_hour", "left").fillna(
        0, ["lines_matched", "lines_inserted"]
    )
    return report.select(F.lit(entity.tag).alias("entity"), "*")
