"""Register the five warehouse tables in a Spark catalog for other sessions and SQL tools."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from shoplake.plans.warehouse.refresh import deduplicate
from shoplake.plans.warehouse.store import TABLE_FIELDS, Warehouse
from shoplake.plans.warehouse.summaries import SUMMARIES
from shoplake.schemas import ENTITIES, to_schema_ddl
from shoplake.sources.raw_zone import RawZone


def _create_table(
    spark: SparkSession, database: str, name: str, using_clause: str
) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    schema_ddl = to_schema_ddl(TABLE_FIELDS[name])
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {database}.{name} ({schema_ddl}) USING {using_clause}"
    )


def publish(warehouse: Warehouse, database: str) -> None:
    """Point external Parquet tables in ``database`` at the warehouse's current versions.

    Call this after each refresh. No data is copied, and running queries keep their version.
    """
    spark = warehouse.root.spark
    warehouse.create_tables()
    for entity in ENTITIES:
        warehouse.fold_changes(entity)
    for name, table in warehouse.tables.items():
        if not table.versions():
            table.overwrite(table.read())
        folders = sorted(table.current_folders().values())
        glob_pattern = folders[0] if len(folders) == 1 else f"{{{','.join(folders)}}}"
        location = repr((table.folder / glob_pattern).hadoop()[1].toString())
        _create_table(spark, database, name, f"parquet LOCATION {location}")
        spark.sql(f"ALTER TABLE {database}.{name} SET LOCATION {location}")


def create_tables(spark: SparkSession, database: str, provider: str) -> None:
    """Create any warehouse tables missing from ``database``, using the ``provider`` format."""
    for name in TABLE_FIELDS:
        _create_table(spark, database, name, provider)


def refresh_in_place(zone: RawZone, database: str, provider: str) -> None:
    """Run the daily refresh on a table format with native ``MERGE``, such as Iceberg or Delta.

    The format's connector must be configured in the session, and also handles versioning.
    """
    zone.root.require()
    create_tables(zone.root.spark, database, provider)
    for entity in ENTITIES:
        merge_condition = " AND ".join(
            f"{entity.table}.{name} = landed.{name}" for name in entity.key
        )
        updates = (
            deduplicate(zone.read(entity), entity)
            .select(*entity.columns)
            .alias("landed")
        )
        merge = updates.mergeInto(f"{database}.{entity.table}", F.expr(merge_condition))
        merge.whenMatched().updateAll().whenNotMatched().insertAll().merge()
    for summary in SUMMARIES:
        totals = summary.of(zone.read(summary.entity))
        totals.writeTo(f"{database}.{summary.table}").overwrite(F.lit(True))
