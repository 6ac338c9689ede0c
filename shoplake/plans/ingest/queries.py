"""Entry points that run the ingest plans on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shoplake.plans.common import union_by_name
from shoplake.plans.ingest import audits, envelopes, publishing
from shoplake.schemas import ENTITIES, SALES, Entity
from shoplake.sources.raw_zone import RawZone
from shoplake.sources.scratch import cached, materialize, new_scratch_folder
from shoplake.sources.tables import read_table
from shoplake.sources.topics import FolderBroker


def envelope_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid business messages with their rejection reason."""
    decoded = envelopes.decode(read_table(spark, data_dir, "shop_messages"))
    return materialize(
        envelopes.get_rejected_messages(decoded),
        new_scratch_folder(spark, "quarantine"),
    )


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the payload fields and types that producers send, including undeclared ones."""
    return envelopes.detect_schema_drift(read_table(spark, data_dir, "shop_messages"))


def publish_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the raw zone and the stored logs to their topics, and read the messages back."""
    broker = FolderBroker(new_scratch_folder(spark, "topics"))
    records = {
        entity: read_table(spark, data_dir, f"raw_{entity.table}")
        for entity in ENTITIES
    }
    publishing.publish(broker, records, read_table(spark, data_dir, "site_logs"))
    return publishing.annotate_messages(broker.published())


def raw_zone_hour_scan(
    spark: SparkSession,
    data_dir: str,
    entity: Entity = SALES,
    first_hour: str = "2024050120",
    last_hour: str = "2024050207",
) -> DataFrame:
    """Write one entity to hourly partitions and read back a range of hours, as in a backfill."""
    zone = RawZone(new_scratch_folder(spark, "raw"))
    decoded = envelopes.decode(read_table(spark, data_dir, "shop_messages"))
    with cached(envelopes.get_valid_records(decoded, [entity])) as records:
        zone.land(records, batch_id=0)
    return zone.read(entity, first_hour, last_hour).select(
        "ingest_hour", *entity.columns
    )


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate keys, conflicting versions and null keys in the raw zone."""
    return union_by_name(
        audits.audit_duplicate_keys(
            read_table(spark, data_dir, f"raw_{entity.table}"), entity
        )
        for entity in ENTITIES
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival lag by source and ingest date."""
    sources = {"sales": "raw_sales", "inventory": "raw_inventory", "logs": "site_logs"}
    return union_by_name(
        audits.count_by_arrival_lag(read_table(spark, data_dir, table), source)
        for source, table in sources.items()
    )
