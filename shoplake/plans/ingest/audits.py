"""Data quality audits of raw zone records, to run before relying on a merge."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.evaluation import once
from shoplake.functions.log_fields import ingest_date
from shoplake.functions.times import micros_between, parse_moment
from shoplake.operators.merge import has_non_null_key
from shoplake.plans.common import union_by_name
from shoplake.schemas import ENTITIES, Entity
from shoplake.sources.raw_zone import RawZone

# Arrival lag buckets, mapped to their exclusive upper bounds in seconds.
LAG_BUCKETS = {"early": 0, "seconds": 60, "minutes": 3_600, "hours": 86_400}


def count_landed_per_hour(raw_zone: RawZone) -> DataFrame:
    """Count records and distinct ids per entity and hour, to reconcile the raw zone with the topic."""
    ids = union_by_name(
        raw_zone.read(entity).select(
            F.lit(entity.tag).alias("entity"),
            "ingest_hour",
            F.col(entity.id_column).alias("id"),
        )
        for entity in ENTITIES
    )
    return ids.groupBy("entity", "ingest_hour").agg(
        F.count("*").alias("records"), F.count_distinct("id").alias("distinct_ids")
    )


def audit_duplicate_keys(records: DataFrame, entity: Entity) -> DataFrame:
    """Return a one-row summary of duplicate, conflicting and null keys in the raw records."""
    per_key = (
        records.groupBy(*entity.columns)
        .count()
        .groupBy(*entity.key)
        .agg(F.sum("count").alias("copies"), F.count("*").alias("variants"))
    )
    row_count = F.col("copies")
    metrics = per_key.agg(
        F.sum(row_count).alias("raw_rows"),
        F.count("*").alias("distinct_keys"),
        F.count_if(row_count > 1).alias("repeated_keys"),
        F.count_if(F.col("variants") > 1).alias("conflicting_keys"),
        F.sum(F.when(~has_non_null_key(entity.key), row_count)).alias("null_key_rows"),
        F.max(row_count).alias("max_copies"),
    )
    return metrics.fillna(0).select(F.lit(entity.tag).alias("entity"), "*")


def count_by_arrival_lag(records: DataFrame, source: str) -> DataFrame:
    """Count records by ingest date and by the bucketed lag between event time and ingest time."""
    lag = F.col("lag")
    bucket = F.when(lag.isNull(), "unreadable")
    for name, upper_bound in LAG_BUCKETS.items():
        bucket = bucket.when(lag < upper_bound, name)
    lag_micros = micros_between(parse_moment("timestamp"), F.col("ingest_ts"))
    return (
        records.withColumn("lag", once(lag_micros / 1e6))
        .withColumns({"source": F.lit(source), "lag_band": bucket.otherwise("days")})
        .groupBy("source", ingest_date(), "lag_band")
        .agg(F.count("*").alias("records"), F.max(lag).alias("max_lag_seconds"))
    )
