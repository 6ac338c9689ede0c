"""Parse clickstream logs, store them partitioned by ingest date, and apply retention."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.evaluation import once
from shoplake.functions.json_text import parse_json_object
from shoplake.functions.log_fields import ingest_date, latitude, longitude, region
from shoplake.plans.common import union_by_name
from shoplake.plans.search.index import StoredIndex
from shoplake.schemas import LOG_FIELDS, LOG_MESSAGE_FIELDS, Fields, to_struct_ddl
from shoplake.sources.daily_store import DailyStore, StoredDay
from shoplake.sources.files import Folder
from shoplake.sources.layout import BatchId
from shoplake.sources.scratch import materialize
from shoplake.sources.tables import empty_table, literal_table

STORED_LOG_FIELDS: Fields = {
    **LOG_MESSAGE_FIELDS,
    "parsed_ok": "boolean",
    **LOG_FIELDS,
    "latitude": "double",
    "longitude": "double",
    "region": "string",
}


def parse_logs(messages: DataFrame, fields: Iterable[str] = LOG_FIELDS) -> DataFrame:
    """Add ``parsed_ok`` and the log fields parsed from the raw ``message``. No rows are dropped."""
    schema_ddl = to_struct_ddl({name: LOG_FIELDS[name] for name in fields})
    parsed = messages.withColumn(
        "log", once(parse_json_object(F.col("message"), schema_ddl))
    )
    return parsed.select(
        *messages.columns, F.col("log").isNotNull().alias("parsed_ok"), "log.*"
    )


class LogStore(DailyStore):
    def __init__(self, root: Folder):
        super().__init__(root, STORED_LOG_FIELDS)

    def append(self, df: DataFrame, batch_id: BatchId) -> None:
        """Store parsed logs under their ``dataset``, adding coordinates and region."""
        geo_columns = {
            "latitude": latitude(),
            "longitude": longitude(),
            "region": region(),
        }
        logs = union_by_name([df, empty_table(df.sparkSession, self.fields)])
        super().append(
            logs.withColumns({**geo_columns, "ingest_date": ingest_date()}), batch_id
        )

    def load(self, df: DataFrame, batch_id: BatchId) -> None:
        """Append a multi-day archive, rebalancing by partition to avoid small files."""
        dated_logs = df.withColumn("ingest_date", ingest_date())
        self.append(dated_logs.hint("rebalance", "dataset", "ingest_date"), batch_id)

    def expire(
        self,
        prefix: str,
        max_age_days: int,
        as_of: date,
        index: StoredIndex | None = None,
    ) -> list[StoredDay]:
        """Drop partitions older than ``max_age_days`` from datasets that start with ``prefix``.

        They are also removed from ``index``, if given. The prefix is literal and case-sensitive.
        Return the list of dropped partitions, which may be empty.
        """
        if max_age_days < 0:
            raise ValueError("max_age_days must not be negative")
        cutoff_date = as_of - timedelta(days=max_age_days)

        def has_expired(partition: StoredDay) -> bool:
            return (
                partition.dataset.startswith(prefix)
                and partition.ingest_date < cutoff_date
            )

        expired = list(filter(has_expired, self.days()))
        self.drop(expired)
        if index:
            index.drop(has_expired)
        return expired


def apply_retention(
    store: LogStore, prefix: str, max_age_days: int, as_of: date
) -> DataFrame:
    """Expire old partitions and report log counts per dataset and day, before and after."""
    partition_fields = {"dataset": "string", "ingest_date": "date"}

    def count_by_partition(count_column: str) -> DataFrame:
        return (
            store.read()
            .groupBy(*partition_fields)
            .agg(F.count("*").alias(count_column))
        )

    counts_before = materialize(count_by_partition("logs_before"))
    dropped = store.expire(prefix, max_age_days, as_of)
    expired = literal_table(
        store.root.spark,
        [
            (partition.dataset, partition.ingest_date.isoformat(), True)
            for partition in dropped
        ],
        {**partition_fields, "expired": "boolean"},
    )
    return (
        counts_before.join(expired, list(partition_fields), "left")
        .join(count_by_partition("logs_after"), list(partition_fields), "left")
        .fillna({"expired": False, "logs_after": 0})
        .select(*partition_fields, "expired", "logs_before", "logs_after")
    )
