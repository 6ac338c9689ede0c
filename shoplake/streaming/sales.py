"""Streaming jobs that process sales and user records without waiting for the daily refresh."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplake.functions.numbers import sales_aggregates
from shoplake.functions.times import hour_start, week_start
from shoplake.operators.merge import upsert_greatest
from shoplake.plans.common import with_event_time
from shoplake.plans.ingest import envelopes
from shoplake.plans.warehouse.store import Warehouse
from shoplake.schemas import SALES, USERS, Entity
from shoplake.sources.files import Folder
from shoplake.sources.layout import BatchOutput
from shoplake.sources.scratch import cached
from shoplake.sources.versioned import VersionedTable
from shoplake.streaming.runner import (
    PROCESSING_TIME_TRIGGER,
    Trigger,
    get_unique_batch_name,
    start_foreach_batch,
    state_settings,
)

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamDeduplicator:
    """Deduplicate an entity stream, emitting each key in the batch where it first appears.

    Duplicates can arrive arbitrarily late, so there is no watermark and keys stay in state
    indefinitely, in RocksDB rather than on the heap.
    """

    def __init__(self, folder: Folder, entity: Entity = SALES):
        self.folder = folder
        self.entity = entity
        self.output = BatchOutput(folder / "output", entity.fields)

    def start(
        self, records: DataFrame, trigger: Trigger = PROCESSING_TIME_TRIGGER
    ) -> StreamingQuery:
        # dropDuplicates would send every duplicate of a key to one task; partial aggregation
        # combines them before the shuffle. current_timestamp() is constant within a micro-batch,
        # including on replay, so a key is new if all its rows have the same batch_time.
        new_records = (
            records.withColumn("batch_time", F.current_timestamp())
            .groupBy(*self.entity.key)
            .agg(
                F.min(F.struct("ingest_ts", *self.entity.values)).alias("earliest"),
                (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
            )
            .filter("is_new")
            .select(*self.entity.key, "earliest.*")
        )
        with state_settings(records.sparkSession, _ROCKSDB_STATE_CONF):
            checkpoint = self.folder / "checkpoint"
            return start_foreach_batch(
                new_records, self.output.append, checkpoint, trigger, "update"
            )

    def result(self) -> DataFrame:
        return self.output.read().select(*self.entity.key, *self.entity.values)


class HourlyRevenue:
    """Aggregate units and revenue by event hour and product, directly from the business topic.

    There is no watermark, so a sale updates its event hour however late it arrives. The state
    holds one row per hour and product.
    """

    _KEY = {"hour_start": "timestamp_ntz", "product": "string"}
    _TOTALS = {"sale_count": "bigint", "units": "bigint", "revenue": "double"}

    def __init__(self, folder: Folder):
        self.folder = folder
        self.table = VersionedTable(folder / "totals", self._KEY | self._TOTALS)

    def start(
        self, messages: DataFrame, trigger: Trigger = PROCESSING_TIME_TRIGGER
    ) -> StreamingQuery:
        totals = (
            with_event_time(
                envelopes.get_valid_records(envelopes.decode(messages), [SALES])
            )
            .groupBy(hour_start(F.col("moment")).alias("hour_start"), "product")
            .agg(*sales_aggregates())
        )
        return start_foreach_batch(
            totals, self._store, self.folder / "checkpoint", trigger, "update"
        )

    def _store(self, updated_totals: DataFrame, batch_id: int) -> None:
        # Counts only increase, so the row with the higher count is the newer one.
        merge = partial(
            upsert_greatest, key=list(self._KEY), precedence=list(self._TOTALS)
        )
        with cached(updated_totals):
            self.table.update(
                updated_totals, merge, week_start(F.col("hour_start").cast("date"))
            )
        self.table.release_history()

    def result(self) -> DataFrame:
        return self.table.read()


class UserUpserts:
    """Upsert user messages into the warehouse users table, keeping the latest message per key.

    Each batch writes only its own changes alongside the table, and they are compacted into it
    every ``compaction_interval`` batches. While running, this job must be the table's only writer.
    It retains only the last two versions.
    """

    def __init__(self, warehouse: Warehouse, compaction_interval: int = 360):
        self.warehouse = warehouse
        self.fold_every = compaction_interval
        self.checkpoint = warehouse.root / "streamed" / USERS.table

    def start(
        self, messages: DataFrame, trigger: Trigger = PROCESSING_TIME_TRIGGER
    ) -> StreamingQuery:
        users = envelopes.get_valid_records(envelopes.decode(messages), [USERS])
        return start_foreach_batch(users, self._merge, self.checkpoint, trigger)

    def _merge(self, users: DataFrame, batch_id: int) -> None:
        self.warehouse.add_changes(
            USERS, users, get_unique_batch_name(self.checkpoint, batch_id)
        )
        if (batch_id + 1) % self.fold_every == 0:
            self.warehouse.fold_changes(USERS)
            self.warehouse.tables[USERS.table].release_history()

    def result(self) -> DataFrame:
        return self.warehouse.read(USERS.table)
