"""Streaming ingestion of business records and logs.

Both streams are stateless: a late record is written to the partition for its ingestion time.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplake.plans.clickstream.store import LogStore, parse_logs
from shoplake.plans.ingest import envelopes
from shoplake.plans.search.index import StoredIndex, with_partition_columns
from shoplake.sources.files import Folder
from shoplake.sources.layout import BatchOutput
from shoplake.sources.raw_zone import FileCount, RawZone
from shoplake.sources.scratch import cached
from shoplake.sources.topics import LOG_TOPIC
from shoplake.streaming.runner import (
    PROCESSING_TIME_TRIGGER,
    Trigger,
    get_unique_batch_name,
    start_foreach_batch,
)


def start_business_ingest(
    messages: DataFrame,
    raw_zone: RawZone,
    checkpoint: Folder,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
    *,
    quarantine: Folder | None = None,
    files: FileCount = FileCount(),
) -> StreamingQuery:
    """Decode the business topic into typed records and write each once to its hourly partition.

    If ``quarantine`` is set, invalid messages are written there with their rejection reasons.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_name = get_unique_batch_name(checkpoint, batch_id)
        with cached(batch_df):
            raw_zone.land(envelopes.get_valid_records(batch_df), batch_name, files)
            if quarantine:
                quarantine_sink = BatchOutput(quarantine, envelopes.REJECT_FIELDS)
                quarantine_sink.append(
                    envelopes.get_rejected_messages(batch_df), batch_name
                )

    value_if_rejected = F.when(F.col("reason").isNotNull(), F.col("value"))
    decoded_df = envelopes.decode(messages).withColumn("value", value_if_rejected)
    return start_foreach_batch(decoded_df, write_batch, checkpoint, trigger)


def start_log_ingest(
    messages: DataFrame,
    store: LogStore,
    checkpoint: Folder,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
    *,
    dataset: str = LOG_TOPIC,
    index: StoredIndex | None = None,
) -> StreamingQuery:
    """Parse and enrich the clickstream, and write each log once, partitioned by ingestion date.

    If ``index`` is set, each batch is indexed after it is stored, so every search hit refers to a
    stored message.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_name = get_unique_batch_name(checkpoint, batch_id)
        store.append(parse_logs(batch_df), batch_name)
        if index:
            index.add(batch_df, batch_name)

    store.root.create()
    if index:
        index.folder.create()
    return start_foreach_batch(
        with_partition_columns(messages, dataset), write_batch, checkpoint, trigger
    )
