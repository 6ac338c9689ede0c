"""Message topics backed by Kafka or a file-based substitute."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.times import to_utc_ntz
from shoplake.schemas import BUSINESS_MESSAGE_FIELDS
from shoplake.sources.files import Folder
from shoplake.sources.tables import get_target_batch_bytes

# Topics to which the shop's producers publish business records and logs.
BUSINESS_TOPIC = "iceberg_events"
LOG_TOPIC = "es_events"

_OFFSET_BITS = 48


class Broker(Protocol):
    def subscribe(self, topic: str) -> DataFrame:
        """Return a stream of ``message_id``, ``ingest_ts`` and ``value``, all stable on replay."""

    def publish(self, messages: DataFrame) -> None:
        """Publish rows of ``topic`` and ``value`` as messages without keys."""


@dataclass(frozen=True)
class KafkaBroker:
    """Kafka-backed broker.

    Requires Spark's Kafka connector. ``options``, such as SASL settings, are passed through to it.
    """

    spark: SparkSession
    servers: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def subscribe(self, topic: str) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(**self._settings())
        return from_kafka_records(reader.option("subscribe", topic).load())

    def publish(self, messages: DataFrame) -> None:
        messages.select("topic", "value").write.format("kafka").options(
            **self._settings()
        ).save()

    def _settings(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, deriving each ID from the partition and offset."""
    message_id = F.shiftleft(F.col("partition").cast("bigint"), _OFFSET_BITS) + F.col(
        "offset"
    )
    columns = message_id, to_utc_ntz(F.col("timestamp")), F.col("value").cast("string")
    return records.select(*columns).toDF(*BUSINESS_MESSAGE_FIELDS)


@dataclass(frozen=True)
class FolderBroker:
    """File-based broker with one Parquet folder per topic.

    A message's ingestion time is the modification time of its file.
    """

    root: Folder

    def subscribe(self, topic: str) -> DataFrame:
        spark = self.root.spark
        stream = (
            spark.readStream.schema("value string")
            .option("maxBytesPerTrigger", get_target_batch_bytes(spark))
            .parquet((self.root / f"topic={topic}").create().path)
        )
        message_id = F.xxhash64("_metadata.file_name").bitwiseXOR(
            F.col("_metadata.row_index")
        )
        ingest_ts = to_utc_ntz(F.col("_metadata.file_modification_time"))
        return stream.select(message_id, ingest_ts, "value").toDF(
            *BUSINESS_MESSAGE_FIELDS
        )

    def publish(self, messages: DataFrame) -> None:
        messages.select("topic", "value").write.parquet(
            self.root.path, "append", "topic"
        )

    def published(self) -> DataFrame:
        """Return the ``topic`` and ``value`` of every message published so far."""
        reader = self.root.spark.read.schema("value string, topic string")
        return reader.parquet(self.root.create().path).select("topic", "value")
