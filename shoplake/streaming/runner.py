"""Start micro-batch queries."""

import json
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from threading import Lock
from types import MappingProxyType
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoplake.sources.files import Folder
from shoplake.sources.scratch import temporary_steps

Trigger = Mapping[str, object]
"""Keyword arguments for ``DataStreamWriter.trigger``."""

AVAILABLE_NOW_TRIGGER: Trigger = MappingProxyType({"availableNow": True})
"""Process all available input, then stop."""


def every(interval: str) -> Trigger:
    """Return a processing-time trigger with the given interval, such as ``10 seconds``."""
    return MappingProxyType({"processingTime": interval})


PROCESSING_TIME_TRIGGER = every("10 seconds")

_SESSION_CONF_LOCK = Lock()


class StreamJob(Protocol):
    """A resumable streaming job that stores its checkpoint, state and output in one folder."""

    start: Callable[..., StreamingQuery]
    """Start the query. Takes the job's input streams followed by a ``trigger``."""

    def result(self) -> DataFrame:
        """Return the job's current output."""


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: Folder,
    trigger: Trigger,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` for each micro-batch.

    The last batch before a stop may be replayed with the same ID and rows, so ``process_batch``
    must be idempotent. Intermediate results that it materializes are deleted when it returns.
    """

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_steps():
            process_batch(batch_df, batch_id)

    return (
        stream.writeStream.foreachBatch(process_with_cleanup)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint.path)
        .trigger(**trigger)
        .start()
    )


def get_unique_batch_name(checkpoint: Folder, batch_id: int) -> str:
    """Return a name for a running query's batch that is unique across checkpoints.

    Batch IDs restart with each new checkpoint, so they are not unique in a store that several
    streams write to or that outlives a checkpoint.
    """
    query_id = json.loads(checkpoint.read_text("metadata"))["id"]
    return f"{query_id[:8]}-{batch_id}"


@contextmanager
def state_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set Spark configs for a stateful query started in the block.

    Configs already set on the session take precedence. A query copies the session config when it
    starts, so the added keys are unset on exit.
    """
    with _SESSION_CONF_LOCK:
        added_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in added_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in added_keys:
                spark.conf.unset(key)
