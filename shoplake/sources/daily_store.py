"""Parquet store partitioned by dataset and ingest date, so whole days can be dropped or rewritten.

::

    <root>/dataset=es_events/ingest_date=2024-05-01/generation=g0/batch_id=<id>/

Readers see only a partition's latest generation. Dropping a partition marks that generation
obsolete, and late-arriving rows start the next one. A rewrite creates a suffixed generation, such
as ``g1-3fa2``, which becomes visible once its ``_COMPLETE`` marker is written.
"""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from typing import NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.schemas import Fields, to_schema_ddl
from shoplake.sources.files import Folder
from shoplake.sources.layout import BatchId, create_batch_writer
from shoplake.sources.retired import list_active_folders, mark_obsolete
from shoplake.sources.tables import empty_table, literal_table

DAY_PARTITION_FIELDS: Fields = {"dataset": "string", "ingest_date": "date"}

_GENERATION_GLOB = "dataset=*/ingest_date=*/generation=*"
_FIRST_GENERATION = "g0"
_COMPLETE = "_COMPLETE"
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class StoredDay(NamedTuple):
    """One generation of a daily partition; ``name`` is its path relative to the store root."""

    dataset: str
    ingest_date: date
    number: int
    generation: str
    name: str

    @classmethod
    def named(cls, name: str) -> "StoredDay":
        dataset, date_str, generation = (
            unquote(segment.partition("=")[2]) for segment in name.split("/")
        )
        dataset = "" if dataset == _HIVE_DEFAULT_PARTITION else dataset
        generation_number = int(generation[1:].partition("-")[0])
        return cls(
            dataset, date.fromisoformat(date_str), generation_number, generation, name
        )

    @property
    def key(self) -> tuple[str, date]:
        return self.dataset, self.ingest_date


class DailyStore:
    def __init__(self, root: Folder, fields: Fields, sort_by: Sequence[str] = ()):
        self.root = root
        self.sort_by = sort_by
        self.fields = {**fields, **DAY_PARTITION_FIELDS}

    def append(self, df: DataFrame, batch_id: BatchId) -> None:
        """Append a batch idempotently. ``df`` must include ``dataset`` and ``ingest_date``."""
        active_folders = set(list_active_folders(self.root, _GENERATION_GLOB))
        generations = {
            day: day.generation if day.name in active_folders else f"g{day.number + 1}"
            for day in self._newest()
        }
        self._write(df, generations, batch_id)

    def days(self) -> list[StoredDay]:
        """Return active daily partitions from folder names alone, without listing their batches."""
        active_folders = set(list_active_folders(self.root, _GENERATION_GLOB))
        return [day for day in self._newest() if day.name in active_folders]

    def read(
        self, days: Iterable[StoredDay] | None = None, batch_ids: bool = False
    ) -> DataFrame:
        """Read the given daily partitions, or all active partitions by default.

        Filters on ``dataset`` or ``ingest_date`` use partition pruning.
        """
        fields = self.fields | ({"batch_id": "string"} if batch_ids else {})
        paths = [
            (self.root / day.name).path
            for day in (self.days() if days is None else days)
        ]
        if not paths:
            return empty_table(self.root.spark, fields)
        reader = self.root.spark.read.schema(to_schema_ddl(fields))
        df = reader.option("basePath", self.root.path).parquet(*paths)
        return df.withColumn("dataset", F.coalesce("dataset", F.lit(""))).select(
            *fields
        )

    def drop(self, days: Iterable[StoredDay]) -> None:
        """Drop daily partitions without reading or rewriting any data."""
        self._retire_superseded()
        for day in days:
            mark_obsolete(self.root / day.name)

    def replace(self, days: Sequence[StoredDay], df: DataFrame) -> None:
        """Overwrite ``days`` with ``df``, atomically per partition.

        Every row must belong to one of these partitions. Concurrent writes to them are not allowed.
        """
        attempt_id = uuid4().hex[:8]
        generations = {day: f"g{day.number + 1}-{attempt_id}" for day in days}
        if generations:
            self._write(df, generations, "rewritten")
        for day, generation in generations.items():
            (
                self.root / (day.name.removesuffix(day.generation) + generation)
            ).write_text(_COMPLETE)
        self._retire_superseded()

    def _newest(self) -> list[StoredDay]:
        commit_markers = self.root.glob(f"{_GENERATION_GLOB}/{_COMPLETE}")
        latest_by_partition = {
            day.key: day
            for day in sorted(map(StoredDay.named, self.root.glob(_GENERATION_GLOB)))
            if "-" not in day.generation or f"{day.name}/{_COMPLETE}" in commit_markers
        }
        return list(latest_by_partition.values())

    def _retire_superseded(self) -> None:
        for name in set(list_active_folders(self.root, _GENERATION_GLOB)) - {
            day.name for day in self._newest()
        }:
            mark_obsolete(self.root / name)

    def _write(
        self, df: DataFrame, generations: Mapping[StoredDay, str], batch_id: BatchId
    ) -> None:
        overrides = [
            (day.dataset, day.ingest_date.isoformat(), generation)
            for day, generation in generations.items()
            if generation != _FIRST_GENERATION
        ]
        overrides_df = literal_table(
            df.sparkSession, overrides, {**DAY_PARTITION_FIELDS, "generation": "string"}
        )
        df = df.select(*self.fields).fillna({"dataset": ""})
        df = df.join(
            F.broadcast(overrides_df.limit(len(overrides))),
            list(DAY_PARTITION_FIELDS),
            "left",
        )
        df = df.fillna({"generation": _FIRST_GENERATION})
        writer = create_batch_writer(
            df, batch_id, *DAY_PARTITION_FIELDS, "generation", sort_by=self.sort_by
        )
        writer.parquet(self.root.path)
