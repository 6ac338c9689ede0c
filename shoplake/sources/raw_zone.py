"""The raw zone: business records stored as received, in JSON Lines files.

::

    <root>/entity=sales/ingest_hour=2024050113/batch_id=<id>/  one streaming micro-batch
    <root>/entity=sales/bulk=<id>/ingest_period=20240501/      a compacted day
    <root>/entity=sales/bulk=<id>/ingest_period=202404/        a month loaded from an archive

A bulk folder is committed once its ``_REPLACES`` manifest exists. The manifest lists the folders
it replaces, which makes compaction atomic.
"""

import math
import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cache, partial
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.times import format_hour
from shoplake.schemas import INGEST_FIELDS, Entity, Fields, to_schema_ddl
from shoplake.sources.files import Folder
from shoplake.sources.layout import BatchId, create_batch_writer, repartition_for_write
from shoplake.sources.retired import list_active_folders, mark_obsolete
from shoplake.sources.tables import empty_table

# Length of the yyyyMMddHH prefix that identifies a period at each granularity.
MONTH, DAY, HOUR = 6, 8, 10

_REPLACES = "_REPLACES"
_PERIOD_PATTERN = r"ingest_(?:hour|period)=(\d+)"
_TIMESTAMP_MICROS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


@dataclass(frozen=True)
class FileCount:
    """Scale a batch's file count per folder with its record count, avoiding near-empty files."""

    busy_above: int = 1_000
    when_busy: int = 10
    when_quiet: int = 5

    def __call__(self, record_count: int) -> int:
        if record_count > self.busy_above:
            return self.when_busy
        return math.ceil(self.when_quiet * record_count / self.busy_above)


class RawFolder(NamedTuple):
    name: str
    period: str

    @classmethod
    def named(cls, name: str) -> "RawFolder":
        return cls(name, re.search(_PERIOD_PATTERN, name)[1])


def get_stored_fields(entity: Entity) -> Fields:
    return {**entity.fields, **INGEST_FIELDS}


def extract_folder_name(file_path: Column | str) -> Column:
    """Extract the name of the containing ``RawFolder`` from a file path."""
    return F.substring_index(F.substring_index(file_path, "/", -3), "/", 2)


class RawZone:
    def __init__(self, root: Folder):
        self.root = root

    def folder_of(self, entity: Entity) -> Folder:
        return self.root / f"entity={entity.tag}"

    def land(
        self,
        df: DataFrame,
        batch_id: BatchId,
        file_count_policy: Callable[[int], int] = FileCount(),
    ) -> None:
        """Write a micro-batch of any mix of entities in one pass; an empty batch is a no-op.

        ``df`` must have ``message_id``, ``ingest_ts``, ``entity`` and the entities' fields. Null
        fields are omitted from the JSON, so each file contains only its own entity's fields.
        """
        df = df.withColumn("ingest_hour", format_hour(F.col("ingest_ts")))
        folder_col = F.concat_ws("/", "entity", "ingest_hour")
        record_counts = df.groupBy(folder_col).count().collect()
        if not record_counts:
            return
        file_counts = {name: file_count_policy(count) for name, count in record_counts}
        parallelism = self.root.spark.sparkContext.defaultParallelism
        num_tasks = min(
            sum(file_counts.values()), max(2 * parallelism, *file_counts.values())
        )
        repartitioned_df = repartition_for_write(
            df, folder_col, file_counts, F.xxhash64("message_id"), num_tasks
        )
        writer = create_batch_writer(
            repartitioned_df.drop("message_id"), batch_id, "entity", "ingest_hour"
        )
        writer.option("timestampNTZFormat", _TIMESTAMP_MICROS_FORMAT).json(
            self.root.path
        )

    def load(self, entity: Entity, df: DataFrame, granularity: int = MONTH) -> None:
        """Atomically bulk load archived records, which must include ``ingest_ts``."""
        bulk_folder = self.new_bulk(entity)
        period_col = F.substring(format_hour(F.col("ingest_ts")), 1, granularity)
        (
            df.select(*get_stored_fields(entity), period_col.alias("ingest_period"))
            .write.partitionBy("ingest_period")
            .option("timestampNTZFormat", _TIMESTAMP_MICROS_FORMAT)
            .json(bulk_folder.path)
        )
        self.commit(entity, bulk_folder)

    def new_bulk(self, entity: Entity) -> Folder:
        """Return a new bulk folder whose contents are invisible to readers until ``commit``."""
        return self.folder_of(entity) / f"bulk={uuid4().hex}"

    def commit(
        self, entity: Entity, bulk_folder: Folder, replaces: Iterable[str] = ()
    ) -> None:
        replaces = sorted(replaces)
        bulk_folder.write_text(_REPLACES, "\n".join(replaces))
        for name in replaces:
            mark_obsolete(self.folder_of(entity) / name)

    def rewrite(
        self, entity: Entity, folders: Iterable[RawFolder], lines_df: DataFrame
    ) -> None:
        """Atomically replace ``folders`` with ``lines_df``, which must derive from their lines."""
        bulk_folder = self.new_bulk(entity)
        lines_df.select("value", "ingest_period").write.partitionBy(
            "ingest_period"
        ).text(bulk_folder.path)
        self.commit(entity, bulk_folder, [folder.name for folder in folders])

    def retire_leftovers(self, entity: Entity) -> None:
        """Mark folders orphaned by interrupted loads and rewrites as obsolete.

        Must not be called while a load or rewrite is running.
        """
        base, (_, replaced) = self.folder_of(entity), self._bulk(entity)
        uncommitted = base.glob("bulk=*") - self._committed(entity)
        for name in uncommitted | replaced.intersection(
            list_active_folders(base, "*=*/*=*")
        ):
            mark_obsolete(base / name)

    def folders(self, entity: Entity) -> list[RawFolder]:
        """List the entity's active batch and bulk period folders, covering each record once."""
        bulk_periods, replaced = self._bulk(entity)
        batches = self.folder_of(entity).glob("ingest_hour=*/batch_id=*") - replaced
        return [RawFolder.named(name) for name in sorted({*bulk_periods, *batches})]

    def unread(
        self, entity: Entity, folders: list[RawFolder], processed: set[str]
    ) -> list[RawFolder]:
        """Return the ``folders`` with records not covered by the folders named in ``processed``."""
        read_manifest = cache(partial(self._replaced_by, entity))

        def is_processed(folder: RawFolder) -> bool:
            if folder.name in processed or not folder.name.startswith("bulk="):
                return folder.name in processed
            replaced = map(
                RawFolder.named, read_manifest(folder.name.partition("/")[0])
            )
            sources = [
                source for source in replaced if source.period.startswith(folder.period)
            ]
            return bool(sources) and all(map(is_processed, sources))

        return [folder for folder in folders if not is_processed(folder)]

    def read(
        self,
        entity: Entity,
        first_hour: str | None = None,
        last_hour: str | None = None,
    ) -> DataFrame:
        """Read the entity's records with ``ingest_ts`` and ``ingest_hour``.

        The optional bounds are inclusive and formatted as yyyyMMddHH. Hourly partitions outside
        them are neither read nor listed. Listing the batches of uncompacted hours is left to Spark.
        """
        start = first_hour or "0" * HOUR
        end = last_hour or "9" * HOUR
        if not all(len(bound) == HOUR and bound.isdigit() for bound in (start, end)):
            raise ValueError(
                f"hours are written yyyyMMddHH: {first_hour!r}, {last_hour!r}"
            )

        def is_in_range(name: str) -> bool:
            period = RawFolder.named(name).period
            return start[: len(period)] <= period <= end[: len(period)]

        base, (bulk_periods, replaced) = self.folder_of(entity), self._bulk(entity)
        compacted = {name.partition("/")[0] for name in replaced}
        folder_names = set(filter(is_in_range, bulk_periods))
        for hour in filter(is_in_range, base.glob("ingest_hour=*")):
            folder_names |= (
                base.glob(f"{hour}/batch_id=*") - replaced
                if hour in compacted
                else {hour}
            )
        df = self.records(entity, map(RawFolder.named, sorted(folder_names)))
        df = df.withColumn("ingest_hour", format_hour(F.col("ingest_ts")))
        if first_hour or last_hour:
            df = df.filter(F.col("ingest_hour").between(start, end))
        return df

    def records(self, entity: Entity, folders: Iterable[RawFolder]) -> DataFrame:
        """Read the entity's records from the given folders."""
        spark = self.root.spark
        fields = get_stored_fields(entity)
        paths = self.paths(entity, folders)
        if not paths:
            return empty_table(spark, fields)
        return spark.read.json(paths, to_schema_ddl(fields), recursiveFileLookup=True)

    def lines(self, entity: Entity, folders: Iterable[RawFolder]) -> DataFrame:
        """Read unparsed lines from the given folders as ``value``, with source metadata.

        The metadata columns are ``folder``, ``ingest_period`` (day granularity or coarser) and
        ``block``, a hash identifying the file block the line was read from.
        """
        fields = {
            "value": "string",
            "folder": "string",
            "ingest_period": "string",
            "block": "long",
        }
        if not (paths := self.paths(entity, folders)):
            return empty_table(self.root.spark, fields)
        folder_col = extract_folder_name("_metadata.file_path")
        period_col = F.substring(
            F.regexp_extract(folder_col, _PERIOD_PATTERN, 1), 1, DAY
        )
        block_col = F.xxhash64("_metadata.file_path", "_metadata.file_block_start")
        lines_df = self.root.spark.read.text(paths, recursiveFileLookup=True)
        return lines_df.select("value", folder_col, period_col, block_col).toDF(*fields)

    def paths(self, entity: Entity, folders: Iterable[RawFolder]) -> list[str]:
        return [(self.folder_of(entity) / folder.name).path for folder in folders]

    def _bulk(self, entity: Entity) -> tuple[list[str], set[str]]:
        """Return the active bulk period folders and all folders replaced by a bulk commit."""
        base = self.folder_of(entity)
        committed = self._committed(entity)
        replaced = set().union(
            *(self._replaced_by(entity, bulk_name) for bulk_name in committed)
        )
        bulk_periods = base.glob("bulk=*/ingest_period=*") - replaced
        return [
            name for name in bulk_periods if name.partition("/")[0] in committed
        ], replaced

    def _committed(self, entity: Entity) -> set[str]:
        manifests = self.folder_of(entity).glob(f"bulk=*/{_REPLACES}")
        return {manifest.partition("/")[0] for manifest in manifests}

    def _replaced_by(self, entity: Entity, bulk_name: str) -> list[str]:
        return (self.folder_of(entity) / bulk_name).read_text(_REPLACES).split()
