"""Copy-on-write Parquet tables, where each write creates a new version folder."""

import re
from collections.abc import Callable, Iterable
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from shoplake.schemas import Fields
from shoplake.sources.files import SUCCESS_MARKER, WRITE_SUCCESS_MARKER, Folder
from shoplake.sources.retired import mark_obsolete
from shoplake.sources.tables import empty_table, read_parquet

_LABEL_PATTERN = r"[A-Za-z0-9_.-]*"
_VERSION_FOLDER_PATTERN = re.compile(rf"v(\d+)-[0-9a-f]+-({_LABEL_PATTERN})")
_HISTORY_RELEASED = "_HISTORY_RELEASED"
_RETENTION_MARKER_PREFIX = "_KEPT_FROM_"
_UNPARTITIONED = ""


class Version(NamedTuple):
    number: int
    label: str
    name: str


def _extract_version_folder(file_path: Column) -> Column:
    """Extract the version folder from a file path, including the partition folder if present."""
    parent_dirs = F.substring_index(F.substring_index(file_path, "/", -3), "/", 2)
    leaf_dir = F.substring_index(parent_dirs, "/", -1)
    return F.when(leaf_dir.startswith("part="), parent_dirs).otherwise(leaf_dir)


class VersionedTable:
    """A table whose current snapshot is defined by its latest committed version folder.

    Writes are atomic: a failed write leaves no ``_SUCCESS`` file and is ignored, so readers see
    either the old snapshot or the new one. Concurrent writers are not supported.

    A write may have a label, such as a batch ID. Repeating the last labelled write is a no-op,
    which makes retries idempotent. ``initial`` is the content before the first write, so an
    existing table can be adopted without copying it.
    """

    def __init__(
        self, folder: Folder, fields: Fields, initial: DataFrame | None = None
    ):
        self.folder = folder
        self.fields = fields
        self.initial = initial

    def versions(self) -> list[Version]:
        """Return the committed versions that are still retained, oldest first."""
        by_marker = {
            f"{version.name}/{SUCCESS_MARKER}": version for version in self._in_use()[0]
        }
        names = ",".join(version.name for version in by_marker.values())
        success_markers = (
            self.folder.glob(f"{{{names}}}/{SUCCESS_MARKER}") if by_marker else ()
        )
        return sorted(by_marker[marker] for marker in success_markers)

    def _in_use(self) -> tuple[list[Version], int]:
        """Return the retained versions, committed or not, and the oldest readable version number.

        ``release_history`` records the retained folders in a marker file, so folders waiting to be
        purged are only listed by name and never opened, however many there are.
        """
        matches = filter(
            None, map(_VERSION_FOLDER_PATTERN.fullmatch, self.folder.glob("v*"))
        )
        versions = sorted(
            Version(int(match[1]), match[2], match[0]) for match in matches
        )
        for version in (
            reversed(versions) if (self.folder / _HISTORY_RELEASED).exists() else ()
        ):
            if markers := (self.folder / version.name).glob(
                f"{_RETENTION_MARKER_PREFIX}*"
            ):
                oldest = max(
                    int(name.removeprefix(_RETENTION_MARKER_PREFIX)) for name in markers
                )
                retained = (
                    (self.folder / version.name)
                    .read_text(f"{_RETENTION_MARKER_PREFIX}{oldest}")
                    .split()
                )
                return [
                    v
                    for v in versions
                    if v.name in retained or v.number > version.number
                ], oldest
        return versions, 0

    def create(self) -> None:
        """Create the table as an empty version 0, unless it has a version or initial content."""
        if self.initial is None and not self.versions():
            self._new_folder(0, "").write_text(SUCCESS_MARKER)

    def last_written_as(self, label: str) -> bool:
        return bool(label) and any(
            version.label == label for version in self.versions()[-1:]
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot as of ``version``."""
        history = self.versions()
        if version is not None:
            if version < self._in_use()[1] or version not in (
                v.number for v in history
            ):
                raise LookupError(f"{self.folder.path} has no version {version}")
            history = [v for v in history if v.number <= version]
        if history or self.initial is None:
            return self.read_folders(self._parts(history).values())
        empty_df = empty_table(self.folder.spark, self.fields)
        return empty_df.unionByName(self.initial, allowMissingColumns=True).select(
            *self.fields
        )

    def current_folders(self) -> dict[str, str]:
        """Map each partition to its current folder. An unpartitioned table has one key, ``""``."""
        return self._parts(self.versions())

    def is_divided(self) -> bool:
        """Return whether the table is partitioned, so ``update`` can skip unaffected partitions."""
        return any(partition != _UNPARTITIONED for partition in self.current_folders())

    def read_folders(
        self, names: Iterable[str], folder_col: str | None = None
    ) -> DataFrame:
        """Read the named table folders, optionally adding each row's folder as ``folder_col``."""
        folders = [self.folder / name for name in names]
        df = read_parquet(self.folder.spark, folders, self.fields)
        if folder_col is None:
            return df
        path = F.col("_metadata.file_path") if folders else F.lit("")
        return df.withColumn(folder_col, _extract_version_folder(path))

    def overwrite(self, df: DataFrame, label: str = "") -> None:
        """Replace the table's content with ``df``, which may be derived from the table itself."""
        if not self.last_written_as(label):
            self._save(df.select(*self.fields).write, label)

    def update(
        self,
        changes: DataFrame,
        merge: Callable[[DataFrame, DataFrame], DataFrame],
        partition_expr: Column,
        label: str = "",
    ) -> None:
        """Write ``merge(existing_df, changes)``, rewriting only the affected partitions.

        ``partition_expr`` must be the same in every call, derive from the key, never be null and
        have simple, low-cardinality values, such as dates. ``merge`` must not leave a partition
        empty. If the table is partitioned, ``changes`` is scanned an extra time to find the
        affected partitions.
        """
        if self.last_written_as(label):
            return
        if self.is_divided():
            affected = {
                row[0]
                for row in changes.select(partition_expr.cast("string"))
                .distinct()
                .collect()
            }
            if not affected:
                return
            partitions = self.current_folders()
            existing_df = self.read_folders(
                partitions[name] for name in affected & partitions.keys()
            )
        elif changes.first() is None:
            return
        else:
            existing_df = self.read()
        merged_df = merge(existing_df, changes).select(
            *self.fields, partition_expr.cast("string").alias("part")
        )
        self._save(merged_df.hint("rebalance", "part").write.partitionBy("part"), label)

    def release_history(self, versions_kept: int = 2) -> None:
        """Mark folders obsolete unless the last ``versions_kept`` versions reference them.

        Older versions cannot be read afterwards. Failed writes are also marked obsolete.
        """
        history = self.versions()
        if not history:
            return
        snapshots = [
            history[: len(history) - i] for i in range(min(versions_kept, len(history)))
        ]
        referenced = {
            name for versions in snapshots for name in self._parts(versions).values()
        }
        retained = {name.partition("/")[0] for name in referenced}
        for version in self._in_use()[0]:
            partitions = self.folder.glob(f"{version.name}/part=*")
            for name in (
                partitions - referenced if version.name in retained else [version.name]
            ):
                mark_obsolete(self.folder / name)
        latest_dir = self.folder / history[-1].name
        oldest = snapshots[-1][-1].number
        if not (latest_dir / f"{_RETENTION_MARKER_PREFIX}{oldest}").exists():
            latest_dir.write_text(
                f"{_RETENTION_MARKER_PREFIX}{oldest}", "\n".join(sorted(retained))
            )
        if not (self.folder / _HISTORY_RELEASED).exists():
            self.folder.write_text(_HISTORY_RELEASED)

    def _parts(self, history: list[Version]) -> dict[str, str]:
        partitions: dict[str, str] = {}
        for version in reversed(history):
            partition_dirs = self.folder.glob(f"{version.name}/part=*")
            if not partition_dirs:
                return partitions or {_UNPARTITIONED: version.name}
            partitions = {
                name.partition("/part=")[2]: name for name in partition_dirs
            } | partitions
        return partitions

    def _new_folder(self, version_number: int, label: str) -> Folder:
        if not re.fullmatch(_LABEL_PATTERN, label):
            raise ValueError(
                f"a label may hold only letters, digits, '_', '.' and '-': {label!r}"
            )
        return self.folder / f"v{version_number:08d}-{uuid4().hex[:8]}-{label}"

    def _save(self, writer: DataFrameWriter, label: str) -> None:
        next_version = (
            max((version.number for version in self.versions()), default=0) + 1
        )
        writer.options(**WRITE_SUCCESS_MARKER).parquet(
            self._new_folder(next_version, label).path
        )
