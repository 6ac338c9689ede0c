"""Streaming state stored as a table and carried over between micro-batches.

Spark's per-key state functions process all rows for a key in one task, and its stream-stream
join generates every pair within a key. A job that needs neither can store its state as ordinary
rows and use the batch operators that split skewed keys.
"""

from collections.abc import Callable, Iterable
from uuid import uuid4

from pyspark.sql import DataFrame

from shoplake.schemas import Fields
from shoplake.sources.files import SUCCESS_MARKER, WRITE_SUCCESS_MARKER, Folder
from shoplake.sources.retired import mark_obsolete
from shoplake.sources.scratch import materialize
from shoplake.sources.tables import read_parquet

_SETTLED = "settled=true"
_CARRIED = "settled=false"


class CarryOverState:
    """The finalized output and pending state of a streaming job.

    ``step`` receives a micro-batch unioned with the pending rows and returns rows with a boolean
    ``settled`` column. Rows where it is true are final and appended to the output; the rest carry
    over to the next batch. Both are committed atomically in one new folder, so output and state
    stay consistent whenever the job stops.
    """

    def __init__(
        self, folder: Folder, fields: Fields, step: Callable[[DataFrame], DataFrame]
    ):
        self.folder = folder
        self.fields = fields
        self.step = step

    def advance(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch. A replayed batch is skipped if committed and rerun otherwise."""
        if self._complete(batch_id):
            return
        pending_df = self._carried(self._complete(batch_id - 1))
        attempt_dir = self.folder / f"batch-{batch_id}" / uuid4().hex[:8]
        input_df = materialize(
            batch_df.unionByName(pending_df.select(*batch_df.columns))
        )
        writer = (
            self.step(input_df)
            .select(*self.fields, "settled")
            .write.partitionBy("settled")
        )
        writer.options(**WRITE_SUCCESS_MARKER).parquet(attempt_dir.path)
        for old_attempt_dir in self._complete(batch_id - 2):
            mark_obsolete(old_attempt_dir / _CARRIED)

    def read(self) -> tuple[DataFrame, DataFrame]:
        """Return the finalized rows and the pending rows as of the same batch."""
        batches = self._complete("*")
        output_paths = {
            (self.folder / name).path for name in self.folder.glob(f"*/*/{_SETTLED}")
        }
        output_dirs = [
            batch / _SETTLED
            for batch in batches
            if (batch / _SETTLED).path in output_paths
        ]
        return read_parquet(self.folder.spark, output_dirs, self.fields), self._carried(
            batches[-1:]
        )

    def _complete(self, batch_id: int | str) -> list[Folder]:
        """Return the committed attempt folders of one batch (or all, for ``*``) in batch order."""
        markers = [
            path.split("/")
            for path in self.folder.glob(f"batch-{batch_id}/*/{SUCCESS_MARKER}")
        ]
        markers.sort(key=lambda segments: int(segments[0].removeprefix("batch-")))
        return [self.folder / name / attempt for name, attempt, _ in markers]

    def _carried(self, attempt_dirs: Iterable[Folder]) -> DataFrame:
        folders = (attempt_dir / _CARRIED for attempt_dir in attempt_dirs)
        return read_parquet(
            self.folder.spark, filter(Folder.exists, folders), self.fields
        )
