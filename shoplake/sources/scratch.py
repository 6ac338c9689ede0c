"""Scratch space on shared storage for intermediate results that must survive executor loss.

Each process creates its own folder under ``spark.checkpoint.dir``. That folder is the only
place where the library ever deletes anything.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from uuid import uuid4

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from shoplake.sources.files import Folder

BROADCAST_BYTES = 10 * 1024 * 1024
BROADCAST_UNPACKED_BYTES = 32 * 1024 * 1024

_WORD_BYTES = 8
_OWN_FOLDER = f"shoplake-{uuid4().hex}"
_OPEN_STEPS: ContextVar[list[Folder]] = ContextVar("open_steps")


def _get_scratch_root(spark: SparkSession) -> Folder:
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        base_dir = f"file://{tempfile.gettempdir()}"
    return Folder(spark, base_dir) / _OWN_FOLDER


def new_scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    """Return a unique scratch folder path that is cleaned up when this process exits."""
    root = _get_scratch_root(spark)
    fs, path = root.hadoop()
    if not fs.exists(path):
        fs.mkdirs(path)
        fs.deleteOnExit(path)
    return root / f"{purpose}-{uuid4().hex[:12]}"


def delete_scratch_folder(folder: Folder) -> None:
    """Delete a folder returned by ``new_scratch_folder``, or a path inside one."""
    fs, path = folder.hadoop()
    scratch_root = _get_scratch_root(folder.spark).hadoop()[1].toString()
    if not path.toString().startswith(f"{scratch_root}/"):
        raise ValueError(f"{folder.path} is not scratch space of this process")
    fs.delete(path, True)


def new_step_folder(spark: SparkSession) -> Folder:
    """Return a unique folder path that the enclosing ``temporary_steps`` block, if any, deletes."""
    folder = new_scratch_folder(spark, "step")
    if (step_folders := _OPEN_STEPS.get(None)) is not None:
        step_folders.append(folder)
    return folder


def materialize(rows: DataFrame, folder: Folder | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read them back to truncate lineage and get a known size."""
    spark = rows.sparkSession
    folder = folder or new_step_folder(spark)
    rows.write.parquet(folder.path)
    return spark.read.schema(rows.schema).parquet(folder.path)


class IterationResults:
    """Intermediate results of a loop in which each iteration reads only the previous result."""

    def __init__(self):
        self._last: Folder | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize the next result and delete the previous one."""
        folder = new_step_folder(rows.sparkSession)
        materialized_df = materialize(rows, folder)
        if self._last:
            delete_scratch_folder(self._last)
        self._last = folder
        return materialized_df


@contextmanager
def temporary_steps() -> Iterator[None]:
    """On exit, delete the intermediate results that this thread materialized in the block.

    DataFrames are lazy and may read those results, so a long-lived session should wrap each
    request in its own block, including the action that consumes the request's output.
    """
    step_folders: list[Folder] = []
    token = _OPEN_STEPS.set(step_folders)
    try:
        yield
    finally:
        _OPEN_STEPS.reset(token)
        for folder in step_folders:
            delete_scratch_folder(folder)


def stored_result[**P](job: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate ``job`` to materialize its output and delete its intermediate results.

    ``job`` must take at least one DataFrame argument.
    """

    @wraps(job)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        df = next(
            arg for arg in (*args, *kwargs.values()) if isinstance(arg, DataFrame)
        )
        folder = new_step_folder(df.sparkSession)
        with temporary_steps():
            return materialize(job(*args, **kwargs), folder)

    return wrapper


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join, and broadcast it if its measured size allows.

    Adaptive query execution would make the same choice only after shuffling the larger side.
    Compressed files can be far smaller than the rows they hold, so the in-memory size of small
    files is checked too. Above either threshold, use a shuffle hash join with this as the build
    side, which avoids sorting the other side on a potentially skewed key.
    """
    folder = new_step_folder(rows.sparkSession)
    df = materialize(rows, folder)
    if folder.size() <= BROADCAST_BYTES:
        memory_bytes = (
            df.agg(F.sum(_estimate_bytes(F.struct("*"), df.schema))).first()[0] or 0
        )
        if memory_bytes <= BROADCAST_UNPACKED_BYTES:
            return F.broadcast(df)
    return df.hint("shuffle_hash")


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the size in bytes of a value in Spark's internal row format."""
    if isinstance(kind, StructType):
        field_sizes = (
            _estimate_bytes(value[field.name], field.dataType) for field in kind
        )
        return sum(field_sizes, F.lit(2 * _WORD_BYTES))
    if isinstance(kind, ArrayType):
        sizes = F.transform(
            value, lambda element: _estimate_bytes(element, kind.elementType)
        )
        payload_bytes = F.aggregate(
            sizes, F.lit(0).cast("long"), lambda total, size: total + size
        )
    elif isinstance(kind, StringType | BinaryType | MapType):
        payload_bytes = F.octet_length(value.cast("string"))
    else:
        return F.lit(_WORD_BYTES)
    return _WORD_BYTES + F.coalesce(payload_bytes, F.lit(0))


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within the block and unpersist them on exit."""
    rows.persist(level)
    try:
        yield rows
    finally:
        rows.unpersist()
