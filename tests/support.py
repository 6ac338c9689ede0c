"""Test helpers for comparing results, simulating streams and injecting failures."""

import math
import shutil
from collections import Counter
from collections.abc import Callable, Iterable
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

import duckdb
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shoplake.sources.files import Folder
from shoplake.sources.retired import list_obsolete_folders
from shoplake.sources.tables import TABLE_SCHEMAS, literal_table, read_table


def table(spark: SparkSession, rows: Iterable[tuple], **fields: str) -> DataFrame:
    return literal_table(spark, rows, fields)


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def evaluate(
    spark: SparkSession,
    column_func: Callable[[Column], Column],
    inputs: Iterable,
    data_type: str = "string",
) -> list:
    """Apply a column function to each input, in order."""
    input_df = table(spark, [(value,) for value in inputs], value=data_type)
    return [row[0] for row in input_df.select(column_func(input_df["value"])).collect()]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def work_done(spark: SparkSession):
    """Yield a counter of rows read and shuffled by the block's Spark jobs, populated on exit."""
    sc = spark.sparkContext
    tag = uuid4().hex
    metrics = Counter()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        if sc.statusTracker().getStageInfo(stage_id):
            stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
            metrics.update(
                read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords()
            )


def max_partition_row_count(df: DataFrame) -> int:
    return max(Counter(collect_rows(df.select(F.spark_partition_id()))).values())


def max_file_row_count(df: DataFrame) -> int:
    return max(Counter(collect_rows(df.select(F.input_file_name()))).values())


def make_similar_logs(spark: SparkSession, count: int) -> DataFrame:
    """Create logs with the same timestamp, each with three shared words and one unique word."""
    return spark.range(0, count, 1, 2).selectExpr(
        "id AS log_id",
        "TIMESTAMP_NTZ '2024-05-01 10:00:00' AS ingest_ts",
        "'chrome lipstick paris w' || id AS message",
    )


def purge_obsolete_folders(root: Folder) -> None:
    """Simulate operator cleanup by deleting obsolete folders of a store in the test directory."""
    for folder in reversed(list_obsolete_folders(root)):
        shutil.rmtree(folder.path, ignore_errors=True)


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [(1, 0) if math.isnan(v) else (0, v) for v in row if isinstance(v, float)]
    return non_floats, [value is None for value in row], floats


def _approx(value: float):
    return pytest.approx(value, rel=1e-9, abs=1e-9, nan_ok=True)


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert rows are equal as multisets, tolerating float differences from summation order."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    assert actual == [
        tuple(_approx(value) if isinstance(value, float) else value for value in row)
        for row in sorted(expected, key=_sort_key)
    ]


class ShopDataset:
    """A directory of Parquet tables that can be queried with both Spark and DuckDB."""

    def __init__(self, spark: SparkSession, directory: Path):
        self.spark = spark
        self.directory = str(directory)
        self.database = duckdb.connect()
        for name in TABLE_SCHEMAS:
            self.database.read_parquet(str(directory / f"{name}.parquet")).create_view(
                name
            )

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.directory, name)

    def run(self, query: Callable[..., DataFrame], **parameters) -> DataFrame:
        return query(self.spark, self.directory, **parameters)

    def sql(self, statement: str) -> list[tuple]:
        return self.database.sql(statement).fetchall()

    def assert_matches(self, actual_df: DataFrame, statement: str) -> None:
        expected = self.database.sql(statement)
        assert actual_df.columns == expected.columns
        rows = expected.fetchall()
        assert rows, "the comparison would prove nothing"
        assert_same_rows(actual_df, rows)


class FakeStreamSource:
    """A Parquet-backed streaming source that tests can append rows to."""

    def __init__(self, folder: Folder, template_df: DataFrame):
        self.path = folder.create().path
        self.stream = folder.spark.readStream.schema(template_df.schema).parquet(
            self.path
        )

    def deliver(self, rows: DataFrame) -> None:
        rows.coalesce(2).write.parquet(self.path, "append")


@contextmanager
def crash_at(owner: type, method: str):
    """Patch a method to raise, and assert that the block fails with the injected error."""

    def fail(*args, **kwargs):
        raise RuntimeError("power cut")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="power cut"
    ):
        patch.setattr(owner, method, fail)
        yield


@contextmanager
def crash_after_writing():
    """Fail the query started in the block between its batch write and checkpoint commit."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, process_batch):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise RuntimeError("power cut")

        return original_foreach_batch(writer, process_then_fail)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
        with pytest.raises(StreamingQueryException, match="power cut"):
            yield
