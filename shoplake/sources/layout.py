"""Control the partition layout and number of output files of a write."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from shoplake.schemas import Fields, to_schema_ddl
from shoplake.sources.files import Folder
from shoplake.sources.tables import literal_table

BatchId = int | str
"""A batch identifier that is unique within a sink and stable across replays."""


def create_batch_writer(
    df: DataFrame, batch_id: BatchId, *partition_by: str, sort_by: Sequence[str] = ()
) -> DataFrameWriter:
    """Return a micro-batch writer partitioned by ``partition_by`` and then ``batch_id``.

    Uses dynamic partition overwrite, so a replayed batch replaces only its own earlier output.
    """
    df = df.withColumn("batch_id", F.lit(batch_id))
    if sort_by:
        df = df.sortWithinPartitions(*partition_by, "batch_id", *sort_by)
    writer = df.write.partitionBy(*partition_by, "batch_id")
    return writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")


class BatchOutput:
    """An append-only Parquet table with idempotent micro-batch writes."""

    def __init__(self, folder: Folder, fields: Fields):
        self.folder = folder
        self.fields = fields

    def append(self, df: DataFrame, batch_id: BatchId) -> None:
        create_batch_writer(df.select(*self.fields), batch_id).parquet(self.folder.path)

    def read(self) -> DataFrame:
        reader = self.folder.spark.read.schema(to_schema_ddl(self.fields))
        return reader.parquet(self.folder.create().path).select(*self.fields)


def repartition_for_write(
    df: DataFrame,
    folder_col: Column,
    file_counts: Mapping[str, int],
    bucket_key: Column,
    num_tasks: int,
) -> DataFrame:
    """Repartition ``df`` so a partitioned write stays within each folder's ``file_counts`` limit.

    ``bucket_key`` is a deterministic integer that assigns each row to a file. Files from all
    folders are distributed round-robin across ``num_tasks`` tasks.
    """
    allocation_df = literal_table(
        df.sparkSession,
        zip(
            file_counts,
            file_counts.values(),
            accumulate(file_counts.values()),
            strict=True,
        ),
        {"_folder": "string", "_files": "int", "_first_task": "int"},
    )
    task_id = (F.col("_first_task") + F.pmod(bucket_key, F.col("_files"))).cast("int")
    return (
        df.join(F.broadcast(allocation_df), folder_col == F.col("_folder"))
        .select(*df.columns, task_id.alias("_task"))
        .repartitionById(num_tasks, "_task")
        .drop("_task")
    )
