"""Input tables, each stored as a ``<name>.parquet`` file or folder in a data directory."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.schemas import (
    INGEST_FIELDS,
    BUSINESS_MESSAGE_FIELDS,
    ENTITIES,
    LOG_FIELDS,
    LOG_MESSAGE_FIELDS,
    Fields,
    to_schema_ddl,
    to_struct_ddl,
)
from shoplake.sources.files import Folder

TABLE_SCHEMAS: dict[str, Fields] = {
    "shop_messages": BUSINESS_MESSAGE_FIELDS,
    "log_messages": LOG_MESSAGE_FIELDS,
    **{
        f"raw_{entity.table}": {**entity.fields, **INGEST_FIELDS} for entity in ENTITIES
    },
    **{f"warehouse_{entity.table}": entity.fields for entity in ENTITIES},
    "site_logs": {
        "log_id": "bigint",
        "dataset": "string",
        **INGEST_FIELDS,
        **LOG_FIELDS,
    },
    "search_requests": {"query_id": "bigint", "query_text": "string"},
    "lemma_forms": {"form": "string", "lemma": "string"},
}

TASK_BYTES = 128 * 1024 * 1024


def get_table_folder(spark: SparkSession, data_dir: str, name: str) -> Folder:
    return Folder(spark, data_dir) / f"{name}.parquet"


def get_target_batch_bytes(spark: SparkSession) -> int:
    """Return the target on-disk input size of a micro-batch: one full task per core."""
    return TASK_BYTES * spark.sparkContext.defaultParallelism


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its predefined schema."""
    return read_parquet(
        spark, [get_table_folder(spark, data_dir, name)], TABLE_SCHEMAS[name]
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table's existing and new files, with no ordering guarantee."""
    reader = spark.readStream.schema(to_schema_ddl(TABLE_SCHEMAS[name]))
    # The file source requires a directory or a glob, and the table may be a single file.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    return reader.option("maxBytesPerTrigger", get_target_batch_bytes(spark)).parquet(
        pattern
    )


def read_parquet(
    spark: SparkSession, folders: Iterable[Folder], fields: Fields
) -> DataFrame:
    """Read zero or more Parquet folders with an explicit schema."""
    paths = [folder.path for folder in folders]
    if not paths:
        return empty_table(spark, fields)
    return spark.read.schema(to_schema_ddl(fields)).parquet(*paths)


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], fields: Fields
) -> DataFrame:
    """Build a small DataFrame from a literal in the query plan, without starting Python workers."""
    rows_json = json.dumps([dict(zip(fields, row, strict=True)) for row in rows])
    parsed = F.from_json(F.lit(rows_json), f"array<{to_struct_ddl(fields)}>")
    return spark.range(0, 1, 1, 1).select(F.inline(parsed))


def empty_table(spark: SparkSession, fields: Fields) -> DataFrame:
    return literal_table(spark, [], fields).limit(0)
