"""Replay stored records as streams in ingestion order, e.g. for a backfill."""

from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplake.functions.times import time_bucket
from shoplake.sources.scratch import new_scratch_folder, delete_scratch_folder


def replay_in_order(
    tables: Sequence[DataFrame],
    start_query: Callable[..., StreamingQuery],
    num_batches: int,
) -> None:
    """Feed ``tables`` to a streaming job in ``num_batches`` consecutive ``ingest_ts`` ranges.

    The file source orders files only by modification time, which a distributed write does not
    control. The ranges are therefore staged once, without a shuffle, and moved into the input
    folder one at a time. ``start_query`` takes one stream per table and starts or resumes a query
    that stops after processing all available input.
    """
    spark = tables[0].sparkSession
    ingest_second = time_bucket(F.col("ingest_ts"), timedelta(seconds=1))
    timestamps_df = reduce(
        DataFrame.union, (table.select("ingest_ts") for table in tables)
    )
    min_second, max_second = timestamps_df.agg(
        F.min(ingest_second), F.max(ingest_second)
    ).first()
    if min_second is None:
        return

    work_dir = new_scratch_folder(spark, "replay")
    batch_col = F.floor(
        (ingest_second - min_second) * num_batches / (max_second - min_second + 1)
    )
    dir_pairs, streams = [], []
    for i, table in enumerate(tables):
        staging_dir = work_dir / f"waiting-{i}"
        input_dir = (work_dir / f"delivered-{i}").create()
        table.withColumn("turn", batch_col).write.partitionBy("turn").parquet(
            staging_dir.path
        )
        dir_pairs.append((staging_dir, input_dir))
        streams.append(
            spark.readStream.schema(table.schema).parquet(f"{input_dir.path}/*")
        )

    for i in range(num_batches):
        moves = [
            (source / f"turn={i}", target / str(i)) for source, target in dir_pairs
        ]
        moves = [(source, target) for source, target in moves if source.exists()]
        for source, target in moves:
            source.move_to(target)
        if moves:
            start_query(*streams).awaitTermination()
    delete_scratch_folder(work_dir)
