"""Helpers shared by plans across domains."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.evaluation import once
from shoplake.functions.times import parse_moment
from shoplake.operators.merge import has_non_null_key


def with_event_time(
    df: DataFrame, *required_columns: str, time_column: str = "timestamp"
) -> DataFrame:
    """Add ``moment`` and ``day``, dropping rows with an invalid time or a null required column."""
    return (
        df.withColumn("moment", once(parse_moment(time_column)))
        .filter(has_non_null_key(["moment", *required_columns]))
        .withColumn("day", F.col("moment").cast("date"))
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], object]]) -> None:
    """Run independent Spark jobs concurrently, so small jobs use cores that large ones leave idle."""
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    for future in futures:
        future.result()
