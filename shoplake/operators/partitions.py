"""Repartitioning helpers that size shuffles for the downstream workload.

Adaptive query execution coalesces partitions by compressed size, and never creates more than
``spark.sql.shuffle.partitions`` for an aggregate or a sort. If rows compress well or fan out after
the shuffle, each task would therefore get a fixed fraction of the input, regardless of its size.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A task that groups and sorts this many narrow rows needs a few hundred megabytes.
TASK_ROWS = 1_000_000


def total(rows: DataFrame, count_col: str) -> int:
    """Return the sum of ``count_col``, or 0 for an empty DataFrame."""
    return rows.agg(F.sum(count_col)).first()[0] or 0


def hashed(rows: DataFrame, work: int, *keys: str) -> DataFrame:
    """Hash partition by ``keys``, sized for a downstream workload of ``work`` rows."""
    return rows.repartition(*_get_repartition_args(rows, work), *keys)


def ranged(rows: DataFrame, work: int, *keys: str) -> DataFrame:
    """Range partition by ``keys``, sized for a downstream workload of ``work`` rows."""
    return rows.repartitionByRange(*_get_repartition_args(rows, work), *keys)


def _get_repartition_args(rows: DataFrame, work: int) -> list[int]:
    """Return a partition count rounded up to a multiple of the cores, or [] if one task suffices."""
    if work <= TASK_ROWS:
        return []
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return [cores * math.ceil(work / (cores * TASK_ROWS))]
