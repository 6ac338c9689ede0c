"""Top-k, exact order statistics and sampling, without sorting a whole group in one task."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.sources.scratch import materialize_lookup

_BUCKETS_PER_LOG_UNIT = 1024


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit in every task before the shuffle, for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``, so even a large group shuffles few rows.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= n)


def _band(value_col: str) -> Column:
    """Map values to a bounded number of narrow, order-preserving logarithmic buckets."""
    value = F.col(value_col).cast("double")
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)


def with_global_row_number(
    df: DataFrame, value_col: str, id_col: str, output_col: str
) -> DataFrame:
    """Add a 1-based global row number by descending ``value_col``; ``id_col`` breaks ties.

    Rows are numbered in parallel within value buckets, then offset by the row count of the
    preceding buckets. ``df`` is scanned twice.
    """
    bucketed = df.withColumn("_band", _band(value_col))
    cumulative_count = F.sum("_size").over(
        Window.partitionBy(F.lit(0)).orderBy(F.desc("_band"))
    )
    offsets = (
        bucketed.groupBy("_band")
        .agg(F.count("*").alias("_size"))
        .select("_band", (cumulative_count - F.col("_size")).alias("_offset"))
    )
    bucket_window = Window.partitionBy("_band").orderBy(F.desc(value_col), id_col)
    row_number = F.col("_offset") + F.row_number().over(bucket_window)
    return bucketed.join(offsets, "_band").select(
        *df.columns, row_number.alias(output_col)
    )


def order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    positions_fn: Callable[[Column], Sequence[Column]],
) -> DataFrame:
    """Return the exact values at given positions in each group's sorted, non-null numbers.

    ``positions_fn`` maps a group's size to 1-based positions. The result has the keys and
    ``picked``, an array with one value per position.

    Values are first counted per bucket. Only the distinct values in buckets that contain a
    requested position are then sorted. ``df`` is scanned twice.
    """
    bucketed = df.select(*keys, value_col, _band(value_col).alias("_band"))

    group_window = Window.partitionBy(*keys)
    target_buckets = (
        bucketed.groupBy(*keys, "_band")
        .count()
        .withColumn("_size", F.sum("count").over(group_window))
        .withColumn(
            "_before",
            F.sum("count").over(group_window.orderBy("_band")) - F.col("count"),
        )
        .select(
            "*",
            F.posexplode(F.array(*positions_fn(F.col("_size")))).alias(
                "_pick", "_position"
            ),
        )
        .withColumn("_offset", F.col("_position") - F.col("_before"))
        .filter(F.col("_offset").between(1, F.col("count")))
        .select(*keys, "_band", "_pick", "_offset")
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*keys, "_pick").orderBy(value_col)
    )
    return (
        bucketed.join(materialize_lookup(target_buckets), [*keys, "_band"])
        .groupBy(*keys, "_pick", "_offset", value_col)
        .count()
        .withColumn("_reached", cumulative_count)
        .filter((F.col("_reached") - F.col("_offset")).between(0, F.col("count") - 1))
        .groupBy(*keys)
        .agg(
            F.sort_array(F.collect_list(F.struct("_pick", value_col)))[value_col].alias(
                "picked"
            )
        )
    )


def uniform_sample(df: DataFrame, id_col: str, size: int, seed: int = 0) -> DataFrame:
    """Return a deterministic uniform sample of ``size`` rows, or all rows if there are fewer.

    Selects the rows with the lowest hash of ``id_col``, so row order does not matter. Filtering
    on a hash threshold, ten standard deviations above the expected cutoff, avoids merging
    ``size`` rows from every partition in the final task.
    """
    id_hash = F.xxhash64(F.lit(seed), id_col)
    fraction = (size + 10 * math.sqrt(size) + 100) / max(df.count(), 1)
    if fraction < 1:
        df = df.filter(id_hash < int((fraction - 0.5) * 2**64))
    return df.orderBy(id_hash, id_col).limit(size)
