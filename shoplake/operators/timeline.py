"""Running totals, previous/next values and as-of joins over each key's timeline.

A plain window sorts all rows of a key in one task. Here a hot key's timeline is split into time
buckets that are windowed in parallel. A second window, over one summary row per bucket, computes
the carry-over between buckets; its size depends on the time range, not the data volume.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shoplake.functions.times import time_bucket
from shoplake.operators.merge import has_non_null_key
from shoplake.operators.skew import hot_key_test

TIME_BUCKET_WIDTH = timedelta(minutes=15)


@dataclass(frozen=True)
class CumulativeMeasure:
    """A cumulative window aggregate and the functions that carry it across time buckets."""

    value: Column
    fold: Callable[[Column], Column]
    summarize: Callable[[Column, Column], Column]
    resume: Callable[[Column, Column], Column]
    includes_own_row: bool = False
    backwards: bool = False


def running_total(value: Column) -> CumulativeMeasure:
    """Build a measure that sums a non-null ``value`` up to and including the current row."""
    return CumulativeMeasure(
        value,
        fold=F.sum,
        summarize=lambda amount, timestamp: F.sum(amount),
        resume=lambda bucket_sum, carry_over: bucket_sum
        + F.coalesce(carry_over, F.lit(0)),
        includes_own_row=True,
    )


def previous(value: Column) -> CumulativeMeasure:
    """Build a measure for the last non-null ``value`` before the current row."""
    return _nearest_non_null(value, F.max_by, backwards=False)


def following(value: Column) -> CumulativeMeasure:
    """Build a measure for the first non-null ``value`` after the current row."""
    return _nearest_non_null(value, F.min_by, backwards=True)


def _nearest_non_null(
    value: Column, agg_fn: Callable[[Column, Column], Column], backwards: bool
) -> CumulativeMeasure:
    return CumulativeMeasure(
        value,
        fold=lambda col: F.last(col, ignorenulls=True),
        summarize=lambda col, timestamp: agg_fn(
            col, F.when(col.isNotNull(), timestamp)
        ),
        resume=F.coalesce,
        backwards=backwards,
    )


def hot_timeline_predicate(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate for the keys of ``df`` that are hot enough to split into time buckets."""
    is_hot = hot_key_test(df, keys)
    return F.lit(False) if is_hot is None else is_hot


def with_cumulative_measures(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    measures: Mapping[str, CumulativeMeasure],
    *,
    split: Column | None = None,
    ties: Sequence[str] = (),
    bucket_width: timedelta = TIME_BUCKET_WIDTH,
) -> DataFrame:
    """Add one column per measure, computed over each key's rows ordered by ``time_col``.

    At most one row per key and timestamp may have a value; ``ties`` lists the tie-breaker columns.
    ``split`` is a predicate, such as ``hot_timeline_predicate``, that restricts time bucketing to
    certain keys. It reduces shuffling when most keys are small, and never changes the result.
    """
    split = F.lit(True) if split is None else split
    bucketed = df.withColumn(
        "_slot", F.when(split, time_bucket(F.col(time_col), bucket_width)).otherwise(-1)
    )
    partition_cols = [*keys, "_slot"]

    summary_aggs = [
        m.summarize(m.value, F.col(time_col)).alias(name)
        for name, m in measures.items()
    ]
    carry_over_cols = [
        m.fold(F.col(name))
        .over(_build_window_spec(keys, ["_slot"], m.backwards, False))
        .alias(f"_from_{name}")
        for name, m in measures.items()
    ]
    carry_overs = (
        bucketed.filter(split)
        .groupBy(*partition_cols)
        .agg(*summary_aggs)
        .select(*partition_cols, *carry_over_cols)
    )

    measure_cols = [
        m.resume(
            m.fold(m.value).over(
                _build_window_spec(
                    partition_cols, [time_col, *ties], m.backwards, m.includes_own_row
                )
            ),
            F.col(f"_from_{name}"),
        ).alias(name)
        for name, m in measures.items()
    ]
    return bucketed.join(carry_overs, partition_cols, "left").select(
        *df.columns, *measure_cols
    )


def _build_window_spec(
    keys: Sequence[str],
    order_by: Sequence[str],
    backwards: bool,
    include_current_row: bool,
) -> WindowSpec:
    direction = F.desc if backwards else F.asc
    window = Window.partitionBy(*keys).orderBy(*map(direction, order_by))
    return window.rowsBetween(
        Window.unboundedPreceding, 0 if include_current_row else -1
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value: str,
    *,
    forward: bool = False,
) -> DataFrame:
    """Add to each left row the ``value`` of its key's latest right row at or before ``time_col``.

    With ``forward``, use the earliest right row at or after that timestamp. Ties between right rows
    resolve to the greatest value. Rows with a null key or timestamp never match.

    Both sides are unioned and windowed, which avoids a range join. Time buckets cannot split a
    single timestamp, so one with very many left rows is looked up once and the result broadcast.
    """
    join_cols = [*keys, time_col]
    is_joinable = has_non_null_key(join_cols)
    valid_left = left.filter(is_joinable)
    right = right.filter(is_joinable)
    is_hot_key = hot_timeline_predicate(
        valid_left.select(*keys).union(right.select(*keys)), keys
    )
    right_values = right.groupBy(*join_cols).agg(F.max(value).alias("_offered"))
    nearest = (following if forward else previous)(F.col("_offered"))

    def attach_nearest_value(df: DataFrame) -> DataFrame:
        combined = df.withColumn("_side", F.lit(0)).unionByName(
            right_values.withColumn("_side", F.lit(1 if forward else -1)),
            allowMissingColumns=True,
        )
        filled = with_cumulative_measures(
            combined, keys, time_col, {value: nearest}, split=is_hot_key, ties=["_side"]
        )
        return filled.filter(F.col("_side") == 0).select(*df.columns, value)

    is_hot_timestamp = hot_key_test(valid_left.filter(is_hot_key), join_cols)
    if is_hot_timestamp is None:
        matched = attach_nearest_value(valid_left)
    else:
        hot_lookup = F.broadcast(
            attach_nearest_value(
                valid_left.filter(is_hot_timestamp).select(*join_cols).distinct()
            )
        )
        matched = attach_nearest_value(
            valid_left.filter(~is_hot_timestamp)
        ).unionByName(valid_left.join(hot_lookup, join_cols))
    return matched.unionByName(left.filter(~is_joinable), allowMissingColumns=True)
