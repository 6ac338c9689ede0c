"""Approximate traffic metrics from sketches whose size does not grow with log volume."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.log_fields import ingest_date
from shoplake.functions.numbers import is_finite
from shoplake.functions.times import week_start
from shoplake.plans.clickstream.pages import explode_page_views

# 2**14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
_HLL_PRECISION = 14
# About 100 KB per sketch, for a rank error below 0.1%.
_KLL_SIZE = 4_000
_NUM_MERGE_GROUPS = 512
_DISTINCT_COUNT_COLUMNS = {"user": "user_id", "address": "ip_address"}


def daily_visitor_sketches(logs: DataFrame) -> DataFrame:
    """Return the log count and HLL sketches of users and IP addresses for each ingest date."""
    # HLL sketches ignore empty strings, so hash the values first to count those too.
    sketches = [
        F.hll_sketch_agg(
            F.when(F.col(c).isNotNull(), F.xxhash64(c)), _HLL_PRECISION
        ).alias(name)
        for name, c in _DISTINCT_COUNT_COLUMNS.items()
    ]
    return logs.groupBy(ingest_date()).agg(F.count("*").alias("log_count"), *sketches)


def estimate_distinct_visitors(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct users and IP addresses per day, per week and overall."""
    day = F.col("ingest_date")
    period_starts = {
        "day": day,
        "week": week_start(day),
        "total": F.lit(None).cast("date"),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"{name}_estimate")
        for name in _DISTINCT_COUNT_COLUMNS
    ]
    return (
        daily_sketches.select("*", F.inline(F.array(*periods)))
        .groupBy("grain", "period_start")
        .agg(F.sum("log_count").alias("log_count"), *estimates)
    )


def _merge_group_id() -> Column:
    """Return a group ID for two-stage aggregation, so no single task merges every sketch."""
    return F.spark_partition_id() % _NUM_MERGE_GROUPS


def estimate_duration_quantiles(logs: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of reported session durations per event type."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    sketch = F.kll_sketch_agg_double("session_duration", _KLL_SIZE).alias("sketch")
    return (
        logs.filter(is_finite(F.col("session_duration")))
        .select("event", "session_duration", _merge_group_id().alias("group"))
        .groupBy("event", "group")
        .agg(sketch)
        .groupBy("event")
        .agg(F.kll_merge_agg_double("sketch", _KLL_SIZE).alias("sketch"))
        .select(
            "event",
            F.kll_sketch_get_n_double("sketch").alias("log_count"),
            *[
                F.kll_sketch_get_quantile_double("sketch", F.lit(quantile)).alias(name)
                for name, quantile in quantiles.items()
            ],
        )
    )


def estimate_frequent_pages(
    logs: DataFrame, min_share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find all pages with at least ``min_share`` of views, counted within ``error`` of total views.

    Pages with a share below ``min_share - error`` are never returned. The sketch tracks enough
    pages to keep its error under ``error / 2``, and the cutoff is midway between the two shares.
    """
    if not 0 < error < min_share:
        raise ValueError("error must lie between 0 and min_share")
    k = math.ceil(1 / (min_share - error))
    max_tracked = max(k, math.ceil(8 / error))
    top_pages = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {k})"
    )
    return (
        explode_page_views(logs)
        .withColumn("group", _merge_group_id())
        .groupBy("group")
        .agg(
            F.expr(f"approx_top_k_accumulate(page, {max_tracked}) AS sketch"),
            F.count("*").alias("n"),
        )
        # Combining zero sketches fails; grouping by a literal yields no group for empty input.
        .groupBy(F.lit("all"))
        .agg(top_pages.alias("top"), F.sum("n").alias("views"))
        .select("views", F.inline("top").alias("page", "view_estimate"))
        .filter(F.col("view_estimate") >= (min_share - error / 2) * F.col("views"))
        .drop("views")
    )
