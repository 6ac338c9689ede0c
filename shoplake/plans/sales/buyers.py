"""Top buyers and repurchase intervals per product."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.times import micros_between
from shoplake.operators.ranking import order_statistics, top_n_per_group
from shoplake.operators.timeline import (
    with_cumulative_measures,
    hot_timeline_predicate,
    previous,
)
from shoplake.plans.common import with_event_time
from shoplake.sources.scratch import materialize

_MICROS_PER_HOUR = timedelta(hours=1) / timedelta(microseconds=1)


def get_top_buyers(sales: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top buyers of each product by units purchased, net of returns."""
    totals = (
        sales.dropna(subset=["product", "user_id", "quantity"])
        .groupBy("product", "user_id")
        .agg(F.sum("quantity").alias("units"), F.count("*").alias("sale_count"))
    )
    top_buyers = top_n_per_group(
        totals, ["product"], [F.desc("units"), "user_id"], top_n, "buyer_rank"
    )
    return top_buyers.select("product", "buyer_rank", "user_id", "units", "sale_count")


def compute_repurchase_intervals(sales: DataFrame) -> DataFrame:
    """Compute each product's mean and exact median time between a user's consecutive purchases."""
    keys = ["user_id", "product"]
    purchases = with_cumulative_measures(
        with_event_time(sales, *keys).select(*keys, "moment").distinct(),
        keys,
        "moment",
        {"before": previous(F.col("moment"))},
        split=hot_timeline_predicate(sales, keys),
    )
    gap = micros_between(F.col("before"), F.col("moment")).alias("gap")
    gaps = materialize(purchases.filter(F.col("before").isNotNull()).select(*keys, gap))

    middle_values = order_statistics(
        gaps, ["product"], "gap", lambda n: [F.ceil(n / 2), F.floor(n / 2) + 1]
    )
    median = (F.get("picked", 0) + F.get("picked", 1)) / 2 / _MICROS_PER_HOUR
    return (
        gaps.groupBy("product")
        .agg(
            F.count_distinct("user_id").alias("repeat_buyers"),
            F.count("*").alias("gap_count"),
            (F.avg("gap") / _MICROS_PER_HOUR).alias("mean_gap_hours"),
        )
        .join(
            middle_values.select("product", median.alias("median_gap_hours")), "product"
        )
    )
