"""Stock is the running sum of a product's inventory deltas from 0. Sales do not reduce it."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.evaluation import once
from shoplake.functions.numbers import needs_restock
from shoplake.functions.times import parse_moment
from shoplake.operators.timeline import (
    with_cumulative_measures,
    as_of_join,
    following,
    running_total,
)
from shoplake.plans.common import union_by_name, with_event_time
from shoplake.sources.scratch import materialize


def with_balance(changes: DataFrame, time_column: str) -> DataFrame:
    """Sum ``stock_count`` per product and timestamp, and add the running ``balance``."""
    net_changes = changes.groupBy("product", time_column).agg(
        F.sum("stock_count").alias("net_change")
    )
    balance = running_total(F.col("net_change"))
    balances = with_cumulative_measures(
        net_changes, ["product"], time_column, {"balance": balance}
    )
    return balances.withColumn("restock_needed", needs_restock(F.col("balance")))


def crosses_threshold() -> Column:
    """Check whether a ``with_balance`` row crosses the restock threshold in either direction."""
    return F.col("restock_needed") != needs_restock(
        F.col("balance") - F.col("net_change")
    )


def compute_running_balance(inventory: DataFrame) -> DataFrame:
    """Compute each product's running stock balance in event-time order."""
    changes = with_event_time(inventory, "product", "stock_count").withColumnRenamed(
        "moment", "changed_at"
    )
    return with_balance(changes, "changed_at")


def find_stockout_periods(inventory: DataFrame) -> DataFrame:
    """Find periods of negative stock and their lowest balance; ``ended_at`` is null if ongoing."""
    is_stockout = F.col("restock_needed")
    balances = materialize(
        compute_running_balance(inventory).filter(is_stockout | crosses_threshold())
    )
    restocked_at = following(F.when(~is_stockout, F.col("changed_at")))
    return (
        with_cumulative_measures(
            balances, ["product"], "changed_at", {"ended_at": restocked_at}
        )
        .filter(is_stockout)
        .groupBy("product", "ended_at")
        .agg(
            F.min("changed_at").alias("started_at"),
            F.min("balance").alias("lowest_balance"),
        )
        .select("product", "started_at", "ended_at", "lowest_balance")
    )


def get_stock_as_of_sale(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Join each sale to its product's stock balance and last change time as of the sale."""
    sale_columns = ("sale_id", "user_id", "product", "timestamp")
    stock = F.struct("balance", F.col("changed_at").alias("last_change_at")).alias(
        "stock"
    )
    event_time = F.col("changed_at").alias("moment")
    balances = materialize(
        compute_running_balance(inventory).select("product", event_time, stock)
    )
    sale_events = sales.select(
        *sale_columns, once(parse_moment("timestamp")).alias("moment")
    )
    return as_of_join(sale_events, balances, ["product"], "moment", "stock").select(
        *sale_columns, "stock.*"
    )


def days_of_cover(
    sales: DataFrame, inventory: DataFrame, last_day: date, window_days: int = 28
) -> DataFrame:
    """Estimate days of cover per product from demand in the window ending on ``last_day``."""
    sale_date = parse_moment("timestamp").cast("date")
    in_window = sale_date.between(last_day - timedelta(days=window_days - 1), last_day)
    demand = sales.select(
        "product", F.when(in_window, F.col("quantity")).alias("quantity")
    )
    stock = F.col("inventory")
    units = F.col("recent_units")
    cover = F.when(
        stock.isNotNull() & (units > 0),
        window_days * F.greatest(stock, F.lit(0)) / units,
    )
    return (
        union_by_name([demand, inventory.select("product", "stock_count")])
        .groupBy("product")
        .agg(
            F.sum("stock_count").alias("inventory"),
            F.sum("quantity").alias("recent_units"),
        )
        .fillna({"recent_units": 0})
        .withColumns({"restock_needed": needs_restock(stock), "days_of_cover": cover})
        .select(
            "product", "inventory", "restock_needed", "recent_units", "days_of_cover"
        )
    )
