"""Sales reports by date. All windows run over daily aggregates, one row per product and day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.numbers import is_finite, sales_aggregates
from shoplake.functions.times import parse_moment
from shoplake.plans.common import with_event_time

GRAINS = {
    "day_product": ("sale_month", "sale_date", "product"),
    "day": ("sale_month", "sale_date"),
    "month_product": ("sale_month", "product"),
    "month": ("sale_month",),
    "total": (),
}


def build_calendar_rollup(sales: DataFrame) -> DataFrame:
    """Aggregate sales at every grain, keeping rows without a valid timestamp under a null date.

    Sales are pre-aggregated, so the grouping sets expand daily totals rather than individual sales.
    """
    dimensions = GRAINS["day_product"]
    grain = F.lit(None)
    for name, grouping_set in GRAINS.items():
        grouping_id = int(
            "".join("0" if column in grouping_set else "1" for column in dimensions), 2
        )
        grain = F.when(F.grouping_id() == grouping_id, name).otherwise(grain)
    measures = ("sale_count", "units", "revenue")
    return (
        sales.groupBy(
            parse_moment("timestamp").cast("date").alias("sale_date"), "product"
        )
        .agg(*sales_aggregates())
        .withColumn("sale_month", F.substring(F.col("sale_date").cast("string"), 1, 7))
        .groupingSets(
            [list(grouping_set) for grouping_set in GRAINS.values()], *dimensions
        )
        .agg(grain.alias("grain"), *[F.sum(name).alias(name) for name in measures])
        .select("grain", *dimensions, *measures)
    )


def find_price_periods(sales: DataFrame) -> DataFrame:
    """Find periods of consecutive selling days on which a product had the same modal price.

    Each day's most frequent price is used, with ties broken by the highest price, so that one-off
    discounts do not count as a price change.
    """
    daily_prices = (
        with_event_time(sales.filter(is_finite(F.col("price"))), "product")
        .groupBy("product", "day", "price")
        .count()
        .groupBy("product", "day")
        .agg(
            F.max(F.struct("count", "price"))["price"].alias("price"),
            F.sum("count").alias("sales"),
        )
    )
    window = Window.partitionBy("product").orderBy("day")
    return (
        daily_prices.withColumn(
            "changed", ~F.col("price").eqNullSafe(F.lag("price").over(window))
        )
        .withColumn("period", F.count_if("changed").over(window))
        .groupBy("product", "period", "price")
        .agg(
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            F.sum("sales").alias("sale_count"),
        )
        .select("product", "first_date", "last_date", "price", "sale_count")
    )


def detect_spike_days(
    sales: DataFrame, window_days: int = 14, factor: int = 3, min_units: int = 5
) -> DataFrame:
    """Find days on which a product sold more than ``factor`` times its trailing daily mean.

    The mean covers the previous ``window_days`` days, counting days without sales as 0. A product
    must have been on sale for the full window.
    """
    window = Window.partitionBy("product").orderBy(F.unix_date("sale_date"))
    prior_units = F.coalesce(
        F.sum("units").over(window.rangeBetween(-window_days, -1)), F.lit(0)
    )
    days_on_sale = F.datediff("sale_date", F.min("sale_date").over(window))
    units = F.col("units")
    return (
        with_event_time(sales, "product", "quantity")
        .groupBy("product", F.col("day").alias("sale_date"))
        .agg(F.sum("quantity").alias("units"))
        .withColumns({"prior": prior_units, "age": days_on_sale})
        .filter(F.col("age") >= window_days)
        .filter((units >= min_units) & (window_days * units > factor * F.col("prior")))
        .select(
            "product",
            "sale_date",
            "units",
            (F.col("prior") / window_days).alias("prior_mean"),
        )
    )
