"""Forecast daily demand per product for restock planning."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.plans.common import with_event_time
from shoplake.sources.scratch import materialize

# Additive smoothing: units added to each weekday so sparse sales do not look like seasonality.
_WEEKDAY_PRIOR = 10.0


def forecast_demand(
    sales: DataFrame, first_day: date, days: int = 14, half_life_weeks: float = 2.0
) -> DataFrame:
    """Return daily forecast and actual units per product for ``days`` days from ``first_day``.

    The forecast is the product's weekly level (an exponentially weighted mean of weekly units since
    its first sale) times the weekday's share of weekly demand. That share is estimated across all
    products because per-product sales are too sparse. Only sales before ``first_day`` are used to
    fit the forecast.
    """
    day = F.col("sale_date")
    units = F.col("actual_units")
    daily_sales = materialize(
        with_event_time(sales, "product", "quantity")
        .groupBy("product", F.col("day").alias("sale_date"))
        .agg(F.sum("quantity").alias("actual_units"))
    )
    decay = 0.5 ** (1 / half_life_weeks)
    weeks_ago = F.floor((F.datediff(F.lit(first_day), day) - 1) / 7)
    weighted_units = F.greatest(
        F.sum(units * F.pow(F.lit(decay), weeks_ago)), F.lit(0.0)
    )
    history = daily_sales.filter(day < first_day)

    units_by_weekday = dict(
        history.groupBy(F.weekday(day)).agg(weighted_units).collect()
    )
    seasonality = [
        units_by_weekday.get(weekday, 0.0) + _WEEKDAY_PRIOR for weekday in range(7)
    ]
    weekday_share = F.get(F.lit(seasonality), F.weekday(day)) / sum(seasonality)

    total_weight = (1 - F.pow(F.lit(decay), F.max(weeks_ago) + 1)) / (1 - decay)
    forecast_dates = F.lit(
        [first_day + timedelta(days=offset) for offset in range(days)]
    )
    return (
        history.groupBy("product")
        .agg((weighted_units / total_weight).alias("level"))
        .withColumn("sale_date", F.explode(forecast_dates))
        .join(daily_sales, ["product", "sale_date"], "left")
        .fillna({"actual_units": 0})
        .select(
            "product",
            day,
            units,
            (F.col("level") * weekday_share).alias("forecast_units"),
        )
    )
