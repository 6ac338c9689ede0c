"""Entry points that run the models on the tables in a data directory.

The default cutoffs hold out later sales for evaluating the predictions.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shoplake.plans.models.forecast import forecast_demand
from shoplake.plans.models.recommendations import recommend
from shoplake.plans.models.repeat_purchase import repeat_purchase_chances
from shoplake.plans.models.segments import segment_customers
from shoplake.sources.tables import read_table


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by purchase behaviour."""
    return segment_customers(read_table(spark, data_dir, "warehouse_sales"))


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 4, 1)
) -> DataFrame:
    """Recommend five products that each user has not yet purchased."""
    return recommend(read_table(spark, data_dir, "warehouse_sales"), cutoff)


def repeat_purchase_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 3, 25)
) -> DataFrame:
    """Predict which buyers will buy again within four weeks."""
    return repeat_purchase_chances(
        read_table(spark, data_dir, "warehouse_sales"), cutoff
    )


def demand_forecast(
    spark: SparkSession, data_dir: str, first_day: date = date(2024, 4, 8)
) -> DataFrame:
    """Forecast each product's daily units for two weeks."""
    return forecast_demand(read_table(spark, data_dir, "warehouse_sales"), first_day)
