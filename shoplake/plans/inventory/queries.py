"""Entry points that run the stock reports on the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shoplake.plans.inventory import stock
from shoplake.sources.tables import read_table


def _read_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "warehouse_inventory")


def inventory_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running stock balance of each product."""
    return stock.compute_running_balance(_read_inventory(spark, data_dir))


def stockout_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the periods in which a product needed restocking."""
    return stock.find_stockout_periods(_read_inventory(spark, data_dir))


def stock_at_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sale to its product's stock level as of the sale time."""
    sales = read_table(spark, data_dir, "warehouse_sales")
    return stock.get_stock_as_of_sale(sales, _read_inventory(spark, data_dir))


def stock_cover(
    spark: SparkSession, data_dir: str, last_day: date = date(2024, 4, 21)
) -> DataFrame:
    """Estimate days of cover per product from the last four weeks of demand."""
    sales = read_table(spark, data_dir, "warehouse_sales")
    return stock.days_of_cover(sales, _read_inventory(spark, data_dir), last_day)
