"""Entry points that run the sales reports against the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shoplake.plans.sales import baskets, buyers, calendar
from shoplake.sources.tables import read_table


def _read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "warehouse_sales")


def sales_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by month, day and product, including subtotals."""
    return calendar.build_calendar_rollup(_read_sales(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which each product's daily modal price was unchanged."""
    return calendar.find_price_periods(_read_sales(spark, data_dir))


def sales_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a product's unit sales far exceeded its trailing average."""
    return calendar.detect_spike_days(_read_sales(spark, data_dir))


def top_buyers_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five buyers of each product by units purchased."""
    return buyers.get_top_buyers(_read_sales(spark, data_dir))


def repeat_purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the time between a buyer's repeat purchases, aggregated by product."""
    return buyers.compute_repurchase_intervals(_read_sales(spark, data_dir))


def product_copurchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that share buyers, with the lift of each pair."""
    return baskets.find_copurchase_pairs(_read_sales(spark, data_dir))


def product_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of products bought by the same users."""
    return baskets.bundles(_read_sales(spark, data_dir))
