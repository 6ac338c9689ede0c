"""Entry points that run the customer reports on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shoplake.plans.customers import identity, loyalty, profiles
from shoplake.sources.scratch import materialize, new_scratch_folder
from shoplake.sources.tables import read_table, read_tables


def revenue_by_demographic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by gender and age group without double-counting renamed users."""
    sales, users = read_tables(spark, data_dir, "warehouse_sales", "warehouse_users")
    return profiles.revenue_by_group(sales, users)


def customer_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine profile, purchases and browsing into one row per user."""
    tables = read_tables(
        spark, data_dir, "warehouse_users", "warehouse_sales", "site_logs"
    )
    return profiles.build_customer_overview(*tables)


def user_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 profile history from raw user records."""
    return profiles.build_profile_history(read_table(spark, data_dir, "raw_users"))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and spend."""
    return loyalty.compute_rfm_scores(read_table(spark, data_dir, "warehouse_sales"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly purchase retention for each weekly registration cohort."""
    users, sales = read_tables(spark, data_dir, "warehouse_users", "warehouse_sales")
    return loyalty.weekly_retention(users, sales)


def approx_buyer_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize weekly sketches and use them to estimate buyer overlap between pairs of weeks."""
    sketches = loyalty.weekly_buyer_sketches(
        read_table(spark, data_dir, "warehouse_sales")
    )
    return loyalty.estimate_buyer_overlap(
        materialize(sketches, new_scratch_folder(spark, "weekly-sketches"))
    )


def visitor_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group user ids linked by shared IP or email addresses."""
    return identity.resolve_identities(
        *read_tables(spark, data_dir, "site_logs", "warehouse_users")
    )
