"""Warehouse queries that run against the tables in a data directory."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.plans.clickstream.store import LogStore
from shoplake.plans.common import run_concurrently, union_by_name
from shoplake.plans.warehouse import audits, refresh
from shoplake.plans.warehouse.erasure import ENTITIES_WITH_USER_ID, erase_users
from shoplake.plans.warehouse.history import build_sales_summary_history
from shoplake.plans.warehouse.route import run_pipeline
from shoplake.plans.warehouse.store import TABLE_FIELDS, Warehouse, run_sql
from shoplake.plans.warehouse.summaries import (
    INVENTORY_SUMMARY,
    SALES_SUMMARY,
    SUMMARIES,
)
from shoplake.schemas import ENTITIES, INVENTORY, SALES, USERS, Entity
from shoplake.sources.raw_zone import DAY, RawZone
from shoplake.sources.scratch import (
    materialize,
    new_scratch_folder,
    delete_scratch_folder,
)
from shoplake.sources.tables import read_table, read_tables, stream_table

CONTROL_TOTALS = """
SELECT 'sales' AS table_name, product, count(*) AS row_count, sum(quantity) AS units,
       sum(price * quantity) AS revenue, CAST(NULL AS BOOLEAN) AS restock_needed
FROM sales GROUP BY product
UNION ALL
SELECT 'inventory', product, count(*), sum(stock_count), NULL, NULL
FROM inventory GROUP BY product
UNION ALL
SELECT 'users', NULL, count(*), NULL, NULL, NULL
FROM users HAVING count(*) > 0
UNION ALL
SELECT 'sales_aggregated', product, count(*), sum(total_quantity_sold), sum(total_revenue), NULL
FROM sales_aggregated GROUP BY product
UNION ALL
SELECT 'inventory_aggregated', product, count(*), sum(inventory), NULL, bool_or(restock_needed)
FROM inventory_aggregated GROUP BY product
"""

ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, COUNT(*) AS row_count FROM {name}"
    for name in TABLE_FIELDS
)

PRODUCT_SCORECARD = """
WITH ages AS (
    SELECT user_id, max(age) AS age FROM users WHERE age BETWEEN 18 AND 80 GROUP BY user_id
), audience AS (
    SELECT product, count(user_id) AS buyers, avg(age) AS mean_buyer_age
    FROM (SELECT DISTINCT product, user_id FROM sales) AS purchases
    LEFT JOIN ages USING (user_id)
    GROUP BY product
), movements AS (
    SELECT product, count(*) AS stock_changes FROM inventory GROUP BY product
)
SELECT product, total_quantity_sold, total_revenue, buyers, mean_buyer_age,
       coalesce(stock_changes, 0) AS stock_changes, stock.inventory, restock_needed
FROM sales_aggregated
JOIN audience USING (product)
LEFT JOIN movements USING (product)
LEFT JOIN inventory_aggregated AS stock USING (product)
"""


def _read_raw_table(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    return read_table(spark, data_dir, f"raw_{entity.table}")


def _read_warehouse_tables(
    spark: SparkSession, data_dir: str, *entities: Entity
) -> dict[str, DataFrame]:
    return {
        e.table: read_table(spark, data_dir, f"warehouse_{e.table}") for e in entities
    }


def _upsert_and_read(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    warehouse = Warehouse(
        new_scratch_folder(spark, "warehouse"),
        _read_warehouse_tables(spark, data_dir, entity),
    )
    refresh.merge_records(warehouse, entity, _read_raw_table(spark, data_dir, entity))
    return warehouse.read(entity.table)


def dedup_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw sales by key."""
    return refresh.deduplicate(_read_raw_table(spark, data_dir, SALES), SALES)


def dedup_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw stock changes by key."""
    return refresh.deduplicate(_read_raw_table(spark, data_dir, INVENTORY), INVENTORY)


def dedup_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw user records by key."""
    return refresh.deduplicate(_read_raw_table(spark, data_dir, USERS), USERS)


def upsert_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and corrected sales into the sales table."""
    return _upsert_and_read(spark, data_dir, SALES)


def upsert_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and corrected stock changes into the inventory table."""
    return _upsert_and_read(spark, data_dir, INVENTORY)


def upsert_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert registrations and profile changes into the users table."""
    return _upsert_and_read(spark, data_dir, USERS)


def sales_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units sold and revenue by product."""
    return SALES_SUMMARY.of(read_table(spark, data_dir, "warehouse_sales"))


def inventory_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum stock changes by product and flag products that need restocking."""
    return INVENTORY_SUMMARY.of(read_table(spark, data_dir, "warehouse_inventory"))


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily refresh and return control totals for the five warehouse tables."""
    root = new_scratch_folder(spark, "refresh")
    zone = RawZone(root / "raw")
    load_jobs = [
        partial(zone.load, entity, _read_raw_table(spark, data_dir, entity))
        for entity in ENTITIES
    ]
    run_concurrently(spark, load_jobs)
    warehouse = Warehouse(
        root / "warehouse", _read_warehouse_tables(spark, data_dir, *ENTITIES)
    )
    refresh.refresh(zone, warehouse)
    delete_scratch_folder(zone.root)
    return warehouse.sql(CONTROL_TOTALS)


def topic_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline on the business topic and return units and revenue by product."""
    return run_pipeline(
        stream_table(spark, data_dir, "shop_messages"),
        new_scratch_folder(spark, "route"),
    )


def user_erasure(spark: SparkSession, data_dir: str, adult_age: int = 18) -> DataFrame:
    """Erase underage users from the raw zone, warehouse and log store, and count remaining rows."""
    root = new_scratch_folder(spark, "erasure")
    zone = RawZone(root / "raw")
    log_store = LogStore(root / "logs")
    warehouse = Warehouse(
        root / "warehouse",
        _read_warehouse_tables(spark, data_dir, *ENTITIES_WITH_USER_ID),
    )
    load_jobs = [
        partial(log_store.load, read_table(spark, data_dir, "site_logs"), batch_id=0)
    ]
    for entity in ENTITIES_WITH_USER_ID:
        table = warehouse.tables[entity.table]
        load_jobs.append(partial(table.overwrite, table.read()))
        load_jobs.append(
            partial(zone.load, entity, _read_raw_table(spark, data_dir, entity), DAY)
        )
    run_concurrently(spark, load_jobs)

    minors_df = union_by_name([zone.read(USERS), warehouse.read(USERS.table)]).filter(
        F.col("age") < adult_age
    )
    return erase_users(minors_df, root / "request", zone, warehouse, log_store)


def warehouse_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales that the next merge would insert or update."""
    target_df = read_table(spark, data_dir, "warehouse_sales")
    return refresh.get_pending_changes(
        target_df, _read_raw_table(spark, data_dir, SALES), SALES
    )


def summary_versions(
    spark: SparkSession,
    data_dir: str,
    closings: Sequence[str] = ("2024-02-01", "2024-03-01", "2024-04-01"),
) -> DataFrame:
    """Write the sales summary as of each closing date and today, then compare the versions."""
    warehouse = Warehouse(new_scratch_folder(spark, "warehouse"))
    ingest_date = F.col("ingest_ts").cast("date")
    closings_missed = sum(
        ((ingest_date >= F.lit(day).cast("date")).cast("int") for day in closings),
        F.lit(0),
    )
    sales_df = _read_raw_table(spark, data_dir, SALES).withColumn(
        "closings_missed", closings_missed
    )
    subtotals_df = materialize(SALES_SUMMARY.of(sales_df, "closings_missed"))
    for closing_index in range(len(closings) + 1):
        as_of_df = subtotals_df.filter(F.col("closings_missed") <= closing_index)
        warehouse.tables[SALES_SUMMARY.table].overwrite(
            SALES_SUMMARY.of_subtotals(as_of_df)
        )
    return build_sales_summary_history(warehouse)


def sql_adhoc(
    spark: SparkSession, data_dir: str, statement: str = PRODUCT_SCORECARD
) -> DataFrame:
    """Run ad hoc SQL on the warehouse tables; defaults to a scorecard that joins all five."""
    tables = _read_warehouse_tables(spark, data_dir, *ENTITIES)
    summaries = {
        summary.table: summary.of(tables[summary.entity.table]) for summary in SUMMARIES
    }
    return run_sql(spark, tables | summaries, statement)


def sql_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each warehouse table using SQL."""
    return sql_adhoc(spark, data_dir, f"{ROW_COUNTS};")


def sql_sales_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview ten rows of the sales table using SQL."""
    return sql_adhoc(spark, data_dir, "SELECT * FROM sales LIMIT 10;")


def warehouse_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the three entity tables."""
    table_names = [f"warehouse_{entity.table}" for entity in ENTITIES]
    return union_by_name(
        audits.profile_columns(read_table(spark, data_dir, name), name)
        for name in table_names
    )


def unknown_user_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user IDs that appear in sales or site logs but not in the users table."""
    tables = read_tables(
        spark, data_dir, "warehouse_sales", "site_logs", "warehouse_users"
    )
    return audits.find_unregistered_users(*tables)
