"""DuckDB SQL that defines the expected results of the warehouse queries."""

from shoplake.plans.expected_sql import desc_nulls_last
from shoplake.plans.ingest.expected_sql import landed
from shoplake.plans.warehouse.queries import PRODUCT_SCORECARD
from shoplake.schemas import ENTITIES, INVENTORY, SALES, USERS, Entity


def _build_dedup_sql(entity: Entity, source: str | None = None) -> str:
    key = ", ".join(entity.key)
    return f"""
        SELECT {key}, {", ".join(entity.values)}, ingest_ts,
               count(*) OVER (PARTITION BY {key}) AS copies
        FROM {source or f"raw_{entity.table}"}
        QUALIFY row_number() OVER (
            PARTITION BY {key} ORDER BY {desc_nulls_last("ingest_ts", *entity.values)}
        ) = 1
    """


def _build_upsert_sql(entity: Entity) -> str:
    key = ", ".join(entity.key)
    columns = ", ".join(f"kept.{name}" for name in entity.columns)
    target = f"warehouse_{entity.table}"
    updates = f"({_build_dedup_sql(entity)}) AS kept"
    return f"""
        SELECT * FROM {target} ANTI JOIN {updates} USING ({key})
        UNION ALL SELECT {columns} FROM {updates} LEFT JOIN {target} USING ({key})
    """


def _build_sales_summary_sql(source: str) -> str:
    return f"""
        SELECT product, sum(quantity)::BIGINT AS total_quantity_sold,
               sum(price * quantity) AS total_revenue
        FROM {source} GROUP BY product
    """


def _build_inventory_summary_sql(source: str) -> str:
    return f"""
        SELECT product, sum(stock_count)::BIGINT AS inventory,
               sum(stock_count) < 0 AS restock_needed
        FROM {source} GROUP BY product
    """


DEDUPLICATED_SALES = _build_dedup_sql(SALES)
DEDUPLICATED_INVENTORY = _build_dedup_sql(INVENTORY)
DEDUPLICATED_USERS = _build_dedup_sql(USERS)
MERGED_SALES = _build_upsert_sql(SALES)
MERGED_INVENTORY = _build_upsert_sql(INVENTORY)
MERGED_USERS = _build_upsert_sql(USERS)
SALES_PER_PRODUCT = _build_sales_summary_sql("warehouse_sales")
STOCK_PER_PRODUCT = _build_inventory_summary_sql("warehouse_inventory")

REFRESHED_TABLE_TOTALS = f"""
SELECT 'sales' AS table_name, product, count(*) AS row_count, sum(quantity)::BIGINT AS units,
       sum(price * quantity) AS revenue, NULL::BOOLEAN AS restock_needed
FROM ({MERGED_SALES}) GROUP BY product
UNION ALL SELECT 'inventory', product, count(*), sum(stock_count)::BIGINT, NULL, NULL
FROM ({MERGED_INVENTORY}) GROUP BY product
UNION ALL SELECT 'users', NULL, count(*), NULL, NULL, NULL
FROM ({MERGED_USERS}) HAVING count(*) > 0
UNION ALL SELECT 'sales_aggregated', product, 1, total_quantity_sold, total_revenue, NULL
FROM ({_build_sales_summary_sql("raw_sales")})
UNION ALL SELECT 'inventory_aggregated', product, 1, inventory, NULL, restock_needed
FROM ({_build_inventory_summary_sql("raw_inventory")})
"""

LANDED_AND_STORED_SALES = f"""
WITH sales AS {landed(SALES)}, summary AS ({_build_sales_summary_sql("sales")})
SELECT summary.*, count(kept.copies) AS stored_sales, sum(quantity)::BIGINT AS stored_units,
       sum(price * quantity) AS stored_revenue
FROM summary
LEFT JOIN ({_build_dedup_sql(SALES, "sales")}) AS kept
    ON summary.product IS NOT DISTINCT FROM kept.product
GROUP BY ALL
"""

PENDING_SALES_CHANGES = f"""
SELECT if(stored.sale_id IS NULL, 'insert', 'update') AS change_type,
       kept.sale_id, kept.user_id, kept.timestamp,
       stored.price AS old_price, stored.product AS old_product, stored.quantity AS old_quantity,
       kept.price AS new_price, kept.product AS new_product, kept.quantity AS new_quantity
FROM ({DEDUPLICATED_SALES}) AS kept
LEFT JOIN warehouse_sales AS stored USING (sale_id, user_id, timestamp)
WHERE stored.sale_id IS NULL OR stored.price IS DISTINCT FROM kept.price
   OR stored.product IS DISTINCT FROM kept.product OR stored.quantity IS DISTINCT FROM kept.quantity
"""

SALES_SUMMARY_VERSIONS = """
WITH versions AS (
    SELECT version_number, product, sum(quantity)::BIGINT AS total_quantity_sold,
           sum(price * quantity) AS total_revenue
    FROM raw_sales
    JOIN (VALUES (1, '2024-02-01'), (2, '2024-03-01'), (3, '2024-04-01'), (4, 'infinity'))
        AS closings(version_number, closing) ON ingest_ts < closing::TIMESTAMP
    GROUP BY ALL
)
SELECT later.*, coalesce(later.total_quantity_sold, 0) - coalesce(earlier.total_quantity_sold, 0)
           AS quantity_change
FROM versions AS later
LEFT JOIN versions AS earlier ON earlier.version_number = later.version_number - 1
    AND earlier.product IS NOT DISTINCT FROM later.product
"""

_FIVE_TABLES = f"""
WITH sales AS (FROM warehouse_sales), inventory AS (FROM warehouse_inventory),
     users AS (FROM warehouse_users), sales_aggregated AS ({SALES_PER_PRODUCT}),
     inventory_aggregated AS ({STOCK_PER_PRODUCT})
"""

SCORECARD_PER_PRODUCT = f"{_FIVE_TABLES} SELECT * FROM ({PRODUCT_SCORECARD})"

ROWS_PER_TABLE = f"""{_FIVE_TABLES}
SELECT 'sales' AS table_name, count(*) AS row_count FROM sales
UNION ALL SELECT 'inventory', count(*) FROM inventory
UNION ALL SELECT 'users', count(*) FROM users
UNION ALL SELECT 'sales_aggregated', count(*) FROM sales_aggregated
UNION ALL SELECT 'inventory_aggregated', count(*) FROM inventory_aggregated
"""

COLUMN_PROFILES = " UNION ALL ".join(
    f"""
    SELECT 'warehouse_{entity.table}' AS table_name, '{name}' AS column_name,
           count(*) AS row_count, count(*) - count({name}) AS null_count,
           count(DISTINCT {name}) AS distinct_count,
           if({dtype == "string"}, count(*) FILTER (trim({name}::VARCHAR, ' ') = ''), NULL)
               AS blank_count,
           if({dtype == "string"}, max(length({name}::VARCHAR)), NULL) AS max_length
    FROM warehouse_{entity.table}"""
    for entity in ENTITIES
    for name, dtype in entity.fields.items()
)

UNREGISTERED_USERS = """
SELECT user_id, coalesce(sale_count, 0) AS sale_count, coalesce(log_count, 0) AS log_count
FROM (SELECT user_id, count(*) AS sale_count FROM warehouse_sales GROUP BY ALL)
FULL JOIN (SELECT user_id, count(*) AS log_count FROM site_logs GROUP BY ALL) USING (user_id)
WHERE user_id IS NOT NULL
  AND user_id NOT IN (SELECT user_id FROM warehouse_users WHERE user_id IS NOT NULL)
"""

ROWS_AROUND_ERASURE = """
WITH minors AS (
    SELECT user_id AS erased_id FROM raw_users WHERE age < 18
    UNION SELECT user_id FROM warehouse_users WHERE age < 18
), held(table_name, ingest_date, user_id) AS (
    SELECT 'raw_sales', ingest_ts::DATE, user_id FROM raw_sales
    UNION ALL SELECT 'raw_users', ingest_ts::DATE, user_id FROM raw_users
    UNION ALL SELECT 'site_logs', ingest_ts::DATE, user_id FROM site_logs
    UNION ALL SELECT 'warehouse_sales', NULL, user_id FROM warehouse_sales
    UNION ALL SELECT 'warehouse_users', NULL, user_id FROM warehouse_users
)
SELECT table_name, ingest_date, count(*) AS rows_before, count(*) - count(erased_id) AS rows_after,
       count(DISTINCT erased_id) AS users_erased
FROM held LEFT JOIN minors ON user_id = erased_id GROUP BY ALL
"""
