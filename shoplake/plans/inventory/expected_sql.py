"""DuckDB reference SQL defining the expected results of the stock reports."""

from shoplake.plans.expected_sql import moment, event_time_subquery

RUNNING_BALANCES = f"""
SELECT product, moment AS changed_at, sum(stock_count)::BIGINT AS net_change,
       sum(sum(stock_count)) OVER (PARTITION BY product ORDER BY moment)::BIGINT AS balance,
       balance < 0 AS restock_needed
FROM {event_time_subquery("warehouse_inventory", "product", "stock_count")} GROUP BY product, moment
"""

STOCKOUT_PERIODS = f"""
SELECT product, min(changed_at) AS started_at, last(next_change ORDER BY changed_at) AS ended_at,
       min(balance) AS lowest_balance
FROM (
    SELECT *, lead(changed_at) OVER timeline AS next_change,
           count(*) FILTER (balance >= 0) OVER timeline AS run
    FROM ({RUNNING_BALANCES}) WINDOW timeline AS (PARTITION BY product ORDER BY changed_at)
)
WHERE balance < 0 GROUP BY product, run
"""

STOCK_AS_OF_SALE = f"""
SELECT sale_id, user_id, sales.product, timestamp, balance, changed_at AS last_change_at
FROM (SELECT *, {moment()} AS moment FROM warehouse_sales) AS sales
LEFT JOIN (
    SELECT *, lead(changed_at, 1, 'infinity') OVER (PARTITION BY product ORDER BY changed_at)
                  AS next_change
    FROM ({RUNNING_BALANCES})
) AS levels ON sales.product = levels.product AND changed_at <= moment AND moment < next_change
"""

DAYS_OF_COVER = f"""
SELECT coalesce(stock.product, demand.product) AS product, inventory,
       inventory < 0 AS restock_needed, coalesce(units, 0) AS recent_units,
       CASE WHEN units > 0 THEN 28 * if(inventory < 0, 0, inventory) / units END AS days_of_cover
FROM (
    SELECT product, sum(stock_count)::BIGINT AS inventory FROM warehouse_inventory GROUP BY ALL
) AS stock
FULL JOIN (
    SELECT product, sum(quantity) FILTER (
               ({moment()})::DATE BETWEEN '2024-03-25' AND '2024-04-21'
           )::BIGINT AS units
    FROM warehouse_sales GROUP BY ALL
) AS demand ON stock.product IS NOT DISTINCT FROM demand.product
"""
