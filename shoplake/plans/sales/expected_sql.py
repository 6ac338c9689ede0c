"""Expected results of the sales reports, expressed in DuckDB SQL."""

from shoplake.plans.expected_sql import moment, event_time_subquery

SALES_CALENDAR_ROLLUP = f"""
SELECT CASE grouping(sale_month, sale_date, product) WHEN 0 THEN 'day_product' WHEN 1 THEN 'day'
            WHEN 2 THEN 'month_product' WHEN 3 THEN 'month' ELSE 'total' END AS grain,
       sale_month, sale_date, product, count(*) AS sale_count, sum(quantity)::BIGINT AS units,
       sum(price * quantity) AS revenue
FROM (
    SELECT *, ({moment()})::DATE AS sale_date, strftime(sale_date, '%Y-%m') AS sale_month
    FROM warehouse_sales
)
GROUP BY GROUPING SETS (
    (sale_month, sale_date, product), (sale_month, sale_date), (sale_month, product),
    (sale_month), ()
)
HAVING count(*) > 0
"""

MODAL_PRICE_PERIODS = f"""
WITH daily AS (
    SELECT product, day, first(price ORDER BY sales DESC, price DESC) AS price, sum(sales) AS sales
    FROM (
        SELECT product, day, price, count(*) AS sales
        FROM {event_time_subquery("warehouse_sales", "product")} WHERE isfinite(price) GROUP BY ALL
    )
    GROUP BY product, day
)
SELECT product, min(day) AS first_date, max(day) AS last_date, price,
       sum(sales)::BIGINT AS sale_count
FROM (
    SELECT *, row_number() OVER (PARTITION BY product ORDER BY day)
              - row_number() OVER (PARTITION BY product, price ORDER BY day) AS run
    FROM daily
)
GROUP BY product, price, run
"""

SPIKE_DAYS = f"""
WITH daily AS (
    SELECT product, day, sum(quantity)::BIGINT AS units
    FROM {event_time_subquery("warehouse_sales", "product", "quantity")} GROUP BY ALL
)
SELECT product, today.day AS sale_date, today.units,
       coalesce(sum(other.units) FILTER (today.day - other.day BETWEEN 1 AND 14), 0) / 14
           AS prior_mean
FROM daily AS today JOIN daily AS other USING (product)
GROUP BY product, today.day, today.units
HAVING today.units >= 5 AND today.units > 3 * prior_mean AND today.day - min(other.day) >= 14
"""

TOP_BUYERS = """
SELECT product, row_number() OVER (PARTITION BY product ORDER BY sum(quantity) DESC, user_id)::INT
           AS buyer_rank,
       user_id, sum(quantity)::BIGINT AS units, count(*) AS sale_count
FROM warehouse_sales
WHERE product IS NOT NULL AND user_id IS NOT NULL AND quantity IS NOT NULL
GROUP BY product, user_id QUALIFY buyer_rank <= 5
"""

REPURCHASE_INTERVALS = f"""
SELECT product, count(DISTINCT user_id) AS repeat_buyers, count(*) AS gap_count,
       avg(gap) AS mean_gap_hours, median(gap) AS median_gap_hours
FROM (
    SELECT *, (micros - lag(micros) OVER (PARTITION BY user_id, product ORDER BY micros)) / 3.6e9
                  AS gap
    FROM (
        SELECT DISTINCT user_id, product, epoch_us(moment) AS micros
        FROM {event_time_subquery("warehouse_sales", "user_id", "product")}
    )
)
WHERE gap IS NOT NULL GROUP BY ALL
"""

_BASKETS = """
bought AS (
    SELECT DISTINCT user_id, product FROM warehouse_sales
    WHERE user_id IS NOT NULL AND product IS NOT NULL
), everyone AS (SELECT count(DISTINCT user_id) FROM bought)"""

PRODUCT_PAIRS = f"""
WITH {_BASKETS}, sized AS (SELECT *, count(*) OVER (PARTITION BY product) AS buyers FROM bought)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS shared_buyers,
       a.buyers AS buyers_a, b.buyers AS buyers_b,
       count(*) * (FROM everyone) / (a.buyers * b.buyers) AS lift
FROM sized AS a JOIN sized AS b ON a.user_id = b.user_id AND a.product < b.product
GROUP BY a.product, b.product, a.buyers, b.buyers HAVING count(*) >= 2
"""

FREQUENT_ITEMSETS = f"""
WITH RECURSIVE {_BASKETS}, contained(user_id, products) AS (
    SELECT user_id, [product] FROM bought
    UNION ALL
    SELECT user_id, list_append(products, product) AS grown
    FROM contained JOIN bought USING (user_id) WHERE product > products[-1] AND len(products) < 4
    QUALIFY 100 * count(*) OVER (PARTITION BY grown) >= greatest(500, (FROM everyone))
)
SELECT products[1] AS product_1, products[2] AS product_2, products[3] AS product_3,
       products[4] AS product_4, count(*) AS buyers, count(*) / (FROM everyone) AS support
FROM contained WHERE len(products) >= 2 GROUP BY products
"""
