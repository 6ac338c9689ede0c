"""DuckDB queries for the expected output of the streaming jobs after all input is processed."""

from shoplake.plans.clickstream.expected_sql import PARSED_LOGS
from shoplake.plans.expected_sql import (
    REGION,
    TYPED_KEYWORD,
    parse_decimal_sql,
    event_time_subquery,
)
from shoplake.plans.ingest.expected_sql import landed
from shoplake.plans.search.expected_sql import SEARCH_BASE_CTES
from shoplake.schemas import ENTITIES, SALES, USERS

LANDED_RECORDS = f"""
SELECT entity, ingest_hour, sale_id, inventory_id, user_id, product, price, quantity, stock_count,
       timestamp, user_name, email, age, gender, registered_on
FROM ({" UNION ALL BY NAME ".join(landed(entity) for entity in ENTITIES)})
"""

ENRICHED_LOGS = f"""
SELECT log_id, ingest_ts::DATE AS ingest_date, * EXCLUDE (log_id, ingest_ts),
       {parse_decimal_sql("location[1]")} AS latitude, {parse_decimal_sql("location[2]")} AS longitude,
       {REGION} AS region
FROM {PARSED_LOGS}
"""

HOURLY_REVENUE = f"""
SELECT date_trunc('hour', moment) AS hour_start, product, count(*) AS sale_count,
       sum(quantity)::BIGINT AS units, sum(price * quantity) AS revenue
FROM {event_time_subquery(landed(SALES))} GROUP BY ALL
"""

UPSERTED_USERS = f"""
WITH latest AS (
    SELECT user_id, user_name, email, age, gender, registered_on FROM {landed(USERS)}
    QUALIFY row_number() OVER (
        PARTITION BY user_id, user_name ORDER BY ingest_ts DESC, message_id DESC
    ) = 1
)
SELECT * FROM latest
UNION ALL
SELECT * FROM warehouse_users AS stored ANTI JOIN latest
    ON stored.user_id = latest.user_id AND stored.user_name IS NOT DISTINCT FROM latest.user_name
"""

RESTOCK_ALERTS = """
SELECT product, ingest_ts, balance < 0 AS restock_needed, balance
FROM (
    SELECT DISTINCT product, ingest_ts,
           sum(stock_count) OVER (PARTITION BY product ORDER BY ingest_ts)::BIGINT AS balance
    FROM raw_inventory WHERE product IS NOT NULL AND stock_count IS NOT NULL
)
QUALIFY restock_needed <> (lag(balance, 1, 0) OVER (PARTITION BY product ORDER BY ingest_ts) < 0)
"""

SESSIONS_PER_IP = """
WITH marked AS (
    SELECT *, ingest_ts > lag(ingest_ts) OVER (PARTITION BY ip_address ORDER BY ingest_ts)
                          + INTERVAL 30 MINUTE AS opens
    FROM site_logs WHERE ip_address <> ''
)
SELECT ip_address, min(ingest_ts) AS started_at, max(ingest_ts) AS ended_at, count(*) AS log_count,
       count(*) FILTER (event = 'purchase') AS purchases
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY ip_address ORDER BY ingest_ts) AS visit
    FROM marked
)
GROUP BY ip_address, visit
"""

CHECKOUT_CONFIRMATIONS = """
SELECT log_id, logs.user_id, logs.ingest_ts AS checkout_at, min(sales.ingest_ts) AS confirmed_at
FROM site_logs AS logs
LEFT JOIN raw_sales AS sales ON logs.user_id = sales.user_id
    AND sales.ingest_ts BETWEEN logs.ingest_ts AND logs.ingest_ts + INTERVAL 30 MINUTE
WHERE event = 'checkout' GROUP BY ALL
"""

TRENDING_KEYWORDS = f"""
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, keyword)::INT
           AS keyword_rank,
       keyword, count(*) AS searches
FROM (
    SELECT date_trunc('hour', ingest_ts) - to_hours(unnest(range(6))) AS window_start,
           {TYPED_KEYWORD} AS keyword
    FROM {PARSED_LOGS} WHERE event = 'search' AND keyword <> ''
)
GROUP BY window_start, keyword QUALIFY keyword_rank <= 3
"""

UNEXPIRED_TERMS = f"""WITH {SEARCH_BASE_CTES}
SELECT term, count(DISTINCT log_id) AS df, count(*) AS occurrences FROM words
WHERE ingest_ts::DATE >= (SELECT max(ingest_ts)::DATE - 2 FROM log_messages) GROUP BY term
"""

SAVED_SEARCH_MATCHES = f"""WITH {SEARCH_BASE_CTES}
SELECT query_id, date_trunc('hour', ingest_ts) AS hour_start, count(*) AS match_count,
       min(log_id) AS first_log_id
FROM (SELECT log_id, ingest_ts, list(term) AS terms FROM lemmas GROUP BY ALL)
JOIN (SELECT query_id, list(token) AS wanted FROM query_tokens GROUP BY ALL)
    ON list_has_all(terms, wanted)
GROUP BY ALL
"""
