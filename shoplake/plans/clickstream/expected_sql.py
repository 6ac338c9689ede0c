"""DuckDB reference SQL that defines the expected results of the clickstream queries."""

from shoplake.functions.log_fields import BROWSERS, EVENTS, KEYWORDS
from shoplake.plans.expected_sql import (
    REGION,
    TYPED_KEYWORD,
    parse_decimal_sql,
    json_field,
    json_object,
    moment,
    event_time_subquery,
)
from shoplake.schemas import LOG_FIELDS

PARSED_LOGS = f"""(
    SELECT log_id, ingest_ts, message, document IS NOT NULL AS parsed_ok,
           {", ".join(json_field("document", name, data_type) for name, data_type in LOG_FIELDS.items())}
    FROM (SELECT *, {json_object("message")} AS document FROM log_messages)
)"""

_COORDINATES = f"{parse_decimal_sql('location[1]')} AS lat, {parse_decimal_sql('location[2]')} AS lon"
_USES_BROWSER = (
    "(contains(user_agent, browser) OR contains(user_agent, lower(browser)))"
)

MAP_POINTS = f"""
SELECT *, {_COORDINATES} FROM site_logs WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
"""

PAGE_VIEW_PAIRS = """
SELECT * FROM (
    SELECT user_id, unnest(page_views[:-2]) AS from_page, unnest(page_views[2:]) AS to_page
    FROM site_logs
)
WHERE from_page <> '' AND to_page <> ''
"""

LIPSTICK_SEARCHES_IN_CHROME = """
SELECT * EXCLUDE (dataset, ingest_ts) FROM site_logs
WHERE contains(lower(search_keywords), 'lipstick') AND regexp_matches(user_agent, '[Cc]hrome')
"""

LOGS_AFTER_RETENTION = """
SELECT dataset, ingest_date, expired, count(*) AS logs_before,
       count(*) FILTER (NOT expired) AS logs_after
FROM (
    SELECT dataset, ingest_ts::DATE AS ingest_date,
           starts_with(dataset, 'logstash-') AND ingest_date < '2024-04-20' AS expired
    FROM site_logs
)
GROUP BY ALL
"""

SEARCHER_POINTS = f"""
SELECT keyword, browser, log_id, {_COORDINATES}
FROM {PARSED_LOGS}
JOIN unnest({list(KEYWORDS)}) AS k(keyword) ON contains(lower(search_keywords), lower(keyword))
JOIN unnest({list(BROWSERS)}) AS b(browser) ON {_USES_BROWSER}
WHERE lat IS NOT NULL AND lon IS NOT NULL
"""

MAP_CELLS = f"""
SELECT cells_per_degree, floor(lat * cells_per_degree)::INT AS lat_cell,
       floor(lon * cells_per_degree)::INT AS lon_cell, count(*) AS points,
       count(DISTINCT user_id) AS visitors, count(*) FILTER (event = 'search') AS searches
FROM (SELECT *, unnest([1, 4, 16]) AS cells_per_degree FROM ({MAP_POINTS}))
GROUP BY ALL
"""

HOTSPOTS = f"""
WITH RECURSIVE busy AS (
    SELECT floor(lat * 8)::INT AS y, floor(lon * 8)::INT AS x, count(*) AS points
    FROM ({MAP_POINTS}) GROUP BY ALL HAVING count(*) >= 5
), reach(y, x, origin) AS (
    SELECT y, x, [y, x] FROM busy
    UNION
    SELECT busy.y, busy.x, origin FROM reach
    JOIN busy ON busy.y BETWEEN reach.y - 1 AND reach.y + 1 AND abs(busy.x - reach.x) <= 1
)
SELECT origin[1] AS lat_cell, origin[2] AS lon_cell, count(*) AS cell_count,
       sum(points)::BIGINT AS points
FROM (SELECT y, x, min(origin) AS origin FROM reach GROUP BY y, x) JOIN busy USING (y, x)
GROUP BY ALL
"""

TOP_KEYWORDS_PER_REGION = f"""
SELECT region, row_number() OVER (PARTITION BY region ORDER BY searches DESC, keyword)::INT
           AS keyword_rank,
       keyword, searches, searches / sum(searches) OVER (PARTITION BY region) AS share
FROM (
    SELECT {REGION} AS region, {TYPED_KEYWORD} AS keyword, count(*) AS searches
    FROM site_logs WHERE event = 'search' AND len(location) >= 3 AND keyword <> '' GROUP BY ALL
)
QUALIFY keyword_rank <= 3
"""

EVENTS_PER_BROWSER = f"""
SELECT ingest_ts::DATE AS ingest_date, coalesce(browser, 'Other') AS browser,
       {", ".join(f"count(*) FILTER (event = '{event}') AS n_{event}" for event in EVENTS)},
       count(*) FILTER (event IS NULL OR event NOT IN {EVENTS}) AS n_other
FROM site_logs LEFT JOIN unnest({list(BROWSERS)}) AS b(browser) ON {_USES_BROWSER}
GROUP BY ALL
"""

ACTIVE_USERS = """
SELECT activity_date,
       count(DISTINCT user_id) FILTER (day = activity_date) AS users_1d,
       count(DISTINCT user_id) FILTER (day > activity_date - 7) AS users_7d,
       count(DISTINCT user_id) AS users_28d,
       count(DISTINCT user_id) FILTER (first_day = activity_date) AS new_users
FROM (SELECT DISTINCT ingest_ts::DATE AS activity_date FROM site_logs)
JOIN (
    SELECT user_id, ingest_ts::DATE AS day, min(day) OVER (PARTITION BY user_id) AS first_day
    FROM site_logs
) ON day BETWEEN activity_date - 27 AND activity_date
GROUP BY ALL
"""

USER_SESSIONS = f"""
WITH marked AS (
    SELECT *, coalesce(moment > lag(moment) OVER (PARTITION BY user_id ORDER BY moment, log_id)
                                + INTERVAL 30 MINUTE, true) AS opens
    FROM {event_time_subquery("site_logs", "user_id")}
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY moment, log_id)::BIGINT
                  AS session_number
    FROM marked
)
SELECT user_id, session_number, min(moment) AS started_at, max(moment) AS ended_at,
       count(*) AS log_count, first(event ORDER BY moment, log_id) AS first_event,
       last(event ORDER BY moment, log_id) AS last_event,
       count(*) FILTER (event = 'purchase') AS purchases
FROM numbered GROUP BY ALL
"""


def _reached(event: str, previous_step: str) -> str:
    return f"""(
        SELECT user_id, day, min(logs.moment) AS moment FROM logs JOIN {previous_step} USING (user_id, day)
        WHERE event = '{event}' AND logs.moment >= {previous_step}.moment GROUP BY ALL
    )"""


DAILY_FUNNEL = f"""
WITH logs AS {event_time_subquery("site_logs", "user_id")},
     s1 AS (
         SELECT user_id, day, min(moment) AS moment FROM logs WHERE event = 'search' GROUP BY ALL
     ),
     s2 AS {_reached("view_product", "s1")}, s3 AS {_reached("add_to_cart", "s2")},
     s4 AS {_reached("checkout", "s3")}, s5 AS {_reached("purchase", "s4")}
SELECT day AS visit_date, count(*) AS searched, count(s2.moment) AS viewed,
       count(s3.moment) AS carted, count(s4.moment) AS checked_out, count(s5.moment) AS purchased
FROM s1 LEFT JOIN s2 USING (user_id, day) LEFT JOIN s3 USING (user_id, day)
LEFT JOIN s4 USING (user_id, day) LEFT JOIN s5 USING (user_id, day)
GROUP BY ALL
"""

ABANDONED_CARTS = f"""
SELECT log_id, logs.user_id, logs.moment AS added_at, min(sales.moment) AS next_sale_at
FROM {event_time_subquery("site_logs", "user_id")} AS logs
LEFT JOIN {event_time_subquery("warehouse_sales")} AS sales
    ON logs.user_id = sales.user_id AND sales.moment >= logs.moment
WHERE event = 'add_to_cart'
GROUP BY ALL
HAVING next_sale_at IS NULL OR next_sale_at > added_at + INTERVAL 24 HOUR
"""

SALES_PER_LAST_SEARCH = f"""
WITH searches AS (
    SELECT user_id, moment, log_id, {TYPED_KEYWORD} AS keyword
    FROM {event_time_subquery("site_logs")} WHERE event = 'search' AND keyword <> ''
), sales AS (SELECT *, {moment()} AS moment, row_number() OVER () AS sale FROM warehouse_sales)
SELECT keyword, count(*) AS sale_count, sum(price * quantity) AS revenue
FROM (
    SELECT keyword, price, quantity FROM sales
    LEFT JOIN searches ON sales.user_id = searches.user_id
        AND searches.moment BETWEEN sales.moment - INTERVAL 24 HOUR AND sales.moment
    QUALIFY row_number() OVER (PARTITION BY sale ORDER BY searches.moment DESC, log_id DESC) = 1
)
GROUP BY ALL
"""

PAGE_TRANSITIONS = f"""
SELECT from_page, to_page, count(*) AS moves, count(DISTINCT user_id) AS visitors,
       count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share
FROM ({PAGE_VIEW_PAIRS}) GROUP BY from_page, to_page
"""

LOGS_AFTER_RESTORE = """
SELECT log_id, dataset, ingest_ts,
       starts_with(dataset, 'logstash-') AND ingest_ts < '2024-04-20' AS restored,
       * EXCLUDE (log_id, dataset, ingest_ts)
FROM site_logs WHERE NOT restored OR ingest_ts >= '2024-04-08'
"""
