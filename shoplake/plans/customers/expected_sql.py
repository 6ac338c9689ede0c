"""DuckDB SQL that defines the expected results of the customer reports."""

from shoplake.plans.expected_sql import desc_nulls_last, event_time_subquery

_PROFILES = f"""(
    SELECT *, true AS known FROM warehouse_users WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id
        ORDER BY {desc_nulls_last("registered_on", "user_name", "email", "age", "gender")}
    ) = 1
)"""

REVENUE_PER_GROUP = f"""
SELECT known IS NOT NULL AS registered, gender,
       CASE WHEN age BETWEEN 18 AND 80 THEN age // 10 * 10 END AS age_decade,
       count(*) AS sale_count, count(DISTINCT user_id) AS buyers, sum(price * quantity) AS revenue
FROM warehouse_sales LEFT JOIN {_PROFILES} USING (user_id) GROUP BY ALL
"""

OVERVIEW_PER_USER = f"""
SELECT user_id, known IS NOT NULL AS registered, user_name, email,
       coalesce(sales, 0) AS sale_count, revenue, favourite_product,
       coalesce(logs, 0) AS log_count, last_seen
FROM (
    SELECT user_id FROM warehouse_users UNION SELECT user_id FROM warehouse_sales
    UNION SELECT user_id FROM site_logs
)
LEFT JOIN {_PROFILES} USING (user_id)
LEFT JOIN (
    SELECT user_id, count(*) AS sales, sum(price * quantity) AS revenue
    FROM warehouse_sales GROUP BY ALL
) USING (user_id)
LEFT JOIN (
    SELECT user_id, product AS favourite_product FROM warehouse_sales WHERE product IS NOT NULL
    GROUP BY user_id, product
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, product) = 1
) USING (user_id)
LEFT JOIN (
    SELECT user_id, count(*) AS logs, max(ingest_ts) AS last_seen FROM site_logs GROUP BY ALL
) USING (user_id)
WHERE user_id IS NOT NULL
"""

PROFILE_VERSIONS = f"""
WITH arrivals AS (
    SELECT *, [user_name, email, age::VARCHAR, gender] AS profile
    FROM raw_users WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id, ingest_ts ORDER BY {desc_nulls_last("user_name", "email", "age", "gender")}
    ) = 1
), changes AS (
    FROM arrivals
    QUALIFY profile IS DISTINCT FROM lag(profile) OVER (PARTITION BY user_id ORDER BY ingest_ts)
)
SELECT user_id, (row_number() OVER history)::INT AS version_number, user_name, email, age, gender,
       ingest_ts AS valid_from, lead(ingest_ts) OVER history AS valid_to
FROM changes WINDOW history AS (PARTITION BY user_id ORDER BY ingest_ts)
"""

RFM_SCORES = f"""
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY spend_cents) - 1) // count(*) OVER ())::INT AS m_score
FROM (
    SELECT user_id, (max(max(day)) OVER () - max(day))::INT AS recency_days, count(*) AS frequency,
           coalesce(sum(try_cast(round(price * 100) AS BIGINT) * quantity), 0)::BIGINT
               AS spend_cents
    FROM {event_time_subquery("warehouse_sales", "user_id")} GROUP BY user_id
)
"""

WEEKLY_RETENTION = f"""
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM (
        SELECT user_id, date_trunc('week', min(day))::DATE AS cohort_week
        FROM {event_time_subquery("warehouse_users", "user_id", time_column="registered_on")} GROUP BY user_id
    )
)
SELECT cohort_week, ((day - cohort_week) // 7)::INT AS week_number, cohort_size,
       count(DISTINCT user_id) AS buyers, buyers / cohort_size AS retention
FROM members JOIN {event_time_subquery("warehouse_sales")} USING (user_id) WHERE day >= cohort_week
GROUP BY cohort_week, week_number, cohort_size
"""
