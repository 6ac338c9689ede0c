"""DuckDB reference SQL defining the expected results of the ingest queries."""

from shoplake.plans.expected_sql import json_field, json_object, moment
from shoplake.schemas import ENTITIES, SALES, Entity

_ENVELOPES = f"""(
    SELECT message_id, ingest_ts, value, document ->> '$.table' AS entity,
           if(json_type(document, '$.data') = 'OBJECT', document -> '$.data', NULL) AS data
    FROM (SELECT *, {json_object("value")} AS document FROM shop_messages)
)"""


def landed(entity: Entity) -> str:
    """Build a subquery that selects the entity's valid records."""
    fields = ", ".join(
        json_field("data", name, dtype) for name, dtype in entity.fields.items()
    )
    required_not_null = " AND ".join(f"{name} IS NOT NULL" for name in entity.required)
    return f"""(
        SELECT message_id, ingest_ts, entity, strftime(ingest_ts, '%Y%m%d%H') AS ingest_hour,
               {fields}
        FROM {_ENVELOPES} WHERE entity = '{entity.tag}' AND {required_not_null}
    )"""


REJECTED_MESSAGES = f"""
SELECT message_id,
       CASE WHEN entity IS NULL OR data IS NULL THEN 'bad_envelope'
            WHEN entity NOT IN ('sales', 'inventory', 'user') THEN 'unknown_table'
            ELSE 'missing_required' END AS reason,
       value
FROM {_ENVELOPES}
WHERE message_id NOT IN (
    {" UNION ALL ".join(f"SELECT message_id FROM {landed(entity)}" for entity in ENTITIES)}
)
"""

_DECLARED_FIELDS = [
    f"{entity.tag}.{name}" for entity in ENTITIES for name in entity.columns
]

PAYLOAD_FIELD_TYPES = f"""
SELECT entity, field.key AS field_name,
       CASE WHEN field.type = 'VARCHAR' THEN 'string'
            WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(field.type) END AS json_type,
       count(*) AS messages, min(ingest_ts) AS first_seen, max(ingest_ts) AS last_seen,
       list_contains({_DECLARED_FIELDS}, entity || '.' || field.key) AS declared
FROM {_ENVELOPES}, json_each(data) AS field
WHERE entity IN ('sales', 'inventory', 'user') AND data IS NOT NULL
GROUP BY ALL
"""

SALES_LANDED_OVERNIGHT = f"""
SELECT ingest_hour, sale_id, user_id, price, product, quantity, timestamp
FROM {landed(SALES)} WHERE ingest_hour BETWEEN '2024050120' AND '2024050207'
"""

DUPLICATE_KEY_COUNTS = " UNION ALL ".join(f"""
    SELECT '{entity.tag}' AS entity, coalesce(sum(copies), 0)::BIGINT AS raw_rows,
           count(*) AS distinct_keys, count(*) FILTER (copies > 1) AS repeated_keys,
           count(*) FILTER (variants > 1) AS conflicting_keys,
           coalesce(sum(copies) FILTER ({" || ".join(entity.key)} IS NULL), 0)::BIGINT
               AS null_key_rows,
           coalesce(max(copies), 0) AS max_copies
    FROM (
        SELECT {", ".join(entity.key)}, count(*) AS copies,
               count(DISTINCT row({", ".join(entity.values)})) AS variants
        FROM raw_{entity.table} GROUP BY ALL
    )""" for entity in ENTITIES)

ARRIVAL_LAGS = f"""
SELECT source, ingest_ts::DATE AS ingest_date,
       CASE WHEN lag IS NULL THEN 'unreadable' WHEN lag < 0 THEN 'early'
            WHEN lag < 60 THEN 'seconds' WHEN lag < 3600 THEN 'minutes'
            WHEN lag < 86400 THEN 'hours' ELSE 'days' END AS lag_band,
       count(*) AS records, max(lag) AS max_lag_seconds
FROM (
    SELECT *, (epoch_us(ingest_ts) - epoch_us({moment()})) / 1e6 AS lag
    FROM (
        SELECT 'sales' AS source, ingest_ts, timestamp FROM raw_sales
        UNION ALL SELECT 'inventory', ingest_ts, timestamp FROM raw_inventory
        UNION ALL SELECT 'logs', ingest_ts, timestamp FROM site_logs
    )
)
GROUP BY ALL
"""
