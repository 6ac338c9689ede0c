import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoplake.plans.ingest import envelopes, expected_sql, publishing, queries
from shoplake.schemas import BUSINESS_MESSAGE_FIELDS, ENTITIES, LOG_FIELDS, SALES
from shoplake.sources.topics import FolderBroker
from tests.support import assert_same_rows, collect_rows, table

EXPECTED = {
    queries.envelope_rejects: expected_sql.REJECTED_MESSAGES,
    queries.message_schema_drift: expected_sql.PAYLOAD_FIELD_TYPES,
    queries.raw_zone_hour_scan: expected_sql.SALES_LANDED_OVERNIGHT,
    queries.duplicate_key_audit: expected_sql.DUPLICATE_KEY_COUNTS,
    queries.late_arrival_report: expected_sql.ARRIVAL_LAGS,
}


@pytest.mark.parametrize("query", EXPECTED)
def test_result_matches_sql(shop, query, result):
    shop.assert_matches(result, EXPECTED[query])


def test_every_message_is_accepted_or_rejected_with_first_validation_error(spark):
    # Synthetic messages, some deliberately malformed.
    values = [
        '{"table":"sales","data":{"sale_id":"s1","quantity":2,"timestamp":"t1"}}',
        '{"table":"sales","data":{"sale_id":"","quantity":"two","timestamp":"t1","x":1}}',
        '{"table":"sales","data":{"quantity":1}}',
        '{"table":"users","data":{"user_id":"u1"}}',
        '{"table":"users","data":"{}"}',
        "{oops",
    ]
    rows = [
        (message_id, "2024-05-01", value) for message_id, value in enumerate(values)
    ]
    messages = table(spark, rows, **BUSINESS_MESSAGE_FIELDS)
    decoded_df = envelopes.decode(messages)
    valid_df = envelopes.get_valid_records(decoded_df, [SALES]).select(
        "sale_id", "quantity", "price"
    )
    assert_same_rows(valid_df, [("s1", 2, None), ("", None, None)])
    assert_same_rows(
        envelopes.get_rejected_messages(decoded_df).drop("value"),
        [
            (2, "missing_required"),
            (3, "unknown_table"),
            (4, "bad_envelope"),
            (5, "bad_envelope"),
        ],
    )


SALE_ROWS = st.tuples(
    st.text(),
    st.none() | st.text(),
    st.none() | st.floats(allow_nan=False, allow_infinity=False),
    st.none() | st.text(),
    st.none() | st.integers(-(2**63), 2**63 - 1),
    st.text(),
)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(rows=st.lists(SALE_ROWS, min_size=20, max_size=40))
def test_encode_decode_round_trip(spark, rows):
    messages = table(spark, rows, **SALES.fields).select(
        envelopes.encode(SALES).alias("value")
    )
    decoded_df = envelopes.decode(messages).filter("reason IS NULL")
    assert collect_rows(decoded_df.select(*SALES.columns)) == rows


def test_published_messages_deserialize_to_source_rows(shop):
    sources = {e.tag: (f"raw_{e.table}", e.columns, e.required) for e in ENTITIES}
    sources[None] = ("site_logs", tuple(LOG_FIELDS), ("user_id", "timestamp"))
    published = shop.run(queries.publish_topics).collect()
    assert {(m.topic, m.tag) for m in published} == {
        ("es_events" if tag is None else "iceberg_events", tag) for tag in sources
    }
    for tag, (table_name, columns, key_columns) in sources.items():
        parsed_rows = []
        for message in (m for m in published if m.tag == tag):
            payload = json.loads(message.value)
            assert payload.get("table") == tag and "\n" not in message.value
            fields = payload["data"] if tag else payload
            assert (message.record_id, message.record_time) == tuple(
                map(fields.get, key_columns)
            )
            # JSON numbers cannot represent NaN or Infinity, so they are serialized as strings.
            fields |= {
                name: float(v) for name, v in fields.items() if v in ("NaN", "Infinity")
            }
            parsed_rows.append(tuple(map(fields.get, columns)))
        source_rows = collect_rows(shop.table(table_name).select(*columns))
        assert_same_rows(
            parsed_rows, [row for row in source_rows if any(v is not None for v in row)]
        )


def test_timestamps_are_published_in_producer_format(odd_shop, folder):
    def make_single_row_df(table_name, timestamp_expr):
        return (
            odd_shop.table(table_name)
            .limit(1)
            .withColumn("timestamp", F.expr(timestamp_expr))
        )

    sale = make_single_row_df("raw_sales", "TIMESTAMP '2024-03-10 02:30:00.123456Z'")
    log = make_single_row_df("site_logs", "TIMESTAMP_NTZ '2024-03-10 02:30:00'")
    broker = FolderBroker(folder)
    publishing.publish(broker, {SALES: sale}, log, "business", "web")
    assert_same_rows(
        publishing.annotate_messages(broker.published()).select("topic", "record_time"),
        [("business", "2024-03-10T02:30:00.123456"), ("web", "2024-03-10 02:30:00")],
    )
