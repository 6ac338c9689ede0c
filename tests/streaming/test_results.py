"""Tests for streaming job results after processing entire input tables."""

import pytest

from shoplake.streaming import expected_sql, queries
from tests.support import assert_same_rows, collect_rows

EXPECTED = {
    queries.business_stream_ingest: expected_sql.LANDED_RECORDS,
    queries.log_stream_ingest: expected_sql.ENRICHED_LOGS,
    queries.stream_hourly_revenue: expected_sql.HOURLY_REVENUE,
    queries.stream_upsert_users: expected_sql.UPSERTED_USERS,
    queries.stream_restock_alerts: expected_sql.RESTOCK_ALERTS,
    queries.stream_live_visits: expected_sql.SESSIONS_PER_IP,
    queries.stream_checkout_sale_match: expected_sql.CHECKOUT_CONFIRMATIONS,
    queries.stream_trending_keywords: expected_sql.TRENDING_KEYWORDS,
    queries.stream_search_index: expected_sql.UNEXPIRED_TERMS,
    queries.stream_saved_search_alerts: expected_sql.SAVED_SEARCH_MATCHES,
}


@pytest.mark.parametrize("query", EXPECTED)
def test_result_matches_sql(shop, query, result):
    shop.assert_matches(result, EXPECTED[query])


def test_deduplication_emits_each_sale_once_unmodified(shop):
    deduplicated_df = shop.run(queries.stream_dedup_sales)
    expected_keys = shop.sql(
        "SELECT DISTINCT sale_id, user_id, timestamp FROM raw_sales"
    )
    assert_same_rows(
        deduplicated_df.select("sale_id", "user_id", "timestamp"), expected_keys
    )
    assert (
        collect_rows(
            deduplicated_df.subtract(
                shop.table("raw_sales").select(*deduplicated_df.columns)
            )
        )
        == []
    )
