from itertools import combinations

import pytest
from pyspark.sql import functions as F

from shoplake.plans.customers import expected_sql, identity, loyalty, queries
from shoplake.plans.expected_sql import event_time_subquery
from tests.brute_force import merge_overlapping_sets
from tests.support import assert_same_rows, collect_rows, table

EXPECTED = {
    queries.revenue_by_demographic: expected_sql.REVENUE_PER_GROUP,
    queries.customer_overview: expected_sql.OVERVIEW_PER_USER,
    queries.user_profile_history: expected_sql.PROFILE_VERSIONS,
    queries.customer_rfm_scores: expected_sql.RFM_SCORES,
    queries.cohort_retention: expected_sql.WEEKLY_RETENTION,
}


@pytest.mark.parametrize("query", EXPECTED)
def test_result_matches_sql(shop, query, result):
    shop.assert_matches(result, EXPECTED[query])


def test_identity_groups_match_connected_components_of_shared_addresses(shop):
    linked_users = shop.sql("""
        SELECT list(DISTINCT user_id) FROM (
            SELECT user_id, 'network' AS kind, ip_address AS address FROM site_logs
            UNION ALL SELECT user_id, 'email', lower(trim(email, ' ')) FROM warehouse_users
        )
        WHERE user_id IS NOT NULL
        GROUP BY GROUPING SETS ((kind, address), (user_id))
        HAVING kind IS NULL OR (address <> '' AND count(DISTINCT user_id) <= 20)
        """)
    groups = merge_overlapping_sets(users for (users,) in linked_users)
    expected = [(user, min(group), len(group)) for group in groups for user in group]
    assert_same_rows(shop.run(queries.visitor_identity_groups), expected)


def test_identity_resolution_respects_max_sharers_and_address_type(spark):
    user_ips = [
        ("a", "home"),
        ("b", "home"),
        (None, "home"),
        *[(user, "gate") for user in "cde"],
    ]
    logs = table(spark, user_ips * 2, user_id="string", ip_address="string")
    emails = [("b", " X "), ("c", "x"), ("f", "home")]
    users = table(spark, emails, user_id="string", email="string")
    assert_same_rows(
        identity.resolve_identities(logs, users, max_sharers=2),
        [*[(user, "a", 3) for user in "abc"], *[(user, user, 1) for user in "def"]],
    )


def test_weekly_buyer_overlap_is_exact_at_low_cardinality(shop):
    sales = event_time_subquery("warehouse_sales", "user_id")
    weekly_buyers = shop.sql(
        f"SELECT date_trunc('week', day)::DATE, list(user_id) FROM {sales} GROUP BY 1"
    )
    expected = [
        (week_a, week_b, len({*a} | {*b}), len({*a} & {*b}))
        for (week_a, a), (week_b, b) in combinations(sorted(weekly_buyers), 2)
    ]
    assert_same_rows(shop.run(queries.approx_buyer_overlap), expected)


def test_high_cardinality_buyer_overlap_has_bounded_error_and_sketch_size(spark):
    def make_weekly_sales(first_user_id, timestamp):
        buyers = spark.range(first_user_id, first_user_id + 300_000)
        return buyers.select(
            F.hex("id").alias("user_id"), F.lit(timestamp).alias("timestamp")
        )

    sales = make_weekly_sales(0, "2024-01-07T23:59:59").union(
        make_weekly_sales(200_000, "2024-01-08T00:00:00")
    )
    sketches = loyalty.weekly_buyer_sketches(sales)
    assert max(len(row.buyers) for row in sketches.collect()) < 300_000
    ((*_, union_count, intersection_count),) = collect_rows(
        loyalty.estimate_buyer_overlap(sketches)
    )
    assert (union_count, intersection_count) == pytest.approx(
        (500_000, 100_000), abs=15_000
    )


def test_week_pairs_are_distributed_across_partitions(sample_shop):
    week_pairs = sample_shop.run(queries.approx_buyer_overlap)
    assert week_pairs.select(F.spark_partition_id()).distinct().count() >= 4
