import math
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from shoplake.plans.clickstream import (
    backup,
    estimates,
    expected_sql,
    places,
    queries,
    traffic,
)
from shoplake.plans.clickstream.journeys import purchase_funnel
from shoplake.plans.clickstream.store import LogStore
from shoplake.sources.retired import list_obsolete_folders
from shoplake.sources.scratch import new_scratch_folder
from tests.brute_force import find_shortest_paths, solve_pagerank
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    purge_obsolete_folders,
    collect_rows,
    table,
)

VIEWS = (
    "SELECT * FROM (SELECT unnest(page_views) AS page FROM site_logs) WHERE page <> ''"
)
PAGES = f"SELECT DISTINCT page FROM ({VIEWS})"

EXPECTED = {
    queries.log_filter: expected_sql.LIPSTICK_SEARCHES_IN_CHROME,
    queries.log_retention: expected_sql.LOGS_AFTER_RETENTION,
    queries.log_backup_restore: expected_sql.LOGS_AFTER_RESTORE,
    queries.log_map_search: expected_sql.SEARCHER_POINTS,
    queries.log_map_grid: expected_sql.MAP_CELLS,
    queries.map_hotspots: expected_sql.HOTSPOTS,
    queries.keywords_by_region: expected_sql.TOP_KEYWORDS_PER_REGION,
    queries.browser_event_matrix: expected_sql.EVENTS_PER_BROWSER,
    queries.active_users_rolling: expected_sql.ACTIVE_USERS,
    queries.log_sessions: expected_sql.USER_SESSIONS,
    queries.purchase_funnel: expected_sql.DAILY_FUNNEL,
    queries.cart_abandonment: expected_sql.ABANDONED_CARTS,
    queries.search_sale_attribution: expected_sql.SALES_PER_LAST_SEARCH,
    queries.page_transitions: expected_sql.PAGE_TRANSITIONS,
}


@pytest.mark.parametrize("query", EXPECTED)
def test_result_matches_sql(shop, query, result):
    shop.assert_matches(result, EXPECTED[query])


@pytest.fixture
def store(spark, folder):
    logs = [
        (
            1,
            "logstash-web",
            "2024-01-27",
            "lipstick",
            "Chrome Safari",
            ["59.3", "18", "Rav", "SE"],
        ),
        (
            2,
            "logstash-web",
            "2024-01-28",
            "LIPSTICK",
            "chrome/60.0",
            ["n/a", "2.35", None, "FR"],
        ),
        (3, "old-logstash-web", "2024-01-01", "lipstick", "CHROME/60.0", ["1", "2"]),
        (4, "Logstash-web", "2024-01-01", "bb", "Firefox/99.0", None),
        (5, "es_events", "2024-01-01", None, "Opera/9.80", ["1"]),
    ]
    fields = {"log_id": "bigint", "dataset": "string", "ingest_ts": "timestamp_ntz"}
    fields |= {
        "search_keywords": "string",
        "user_agent": "string",
        "location": "array<string>",
    }
    store = LogStore(folder)
    store.append(table(spark, logs, **fields), batch_id=0)
    return store


def test_stored_logs_are_enriched_with_coordinates_and_region(store):
    assert_same_rows(
        store.read().select("log_id", "latitude", "longitude", "region"),
        [
            (1, 59.3, 18.0, "Rav, SE"),
            (2, None, 2.35, ", FR"),
            (3, 1.0, 2.0, ""),
            (4, None, None, None),
            (5, 1.0, None, None),
        ],
    )


@pytest.mark.parametrize(
    ("keyword", "browser", "matching", "on_the_map"),
    [
        ("Lipstick", "Chrome", [1, 2], [1]),
        ("Lipstick", "Safari", [1], [1]),
        ("BB", "Firefox", [4], []),
        ("l.*k", "Chrome", [], []),
    ],
)
def test_filters_logs_by_keyword_and_browser(
    store, keyword, browser, matching, on_the_map
):
    logs = store.read()
    assert_same_rows(
        traffic.filter_logs(logs, keyword, browser).select("log_id"), zip(matching)
    )
    points = places.searcher_points(logs, [keyword], [browser])
    assert_same_rows(points.select("log_id"), zip(on_the_map))


def test_retention_expires_only_old_partitions_matching_prefix_and_is_idempotent(store):
    (expired,) = store.expire("logstash-", 2, as_of=date(2024, 1, 30))
    assert expired[:2] == ("logstash-web", date(2024, 1, 27))
    reopened_store = LogStore(store.root)
    assert reopened_store.expire("logstash-", 2, as_of=date(2024, 1, 30)) == []
    assert reopened_store.expire("*", 0, as_of=date(2030, 1, 1)) == []
    assert_same_rows(reopened_store.read().select("log_id"), zip([2, 3, 4, 5]))


def test_retention_is_consistent_across_scratch_and_caller_provided_folders(
    spark, store
):
    scratch_store = LogStore(new_scratch_folder(spark, "test"))
    scratch_store.append(store.read(), batch_id=0)
    for log_store in (scratch_store, store):
        (expired,) = log_store.expire("logstash-", 2, as_of=date(2024, 1, 30))
        (obsolete,) = list_obsolete_folders(log_store.root)
        assert obsolete.path == (log_store.root / expired.name).path
    purge_obsolete_folders(store.root)
    assert_same_rows(
        spark.read.parquet(store.root.path).select("log_id"), zip([2, 3, 4, 5])
    )


def test_backfill_into_expired_partition_is_readable_after_purge(store):
    backfill_df = store.read().filter("log_id = 1").withColumn("log_id", F.lit(6))
    store.expire("logstash-", 2, as_of=date(2024, 1, 30))
    for _ in range(2):
        store.append(backfill_df, batch_id=1)
    purge_obsolete_folders(store.root)
    assert_same_rows(store.read().select("log_id"), zip([2, 3, 4, 5, 6]))


def test_backup_restores_only_requested_dates_without_duplicates(spark, store):
    backup_store = LogStore(new_scratch_folder(spark, "test"))
    original_rows = collect_rows(store.read())
    for _ in range(2):
        backup.back_up(store, backup_store)
    store.expire("", 2, as_of=date(2024, 1, 30))
    purge_obsolete_folders(store.root)
    for _ in range(2):
        backup.restore(backup_store, store, date(2024, 1, 27), date(2024, 1, 28))
    restored_df = store.read(batch_ids=True).select("log_id", backup.was_restored())
    assert_same_rows(restored_df, [(1, True), (2, False)])
    assert_same_rows(backup_store.read(), original_rows)
    with pytest.raises(ValueError, match="apart"):
        backup.back_up(store, LogStore(store.root / "inside"))


def test_ingest_date_filter_prunes_partitions(store):
    plan = get_executed_plan(store.read().filter("ingest_date = '2024-01-28'"))
    assert "PartitionFilters: [isnotnull(ingest_date" in plan


def test_capped_fetch_returns_distinct_logs_up_to_limit(varied_shop):
    logs = set(varied_shop.sql("SELECT log_id, message FROM log_messages"))
    fetched = set(collect_rows(varied_shop.run(queries.log_fetch_capped)))
    assert len(fetched) == min(len(logs), 10_000) and fetched <= logs


def test_map_sample_preserves_date_and_event_distributions(varied_shop):
    columns = "log_id, ingest_ts::DATE, event, lat, lon"
    points = set(varied_shop.sql(f"SELECT {columns} FROM ({expected_sql.MAP_POINTS})"))
    sample = set(collect_rows(varied_shop.run(queries.map_point_sample)))
    assert len(sample) == min(len(points), 10_000) and sample <= points
    for column in (1, 2):
        sample_counts = Counter(point[column] for point in sample)
        for value, count in Counter(point[column] for point in points).items():
            assert sample_counts[value] / len(sample) == pytest.approx(
                count / len(points), abs=0.025
            )


def test_pagerank_matches_exact_solution(shop):
    weights = Counter(
        shop.sql(f"SELECT from_page, to_page FROM ({expected_sql.PAGE_VIEW_PAIRS})")
    )
    exact = solve_pagerank([page for (page,) in shop.sql(PAGES)], weights)
    assert dict(collect_rows(shop.run(queries.page_rank))) == pytest.approx(
        exact, rel=1e-3
    )


def test_click_depths_match_shortest_paths(shop):
    edges = set(
        shop.sql(f"SELECT from_page, to_page FROM ({expected_sql.PAGE_VIEW_PAIRS})")
    )
    shortest_paths = find_shortest_paths(edges, "home")
    expected = [
        (page, *shortest_paths.get(page, (None, None))) for (page,) in shop.sql(PAGES)
    ]
    assert_same_rows(shop.run(queries.page_click_depth), expected)


def test_approx_distinct_visitors_are_within_tolerance(varied_shop):
    exact = varied_shop.sql("""
        SELECT period.*, count(*), count(DISTINCT user_id), count(DISTINCT ip_address)
        FROM site_logs, LATERAL (
            VALUES ('day', ingest_ts::DATE), ('week', date_trunc('week', ingest_ts)::DATE),
                   ('total', NULL)
        ) AS period(grain, start)
        GROUP BY ALL
        """)
    rows = collect_rows(varied_shop.run(queries.approx_distinct_visitors))
    estimated = {row[:3]: row[3:] for row in rows}
    assert estimated == {row[:3]: pytest.approx(row[3:], rel=0.03) for row in exact}


def test_approx_duration_quantiles_are_within_rank_error(varied_shop):
    durations = dict(varied_shop.sql("""
            SELECT event, list(session_duration ORDER BY session_duration) FROM site_logs
            WHERE isfinite(session_duration) GROUP BY ALL
            """))
    for event, count, *estimated in collect_rows(
        varied_shop.run(queries.approx_duration_quantiles)
    ):
        sorted_durations = durations.pop(event)
        assert count == len(sorted_durations)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimated, strict=True):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count) + 1, count)
            assert (
                sorted_durations[min_rank - 1]
                <= estimate
                <= sorted_durations[max_rank - 1]
            )
    assert not durations


def assert_frequent_pages(estimated, view_counts):
    total = sum(view_counts.values())
    assert {
        page for page, count in view_counts.items() if count >= 0.005 * total
    } <= estimated.keys()
    for page, estimate in estimated.items():
        assert (
            view_counts[page] >= 0.004 * total
            and abs(estimate - view_counts[page]) <= 0.001 * total
        )


def test_finds_frequent_pages(varied_shop):
    view_counts = Counter(page for (page,) in varied_shop.sql(VIEWS))
    assert_frequent_pages(
        dict(collect_rows(varied_shop.run(queries.approx_frequent_pages))), view_counts
    )


def test_finds_frequent_pages_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 2_000
    page = (
        F.when(bucket < 10, "just in")
        .when(bucket < 17, "just out")
        .when(bucket < 600, "home")
    )
    logs = spark.range(400_000).select(
        F.array(page.otherwise(F.hex("id"))).alias("page_views")
    )
    view_counts = Counter(row.page_views[0] for row in logs.collect())
    assert_frequent_pages(
        dict(collect_rows(estimates.estimate_frequent_pages(logs))), view_counts
    )


def test_funnel_enforces_step_order_at_subsecond_precision(spark):
    clicks = [
        ("all", "search", "09:59:59.989999"),
        ("all", "view_product", "09:59:59.989999"),
        ("all", "add_to_cart", "09:59:59.99"),
        ("all", "checkout", "09:59:59.999999"),
        ("all", "purchase", "10:00:00"),
        ("early view", "view_product", "10:00:00.000001"),
        ("early view", "search", "10:00:00.000002"),
        ("early cart", "search", "00:00:00"),
        ("early cart", "add_to_cart", "23:59:59.98"),
        ("early cart", "view_product", "23:59:59.99"),
    ]
    rows = [(user, event, f"2024-03-10T{time}") for user, event, time in clicks * 2]
    logs = table(spark, rows, user_id="string", event="string", timestamp="string")
    assert_same_rows(purchase_funnel(logs), [(date(2024, 3, 10), 3, 2, 1, 1, 1)])
