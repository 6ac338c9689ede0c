"""Entry points that run the clickstream plans on the tables in a data directory."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shoplake.functions.log_fields import BROWSERS, KEYWORDS
from shoplake.plans.clickstream import (
    backup,
    estimates,
    journeys,
    pages,
    places,
    traffic,
)
from shoplake.plans.clickstream.store import LogStore, apply_retention, parse_logs
from shoplake.schemas import LOG_FIELDS
from shoplake.sources.scratch import materialize, new_scratch_folder
from shoplake.sources.tables import read_table


def _logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "site_logs")


def _build_log_store(spark: SparkSession, data_dir: str) -> LogStore:
    store = LogStore(new_scratch_folder(spark, "logs"))
    store.load(_logs(spark, data_dir), batch_id=0)
    return store


def log_filter(
    spark: SparkSession,
    data_dir: str,
    keyword: str = "Lipstick",
    browser: str = "Chrome",
) -> DataFrame:
    """Return the full log records that match a product keyword and a browser."""
    return traffic.filter_logs(_logs(spark, data_dir), keyword, browser)


def log_fetch_capped(
    spark: SparkSession, data_dir: str, most: int = 10_000
) -> DataFrame:
    """Fetch a limited number of raw messages for a dashboard, in no particular order."""
    messages = read_table(spark, data_dir, "log_messages")
    return messages.select("log_id", "message").limit(most)


def log_retention(
    spark: SparkSession,
    data_dir: str,
    prefix: str = "logstash-",
    max_age_days: int = 2,
    as_of: date = date(2024, 4, 22),
) -> DataFrame:
    """Store logs by dataset and day, drop expired partitions and report counts before and after."""
    return apply_retention(
        _build_log_store(spark, data_dir), prefix, max_age_days, as_of
    )


def log_backup_restore(
    spark: SparkSession,
    data_dir: str,
    prefix: str = "logstash-",
    oldest_kept: date = date(2024, 4, 20),
    restored_days: tuple[date, date] = (date(2024, 4, 8), date(2024, 4, 20)),
) -> DataFrame:
    """Back up the store, expire old partitions, restore a date range twice and return the logs."""
    store = _build_log_store(spark, data_dir)
    backup_store = LogStore(new_scratch_folder(spark, "backup"))
    backup.back_up(store, backup_store)
    store.expire(prefix, max_age_days=0, as_of=oldest_kept)
    for _ in range(2):
        backup.restore(backup_store, store, *restored_days)
    logs = store.read(batch_ids=True)
    return logs.select(
        "log_id", "dataset", "ingest_ts", backup.was_restored(), *LOG_FIELDS
    )


def log_map_search(
    spark: SparkSession,
    data_dir: str,
    keywords: Sequence[str] = KEYWORDS,
    browsers: Sequence[str] = BROWSERS,
) -> DataFrame:
    """Return map points per keyword and browser, defaulting to all dashboard options."""
    messages = read_table(spark, data_dir, "log_messages")
    logs = parse_logs(messages, ["search_keywords", "user_agent", "location"])
    return places.searcher_points(logs, keywords, browsers)


def log_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin visitor locations into grid cells at three zoom levels."""
    return places.aggregate_by_grid_cell(_logs(spark, data_dir))


def map_point_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a uniform sample of visitor locations for the map."""
    return places.sample_points(_logs(spark, data_dir))


def map_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent dense grid cells into hotspots."""
    return places.find_hotspots(_logs(spark, data_dir))


def keywords_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most searched keywords per region."""
    return places.top_keywords_by_region(_logs(spark, data_dir))


def browser_event_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate daily traffic by browser and event."""
    return traffic.events_by_browser(_logs(spark, data_dir))


def active_users_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact active user counts over rolling 1-, 7- and 28-day windows."""
    return traffic.count_active_users(_logs(spark, data_dir))


def log_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each user's logs into sessions."""
    return journeys.sessionize(_logs(spark, data_dir))


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users who reach each step of the search-to-purchase funnel, per day."""
    return journeys.purchase_funnel(_logs(spark, data_dir))


def cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cart additions that were not followed by a sale within 24 hours."""
    sales = read_table(spark, data_dir, "warehouse_sales")
    return journeys.find_abandoned_carts(_logs(spark, data_dir), sales)


def search_sale_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each sale to the buyer's last search in the preceding 24 hours."""
    sales = read_table(spark, data_dir, "warehouse_sales")
    return journeys.attribute_sales_to_last_search(sales, _logs(spark, data_dir))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page-to-page transitions."""
    return pages.count_page_transitions(_logs(spark, data_dir))


def page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank over the page transition graph."""
    return pages.compute_page_ranks(_logs(spark, data_dir))


def page_click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of clicks from the home page to each page."""
    return pages.compute_click_depths(_logs(spark, data_dir))


def approx_distinct_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize daily sketches and use them to estimate distinct visitors for any period."""
    sketches = estimates.daily_visitor_sketches(_logs(spark, data_dir))
    return estimates.estimate_distinct_visitors(
        materialize(sketches, new_scratch_folder(spark, "daily-sketches"))
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of session duration per event."""
    return estimates.estimate_duration_quantiles(_logs(spark, data_dir))


def approx_frequent_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most viewed pages in bounded memory."""
    return estimates.estimate_frequent_pages(_logs(spark, data_dir))
