"""Run the streaming jobs over the tables in a data directory until all input is processed."""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators.lemmas import Lemmatizer
from shoplake.plans.clickstream.store import STORED_LOG_FIELDS, LogStore
from shoplake.plans.common import union_by_name
from shoplake.plans.warehouse.store import Warehouse
from shoplake.schemas import ENTITIES, USERS
from shoplake.sources.raw_zone import RawZone
from shoplake.sources.replay import replay_in_order
from shoplake.sources.scratch import new_scratch_folder
from shoplake.sources.tables import (
    get_target_batch_bytes,
    read_table,
    read_tables,
    stream_table,
    get_table_folder,
)
from shoplake.streaming.ingest import start_business_ingest, start_log_ingest
from shoplake.streaming.runner import AVAILABLE_NOW_TRIGGER, StreamJob
from shoplake.streaming.sales import StreamDeduplicator, HourlyRevenue, UserUpserts
from shoplake.streaming.search import LiveIndex, SavedSearchAlerts, TrendingKeywords
from shoplake.streaming.stock import RestockAlerts
from shoplake.streaming.visits import CheckoutConfirmations, LiveVisits

_MIN_REPLAY_BATCHES = 2

_LANDED_COLUMNS = """
    entity ingest_hour sale_id inventory_id user_id product price quantity stock_count timestamp
    user_name email age gender registered_on
""".split()


def _run_available_now(job: StreamJob, stream: DataFrame) -> DataFrame:
    job.start(stream, AVAILABLE_NOW_TRIGGER).awaitTermination()
    return job.result()


def _run_replay(
    job: StreamJob, spark: SparkSession, data_dir: str, **columns_by_table: list[str]
) -> DataFrame:
    """Run a job that requires input in ingestion order on selected columns of the named tables."""
    tables = [
        read_table(spark, data_dir, name).select("ingest_ts", *columns)
        for name, columns in columns_by_table.items()
    ]
    total_bytes = sum(
        get_table_folder(spark, data_dir, name).size() for name in columns_by_table
    )
    num_batches = max(
        _MIN_REPLAY_BATCHES, math.ceil(total_bytes / get_target_batch_bytes(spark))
    )
    replay_in_order(
        tables, partial(job.start, trigger=AVAILABLE_NOW_TRIGGER), num_batches
    )
    return job.result()


def business_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the business topic into hourly partitions and read all three entities back."""
    root = new_scratch_folder(spark, "business-ingest")
    raw_zone = RawZone(root / "raw")
    messages = stream_table(spark, data_dir, "shop_messages")
    start_business_ingest(
        messages, raw_zone, root / "checkpoint", AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    entity_dfs = (
        raw_zone.read(entity).withColumn("entity", F.lit(entity.tag))
        for entity in ENTITIES
    )
    return union_by_name(entity_dfs).select(*_LANDED_COLUMNS)


def log_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse, enrich and write the clickstream to daily partitions, then read them all back."""
    root = new_scratch_folder(spark, "log-ingest")
    store = LogStore(root / "logs")
    messages = stream_table(spark, data_dir, "log_messages")
    start_log_ingest(
        messages, store, root / "checkpoint", AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    columns = [
        "ingest_date" if name == "ingest_ts" else name for name in STORED_LOG_FIELDS
    ]
    return store.read().select(*columns)


def stream_dedup_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the sales stream, emitting each sale when it first arrives."""
    job = StreamDeduplicator(new_scratch_folder(spark, "first-arrivals"))
    return _run_available_now(job, stream_table(spark, data_dir, "raw_sales"))


def stream_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate hourly units and revenue per product."""
    job = HourlyRevenue(new_scratch_folder(spark, "hourly-revenue"))
    return _run_available_now(job, stream_table(spark, data_dir, "shop_messages"))


def stream_upsert_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert user messages into the existing users table as they arrive."""
    initial_tables = {USERS.table: read_table(spark, data_dir, "warehouse_users")}
    job = UserUpserts(Warehouse(new_scratch_folder(spark, "warehouse"), initial_tables))
    return _run_available_now(job, stream_table(spark, data_dir, "shop_messages"))


def stream_restock_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise and clear restock alerts as stock changes arrive."""
    job = RestockAlerts(new_scratch_folder(spark, "restock-alerts"))
    return _run_replay(job, spark, data_dir, raw_inventory=["product", "stock_count"])


def stream_live_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize logs by IP address, closing each session after 30 minutes of inactivity."""
    job = LiveVisits(new_scratch_folder(spark, "live-visits"))
    return _run_replay(job, spark, data_dir, site_logs=["ip_address", "event"])


def stream_checkout_sale_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the checkout and sales streams, including checkouts with no confirming sale."""
    job = CheckoutConfirmations(new_scratch_folder(spark, "checkouts"))
    return _run_replay(
        job,
        spark,
        data_dir,
        site_logs=["log_id", "user_id", "event"],
        raw_sales=["user_id"],
    )


def stream_trending_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the top three search keywords in each six-hour sliding window."""
    job = TrendingKeywords(new_scratch_folder(spark, "trending"))
    return _run_available_now(job, stream_table(spark, data_dir, "log_messages"))


def stream_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the term index as logs arrive and old daily partitions expire."""
    job = LiveIndex(new_scratch_folder(spark, "live-index"))
    return _run_available_now(job, stream_table(spark, data_dir, "log_messages"))


def stream_saved_search_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the saved searches against incoming logs and report their matches by hour."""
    requests, lemma_forms = read_tables(
        spark, data_dir, "search_requests", "lemma_forms"
    )
    job = SavedSearchAlerts(
        new_scratch_folder(spark, "saved-searches"), requests, Lemmatizer(lemma_forms)
    )
    return _run_available_now(job, stream_table(spark, data_dir, "log_messages"))
