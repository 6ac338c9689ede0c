"""Streaming results are unaffected by micro-batch boundaries, crashes and restarts."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shoplake.operators.lemmas import Lemmatizer
from shoplake.plans.clickstream.store import LogStore
from shoplake.plans.ingest import envelopes
from shoplake.plans.ingest.audits import count_landed_per_hour
from shoplake.plans.ingest.expected_sql import REJECTED_MESSAGES, landed
from shoplake.plans.search import matching, ranking
from shoplake.plans.search.index import ScannedIndex
from shoplake.plans.warehouse.store import Warehouse
from shoplake.schemas import SALES
from shoplake.sources.layout import BatchOutput
from shoplake.sources.raw_zone import RawZone
from shoplake.streaming import expected_sql
from shoplake.streaming.ingest import start_business_ingest, start_log_ingest
from shoplake.streaming.runner import AVAILABLE_NOW_TRIGGER, every
from shoplake.streaming.sales import StreamDeduplicator, HourlyRevenue, UserUpserts
from shoplake.streaming.search import LiveIndex, SavedSearchAlerts, TrendingKeywords
from shoplake.streaming.stock import RestockAlerts
from shoplake.streaming.visits import CheckoutConfirmations, LiveVisits
from tests.support import (
    FakeStreamSource,
    assert_same_rows,
    crash_after_writing,
    collect_rows,
    table,
)


def split_into_three_batches(df, *order_cols):
    """Split into three batches by row count, so rows sharing a timestamp may span batches."""
    batch_number = F.ntile(3).over(Window.orderBy(*order_cols, F.xxhash64(*df.columns)))
    numbered_df = df.withColumn("third", batch_number)
    return [numbered_df.filter(F.col("third") == n).drop("third") for n in (1, 2, 3)]


@pytest.fixture
def feed(folder):
    """Feed each stream batch by batch, restarting between batches and crashing on the second."""

    def run_batches(start_query, *streams):
        sources = [
            FakeStreamSource(folder / f"inbox-{n}", batches[0])
            for n, batches in enumerate(streams)
        ]
        stream_dfs = [source.stream for source in sources]
        for batch_id, batches in enumerate(zip(*streams, strict=True)):
            for source, batch_df in zip(sources, batches, strict=True):
                source.deliver(batch_df)
            if batch_id == 1:
                with crash_after_writing():
                    start_query(
                        *stream_dfs, trigger=AVAILABLE_NOW_TRIGGER
                    ).awaitTermination()
            else:
                start_query(
                    *stream_dfs, trigger=AVAILABLE_NOW_TRIGGER
                ).awaitTermination()
        return stream_dfs

    return run_batches


def test_business_ingest(odd_shop, folder, feed):
    raw_zone = RawZone(folder / "raw")
    quarantine = folder / "quarantine"

    def start_query(messages_df, trigger):
        checkpoint = folder / "progress"
        return start_business_ingest(
            messages_df, raw_zone, checkpoint, trigger, quarantine=quarantine
        )

    (messages_df,) = feed(
        start_query,
        split_into_three_batches(odd_shop.table("shop_messages"), "ingest_ts"),
    )
    odd_shop.assert_matches(
        count_landed_per_hour(raw_zone).drop("distinct_ids"),
        f"""SELECT entity, ingest_hour, count(*) AS records
        FROM ({expected_sql.LANDED_RECORDS}) GROUP BY ALL""",
    )
    odd_shop.assert_matches(
        BatchOutput(quarantine, envelopes.REJECT_FIELDS).read(), REJECTED_MESSAGES
    )

    files_before = raw_zone.root.glob("*/*/*/*")
    start_query(messages_df, AVAILABLE_NOW_TRIGGER).awaitTermination()
    assert raw_zone.root.glob("*/*/*/*") == files_before


def test_log_ingest(odd_shop, folder, feed):
    store = LogStore(folder / "logs")

    def start_query(messages_df, trigger):
        return start_log_ingest(messages_df, store, folder / "progress", trigger)

    feed(start_query, split_into_three_batches(odd_shop.table("log_messages")))
    stored_df = store.read().select("log_id", "ingest_ts", "message")
    odd_shop.assert_matches(stored_df, "FROM log_messages")


def test_new_checkpoint_does_not_overwrite_ingested_data(odd_shop, folder):
    raw_zone = RawZone(folder / "raw")
    messages_df = odd_shop.table("shop_messages")
    for i, batch_df in enumerate(split_into_three_batches(messages_df)):
        source = FakeStreamSource(folder / f"inbox-{i}", messages_df)
        source.deliver(batch_df)
        checkpoint = folder / f"progress-{i}"
        start_business_ingest(
            source.stream, raw_zone, checkpoint, AVAILABLE_NOW_TRIGGER
        ).awaitTermination()
    assert raw_zone.read(SALES).count() == len(odd_shop.sql(landed(SALES)))


def test_running_ingest_picks_up_new_messages(odd_shop, folder):
    messages_df = odd_shop.table("log_messages")
    store = LogStore(folder / "logs")
    source = FakeStreamSource(folder / "inbox", messages_df)
    query = start_log_ingest(
        source.stream, store, folder / "progress", every("100 milliseconds")
    )
    try:
        for batch_count, batch_df in enumerate(
            split_into_three_batches(messages_df)[:2], 1
        ):
            source.deliver(batch_df)
            query.processAllAvailable()
            assert store.read().count() == batch_count * messages_df.count() / 3
        assert query.isActive
    finally:
        query.stop()


def test_deduplication_emits_each_key_in_its_first_batch(spark, odd_shop, folder, feed):
    job = StreamDeduplicator(folder / "job")
    batches = split_into_three_batches(odd_shop.table("raw_sales"))
    feed(job.start, batches)
    first_batch_by_key = {}
    for batch_id, batch_df in enumerate(batches):
        for key in collect_rows(batch_df.select(*SALES.key)):
            first_batch_by_key.setdefault(key, batch_id)
    output_df = spark.read.parquet(job.output.folder.path).select(
        *SALES.key, "batch_id"
    )
    assert_same_rows(
        output_df, [(*key, batch_id) for key, batch_id in first_batch_by_key.items()]
    )


@pytest.mark.parametrize(
    ("kind", "source", "order", "expected"),
    [
        (HourlyRevenue, "shop_messages", [], expected_sql.HOURLY_REVENUE),
        (TrendingKeywords, "log_messages", [], expected_sql.TRENDING_KEYWORDS),
        (LiveIndex, "log_messages", [], expected_sql.UNEXPIRED_TERMS),
        (RestockAlerts, "raw_inventory", ["ingest_ts"], expected_sql.RESTOCK_ALERTS),
        (LiveVisits, "site_logs", ["ingest_ts"], expected_sql.SESSIONS_PER_IP),
    ],
    ids=["revenue", "trends", "index", "alerts", "visits"],
)
def test_stateful_job(odd_shop, folder, feed, kind, source, order, expected):
    feed(
        kind(folder / "job").start,
        split_into_three_batches(odd_shop.table(source), *order),
    )
    odd_shop.assert_matches(kind(folder / "job").result(), expected)


def test_sessionizer_handles_pre_epoch_and_late_logs(spark, folder, feed):
    def make_logs(*timestamps):
        rows = [("192.0.2.1", "login", ingest_ts) for ingest_ts in timestamps]
        return table(
            spark, rows, ip_address="string", event="string", ingest_ts="timestamp_ntz"
        )

    job = LiveVisits(folder / "job")
    first_batch_df = make_logs("1969-07-20", "2024-05-01 10:00:00")
    second_batch_df = make_logs("2024-05-01 11:00:00", "2024-05-01 15:00:00")
    feed(job.start, [first_batch_df, second_batch_df, make_logs("2024-05-01 10:30:00")])
    sessions_df = job.result().select(F.col("started_at").cast("string"), "log_count")
    expected_starts = (
        "1969-07-20 00:00:00",
        "2024-05-01 10:00:00",
        "2024-05-01 15:00:00",
    )
    assert_same_rows(sessions_df, zip(expected_starts, (1, 3, 1), strict=True))
    assert job.open_visits().count() == 1


def test_user_upsert_writes_only_incoming_rows(spark, sample_shop, folder):
    users_df = sample_shop.table("warehouse_users")
    updates_df = users_df.filter("user_id IS NOT NULL AND registered_on IS NOT NULL")
    updates_df = updates_df.dropDuplicates(["user_id"]).orderBy("user_id").limit(50)
    messages_df = updates_df.selectExpr(
        "xxhash64(user_id) AS message_id",
        "TIMESTAMP_NTZ '2024-05-01' AS ingest_ts",
        "to_json(named_struct('table', 'user', 'data', struct(*))) AS value",
    )
    source = FakeStreamSource(folder / "inbox", messages_df)
    source.deliver(messages_df)
    warehouse = Warehouse(folder / "job", {"users": users_df})
    UserUpserts(warehouse).start(
        source.stream, AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    options = {"recursiveFileLookup": True, "pathGlobFilter": "*.parquet"}
    assert spark.read.parquet(warehouse.root.path, **options).count() == 50


@pytest.mark.parametrize("fold_every", [2, 100])
def test_user_upserts(odd_shop, folder, feed, fold_every):
    warehouse = Warehouse(folder / "job", {"users": odd_shop.table("warehouse_users")})
    job = UserUpserts(warehouse, fold_every)
    feed(job.start, split_into_three_batches(odd_shop.table("shop_messages")))
    odd_shop.assert_matches(job.result(), expected_sql.UPSERTED_USERS)


def test_saved_searches(odd_shop, folder, feed):
    lemmatizer = Lemmatizer(odd_shop.table("lemma_forms"))
    job = SavedSearchAlerts(
        folder / "job", odd_shop.table("search_requests"), lemmatizer
    )
    feed(job.start, split_into_three_batches(odd_shop.table("log_messages")))
    odd_shop.assert_matches(job.result(), expected_sql.SAVED_SEARCH_MATCHES)


def test_live_index_expires_old_days_and_matches_full_scan_ranking(
    odd_shop, folder, feed
):
    job = LiveIndex(folder / "job")
    messages_df = odd_shop.table("log_messages")
    feed(job.start, split_into_three_batches(messages_df, "ingest_ts"))
    assert [str(day.ingest_date) for day in job.index.days()] == [
        "2024-04-19",
        "2024-04-21",
    ]

    lemmatizer = Lemmatizer(odd_shop.table("lemma_forms"))
    tokens = matching.query_tokens(odd_shop.table("search_requests"), lemmatizer)
    scanned_index = ScannedIndex(
        messages_df.filter(F.col("ingest_ts").cast("date") >= "2024-04-19")
    )
    live_hits_df = ranking.search(job.index.open(), tokens)
    assert_same_rows(live_hits_df, collect_rows(ranking.search(scanned_index, tokens)))


@pytest.mark.parametrize("ahead", ["logs", "sales"])
def test_checkouts_are_confirmed_regardless_of_stream_arrival_order(
    odd_shop, folder, feed, ahead
):
    streams = {}
    for name, table_name in (("logs", "site_logs"), ("sales", "raw_sales")):
        batches = split_into_three_batches(odd_shop.table(table_name), "ingest_ts")
        empty_df = odd_shop.table(table_name).limit(0)
        streams[name] = [*batches, empty_df] if name == ahead else [empty_df, *batches]
    job = CheckoutConfirmations(folder / "job")
    feed(job.start, *streams.values())
    odd_shop.assert_matches(job.result(), expected_sql.CHECKOUT_CONFIRMATIONS)
    _, state_df = job.rows.read()
    assert state_df.filter(F.col("ingest_ts").cast("date") < "2024-03-25").isEmpty()
