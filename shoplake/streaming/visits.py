"""Streaming jobs for sessionization and checkout-to-sale matching."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplake.functions.log_fields import is_event
from shoplake.functions.times import interval, moment_literal, time_bucket
from shoplake.operators.timeline import as_of_join
from shoplake.plans.common import union_by_name
from shoplake.sources.files import Folder
from shoplake.streaming.carried import CarryOverState
from shoplake.streaming.runner import (
    PROCESSING_TIME_TRIGGER,
    Trigger,
    start_foreach_batch,
)


class LiveVisits:
    """Sessionize logs by IP address, closing a session after inactivity longer than ``gap``.

    Closed sessions are appended to the output, and only open ones stay in state. Late logs are never
    dropped: a log for a closed session is emitted as its own session, and ``result`` merges the two.
    """

    _VISIT = {
        "ip_address": "string",
        "started_at": "timestamp_ntz",
        "ended_at": "timestamp_ntz",
        "log_count": "bigint",
        "purchases": "bigint",
    }

    def __init__(self, folder: Folder, gap: timedelta = timedelta(minutes=30)):
        self.folder = folder
        self.gap = gap
        self.rows = CarryOverState(folder, self._VISIT, self._close)

    def start(
        self, logs: DataFrame, trigger: Trigger = PROCESSING_TIME_TRIGGER
    ) -> StreamingQuery:
        purchase_flag = F.when(is_event("purchase"), 1).otherwise(0)
        sessions = (
            logs.filter(F.col("ip_address") != "")
            .select("ip_address", "ingest_ts", "ingest_ts", F.lit(1), purchase_flag)
            .toDF(*self._VISIT)
        )
        return start_foreach_batch(
            sessions, self.rows.advance, self.folder / "checkpoint", trigger
        )

    def _close(self, sessions: DataFrame) -> DataFrame:
        watermark = moment_literal(sessions.agg(F.max("ended_at")).first()[0])
        is_closed = F.col("ended_at") + interval(self.gap) < watermark
        return self._joined(sessions).withColumn("settled", is_closed)

    def _joined(self, sessions: DataFrame) -> DataFrame:
        """Merge sessions from the same IP address that are at most ``gap`` apart.

        Sessions that start in the same ``gap``-wide time bucket always merge. Pre-aggregating them
        before the shuffle gives the window function one row per bucket, even for a busy gateway IP.
        """
        aggs = (
            F.min("started_at"),
            F.max("ended_at"),
            F.sum("log_count"),
            F.sum("purchases"),
        )
        bucket = time_bucket(F.col("started_at"), self.gap)
        bucketed = (
            sessions.groupBy(bucket, "ip_address").agg(*aggs).toDF("slot", *self._VISIT)
        )

        ip_window = Window.partitionBy("ip_address").orderBy("slot")
        previous_end = F.max("ended_at").over(
            ip_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = F.col("started_at") > previous_end + interval(self.gap)
        return (
            bucketed.withColumn("after_silence", is_new_session)
            .withColumn("visit", F.count_if("after_silence").over(ip_window))
            .groupBy("visit", "ip_address")
            .agg(*aggs)
            .drop("visit")
            .toDF(*self._VISIT)
        )

    def open_visits(self) -> DataFrame:
        """Return the sessions that are still open."""
        return self.rows.read()[1]

    def result(self) -> DataFrame:
        return self._joined(union_by_name(self.rows.read()))


class CheckoutConfirmations:
    """Match each checkout in the logs to the user's first sale within the following ``timeout``.

    Each stream must arrive in ``ingest_ts`` order, but either may run ahead of the other. The
    state holds the pending checkouts and the sales that could still match a checkout.
    """

    _CHECKOUT = {
        "log_id": "bigint",
        "user_id": "string",
        "ingest_ts": "timestamp_ntz",
        "confirmed_at": "timestamp_ntz",
    }

    def __init__(self, folder: Folder, timeout: timedelta = timedelta(minutes=30)):
        self.folder = folder
        self.patience = timeout
        self.rows = CarryOverState(folder, self._CHECKOUT, self._match)

    def start(
        self,
        logs: DataFrame,
        sales: DataFrame,
        trigger: Trigger = PROCESSING_TIME_TRIGGER,
    ) -> StreamingQuery:
        # In the combined stream, a null log_id identifies a sale.
        checkouts = logs.filter(is_event("checkout")).select(
            "log_id", "user_id", "ingest_ts"
        )
        events = union_by_name([checkouts, sales.select("user_id", "ingest_ts")])
        return start_foreach_batch(
            events, self.rows.advance, self.folder / "checkpoint", trigger
        )

    def _match(self, events: DataFrame) -> DataFrame:
        ingest_ts = F.col("ingest_ts")
        is_sale = F.col("log_id").isNull()
        watermarks = events.agg(
            F.max(F.when(~is_sale, ingest_ts)), F.max(F.when(is_sale, ingest_ts))
        )
        logs_watermark, sales_watermark = map(moment_literal, watermarks.first())

        sales = events.filter(is_sale).select(
            "user_id", ingest_ts, ingest_ts.alias("next_sale")
        )
        next_sale = F.col("next_sale")
        deadline = ingest_ts + interval(self.patience)
        checkouts = as_of_join(
            events.filter(~is_sale),
            sales,
            ["user_id"],
            "ingest_ts",
            "next_sale",
            forward=True,
        ).withColumns(
            {
                "confirmed_at": F.when(next_sale <= deadline, next_sale),
                "settled": next_sale.isNotNull()
                | F.coalesce(sales_watermark > deadline, F.lit(False)),
            }
        )
        pending_sales = sales.filter(
            logs_watermark.isNull() | (ingest_ts >= logs_watermark)
        ).distinct()
        return union_by_name(
            [checkouts, pending_sales.withColumn("settled", F.lit(False))]
        )

    def result(self) -> DataFrame:
        """Return all checkouts so far; ``confirmed_at`` is null if no sale has matched yet."""
        finalized, pending = self.rows.read()
        checkouts = union_by_name([finalized, pending.dropna(subset="log_id")])
        return checkouts.withColumnRenamed("ingest_ts", "checkout_at")
