"""Streaming restock alerts derived from stock changes."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplake.functions.times import moment_literal
from shoplake.plans.common import union_by_name
from shoplake.plans.inventory.stock import crosses_threshold, with_balance
from shoplake.sources.files import Folder
from shoplake.streaming.carried import CarryOverState
from shoplake.streaming.runner import (
    PROCESSING_TIME_TRIGGER,
    Trigger,
    start_foreach_batch,
)

_ALERT_FIELDS = {
    "product": "string",
    "ingest_ts": "timestamp_ntz",
    "restock_needed": "boolean",
    "balance": "bigint",
}


class RestockAlerts:
    """Raise an alert when a product's stock turns negative, and clear it on recovery.

    Changes must arrive in ``ingest_ts`` order. Changes with the same timestamp are applied
    together but may span micro-batches, so the latest timestamp stays pending until a later one
    arrives. The state holds the pending changes and one opening balance per product.
    """

    def __init__(self, folder: Folder):
        self.folder = folder
        self.rows = CarryOverState(
            folder, {**_ALERT_FIELDS, "net_change": "bigint"}, _apply_stock_changes
        )

    def start(
        self, records: DataFrame, trigger: Trigger = PROCESSING_TIME_TRIGGER
    ) -> StreamingQuery:
        net_change = F.col("stock_count").alias("net_change")
        changes = records.select("product", "ingest_ts", net_change).dropna()
        return start_foreach_batch(
            changes, self.rows.advance, self.folder / "checkpoint", trigger
        )

    def result(self) -> DataFrame:
        """Return all alerts, treating the changes at the latest timestamp as final."""
        finalized, pending = self.rows.read()
        return union_by_name([finalized, pending.filter(crosses_threshold())]).select(
            *_ALERT_FIELDS
        )


def _apply_stock_changes(rows: DataFrame) -> DataFrame:
    changes = rows.withColumnRenamed("net_change", "stock_count")
    ingest_ts = F.col("ingest_ts")
    opening_ts = moment_literal(datetime.min)
    latest_ts = moment_literal(changes.agg(F.max(ingest_ts)).first()[0])

    is_final = ingest_ts < latest_ts
    balances = with_balance(changes, "ingest_ts").withColumn("settled", is_final)
    opening_balances = (
        changes.filter(is_final)
        .groupBy(
            "product", opening_ts.alias("ingest_ts"), F.lit(False).alias("settled")
        )
        .agg(F.sum("stock_count").alias("net_change"))
    )
    is_alert = (ingest_ts > opening_ts) & crosses_threshold()
    return union_by_name([balances.filter(is_alert | ~is_final), opening_balances])
