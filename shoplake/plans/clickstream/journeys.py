"""User journey analysis: sessionization, funnels, sales attribution and cart abandonment."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.evaluation import once
from shoplake.functions.log_fields import is_event, normalized_keyword
from shoplake.functions.numbers import sale_revenue
from shoplake.functions.times import interval, micros_between, parse_moment, time_bucket
from shoplake.operators.timeline import as_of_join
from shoplake.plans.common import with_event_time

# Funnel events in order, mapped to the output column that counts the users reaching each step.
FUNNEL_STEPS = {
    "search": "searched",
    "view_product": "viewed",
    "add_to_cart": "carted",
    "checkout": "checked_out",
    "purchase": "purchased",
}

_TICK_MICROS = 10_000
_TICKS_PER_MINUTE = 6_000


def sessionize(logs: DataFrame, gap: timedelta = timedelta(minutes=30)) -> DataFrame:
    """Group each user's logs into sessions by event time, splitting on inactivity over ``gap``.

    Logs in the same time bucket of width ``gap`` always share a session, so they are pre-aggregated.
    The window then processes one row per bucket, which limits skew from shared accounts.
    """
    log_entry = F.struct("moment", "log_id", "event")
    buckets = (
        with_event_time(logs, "user_id")
        .groupBy("user_id", time_bucket(F.col("moment"), gap).alias("slot"))
        .agg(
            F.min(log_entry).alias("first"),
            F.max(log_entry).alias("last"),
            F.count("*").alias("log_count"),
            F.count_if(is_event("purchase")).alias("purchases"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("slot")
    is_same_session = F.col("first.moment") - F.lag("last.moment").over(
        user_window
    ) <= interval(gap)
    return (
        buckets.withColumn("opens", F.when(is_same_session, 0).otherwise(1))
        .withColumn("session_number", F.sum("opens").over(user_window))
        .groupBy("user_id", "session_number")
        .agg(
            F.min("first.moment").alias("started_at"),
            F.max("last.moment").alias("ended_at"),
            F.sum("log_count").alias("log_count"),
            F.min_by("first.event", "slot").alias("first_event"),
            F.max_by("last.event", "slot").alias("last_event"),
            F.sum("purchases").alias("purchases"),
        )
    )


def purchase_funnel(logs: DataFrame) -> DataFrame:
    """Count the users who reach each funnel step in order, per day.

    A user's events in each 10 ms tick are reduced to a state transition table that maps every
    starting step to the resulting step. The tables are composed per minute and then per day, so
    group sizes stay bounded regardless of how many events a user has.
    """

    def build_transition_table(
        array_column: str, transition: Callable[[Column, Column], Column]
    ) -> Column:
        start_states = F.sequence(F.lit(0), F.lit(len(FUNNEL_STEPS)))
        return F.transform(
            start_states, lambda state: F.aggregate(array_column, state, transition)
        )

    def advance(state: Column, step: Column) -> Column:
        return F.when(step == state + 1, step).otherwise(state)

    def compose_transitions(
        transitions: DataFrame, *bucket_columns: Column
    ) -> DataFrame:
        ordered_tables = F.sort_array(F.collect_list(F.struct("slot", "leads_to")))[
            "leads_to"
        ]
        grouped = transitions.groupBy("user_id", "day", *bucket_columns).agg(
            ordered_tables.alias("chain")
        )
        return grouped.withColumn(
            "leads_to",
            build_transition_table("chain", lambda state, table: table[state]),
        )

    step = (
        F.array_position(F.lit(list(FUNNEL_STEPS)), F.col("event"))
        .cast("int")
        .alias("step")
    )
    micros_since_midnight = micros_between(
        F.col("day").cast("timestamp_ntz"), F.col("moment")
    )
    per_tick = (
        with_event_time(logs.filter(F.col("event").isin(*FUNNEL_STEPS)), "user_id")
        .groupBy(
            "user_id",
            "day",
            F.floor(micros_since_midnight / _TICK_MICROS).alias("slot"),
        )
        .agg(
            F.sort_array(F.collect_set(F.struct("moment", step)))["step"].alias("steps")
        )
        .withColumn("leads_to", build_transition_table("steps", advance))
    )
    per_day = compose_transitions(
        compose_transitions(
            per_tick, F.floor(F.col("slot") / _TICKS_PER_MINUTE).alias("slot")
        )
    )
    step_reached = F.col("reached")
    return (
        per_day.select(
            F.col("day").alias("visit_date"), F.col("leads_to")[0].alias("reached")
        )
        .filter(step_reached > 0)
        .groupBy("visit_date")
        .agg(
            *[
                F.count_if(step_reached >= n).alias(name)
                for n, name in enumerate(FUNNEL_STEPS.values(), 1)
            ]
        )
    )


def with_last_search(df: DataFrame, logs: DataFrame, lookback: timedelta) -> DataFrame:
    """Add the ``keyword`` of the user's latest search, at most ``lookback`` before ``moment``.

    Ties on event time are broken by the highest ``log_id``.
    """
    search = F.struct("moment", "log_id", normalized_keyword().alias("keyword"))
    searches = with_event_time(
        logs.filter(is_event("search") & (normalized_keyword() != "")), "user_id"
    )
    joined = as_of_join(
        df, searches.withColumn("search", search), ["user_id"], "moment", "search"
    )
    is_recent = F.col("moment") - F.col("search.moment") <= interval(lookback)
    return joined.withColumn(
        "keyword", F.when(is_recent, F.col("search.keyword"))
    ).drop("search")


def attribute_sales_to_last_search(
    sales: DataFrame, logs: DataFrame, lookback: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Aggregate sales by the buyer's last search keyword within ``lookback``, or null if none."""
    sales = sales.select(
        "user_id",
        sale_revenue().alias("revenue"),
        once(parse_moment("timestamp")).alias("moment"),
    )
    return (
        with_last_search(sales, logs, lookback)
        .groupBy("keyword")
        .agg(F.count("*").alias("sale_count"), F.sum("revenue").alias("revenue"))
    )


def find_abandoned_carts(
    logs: DataFrame, sales: DataFrame, timeout: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Return cart additions with no sale to the user within ``timeout``, and the next sale time."""
    cart_events = with_event_time(logs.filter(is_event("add_to_cart")), "user_id")
    with_next_sale = as_of_join(
        cart_events.select("log_id", "user_id", "moment"),
        with_event_time(sales, "user_id").withColumn("next_sale_at", F.col("moment")),
        ["user_id"],
        "moment",
        "next_sale_at",
        forward=True,
    )
    time_to_sale = F.col("next_sale_at") - F.col("moment")
    abandoned = with_next_sale.filter(
        time_to_sale.isNull() | (time_to_sale > interval(timeout))
    )
    return abandoned.withColumnRenamed("moment", "added_at")
