"""Log filtering and exact traffic metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions import log_fields as log
from shoplake.schemas import LOG_FIELDS


def filter_logs(logs: DataFrame, keyword: str, browser: str) -> DataFrame:
    """Return the full log records that match the search ``keyword`` and ``browser``."""
    matches = logs.filter(log.searched_for(keyword) & log.uses_browser(browser))
    return matches.select("log_id", *LOG_FIELDS)


def events_by_browser(logs: DataFrame) -> DataFrame:
    """Count each event type per day and browser. A log counts towards every browser it matches."""
    matched_browsers = log.matching(log.BROWSERS, log.uses_browser)
    is_other_event = F.col("event").isNull() | ~F.col("event").isin(*log.EVENTS)
    return (
        logs.select(
            log.ingest_date(),
            "event",
            F.explode_outer(matched_browsers).alias("browser"),
        )
        .fillna({"browser": "Other"})
        .groupBy("ingest_date", "browser")
        .agg(
            *[
                F.count_if(log.is_event(event)).alias(f"n_{event}")
                for event in log.EVENTS
            ],
            F.count_if(is_other_event).alias("n_other"),
        )
    )


def count_active_users(
    logs: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Return exact daily counts of new users and of active users in each rolling window.

    On any date a user is counted through their latest active day, so each active day is valid
    until the user's next one. Rows with the same date and validity period are aggregated before
    being exploded across dates, which avoids duplicating users for each window.
    """
    max_days = max(window_days)
    user_id = F.col("user_id")
    day = F.col("ingest_date")
    age_days = F.col("age")
    user_window = Window.partitionBy(user_id).orderBy(day)
    cohorts = (
        logs.select(user_id, log.ingest_date())
        .distinct()
        .withColumn(
            "lasts",
            F.least(F.datediff(F.lead(day).over(user_window), day), F.lit(max_days)),
        )
        .withColumn("is_first", F.lag(day).over(user_window).isNull())
        .groupBy(day, "lasts", "is_first")
        .agg(F.count(user_id).alias("users"))
    )
    conditions = {f"users_{days}d": age_days < days for days in window_days}
    conditions["new_users"] = (age_days == 0) & F.col("is_first")
    counts = [
        F.sum(F.when(condition, F.col("users")).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    ]
    return (
        cohorts.withColumn("age", F.explode(F.sequence(F.lit(0), F.col("lasts") - 1)))
        .groupBy(F.date_add(day, age_days).alias("activity_date"))
        .agg(*counts, (F.min(age_days) == 0).alias("has_logs"))
        .filter("has_logs")
        .drop("has_logs")
    )
