"""Customer profiles joined with activity. Sales and logs are aggregated per user before joining."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.numbers import sales_aggregates
from shoplake.operators.merge import deduplicate_by_key
from shoplake.operators.timeline import (
    with_cumulative_measures,
    following,
    hot_timeline_predicate,
    previous,
    running_total,
)
from shoplake.sources.scratch import materialize

VALID_AGE_RANGE = (18, 80)


def deduplicate_profiles(users: DataFrame) -> DataFrame:
    """Return one row per user id. The source table has a row for every name a user has had."""
    precedence = ["registered_on", "user_name", "email", "age", "gender"]
    deduplicated = deduplicate_by_key(
        users.dropna(subset="user_id"), ["user_id"], precedence
    )
    return deduplicated.withColumn("registered", F.lit(True))


def build_profile_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of numbered profile versions from raw user records.

    Consecutive identical profiles share a version; reverting to an older profile starts a new one.
    """
    user_key = ["user_id"]
    attributes = ["user_name", "email", "age", "gender"]
    records = records.dropna(subset=user_key).withColumnRenamed(
        "ingest_ts", "valid_from"
    )
    is_hot_key = hot_timeline_predicate(records, user_key)

    deduplicated = deduplicate_by_key(records, [*user_key, "valid_from"], attributes)
    profile = F.struct(*attributes)
    changes = with_cumulative_measures(
        deduplicated,
        user_key,
        "valid_from",
        {"was": previous(profile)},
        split=is_hot_key,
    )
    changes = materialize(changes.filter(~profile.eqNullSafe(F.col("was"))).drop("was"))

    measures = {
        "number": running_total(F.lit(1)),
        "valid_to": following(F.col("valid_from")),
    }
    version_number = F.col("number").cast("int").alias("version_number")
    versions = with_cumulative_measures(
        changes, user_key, "valid_from", measures, split=is_hot_key
    )
    return versions.select(
        *user_key, version_number, *attributes, "valid_from", "valid_to"
    )


def revenue_by_group(sales: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate sales by gender and age decade, grouping buyers without a profile separately."""
    age = F.col("age")
    decade = F.when(age.between(*VALID_AGE_RANGE), age - age % 10).alias("age_decade")
    return (
        sales.groupBy("user_id")
        .agg(*sales_aggregates())
        .join(deduplicate_profiles(users), "user_id", "left")
        .fillna({"registered": False})
        .groupBy("registered", "gender", decade)
        .agg(
            F.sum("sale_count").alias("sale_count"),
            F.count("user_id").alias("buyers"),
            F.sum("revenue").alias("revenue"),
        )
    )


def build_customer_overview(
    users: DataFrame, sales: DataFrame, logs: DataFrame
) -> DataFrame:
    """Combine profile, purchase and browsing data for every user id found in any input."""
    product = F.col("product")
    top_product = F.min(
        F.when(product.isNotNull(), F.struct(-F.col("sale_count"), product))
    )
    purchase_stats = (
        sales.dropna(subset="user_id")
        .groupBy("user_id", product)
        .agg(*sales_aggregates())
        .groupBy("user_id")
        .agg(
            F.sum("sale_count").alias("sale_count"),
            F.sum("revenue").alias("revenue"),
            top_product["product"].alias("favourite_product"),
        )
    )
    browsing_stats = (
        logs.dropna(subset="user_id")
        .groupBy("user_id")
        .agg(F.count("*").alias("log_count"), F.max("ingest_ts").alias("last_seen"))
    )
    return (
        deduplicate_profiles(users)
        .select("user_id", "registered", "user_name", "email")
        .join(purchase_stats, "user_id", "full")
        .join(browsing_stats, "user_id", "full")
        .fillna({"registered": False, "sale_count": 0, "log_count": 0})
    )
