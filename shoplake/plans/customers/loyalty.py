"""Customer loyalty metrics: RFM scores, cohort retention and buyer overlap."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.times import week_start
from shoplake.operators.ranking import order_statistics
from shoplake.plans.common import with_event_time
from shoplake.sources.scratch import materialize

# 2**14 hashes: about 128 KB per sketch, for a standard error of 0.8%.
_THETA_PRECISION = 14


def compute_rfm_scores(sales: DataFrame, num_buckets: int = 5) -> DataFrame:
    """Score each buyer's recency, frequency and spend by quantile, from 1 to ``num_buckets``.

    Equal values get equal scores. To avoid ranking all buyers, compute the quantile thresholds
    and compare each buyer against them.
    """
    # Non-finite prices are cast to null and do not contribute to the sum.
    amount_cents = F.round(F.col("price") * 100).try_cast("bigint") * F.col("quantity")
    buyers = materialize(
        with_event_time(sales, "user_id")
        .groupBy("user_id")
        .agg(
            F.max(F.unix_date("day")).cast("bigint").alias("last_day"),
            F.count("*").alias("frequency"),
            F.coalesce(F.sum(amount_cents), F.lit(0)).alias("spend_cents"),
        )
    )

    score_measures = {
        "r_score": "last_day",
        "f_score": "frequency",
        "m_score": "spend_cents",
    }
    quantiles = order_statistics(
        buyers.unpivot([], list(score_measures.values()), "measure", "value"),
        ["measure"],
        "value",
        lambda size: [
            F.ceil(size * bucket / num_buckets) for bucket in range(1, num_buckets + 1)
        ],
    )
    thresholds = {measure: [0] for measure in score_measures.values()} | dict(
        quantiles.collect()
    )

    def compute_score(measure: str) -> Column:
        return sum(
            (
                (F.col(measure) > threshold).cast("int")
                for threshold in thresholds[measure]
            ),
            F.lit(1),
        )

    return buyers.select(
        "user_id",
        (thresholds["last_day"][-1] - F.col("last_day"))
        .cast("int")
        .alias("recency_days"),
        "frequency",
        "spend_cents",
        *[
            compute_score(measure).alias(name)
            for name, measure in score_measures.items()
        ],
    )


def weekly_retention(users: DataFrame, sales: DataFrame) -> DataFrame:
    """Return the share of each weekly registration cohort that buys in that and each later week."""
    user_cohorts = (
        with_event_time(users, "user_id", time_column="registered_on")
        .groupBy("user_id")
        .agg(week_start(F.min("day")).alias("cohort_week"))
    )
    cohort_sizes = user_cohorts.groupBy("cohort_week").agg(
        F.count("*").alias("cohort_size")
    )
    week_number = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_number")
    )
    return (
        with_event_time(sales, "user_id")
        .select("user_id", week_start(F.col("day")).alias("week"))
        .distinct()
        .join(user_cohorts, "user_id")
        .filter(F.col("week") >= F.col("cohort_week"))
        .groupBy("cohort_week", week_number)
        .agg(F.count("*").alias("buyers"))
        .join(cohort_sizes, "cohort_week")
        .select("cohort_week", "week_number", "cohort_size", "buyers")
        .withColumn("retention", F.col("buyers") / F.col("cohort_size"))
    )


def weekly_buyer_sketches(sales: DataFrame) -> DataFrame:
    """Build one Theta sketch of buyers per week, for use in set intersections."""
    return (
        with_event_time(sales, "user_id")
        .groupBy(week_start(F.col("day")).alias("week"))
        .agg(
            F.theta_sketch_agg(F.xxhash64("user_id"), _THETA_PRECISION).alias("buyers")
        )
    )


def estimate_buyer_overlap(weekly_sketches: DataFrame) -> DataFrame:
    """Estimate the size of the union and intersection of buyers for every pair of weeks.

    Each week's sketch is replicated to all later calendar weeks, and the pairs are repartitioned
    to spread the work across tasks before any sketches are combined.
    """
    sketches = materialize(weekly_sketches)
    last_week = F.lit(sketches.agg(F.max("week")).first()[0]).cast("date")
    later_weeks = F.sequence(
        F.date_add("week_a", 7), last_week, F.expr("INTERVAL 7 DAYS")
    )
    num_partitions = int(sketches.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = (
        sketches.toDF("week_a", "buyers_a")
        .filter(F.col("week_a") < last_week)
        .withColumn("week_b", F.explode(later_weeks))
        .repartition(num_partitions, "week_b")
        .join(sketches.toDF("week_b", "buyers_b"), "week_b")
    )
    union_sketch = F.theta_union("buyers_a", "buyers_b", _THETA_PRECISION)
    intersection_sketch = F.theta_intersection("buyers_a", "buyers_b")
    return pairs.select(
        "week_a",
        "week_b",
        F.theta_sketch_estimate(union_sketch).alias("union_estimate"),
        F.theta_sketch_estimate(intersection_sketch).alias("shared_estimate"),
    )
