from pyspark.sql import functions as F

from shoplake.operators.skew import (
    MIN_HOT_ROWS,
    hot_key_test,
    get_hot_key_threshold,
    with_share,
)
from tests.support import assert_same_rows, get_executed_plan, table


def make_skewed_df(spark, num_rows=90_000):
    key = F.when(F.col("id") % 3 == 0, "guest").otherwise(F.col("id").cast("string"))
    return spark.range(0, num_rows, 1, 12).select(
        key.alias("key"), (F.col("id") + 1).alias("amount")
    )


def test_detects_only_the_hot_key(spark):
    df = make_skewed_df(spark)
    hot_df = df.filter(hot_key_test(df, ["key"], min_rows=2_000))
    assert_same_rows(hot_df.groupBy("key").count(), [("guest", 30_000)])
    assert hot_key_test(df, ["amount"], min_rows=2_000) is None


def test_detects_hot_key_in_large_table_at_lower_sampling_rate(spark):
    small_df = make_skewed_df(spark, 900)
    large_df = make_skewed_df(spark, 960_000)
    assert (get_hot_key_threshold(small_df), get_hot_key_threshold(large_df)) == (
        MIN_HOT_ROWS,
        60_000,
    )
    hot_df = large_df.filter(
        hot_key_test(large_df, ["key"], get_hot_key_threshold(large_df))
    )
    assert_same_rows(hot_df.groupBy("key").count(), [("guest", 320_000)])


def test_with_share_treats_null_as_a_key(spark):
    df = table(spark, [("a", 1), ("a", 3), (None, 2)], key="string", amount="int")
    shares = with_share(df, ["key"], "amount")
    assert_same_rows(shares, [("a", 1, 0.25), ("a", 3, 0.75), (None, 2, 1.0)])


def test_join_with_aggregate_uses_aqe_skew_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    shares = with_share(make_skewed_df(session, 300_000), ["key"], "amount")
    assert shares.toArrow().num_rows == 300_000
    assert "skew=true" in get_executed_plan(shares)
