from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from shoplake.operators.timeline import (
    with_cumulative_measures,
    as_of_join,
    following,
    previous,
    running_total,
)
from tests.support import assert_same_rows, get_executed_plan, table

START = datetime(2024, 3, 10)


def make_events(spark, rows, value_col="value"):
    formatted_rows = [(key, ts and ts.isoformat(), v) for key, ts, v in rows]
    return table(
        spark, formatted_rows, key="string", at="timestamp_ntz", **{value_col: "int"}
    )


@pytest.mark.parametrize("split", ["true", "false", "key = 'a'"])
def test_cumulative_measures_are_independent_of_split_condition(spark, split):
    rng = Random(3)
    rows = [
        (key, START + timedelta(minutes=minute), rng.choice([None, None, None, -2, 5]))
        for key in "ab"
        for minute in sorted(rng.sample(range(600), 80))
    ]
    value = F.col("value")
    measures = {
        "total": running_total(F.coalesce(value, F.lit(0))),
        "before": previous(value),
        "after": following(value),
    }
    expected = []
    for key, ts, current_value in rows:
        earlier = [v for k, t, v in rows if k == key and t < ts and v]
        later = [v for k, t, v in rows if k == key and t > ts and v]
        total = sum(earlier) + (current_value or 0)
        expected.append(
            (key, ts, current_value, total, [None, *earlier][-1], [*later, None][0])
        )
    result = with_cumulative_measures(
        make_events(spark, rows), ["key"], "at", measures, split=F.expr(split)
    )
    assert_same_rows(result, expected)


def test_single_key_is_distributed_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    ts = F.expr("TIMESTAMP_NTZ '2024-01-01' + id * INTERVAL 1 MINUTE")
    df = session.range(40_000).select(F.lit("guest").alias("key"), ts.alias("at"))
    running_counts = with_cumulative_measures(
        df, ["key"], "at", {"n": running_total(F.lit(1))}
    )
    by_partition = running_counts.select(
        "n", F.spark_partition_id().alias("task")
    ).groupBy("task")
    partition_stats = by_partition.agg(F.count("*"), F.max("n")).collect()
    assert max(stats[1] for stats in partition_stats) < 40_000 / 5
    assert max(stats[2] for stats in partition_stats) == 40_000


@pytest.mark.parametrize("copies", [0, 6_000])
@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_matches_brute_force(spark, forward, copies):
    rng = Random(4)

    def make_random_rows(count):
        timestamps = [None, *(START + timedelta(minutes=7 * n) for n in range(40))]
        keys = ["a", "a", "b", None]
        return [(rng.choice(keys), rng.choice(timestamps), n) for n in range(count)]

    left, right = [*make_random_rows(6_000), ("c", START, -1)], make_random_rows(50)
    left += [("b", START + timedelta(minutes=140), -2)] * copies

    def find_as_of_value(key, ts):
        candidates = [
            (abs(t - ts), -v)
            for k, t, v in right
            if key and k == key and ts and t and (t >= ts if forward else t <= ts)
        ]
        return -min(candidates)[1] if candidates else None

    join_inputs = make_events(spark, left, "id"), make_events(spark, right)
    joined_df = as_of_join(*join_inputs, ["key"], "at", "value", forward=forward)
    assert ("Inner" in get_executed_plan(joined_df)) == bool(copies)
    assert_same_rows(
        joined_df, [(key, ts, n, find_as_of_value(key, ts)) for key, ts, n in left]
    )
