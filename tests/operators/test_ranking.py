from random import Random

from pyspark.sql import functions as F

from shoplake.operators.ranking import (
    with_global_row_number,
    order_statistics,
    top_n_per_group,
    uniform_sample,
)
from tests.support import assert_same_rows, get_executed_plan, collect_rows, table


def test_top_n_applies_group_limit_before_shuffle(spark):
    df = spark.range(0, 100, 1, 4).withColumn("parity", F.col("id") % 2)
    top_df = top_n_per_group(df, ["parity"], [F.desc("id")], 2, "rank")
    assert "WindowGroupLimit" in get_executed_plan(top_df).partition("Exchange")[2]
    assert_same_rows(top_df, [(99, 1, 1), (97, 1, 2), (98, 0, 1), (96, 0, 2)])


def test_order_statistics_match_sorted_list(spark):
    rng = Random(1)
    groups = {
        "wide": [
            rng.randint(-(10**digits), 10**digits) for digits in [*range(18)] * 30
        ],
        "one band": [2**62 + rng.randrange(50) for _ in range(200)],
        "tied": [7] * 40 + [0, 8],
        "single": [3],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    df = table(spark, rows, k="string", v="bigint")
    stats_df = order_statistics(
        df, ["k"], "v", lambda size: [F.lit(1), F.ceil(size / 3), size]
    )
    assert dict(collect_rows(stats_df)) == {
        name: [min(values), sorted(values)[(len(values) - 1) // 3], max(values)]
        for name, values in groups.items()
    }


def test_global_row_number_matches_global_sort(spark):
    rng = Random(2)
    tied_values = [0, 5, 10**6, 10**6 + 1]
    rows = [(n, rng.choice([*tied_values, rng.randrange(10**5)])) for n in range(300)]
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[0]))
    result = with_global_row_number(
        table(spark, rows, id="int", v="int"), "v", "id", "place"
    )
    assert_same_rows(
        result, [(*row, row_number) for row_number, row in enumerate(sorted_rows, 1)]
    )


def test_uniform_sample_is_exact_size_unbiased_and_order_independent(spark):
    df = spark.range(100_000)
    sample = collect_rows(uniform_sample(df, "id", 2_000))
    assert len(set(sample)) == 2_000
    assert abs(sum(row_id < 25_000 for (row_id,) in sample) - 500) < 80
    assert_same_rows(uniform_sample(df.repartition(7), "id", 2_000), sample)
    assert uniform_sample(spark.range(5), "id", 2_000).count() == 5
