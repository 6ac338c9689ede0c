from collections import Counter
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from shoplake.operators.itemsets import _seed_itemsets, find_frequent_itemsets
from shoplake.plans.common import union_by_name
from tests.support import assert_same_rows, table


@pytest.mark.parametrize("min_baskets", [1, 4, 70])
def test_support_counts_match_brute_force(spark, min_baskets):
    rng = Random(7)
    baskets = [sorted(rng.sample(range(9), rng.randint(1, 6))) for _ in range(150)]
    baskets += [list(range(14))] * 3 + [[10, 11, 12]] + [[1, 2, 3]] * 60
    counts = Counter(
        s for items in baskets for n in (1, 2, 3) for s in combinations(items, n)
    )
    rows = [(n, item) for n, items in enumerate(baskets) for item in items]
    itemset_dfs = find_frequent_itemsets(
        table(spark, rows, basket="int", item="int"), min_baskets, max_size=3
    )
    assert_same_rows(
        union_by_name(itemset_dfs),
        [(list(s), n) for s, n in counts.items() if n >= min_baskets],
    )


def test_basket_with_all_items_avoids_pair_explosion(spark):
    items_df = spark.range(200_000).withColumnRenamed("id", "item")
    two_item_baskets_df = items_df.withColumn("basket", F.floor(F.col("item") / 2))
    _, pairs_df = find_frequent_itemsets(
        two_item_baskets_df.union(items_df.withColumn("basket", F.lit(-1))),
        2,
        max_size=2,
    )
    assert_same_rows(pairs_df.groupBy("baskets").count(), [(2, 100_000)])


def test_large_basket_pair_generation_is_spread_across_partitions(spark):
    items_expr = "transform(sequence(1, 4000), n -> named_struct('item', n, 'aside', 0L)) AS held"
    basket_df = spark.range(1).selectExpr(items_expr, "1 AS copies")
    partition_counts = (
        _seed_itemsets(basket_df).groupBy(F.spark_partition_id()).count().collect()
    )
    assert sum(count for _, count in partition_counts) == 4_000
    assert max(count for _, count in partition_counts) < 1_500
