"""Frequent itemset mining with exact support counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.sources.scratch import materialize_lookup, materialize

_MAX_EXCLUDED_ITEMS = 62
_ITEMS_PER_SALT_BUCKET = 128


def find_frequent_itemsets(
    basket_items: DataFrame, min_support: int, max_size: int
) -> list[DataFrame]:
    """Find itemsets in at least ``min_support`` baskets; return one DataFrame per size from 1.

    ``basket_items`` holds distinct ``(basket, item)`` rows and is scanned several times. Each
    result has ``items``, an ascending array, and ``baskets``, the support count.

    Follows Apriori: itemsets grow one item at a time, and only from frequent itemsets and items
    (Agrawal and Srikant, 1994). Identical baskets are expanded once. The largest baskets, whose
    combinations would overload a task, are excluded from expansion. Fewer than ``min_support`` are
    excluded, so every frequent itemset still occurs in another basket. A per-item bitmask, with one
    bit per excluded basket, identifies exactly which of them contain an itemset.
    """
    largest_baskets = (
        basket_items.groupBy("basket")
        .count()
        .orderBy(F.desc("count"), "basket")
        .limit(min(min_support - 1, _MAX_EXCLUDED_ITEMS))
        .collect()
    )
    excluded_basket_bit = F.coalesce(
        *[
            F.when(F.col("basket") == row["basket"], 1 << i)
            for i, row in enumerate(largest_baskets)
        ],
        F.lit(0).cast("bigint"),
    )
    frequent_items = materialize_lookup(
        basket_items.groupBy("item")
        .agg(
            F.count("*").alias("baskets"), F.bit_or(excluded_basket_bit).alias("aside")
        )
        .filter(F.col("baskets") >= min_support)
    )
    distinct_baskets = materialize(
        basket_items.filter(excluded_basket_bit == 0)
        .join(frequent_items, "item")
        .groupBy("basket")
        .agg(F.sort_array(F.collect_list(F.struct("item", "aside"))).alias("held"))
        .filter(F.size("held") >= 2)
        .groupBy("held")
        .agg(F.count("*").alias("copies"))
    )

    itemsets_by_size = [
        frequent_items.select(F.array("item").alias("items"), "baskets")
    ]
    candidates = _seed_itemsets(distinct_baskets)
    item_cols = ["item_1"]
    for size in range(2, max_size + 1):
        item_cols.append(f"item_{size}")
        candidates = _extend_itemsets(candidates, item_cols[-1])
        frequent_itemsets = (
            candidates.groupBy(*item_cols, "aside")
            .agg((F.sum("copies") + F.bit_count("aside")).alias("baskets"))
            .filter(F.col("baskets") >= min_support)
        )
        if size < max_size:
            frequent_itemsets = materialize_lookup(frequent_itemsets)
            candidates = candidates.join(frequent_itemsets, item_cols, "left_semi")
        itemsets_by_size.append(
            frequent_itemsets.select(F.array(*item_cols).alias("items"), "baskets")
        )
    return itemsets_by_size


def _seed_itemsets(baskets: DataFrame) -> DataFrame:
    """Explode baskets into one row per item, salting large baskets to spread them across tasks."""
    size = F.size("held")
    num_partitions = int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = F.ceil(size / _ITEMS_PER_SALT_BUCKET).cast("int")
    first_item = F.get("held", F.col("place"))
    return (
        baskets.withColumn("lane", F.explode(F.sequence(F.lit(0), num_salts - 1)))
        .repartition(num_partitions, "held", "lane")
        .select(
            "held",
            "copies",
            F.explode(F.sequence("lane", size - 1, num_salts)).alias("place"),
        )
        .withColumns({"item_1": first_item["item"], "aside": first_item["aside"]})
    )


def _extend_itemsets(candidates: DataFrame, item_col: str) -> DataFrame:
    """Extend each candidate itemset with each later item in its basket, one row per extension."""
    last_index = F.size("held") - 1
    next_item = F.get("held", F.col("place"))
    return (
        candidates.filter(F.col("place") < last_index)
        .withColumn("place", F.explode(F.sequence(F.col("place") + 1, last_index)))
        .withColumns(
            {
                item_col: next_item["item"],
                "aside": F.col("aside").bitwiseAND(next_item["aside"]),
            }
        )
    )
