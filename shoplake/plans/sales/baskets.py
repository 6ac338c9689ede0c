"""Market basket analysis. A user's basket is the set of all products they have purchased."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.itemsets import find_frequent_itemsets
from shoplake.plans.common import union_by_name
from shoplake.sources.scratch import materialize


def _build_baskets(sales: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct (basket, item) rows and the number of baskets."""
    user_products = sales.select("user_id", "product").dropna().distinct()
    basket_items = materialize(user_products.toDF("basket", "item"))
    return basket_items, basket_items.select("basket").distinct().count()


def find_copurchase_pairs(sales: DataFrame, min_buyers: int = 2) -> DataFrame:
    """Find product pairs with shared buyers; ``lift`` above 1 means above-chance co-occurrence."""
    basket_items, buyer_count = _build_baskets(sales)
    item_counts, pairs = find_frequent_itemsets(basket_items, min_buyers, max_size=2)
    item_counts = item_counts.select(F.get("items", 0), "baskets")
    pairs = pairs.select(F.get("items", 0), F.get("items", 1), "baskets")
    pairs = pairs.toDF("product_a", "product_b", "shared_buyers")
    for side in ("a", "b"):
        side_counts = item_counts.toDF(f"product_{side}", f"buyers_{side}")
        pairs = pairs.join(side_counts, f"product_{side}")
    lift_denominator = F.col("buyers_a").cast("double") * F.col("buyers_b")
    lift = (F.col("shared_buyers") * float(buyer_count) / lift_denominator).alias(
        "lift"
    )
    return pairs.select(
        "product_a", "product_b", "shared_buyers", "buyers_a", "buyers_b", lift
    )


def bundles(
    sales: DataFrame,
    max_size: int = 4,
    min_buyers: int = 5,
    min_support: Fraction = Fraction(1, 100),
) -> DataFrame:
    """Find itemsets of two to ``max_size`` products meeting ``min_buyers`` and ``min_support``."""
    basket_items, buyer_count = _build_baskets(sales)
    _, *itemsets = find_frequent_itemsets(
        basket_items, max(min_buyers, math.ceil(min_support * buyer_count)), max_size
    )
    return union_by_name(itemsets).select(
        *[
            F.get("items", index).alias(f"product_{index + 1}")
            for index in range(max_size)
        ],
        F.col("baskets").alias("buyers"),
        (F.col("baskets") / max(buyer_count, 1)).alias("support"),
    )
