"""Recommend unpurchased products to each user based on item-to-item co-occurrence.

Sales are first deduplicated to one row per user and product, so even a shared account has no more
rows than the catalogue has products.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.operators.partitions import hashed, total
from shoplake.operators.ranking import with_global_row_number, top_n_per_group
from shoplake.operators.skew import with_share
from shoplake.plans.common import union_by_name, with_event_time
from shoplake.sources.scratch import materialize_lookup, materialize


def recommend(
    sales: DataFrame, cutoff: date, count: int = 5, context: int = 4
) -> DataFrame:
    """Return the top ``count`` unpurchased products per user, based on sales before ``cutoff``.

    Each user's products are ordered by first purchase, and two products co-occur if they are within
    ``context`` positions of each other. A product's score is its baseline popularity plus its mean
    affinity (the increase in probability over that baseline) across the user's purchased products.

    A product with no affinity to any of the user's products is scored on popularity alone, so the
    exact top results are always among the related products and the few most popular ones. This
    avoids a cross join of users with the whole catalogue.
    """
    user_items = materialize(
        with_event_time(sales, "user_id", "product")
        .filter(F.col("day") < cutoff)
        .groupBy("user_id", "product")
        .agg(F.min("moment").alias("first_bought"))
    )
    # From here on, a product's popularity rank serves as its item ID.
    ranked = with_global_row_number(
        user_items.groupBy("product").count(), "count", "product", "item"
    )
    purchase_count = user_items.count()
    buyer_count = F.col("count")
    popularity = (buyer_count / max(purchase_count, 1)).alias("popularity")
    catalogue = materialize_lookup(
        ranked.select("item", "product", buyer_count.alias("buyers"), popularity)
    )
    user_items = user_items.join(catalogue.select("item", "product"), "product")

    lookup = _build_candidate_lookup(
        _compute_item_affinities(
            hashed(user_items, purchase_count, "user_id"), catalogue, context
        ),
        catalogue,
    )
    # Each purchase joins to all its item's lookup rows, plus at most 1 + count best-seller rows.
    estimated_rows = total(
        lookup.join(catalogue, "item"), "buyers"
    ) + purchase_count * (1 + count)
    candidates = (
        _generate_candidates(user_items, lookup, estimated_rows, count)
        .join(catalogue.withColumnRenamed("item", "offer"), "offer")
        .transform(hashed, estimated_rows, "user_id")
        .withColumn("score", F.col("popularity") + F.col("pull"))
    )
    top_offers = top_n_per_group(
        candidates, ["user_id"], [F.desc("score"), "offer"], count, "offer_rank"
    )
    return top_offers.select("user_id", "offer_rank", "product", "score")


def _compute_item_affinities(
    user_items: DataFrame, catalogue: DataFrame, context: int
) -> DataFrame:
    """Return positive ``item``-to-``offer`` affinities: co-occurrence share minus popularity."""
    window = Window.partitionBy("user_id").orderBy("first_bought", "item")
    neighbours = [
        F.lag("item", offset).over(window)
        for offset in range(-context, context + 1)
        if offset
    ]
    cooccurrences = materialize(
        user_items.select("item", F.array(*neighbours).alias("around"))
        .select("item", F.explode("around").alias("offer"))
        .dropna()
        .groupBy("item", "offer")
        .count()
    )
    return (
        with_share(cooccurrences, ["item"], "count")
        .join(catalogue.withColumnRenamed("item", "offer"), "offer")
        .select("item", "offer", (F.col("share") - F.col("popularity")).alias("pull"))
        .filter(F.col("pull") > 0)
    )


def _build_candidate_lookup(affinities: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Combine three ``item``-to-``offer`` mappings for one join, using ``materialize_lookup``.

    Each item maps to its related items and to itself (flagged as ``bought``). The synthetic key -n
    maps to the nth best seller.
    """
    item = F.col("item")
    lookup = union_by_name(
        [
            affinities,
            catalogue.select(item, item.alias("offer"), F.lit(True).alias("bought")),
            catalogue.select((-item).alias("item"), item.alias("offer")),
        ]
    )
    return materialize_lookup(lookup)


def _generate_candidates(
    user_items: DataFrame, lookup: DataFrame, estimated_rows: int, count: int
) -> DataFrame:
    """Return each user's unpurchased ``offer`` candidates with their mean affinity (``pull``).

    The join fans out, so the user partitions are sized for its output, ``estimated_rows``. A
    broadcast join preserves that partitioning, in which case Spark skips the second shuffle.
    """
    item, item_count = F.col("item"), F.col("size")
    best_seller_keys = F.sequence(F.lit(-1), -(item_count + count))
    return (
        hashed(user_items, estimated_rows, "user_id")
        .groupBy("user_id")
        .agg(F.collect_list(item).alias("items"), F.count("*").alias("size"))
        .select(
            "user_id",
            item_count,
            F.explode(F.concat("items", best_seller_keys)).alias("item"),
        )
        .join(lookup, "item")
        .transform(hashed, estimated_rows, "user_id")
        .groupBy("user_id", "offer")
        .agg(
            F.sum(F.col("pull") / item_count).alias("pull"),
            F.count("bought").alias("bought"),
        )
        .filter(F.col("bought") == 0)
        .fillna({"pull": 0.0})
    )
