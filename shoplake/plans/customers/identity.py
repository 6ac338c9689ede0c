"""Identity resolution: link accounts that likely belong to the same person or household."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.operators.graph import connected_components
from shoplake.operators.ranking import top_n_per_group
from shoplake.operators.skew import join_on_key
from shoplake.plans.common import union_by_name


def resolve_identities(
    logs: DataFrame, users: DataFrame, max_sharers: int = 20
) -> DataFrame:
    """Group user ids linked by a shared IP or email address, directly or transitively.

    Addresses with more than ``max_sharers`` users are ignored as gateways or placeholders.
    The group id is the minimum user id, and each unlinked user forms a singleton group.
    """
    address_sources = {
        "network": (logs, F.col("ip_address")),
        "email": (users, F.lower(F.trim("email"))),
    }
    user_addresses = union_by_name(
        df.select("user_id", F.lit(kind).alias("kind"), address.alias("address"))
        for kind, (df, address) in address_sources.items()
    ).dropna(subset="user_id")

    # One user over the limit is enough to exclude an address, so cap each one to avoid gateway skew.
    address_key = ["kind", "address"]
    distinct_pairs = user_addresses.filter(F.col("address") != "").distinct()
    address_window = Window.partitionBy(*address_key)
    edges = (
        top_n_per_group(
            distinct_pairs, address_key, ["user_id"], max_sharers + 1, "place"
        )
        .select(
            "user_id",
            F.min("user_id").over(address_window),
            F.count("*").over(address_window),
        )
        .toDF("source", "target", "sharers")
        .filter(F.col("sharers") <= max_sharers)
    )

    members = connected_components(edges).toDF("user_id", "component")
    groups = members.groupBy("component").agg(
        F.min("user_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return (
        user_addresses.select("user_id")
        .distinct()
        .join(join_on_key(members, groups, ["component"], "inner"), "user_id", "left")
        .select(
            "user_id", F.coalesce("group_id", "user_id").alias("group_id"), "group_size"
        )
        .fillna({"group_size": 1})
    )
