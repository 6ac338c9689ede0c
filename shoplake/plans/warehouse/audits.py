"""Data quality checks for the warehouse tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.plans.common import union_by_name
from shoplake.sources.tables import literal_table


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Compute exact null, distinct and blank counts and maximum length per column in one scan."""
    dtypes = dict(df.dtypes)
    # Adding zero normalizes -0.0 to 0.0; the two are equal as numbers but not as strings.
    normalized_columns = {
        name: F.col(name) + 0 if dtypes[name] == "double" else F.col(name)
        for name in dtypes
    }
    value_counts = (
        df.select(
            [
                value.cast("string").alias(name)
                for name, value in normalized_columns.items()
            ]
        )
        .unpivot([], df.columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    zero_counts = literal_table(
        df.sparkSession, [(name, None, 0) for name in dtypes], dict(value_counts.dtypes)
    )

    value, count = F.col("value"), F.col("count")
    is_string = F.col("column_name").isin(
        [name for name in dtypes if dtypes[name] == "string"]
    )
    return (
        value_counts.union(zero_counts)
        .groupBy(F.lit(table_name).alias("table_name"), "column_name")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(F.when(value.isNull(), count)).alias("null_count"),
            F.count(value).alias("distinct_count"),
            F.sum(F.when(F.trim(value) == "", count).when(is_string, 0)).alias(
                "blank_count"
            ),
            F.max(F.when(is_string, F.length(value)))
            .cast("bigint")
            .alias("max_length"),
        )
    )


def find_unregistered_users(
    sales: DataFrame, logs: DataFrame, users: DataFrame
) -> DataFrame:
    """Return user IDs in sales or logs but not in ``users``, with their sale and log counts."""
    sources = {"sale": sales, "log": logs, "user": users}
    source = F.col("source")
    return (
        union_by_name(
            df.select("user_id", F.lit(name).alias("source"))
            for name, df in sources.items()
        )
        .filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(*[F.count_if(source == name).alias(f"{name}_count") for name in sources])
        .filter(F.col("user_count") == 0)
        .drop("user_count")
    )
