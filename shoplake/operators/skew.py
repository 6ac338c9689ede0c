"""Hot key detection and skew-tolerant joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_HOT_ROWS = 2_000
MAX_HOT_KEYS = 1_000
_HOT_KEY_SAMPLE_HITS = 20


def get_hot_key_threshold(df: DataFrame, min_rows: int = MIN_HOT_ROWS) -> int:
    """Return the row count at which a key of ``df`` is hot; counting Parquet rows needs no scan.

    With this threshold as ``min_rows``, ``hot_key_test`` samples about 40 rows per shuffle
    partition, regardless of table size.
    """
    return max(min_rows, df.count() // (2 * _get_shuffle_partitions(df)))


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def hot_key_test(
    df: DataFrame, keys: Sequence[str], min_rows: int = MIN_HOT_ROWS
) -> Column | None:
    """Return a predicate that matches the hot keys of ``df``, or None if there are none.

    A key is hot if it has at least ``min_rows`` rows and would fill half of an average shuffle
    partition. Hot keys are estimated from a sample. Use the predicate only to choose between two
    exact strategies, so that a misclassified key affects performance but never results.
    """
    key_hash = F.xxhash64(*keys)
    key_json = F.to_json(F.struct(*keys))
    keys_by_frequency = (
        df.select(*keys)
        .sample(min(1.0, _HOT_KEY_SAMPLE_HITS / min_rows), seed=0)
        .select(F.struct(key_hash, key_json).alias("key"))
        .rollup("key")
        .count()
        .orderBy(F.desc("count"), "key")
    )
    key_counts = dict(keys_by_frequency.take(1 + MAX_HOT_KEYS))
    sample_size = key_counts.pop(None, 0)
    threshold = max(
        min(_HOT_KEY_SAMPLE_HITS, min_rows),
        sample_size / (2 * _get_shuffle_partitions(df)),
    )
    hot_keys = [key for key, count in key_counts.items() if count >= threshold]
    if not hot_keys:
        return None
    # The hash cheaply rejects nearly all other rows; comparing the JSON rules out collisions.
    hot_hashes, hot_json_keys = zip(*hot_keys, strict=True)
    return key_hash.isin(*hot_hashes) & key_json.isin(*hot_json_keys)


def join_on_key(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Null-safe join ``df`` with ``lookup``, which has one row per key.

    Adaptive query execution splits a skewed join only if both sides read directly from a shuffle,
    which an aggregate on the join keys does not. A null-safe join always shuffles both sides,
    so the rows of a hot key can be spread across many tasks.
    """
    aliases = {key: f"_joined_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return df.join(lookup.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def with_share(df: DataFrame, keys: Sequence[str], amount_col: str) -> DataFrame:
    """Add ``share``: each row's ``amount_col`` divided by the total for its key."""
    totals = df.groupBy(*keys).agg(F.sum(amount_col).alias("_total"))
    joined = join_on_key(df, totals, keys, "inner")
    return joined.withColumn("share", F.col(amount_col) / F.col("_total")).drop(
        "_total"
    )
