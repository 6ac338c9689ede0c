"""Deduplication and upserts."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.operators.skew import (
    MIN_HOT_ROWS,
    hot_key_test,
    get_hot_key_threshold,
    join_on_key,
)
from shoplake.sources.scratch import materialize


def has_non_null_key(key: Sequence[str]) -> Column:
    """Return a predicate that is true when all key columns are non-null."""
    return reduce(and_, (F.col(name).isNotNull() for name in key))


def deduplicate_by_key(
    df: DataFrame,
    key: Sequence[str],
    precedence: Sequence[str],
    copies: str | None = None,
) -> DataFrame:
    """Keep the greatest row per key, ordered by the ``precedence`` columns with nulls lowest.

    Null keys compare equal. The result has the key, the ``precedence`` columns and, if ``copies``
    is set, the key's row count in a column of that name. Using an aggregate instead of a window
    combines duplicates before the shuffle and makes the result independent of row order.
    """
    count_aggs = [F.count("*").alias(copies)] if copies else []
    grouped = df.groupBy(*key).agg(
        F.max(F.struct(*precedence)).alias("_kept"), *count_aggs
    )
    return grouped.select(*key, "_kept.*", *([copies] if copies else []))


def join_for_merge(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    *,
    null_keys_match: bool = False,
    min_hot_rows: int = MIN_HOT_ROWS,
) -> DataFrame:
    """Full outer join ``target`` with ``source``, which must have one row per key.

    Columns are prefixed with ``old_`` and ``new_``; ``in_old`` and ``in_new`` are true for the
    sides that are present. As in SQL, a key containing a null never matches, unless
    ``null_keys_match`` is set.

    A full outer join shuffles each side once but cannot split skewed partitions, so the target's
    hot keys are joined separately: the source is materialized and its few hot-key rows broadcast.
    """

    def tag_side(df: DataFrame, prefix: str) -> DataFrame:
        prefixed = df.toDF(*[f"{prefix}_{column}" for column in df.columns])
        return prefixed.withColumn(f"in_{prefix}", F.lit(True))

    equality_op = "<=>" if null_keys_match else "="
    join_condition = [
        F.expr(f"`old_{name}` {equality_op} `new_{name}`") for name in key
    ]
    is_hot = hot_key_test(target, key, get_hot_key_threshold(target, min_hot_rows))
    if is_hot is None:
        return tag_side(target, "old").join(
            tag_side(source, "new"), join_condition, "full"
        )

    source = materialize(source)
    matches_hot_key = is_hot if null_keys_match else is_hot & has_non_null_key(key)
    hot_joined = tag_side(target.filter(is_hot), "old").join(
        F.broadcast(tag_side(source.filter(matches_hot_key), "new")),
        join_condition,
        "left",
    )
    non_hot_joined = tag_side(target.filter(~is_hot), "old").join(
        tag_side(source.filter(~matches_hot_key), "new"), join_condition, "full"
    )
    return hot_joined.unionByName(non_hot_joined)


def upsert(
    target: DataFrame, source: DataFrame, key: Sequence[str], **join_options
) -> DataFrame:
    """Upsert ``source`` into ``target`` like SQL ``MERGE``; options go to ``join_for_merge``.

    A source row overwrites every target row with the same key, even with nulls, or is inserted if
    there is no match. Unmatched target rows are unchanged.
    """
    merged_cols = [
        f"if(in_new, `new_{name}`, `old_{name}`) AS `{name}`" for name in target.columns
    ]
    return join_for_merge(target, source, key, **join_options).selectExpr(*merged_cols)


def upsert_greatest(
    target: DataFrame, changes: DataFrame, key: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Upsert ``changes``, keeping only the greatest existing or incoming row per changed key.

    The operation is idempotent, and changes may arrive in any order. Null keys compare equal, and
    rows with other keys are unchanged. ``precedence`` lists all non-key columns, most
    significant first.
    """
    columns = [*key, *precedence]
    changed_keys = changes.select(*key).distinct()
    existing = join_on_key(target, changed_keys, key, "left_semi").select(*columns)
    deduplicated = deduplicate_by_key(
        existing.unionByName(changes.select(*columns)), key, precedence
    )
    return join_on_key(target, changed_keys, key, "left_anti").unionByName(deduplicated)
