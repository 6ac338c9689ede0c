import pytest

from shoplake.operators.merge import deduplicate_by_key, upsert, upsert_greatest
from tests.support import assert_same_rows, get_executed_plan, table

KEY = ["id", "name"]
TARGET = [
    *[("u1", "Ana", "old")] * 3,
    ("u2", "Bo", "old"),
    ("u3", "Cy", "old"),
    *[("u4", "Di", "old")] * 3,
    *[("u6", None, "old")] * 3,
]
SOURCE = [
    ("u1", "Ana", "new"),
    ("u2", "Bo", None),
    ("u3", "Cyd", "new"),
    ("u5", "Ed", "new"),
    ("u6", None, "new"),
]


def users(spark, rows):
    return table(spark, rows, id="string", name="string", email="string")


@pytest.mark.parametrize("min_hot_rows", [1, 3, 1_000_000])
@pytest.mark.parametrize("null_keys_match", [False, True])
def test_upsert_matches_merge_semantics_for_any_hot_key_threshold(
    spark, null_keys_match, min_hot_rows
):
    target_df = users(spark, TARGET)
    source_df = users(spark, SOURCE)
    merged_df = upsert(
        target_df,
        source_df,
        KEY,
        null_keys_match=null_keys_match,
        min_hot_rows=min_hot_rows,
    )
    null_key_emails = ["new"] * 3 if null_keys_match else ["old"] * 3 + ["new"]
    expected = [
        *[("u1", "Ana", "new")] * 3,
        ("u2", "Bo", None),
        ("u3", "Cy", "old"),
        ("u3", "Cyd", "new"),
        *[("u4", "Di", "old")] * 3,
        ("u5", "Ed", "new"),
        *[("u6", None, email) for email in null_key_emails],
    ]
    assert_same_rows(merged_df, expected)
    assert ("BroadcastHashJoin" in get_executed_plan(merged_df)) == (min_hot_rows <= 3)


@pytest.mark.parametrize("partitions", [1, 5])
def test_deduplication_keeps_entire_row_regardless_of_input_order(spark, partitions):
    rows = [
        ("a", 1, "z"),
        ("a", 2, None),
        ("a", None, "zz"),
        (None, 1, "é"),
        (None, 1, "z"),
    ]
    records_df = table(
        spark, rows, id="string", version="int", text="string"
    ).repartition(partitions)
    deduplicated_df = deduplicate_by_key(
        records_df, ["id"], ["version", "text"], copies="copies"
    )
    assert_same_rows(deduplicated_df, [("a", 2, None, 3), (None, 1, "é", 2)])


def test_upsert_greatest_is_order_independent_and_idempotent(spark):
    def make_versions_df(*rows):
        return table(spark, rows, id="string", version="int")

    target_df = make_versions_df(("a", None), ("a", None), ("b", None), ("b", None))
    newer_df = make_versions_df(("a", 2), (None, 2))
    older_df = make_versions_df(("a", 1), (None, 1))
    for source_df in (newer_df, older_df, newer_df):
        target_df = upsert_greatest(target_df, source_df, ["id"], ["version"])
    assert_same_rows(target_df, [("a", 2), (None, 2), ("b", None), ("b", None)])


def test_upsert_with_hot_key_computes_source_once(spark, folder):
    users(spark, SOURCE).write.parquet((folder / "source").path)
    source_df = spark.read.parquet((folder / "source").path).distinct()
    merged_df = upsert(users(spark, TARGET), source_df, KEY, min_hot_rows=3)
    assert "Aggregate" not in get_executed_plan(
        merged_df
    ) and "BroadcastHashJoin" in get_executed_plan(merged_df)
