import pytest

from shoplake.operators.partitions import hashed, ranged, total
from tests.support import assert_same_rows, max_partition_row_count, collect_rows


@pytest.mark.parametrize("shuffle", [hashed, ranged])
@pytest.mark.parametrize("size", [100, 2_000, 20_000])
def test_partition_size_stays_bounded_as_input_grows(spark, task_rows, shuffle, size):
    df = spark.range(size)
    repartitioned_df = shuffle(df, size, "id")
    assert max_partition_row_count(repartitioned_df) <= 2 * task_rows
    assert_same_rows(repartitioned_df, collect_rows(df))


def test_total_sums_column_and_returns_zero_for_empty_input(spark):
    assert (total(spark.range(0), "id"), total(spark.range(4), "id")) == (0, 6)
