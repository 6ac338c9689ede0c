from datetime import date, datetime

import pytest

from shoplake.plans.inventory import expected_sql, queries, stock
from shoplake.schemas import INVENTORY, SALES
from tests.support import assert_same_rows, table

EXPECTED = {
    queries.inventory_running_balance: expected_sql.RUNNING_BALANCES,
    queries.stockout_periods: expected_sql.STOCKOUT_PERIODS,
    queries.stock_at_sale: expected_sql.STOCK_AS_OF_SALE,
    queries.stock_cover: expected_sql.DAYS_OF_COVER,
}


@pytest.mark.parametrize("query", EXPECTED)
def test_result_matches_sql(shop, query, result):
    shop.assert_matches(result, EXPECTED[query])


def midnight(day):
    return datetime(2024, 1, day)


@pytest.fixture
def changes(spark):
    movements = [
        (-5, "2024-01-01T00:00:00"),
        (5, "2024-01-01 00:00:00.000"),
        (-1, "2024-01-02T00:00:00"),
        (-2, "2024-01-03T00:00:00"),
        (3, "2024-01-04T00:00:00"),
        (-1, "2024-01-05T00:00:00"),
        (None, "2024-01-06T00:00:00"),
        (8, "n/a"),
    ]
    return table(
        spark, [("i", "A", *movement) for movement in movements], **INVENTORY.fields
    )


def test_running_balance_nets_simultaneous_changes_and_does_not_flag_zero_for_restock(
    changes,
):
    balances = [(1, 0, 0), (2, -1, -1), (3, -2, -3), (4, 3, 0), (5, -1, -1)]
    expected = [
        ("A", midnight(day), net, balance, balance < 0)
        for day, net, balance in balances
    ]
    assert_same_rows(stock.compute_running_balance(changes), expected)


def test_stockout_period_ends_at_zero_balance_or_stays_open(changes):
    expected = [("A", midnight(2), midnight(4), -3), ("A", midnight(5), None, -1)]
    assert_same_rows(stock.find_stockout_periods(changes), expected)


def test_stock_as_of_sale_includes_change_with_same_timestamp(spark, changes):
    stock_by_sale_ts = {
        "2023-12-31T23:59:59": (None, None),
        "2024-01-02T23:59:59.999999": (-1, midnight(2)),
        "2024-01-03 00:00:00": (-3, midnight(3)),
        "n/a": (None, None),
    }
    sales = table(
        spark, [("s", "u", 1.0, "A", 1, ts) for ts in stock_by_sale_ts], **SALES.fields
    )
    expected = [
        ("s", "u", "A", ts, *stock_level)
        for ts, stock_level in stock_by_sale_ts.items()
    ]
    assert_same_rows(stock.get_stock_as_of_sale(sales, changes), expected)


def test_days_of_cover_uses_four_week_demand_and_includes_undated_stock_changes(
    spark, changes
):
    timestamps = [
        "03-24T23:59:59",
        "03-25T00:00:00",
        "04-21T23:59:59.999999",
        "04-22T00:00:00",
    ]
    rows = [("s", "u", 1.0, "A", 7, f"2024-{ts}") for ts in timestamps]
    sales = table(spark, [*rows, ("s", "u", 1.0, None, 1, "n/a")], **SALES.fields)
    expected = [("A", 7, False, 14, 14.0), (None, None, None, 0, None)]
    assert_same_rows(stock.days_of_cover(sales, changes, date(2024, 4, 21)), expected)
