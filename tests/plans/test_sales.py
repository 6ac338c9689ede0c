from datetime import date

import pytest

from shoplake.plans.sales import baskets, buyers, calendar, expected_sql, queries
from shoplake.schemas import SALES
from tests.support import assert_same_rows, table

EXPECTED = {
    queries.sales_calendar_rollup: expected_sql.SALES_CALENDAR_ROLLUP,
    queries.product_price_history: expected_sql.MODAL_PRICE_PERIODS,
    queries.sales_spike_days: expected_sql.SPIKE_DAYS,
    queries.top_buyers_per_product: expected_sql.TOP_BUYERS,
    queries.repeat_purchase_gaps: expected_sql.REPURCHASE_INTERVALS,
    queries.product_copurchase: expected_sql.PRODUCT_PAIRS,
    queries.product_bundles: expected_sql.FREQUENT_ITEMSETS,
}


@pytest.mark.parametrize("query", EXPECTED)
def test_result_matches_sql(shop, query, result):
    shop.assert_matches(result, EXPECTED[query])


def sale(timestamp="2024-01-01T10:00:00", product="A", user="u", price=2.0, quantity=1):
    return "s", user, price, product, quantity, timestamp


def on(day, **overrides):
    return sale(f"2024-01-{day:02d}T10:00:00", **overrides)


@pytest.fixture
def sales(spark):
    return lambda *rows: table(spark, rows, **SALES.fields)


def test_rollup_distinguishes_null_groups_from_subtotals(sales):
    sales_df = sales(
        sale("2024-02-29 23:59:59.999999"),
        sale("2024-02-30T00:00:00", None, price=None),
    )
    leap_day = date(2024, 2, 29)
    dated_metrics = (1, 1, 2.0)
    undated_metrics = (1, 1, None)
    expected = [
        ("day_product", "2024-02", leap_day, "A", *dated_metrics),
        ("day", "2024-02", leap_day, None, *dated_metrics),
        ("month_product", "2024-02", None, "A", *dated_metrics),
        ("month", "2024-02", None, None, *dated_metrics),
    ]
    expected += [(row[0], None, None, None, *undated_metrics) for row in expected]
    grand_total = ("total", None, None, None, 2, 2, 2.0)
    assert_same_rows(calendar.build_calendar_rollup(sales_df), [*expected, grand_total])


def test_price_periods_use_higher_price_on_ties_and_span_days_without_sales(sales):
    prices = [(1, 2.0), (1, 3.0), (9, 3.0), (9, None), (10, 2.0), (11, 3.0)]
    sales_df = sales(*(on(day, price=price) for day, price in prices))
    periods = [(1, 9, 3.0, 3), (10, 10, 2.0, 1), (11, 11, 3.0, 1)]
    expected = [
        ("A", date(2024, 1, start), date(2024, 1, end), *rest)
        for start, end, *rest in periods
    ]
    assert_same_rows(calendar.find_price_periods(sales_df), expected)


def test_spike_requires_five_units_over_triple_the_mean_and_two_weeks_of_history(sales):
    cases = {
        "spike": (14, 15, 5),
        "few": (1, 15, 4),
        "thrice": (28, 15, 6),
        "young": (1, 14, 9),
    }
    cases["forgotten"] = (99, 16, 5)
    rows = [
        on(1, product=name, quantity=initial) for name, (initial, _, _) in cases.items()
    ]
    rows += [
        on(day, product=name, quantity=units) for name, (_, day, units) in cases.items()
    ]
    expected = [
        ("spike", date(2024, 1, 15), 5, 1.0),
        ("forgotten", date(2024, 1, 16), 5, 0.0),
    ]
    assert_same_rows(calendar.detect_spike_days(sales(*rows)), expected)


def test_top_buyers_subtract_returns_and_break_ties_by_code_point(sales):
    rows = [sale(user=user) for user in ("b", "a", "Z", "c", "d", "e")]
    rows += [
        sale(user="e", quantity=9),
        sale(user="a", quantity=-1),
        sale(user=None, quantity=50),
    ]
    ranked = [("e", 10, 2), ("Z", 1, 1), ("b", 1, 1), ("c", 1, 1), ("d", 1, 1)]
    expected = [("A", rank, *buyer) for rank, buyer in enumerate(ranked, 1)]
    assert_same_rows(buyers.get_top_buyers(sales(*rows)), expected)


def test_repurchase_intervals_deduplicate_parsed_timestamps_and_interpolate_median(
    sales,
):
    times = (
        "T10:00:00",
        " 10:00:00.0",
        "T10:30:00",
        "T11:30:00",
        "T13:30:00",
        "T22:00:00",
    )
    sales_df = sales(*(sale(f"2024-01-01{time}") for time in times), sale(user="once"))
    assert_same_rows(
        buyers.compute_repurchase_intervals(sales_df), [("A", 1, 4, 3.0, 1.5)]
    )


def test_copurchase_pair_requires_two_distinct_buyers(sales):
    purchases = {"u": "AABBC", "v": "AB", "w": "A", "x": "D", None: "BC"}
    sales_df = sales(
        *(
            sale(user=user, product=item)
            for user in purchases
            for item in purchases[user]
        )
    )
    assert_same_rows(
        baskets.find_copurchase_pairs(sales_df), [("A", "B", 2, 3, 2, 4 / 3)]
    )


@pytest.mark.parametrize(("total", "listed"), [(9, True), (500, True), (501, False)])
def test_bundle_requires_five_baskets_and_one_percent_support(sales, total, listed):
    items = ["AB"] * 5 + ["CD"] * 4 + ["E"] * (total - 9)
    sales_df = sales(
        *(sale(user=str(n), product=item) for n in range(total) for item in items[n])
    )
    assert_same_rows(
        baskets.bundles(sales_df), [("A", "B", None, None, 5, 5 / total)] * listed
    )
