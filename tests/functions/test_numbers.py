from shoplake.functions.numbers import needs_restock, parse_decimal
from tests.support import evaluate


def test_parses_valid_decimals(spark):
    cases = {"59.33": 59.33, " -1e2 ": -100.0, "+.5": 0.5, "7.": 7.0, "999": 999.0}
    assert evaluate(spark, parse_decimal, cases) == list(cases.values())


def test_parse_decimal_is_stricter_than_cast(spark):
    texts = [
        None,
        "",
        ".",
        "n/a",
        "NaN",
        "inf",
        "12,5",
        "1d",
        "0x1p3",
        "1e999",
        "1\n",
        "\t1",
    ]
    assert set(evaluate(spark, parse_decimal, texts)) == {None}


def test_only_negative_stock_needs_restocking(spark):
    assert evaluate(spark, needs_restock, [-2, 0, 4, None], "bigint") == [
        True,
        False,
        False,
        None,
    ]
