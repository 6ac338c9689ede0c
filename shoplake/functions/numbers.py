"""Column expressions for numeric parsing and for sales and inventory metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"


def is_finite(number: Column) -> Column:
    """Check that ``number`` is neither NaN nor infinite. Return null for null input."""
    return F.abs(number) < float("inf")


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number as a double; null for ``NaN``, ``12,5``, ``1d``, etc."""
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & is_finite(number), number)


def sale_revenue() -> Column:
    """Return the revenue of a sales row, where ``price`` is the unit price."""
    return F.col("price") * F.col("quantity")


def sales_aggregates() -> list[Column]:
    """Return the ``sale_count``, ``units`` and ``revenue`` aggregates over sales rows."""
    return [
        F.count("*").alias("sale_count"),
        F.sum("quantity").alias("units"),
        F.sum(sale_revenue()).alias("revenue"),
    ]


def needs_restock(stock: Column, threshold: int = 0) -> Column:
    """Check whether ``stock`` is below ``threshold``. Return null if ``stock`` is null."""
    return stock < threshold
