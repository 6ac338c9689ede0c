"""Helpers to avoid evaluating expensive expressions more than once per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(expr: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``expr`` once and pass it to ``body``, however often ``body`` references it."""
    return F.transform(F.array(expr), body)[0]


def once(expr: Column) -> Column:
    """Wrap ``expr`` in a generator so that downstream filters do not recompute it.

    Predicate pushdown inlines a projected expression into the filter, but cannot push the filter
    below a generator. Use the result at the top level of a ``select``.
    """
    return F.explode(F.array(expr))
