"""Sales and inventory summaries by product.

Null products form their own group, and a sum with no non-null inputs is null.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.numbers import needs_restock, sale_revenue
from shoplake.schemas import INVENTORY, SALES, Entity, Fields


@dataclass(frozen=True)
class Summary:
    """Per-product sums for one entity, plus columns derived from those sums."""

    table: str
    entity: Entity
    fields: Fields
    summands: Callable[[], dict[str, Column]]
    derived: Callable[[], dict[str, Column]] = dict

    def of(self, df: DataFrame, *extra_group_cols: str) -> DataFrame:
        """Aggregate records by product; pass ``extra_group_cols`` to get subtotals instead."""
        return self._sum(df, self.summands(), extra_group_cols)

    def of_subtotals(self, subtotals_df: DataFrame) -> DataFrame:
        return self._sum(
            subtotals_df, {name: F.col(name) for name in self.summands()}, ()
        )

    def _sum(
        self, df: DataFrame, measures: dict[str, Column], extra_group_cols: tuple
    ) -> DataFrame:
        agg_exprs = [F.sum(measure).alias(name) for name, measure in measures.items()]
        return (
            df.groupBy("product", *extra_group_cols)
            .agg(*agg_exprs)
            .withColumns(self.derived())
        )


SALES_SUMMARY = Summary(
    table="sales_aggregated",
    entity=SALES,
    fields={
        "product": "string",
        "total_quantity_sold": "bigint",
        "total_revenue": "double",
    },
    summands=lambda: {
        "total_quantity_sold": F.col("quantity"),
        "total_revenue": sale_revenue(),
    },
)

# Stock is the net of the recorded changes; sales do not reduce it.
INVENTORY_SUMMARY = Summary(
    table="inventory_aggregated",
    entity=INVENTORY,
    fields={"product": "string", "inventory": "bigint", "restock_needed": "boolean"},
    summands=lambda: {"inventory": F.col("stock_count")},
    derived=lambda: {"restock_needed": needs_restock(F.col("inventory"))},
)

SUMMARIES = (SALES_SUMMARY, INVENTORY_SUMMARY)
