"""Query the version history of the sales summary."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.plans.common import union_by_name
from shoplake.plans.warehouse.store import Warehouse
from shoplake.plans.warehouse.summaries import SALES_SUMMARY


def build_sales_summary_history(warehouse: Warehouse) -> DataFrame:
    """Return every version's rows with each product's change in units from the previous version."""
    table = warehouse.tables[SALES_SUMMARY.table]
    versions = union_by_name(
        table.read(version.number).select(
            F.lit(version.number).alias("version_number"), "*"
        )
        for version in table.versions()
    )
    version_number = F.col("version_number")
    units = F.coalesce("total_quantity_sold", F.lit(0))
    window = Window.partitionBy("product").orderBy(version_number)
    is_consecutive = F.lag(version_number).over(window) == version_number - 1
    previous_units = F.when(is_consecutive, F.lag(units).over(window)).otherwise(0)
    return versions.withColumn("quantity_change", units - previous_units)
