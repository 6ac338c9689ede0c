"""End-to-end pipeline from the business topic to a SQL query result."""

from hashlib import sha256

from pyspark.sql import DataFrame

from shoplake.plans.warehouse.refresh import refresh
from shoplake.plans.warehouse.store import Warehouse
from shoplake.schemas import ENTITIES
from shoplake.sources.files import Folder
from shoplake.sources.raw_zone import RawZone
from shoplake.streaming.ingest import start_business_ingest
from shoplake.streaming.runner import AVAILABLE_NOW_TRIGGER

# The summary includes every raw sale and the table has one per key, so duplicates explain any gap.
RAW_WAREHOUSE_RECONCILIATION = """
SELECT summary.product, total_quantity_sold, total_revenue,
       coalesce(stored_sales, 0) AS stored_sales, stored_units, stored_revenue
FROM sales_aggregated AS summary
LEFT JOIN (
    SELECT product, count(*) AS stored_sales, sum(quantity) AS stored_units,
           sum(price * quantity) AS stored_revenue
    FROM sales
    GROUP BY product
) AS stored ON summary.product <=> stored.product
"""


def run_pipeline(
    messages_df: DataFrame, root: Folder, statement: str = RAW_WAREHOUSE_RECONCILIATION
) -> DataFrame:
    """Ingest all available messages, refresh the warehouse and run ``statement``.

    The raw zone, its checkpoint and the warehouse are stored under ``root``. The refresh's run ID
    is a hash of the raw folder listing, so a run with no new messages leaves the tables unchanged.
    """
    zone = RawZone((root / "raw").create())
    warehouse = Warehouse(root / "warehouse")
    start_business_ingest(
        messages_df, zone, root / "checkpoint", AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    folder_listing = repr([zone.folders(entity) for entity in ENTITIES])
    refresh(zone, warehouse, run_id=sha256(folder_listing.encode()).hexdigest()[:16])
    return warehouse.sql(statement)
