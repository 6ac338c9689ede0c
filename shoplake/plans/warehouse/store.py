"""Storage and SQL access for the five warehouse tables."""

from collections.abc import Mapping
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators.merge import deduplicate_by_key, upsert_greatest
from shoplake.plans.warehouse.summaries import SUMMARIES
from shoplake.schemas import INGEST_FIELDS, ENTITIES, Entity, Fields
from shoplake.sources.files import Folder
from shoplake.sources.layout import BatchId, BatchOutput
from shoplake.sources.retired import list_active_folders, mark_obsolete
from shoplake.sources.versioned import VersionedTable

TABLE_FIELDS: dict[str, Fields] = {
    spec.table: spec.fields for spec in (*ENTITIES, *SUMMARIES)
}

# Incremental loads store these with each row so later merges can tell which version is newer.
PROVENANCE_FIELDS: Fields = {**INGEST_FIELDS, "message_id": "bigint"}

JOINED_SUMMARIES = """
SELECT coalesce(sold.product, stock.product) AS product, total_quantity_sold, total_revenue,
       inventory, restock_needed
FROM sales_aggregated AS sold
FULL JOIN inventory_aggregated AS stock ON sold.product <=> stock.product
"""

_ENTITY_BY_TABLE = {entity.table: entity for entity in ENTITIES}

# Temp views are session-scoped, so threads querying different warehouses share the same names.
_TEMP_VIEW_LOCK = Lock()


def run_sql(
    spark: SparkSession, tables: Mapping[str, DataFrame], statement: str
) -> DataFrame:
    """Register ``tables`` as temp views and run a Spark SQL statement."""
    with _TEMP_VIEW_LOCK:
        for name, df in tables.items():
            df.createOrReplaceTempView(name)
        return spark.sql(statement)


def _upsert_changes(
    entity: Entity, target_df: DataFrame, changes_df: DataFrame
) -> DataFrame:
    return upsert_greatest(
        target_df, changes_df, entity.key, [*PROVENANCE_FIELDS, *entity.values]
    )


class Warehouse:
    """The sales, inventory, users, sales_aggregated and inventory_aggregated tables.

    ``initial`` maps table names to their initial data, for tables that already exist elsewhere.
    """

    def __init__(self, root: Folder, initial: Mapping[str, DataFrame] | None = None):
        self.root = root
        self.tables = {
            name: VersionedTable(
                root / name,
                {**fields, **PROVENANCE_FIELDS} if name in _ENTITY_BY_TABLE else fields,
                (initial or {}).get(name),
            )
            for name, fields in TABLE_FIELDS.items()
        }

    def create_tables(self) -> None:
        """Create any tables that do not exist yet."""
        for table in self.tables.values():
            table.create()

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """Read the current table with pending changes merged in, or a specific ``version``."""
        df = self.tables[name].read(version)
        entity = _ENTITY_BY_TABLE.get(name)
        if (
            version is None
            and entity
            and (change_log := self._changes(entity)).folder.exists()
        ):
            df = _upsert_changes(entity, df, change_log.read())
        return df.select(*TABLE_FIELDS[name])

    def add_changes(
        self, entity: Entity, changes_df: DataFrame, batch_id: BatchId
    ) -> None:
        """Upsert records by appending them to the change log, without rewriting the table.

        Records must include ``PROVENANCE_FIELDS``. The latest record per key is kept and keys are
        matched with null-safe equality, so the operation is idempotent.
        """
        latest_df = deduplicate_by_key(
            changes_df, entity.key, [*PROVENANCE_FIELDS, *entity.values]
        )
        self._changes(entity).append(latest_df, batch_id)

    def fold_changes(self, entity: Entity) -> None:
        """Compact pending changes into the table. Every writer calls this first."""
        table = self.tables[entity.table]
        change_log = self._changes(entity)
        if change_log.folder.exists():
            table.overwrite(_upsert_changes(entity, table.read(), change_log.read()))
        for name in list_active_folders(self.root / "changes" / entity.table, "*"):
            mark_obsolete(self.root / "changes" / entity.table / name)

    def _changes(self, entity: Entity) -> BatchOutput:
        """Return the current version's change log, which the next version atomically supersedes."""
        table = self.tables[entity.table]
        latest_version = max(
            (version.number for version in table.versions()), default=0
        )
        return BatchOutput(
            self.root / "changes" / entity.table / f"to-v{latest_version}", table.fields
        )

    def sql(self, statement: str) -> DataFrame:
        """Run a SQL statement against the current state of the tables."""
        return run_sql(
            self.root.spark, {name: self.read(name) for name in self.tables}, statement
        )
