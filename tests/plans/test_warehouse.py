from collections import Counter

import pytest
from pyspark.sql import functions as F

from shoplake.plans.ingest.compaction import compact
from shoplake.plans.warehouse import catalog, expected_sql, queries
from shoplake.plans.warehouse.folder_import import import_folders
from shoplake.plans.warehouse.incremental import (
    load_new_records,
    refresh_incrementally,
    update_summary,
)
from shoplake.plans.warehouse.refresh import refresh
from shoplake.plans.warehouse.route import run_pipeline
from shoplake.plans.warehouse.store import TABLE_FIELDS, Warehouse
from shoplake.plans.warehouse.summaries import SALES_SUMMARY, SUMMARIES
from shoplake.schemas import ENTITIES, SALES
from shoplake.sources.files import Folder
from shoplake.sources.plain_folders import PlainFolders
from shoplake.sources.raw_zone import DAY, RawZone, get_stored_fields
from tests.support import (
    FakeStreamSource,
    assert_same_rows,
    crash_at,
    get_executed_plan,
    collect_rows,
    table,
    work_done,
)

EXPECTED = {
    queries.dedup_sales: expected_sql.DEDUPLICATED_SALES,
    queries.dedup_inventory: expected_sql.DEDUPLICATED_INVENTORY,
    queries.dedup_users: expected_sql.DEDUPLICATED_USERS,
    queries.upsert_sales: expected_sql.MERGED_SALES,
    queries.upsert_inventory: expected_sql.MERGED_INVENTORY,
    queries.upsert_users: expected_sql.MERGED_USERS,
    queries.sales_by_product: expected_sql.SALES_PER_PRODUCT,
    queries.inventory_by_product: expected_sql.STOCK_PER_PRODUCT,
    queries.warehouse_refresh: expected_sql.REFRESHED_TABLE_TOTALS,
    queries.topic_to_warehouse: expected_sql.LANDED_AND_STORED_SALES,
    queries.user_erasure: expected_sql.ROWS_AROUND_ERASURE,
    queries.warehouse_change_feed: expected_sql.PENDING_SALES_CHANGES,
    queries.summary_versions: expected_sql.SALES_SUMMARY_VERSIONS,
    queries.sql_adhoc: expected_sql.SCORECARD_PER_PRODUCT,
    queries.sql_table_counts: expected_sql.ROWS_PER_TABLE,
    queries.warehouse_column_profile: expected_sql.COLUMN_PROFILES,
    queries.unknown_user_audit: expected_sql.UNREGISTERED_USERS,
}


@pytest.mark.parametrize("query", EXPECTED)
def test_result_matches_sql(shop, query, result):
    shop.assert_matches(result, EXPECTED[query])


def test_preview_returns_ten_stored_rows(shop):
    preview = Counter(collect_rows(shop.run(queries.sql_sales_preview)))
    assert preview.total() == 10
    assert preview <= Counter(shop.sql("FROM warehouse_sales"))


def test_summary_scan_prunes_unused_columns(sample_shop):
    plan = get_executed_plan(sample_shop.run(queries.sales_by_product))
    assert "ReadSchema: struct<price:double,product:string,quantity:bigint>" in plan


@pytest.fixture
def zone(spark, folder):
    raw_sales = [
        ("s1", "u1", 50.0, "Lipstick", 2, "2024-01-01T10:00:00", "2024-01-01"),
        ("s1", "u1", 50.0, "Lipstick", 2, "2024-01-01T10:00:00", "2024-01-01"),
        ("s1", "u1", 50.0, "Lipstick", 1, "2024-01-02T10:00:00", "2024-01-02"),
        ("s2", "u2", 45.0, "Mascara", 3, "2024-01-10T10:00:00", "2024-01-10"),
        ("s3", None, None, "Mascara", 1, "n/a", "2024-01-03"),
    ]
    zone = RawZone(folder / "raw")
    zone.load(SALES, table(spark, raw_sales, **get_stored_fields(SALES)))
    return zone


@pytest.fixture
def warehouse(folder):
    return Warehouse(folder / "warehouse")


def test_refresh_retry_is_idempotent_but_new_run_reinserts_null_keys(zone, warehouse):
    row_counts = []
    for run_id in ("2024-01-04", "2024-01-04", "2024-01-05"):
        refresh(zone, warehouse, run_id=run_id)
        row_counts += collect_rows(warehouse.sql("SELECT COUNT(*) FROM sales;"))
    assert row_counts == [(4,), (4,), (5,)]
    summary = warehouse.read("sales_aggregated")
    assert_same_rows(summary, [("Lipstick", 5, 250.0), ("Mascara", 4, 135.0)])


def test_null_safe_refresh_with_merged_summary_counts_each_record_once(zone, warehouse):
    for _ in range(2):
        refresh(zone, warehouse, null_keys_match=True, summarize_merged=True)
    summary = warehouse.read("sales_aggregated")
    assert_same_rows(summary, [("Lipstick", 3, 150.0), ("Mascara", 4, 135.0)])


def test_correction_rewrites_one_weekly_partition_and_updates_summary(
    spark, zone, warehouse
):
    refresh_incrementally(zone, warehouse, [SALES])
    before = warehouse.tables["sales"].current_folders()
    correction = ("s2", "u2", 40.0, "Brush", 1, "2024-01-10T10:00:00", "2024-02-01")
    zone.load(SALES, table(spark, [correction], **get_stored_fields(SALES)))
    refresh_incrementally(zone, warehouse, [SALES])

    after = warehouse.tables["sales"].current_folders()
    assert [
        partition for partition in after if after[partition] != before[partition]
    ] == ["2024-01-08"]
    assert_same_rows(
        warehouse.read("sales_aggregated"),
        [("Lipstick", 3, 150.0), ("Mascara", 1, None), ("Brush", 1, 40.0)],
    )
    versions = {name: tbl.versions() for name, tbl in warehouse.tables.items()}
    refresh_incrementally(zone, warehouse, [SALES])
    assert versions == {name: tbl.versions() for name, tbl in warehouse.tables.items()}


def test_incremental_load_reads_each_raw_record_once(spark, folder, warehouse):
    zone, batch_size = RawZone(folder / "raw"), 500
    get_persistent_rdds = spark.sparkContext._jsc.getPersistentRDDs
    initial_rdd_ids = set(get_persistent_rdds())
    for day in ("2024-01-01", "2024-02-01"):
        sales = [
            (str(n), "u1", 1.0, "Brush", 1, f"{day}T10:00:00", day)
            for n in range(batch_size)
        ]
        zone.load(SALES, table(spark, sales, **get_stored_fields(SALES)))
        with work_done(spark) as metrics:
            load_new_records(zone, warehouse, SALES)
        assert batch_size <= metrics["read"] < 1.1 * batch_size
    assert warehouse.read("sales").count() == 2 * batch_size
    assert set(get_persistent_rdds()) <= initial_rdd_ids


def test_summary_update_reads_only_new_folders_and_prior_subtotals_once(
    spark, folder, warehouse
):
    zone, product_count = RawZone(folder / "raw"), 200
    for day, batch_size in {"2024-01-01": product_count, "2024-02-01": 1}.items():
        sales = [
            (str(n), "u1", 1.0, f"p{n}", 1, f"{day}T10:00:00", day)
            for n in range(batch_size)
        ]
        zone.load(SALES, table(spark, sales, **get_stored_fields(SALES)))
        load_new_records(zone, warehouse, SALES)
        with work_done(spark) as metrics:
            update_summary(warehouse, SALES_SUMMARY)
    # One scan carries the prior subtotals forward; a second aggregates the updated subtotals.
    assert 2 * product_count <= metrics["read"] < 2.1 * product_count


@pytest.mark.parametrize("versions_kept", [1, 5])
def test_summary_catches_up_after_multiple_edge_case_loads(
    spark, zone, warehouse, versions_kept
):
    def load_sales(*sales):
        zone.load(SALES, table(spark, sales, **get_stored_fields(SALES)))
        load_new_records(zone, warehouse, SALES)

    null_sale = (None, None, None, None, None, None, "2024-02-01")
    load_sales()
    load_sales(null_sale, null_sale)
    update_summary(warehouse, SALES_SUMMARY)
    load_sales(null_sale, ("s3", None, 2.0, None, 7, "n/a", "2024-02-02"))
    load_sales(("s2", "u2", None, "Brush", None, "2024-01-10T10:00:00", "2024-02-03"))
    warehouse.tables["sales"].release_history(versions_kept)
    update_summary(warehouse, SALES_SUMMARY)

    assert warehouse.read("sales").count() == 5
    assert_same_rows(
        warehouse.read("sales_aggregated"),
        [("Lipstick", 3, 150.0), (None, 7, 14.0), ("Brush", None, None)],
    )


def test_out_of_order_loads_with_crash_match_single_load(odd_shop, folder, warehouse):
    zone = RawZone(folder / "raw")
    for bucket in (0, 1):
        for entity in ENTITIES:
            records = odd_shop.table(f"raw_{entity.table}")
            zone.load(
                entity, records.filter(F.pmod(F.hash(*records.columns), 2) == bucket)
            )
        if bucket:
            with crash_at(Folder, "write_text"):
                refresh_incrementally(zone, warehouse)
        refresh_incrementally(zone, warehouse)

    for entity in ENTITIES:
        dedup_sql = getattr(expected_sql, f"DEDUPLICATED_{entity.table.upper()}")
        statement = f"SELECT {', '.join(entity.columns)} FROM ({dedup_sql})"
        odd_shop.assert_matches(warehouse.read(entity.table), statement)
    for summary in SUMMARIES:
        recomputed = summary.of(warehouse.read(summary.entity.table))
        assert_same_rows(warehouse.read(summary.table), collect_rows(recomputed))


def test_incremental_load_skips_compaction_rewrites_and_uncommitted_data(
    spark, folder, warehouse
):
    zone = RawZone(folder / "raw")

    def land_sale(sale_id, day):
        sale = (sale_id, "u1", 1.0, "Brush", 1, "2024-01-01T10:00:00", day)
        zone.load(SALES, table(spark, [sale], **get_stored_fields(SALES)), DAY)

    for sale_id in "ab":
        land_sale(sale_id, "2024-01-01")
    assert len(load_new_records(zone, warehouse, SALES)) == 2
    compact(zone, SALES)
    with crash_at(RawZone, "commit"):
        land_sale("never committed", "2024-01-01")
    assert load_new_records(zone, warehouse, SALES) == []

    # Records compacted before their first load must still reach the warehouse.
    land_sale("c", "2024-01-01")
    compact(zone, SALES)
    assert len(load_new_records(zone, warehouse, SALES)) == 1
    assert_same_rows(warehouse.read("sales").select("sale_id"), zip("abc"))


def test_missing_source_root_raises_without_modifying_tables(folder, warehouse):
    jobs = {
        refresh: RawZone,
        refresh_incrementally: RawZone,
        import_folders: PlainFolders,
    }
    for job, source_cls in jobs.items():
        with pytest.raises(FileNotFoundError):
            job(source_cls(folder / "mistyped"), warehouse)
    assert not warehouse.root.exists()


def test_pipeline_rerun_without_new_messages_is_idempotent(odd_shop, folder):
    messages = odd_shop.table("shop_messages")
    source = FakeStreamSource(folder / "inbox", messages)
    source.deliver(messages)
    null_user_sql = "SELECT * FROM sales WHERE user_id IS NULL"
    first_run_rows = collect_rows(
        run_pipeline(source.stream, folder / "route", null_user_sql)
    )
    assert first_run_rows
    assert_same_rows(
        run_pipeline(source.stream, folder / "route", null_user_sql), first_run_rows
    )


def test_plain_folder_import_accounts_for_every_line(spark, folder, tmp_path):
    shared_fields = '"user_id": "u1", "timestamp": "t", "product": "Brush"'
    lines_by_hour = {
        "2024031001": [f'{{"sale_id": "b", {shared_fields}, "quantity": 9}}'] * 2,
        "2024031002": [
            f'{{"sale_id": "a", {shared_fields}, "quantity": 2}}',
            f'{{"sale_id": "b", {shared_fields}, "quantity": 3, "price": "NaN"}}',
            "",
            '{"sale_id": 7, "quantity": "3"}',
        ],
    }
    for hour, lines in lines_by_hour.items():
        (hour_dir := tmp_path / "raw" / "sales" / f"sales-{hour}.json").mkdir(
            parents=True
        )
        (hour_dir / "part-0.json").write_text("\n".join(lines))
    existing = [("a", "u1", 5.0, "Old", 1, "t"), ("7", None, None, None, None, None)]
    warehouse = Warehouse(
        folder / "warehouse", {"sales": table(spark, existing, **SALES.fields)}
    )

    assert_same_rows(
        import_folders(PlainFolders(folder / "raw"), warehouse),
        [
            ("sales", "2024031001", 2, 0, 0, None, 4),
            ("sales", "2024031002", 3, 1, 2, 5, 4),
        ],
    )
    assert_same_rows(
        warehouse.read("sales_aggregated"), [("Brush", 23, None), (None, None, None)]
    )
    assert len(list((tmp_path / "raw").rglob("*"))) == 5


def test_published_catalog_tables_match_warehouse(spark, zone, warehouse):
    catalog.publish(warehouse, "published")
    assert spark.table("published.sales").isEmpty()
    for refresh_fn in (refresh, refresh_incrementally):
        refresh_fn(zone, warehouse)
        catalog.publish(warehouse, "published")
        for name in TABLE_FIELDS:
            assert_same_rows(
                spark.table(f"published.{name}"), collect_rows(warehouse.read(name))
            )


def test_refresh_in_place_creates_tables_but_requires_merge_support(spark, zone):
    with pytest.raises(Exception, match="does not support MERGE INTO"):
        catalog.refresh_in_place(zone, "in_place", "parquet")
    for name, fields in TABLE_FIELDS.items():
        assert dict(spark.table(f"in_place.{name}").dtypes) == fields
