import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from shoplake.plans.ingest.compaction import (
    compact,
    compact_and_report,
    get_file_stats_by_day,
)
from shoplake.schemas import INVENTORY, SALES
from shoplake.sources.files import Folder
from shoplake.sources.raw_zone import FileCount, RawZone
from shoplake.sources.retired import list_obsolete_folders
from shoplake.sources.scratch import new_scratch_folder
from tests.support import assert_same_rows, purge_obsolete_folders, collect_rows


def sales(spark, count, ingest_ts):
    return spark.range(count).select(
        F.col("id").alias("message_id"),
        F.lit(ingest_ts).cast("timestamp_ntz").alias("ingest_ts"),
        F.lit("sales").alias("entity"),
        (F.col("id") % 700).cast("string").alias("sale_id"),
    )


@pytest.fixture
def zone(spark, folder):
    zone = RawZone(folder)
    zone.land(sales(spark, 1_000, "2024-05-01 22:10:00.000001"), 0)
    zone.land(sales(spark, 1_001, "2024-05-01 23:59:59"), 1)
    zone.land(sales(spark, 3, "2024-05-02 00:00:00"), 2)
    return zone


def count_files_by_day(zone):
    return {
        day: stats.files for day, stats in get_file_stats_by_day(zone, SALES).items()
    }


def test_file_count_depends_on_batch_size(zone):
    file_counts = [
        len(zone.root.glob(f"*/*/batch_id={batch}/*.json")) for batch in range(3)
    ]
    assert file_counts == [5, 10, 1]
    assert FileCount(busy_above=10, when_busy=40)(11) == 40


def test_writes_json_lines_and_no_files_for_absent_entities(spark, zone, tmp_path):
    zone.land(sales(spark, 0, "2024-05-03"), 3)
    assert list(zone.root.glob("entity=*")) == ["entity=sales"]
    assert not zone.root.glob("*/*/batch_id=3")
    assert zone.read(INVENTORY).isEmpty()
    (file,) = tmp_path.glob("entity=sales/ingest_hour=2024050200/*/*.json")
    records = map(json.loads, file.read_text().splitlines())
    assert {record["sale_id"] for record in records} == {"0", "1", "2"}


def test_hour_range_read_prunes_other_partitions(zone):
    records = zone.read(SALES, "2024050123", "2024050200")
    assert records.count() == 1_004
    assert not any("2024050122" in path for path in records.inputFiles())
    earliest = zone.read(SALES, last_hour="2024050122").first()
    assert earliest.ingest_ts == datetime(2024, 5, 1, 22, 10, 0, 1)
    with pytest.raises(ValueError, match="yyyyMMddHH"):
        zone.read(SALES, "2024-05-01")


def test_archived_records_round_trip_unchanged(odd_shop, folder):
    zone = RawZone(folder)
    records = odd_shop.table("raw_sales")
    zone.load(SALES, records)
    assert_same_rows(zone.read(SALES).drop("ingest_hour"), collect_rows(records))
    hour_sql = (
        "FROM raw_sales WHERE date_trunc('hour', ingest_ts) = '2024-03-10 02:00:00'"
    )
    hour_df = zone.read(SALES, "2024031002", "2024031002")
    odd_shop.assert_matches(hour_df.drop("ingest_hour"), hour_sql)


def test_compaction_preserves_records_and_meets_target_file_size(zone):
    records = collect_rows(zone.read(SALES))
    target_bytes = get_file_stats_by_day(zone, SALES)["20240501"].size // 2 + 1
    assert list(compact(zone, SALES, target_bytes=target_bytes)) == ["20240501"]
    assert count_files_by_day(zone) == {"20240501": 2, "20240502": 1}
    assert compact(zone, SALES, target_bytes=target_bytes) == {}

    report = compact_and_report(zone).drop("ingest_date")
    assert_same_rows(report, [(2_001, 700, None, 2, 1), (3, 3, None, 1, 1)])
    assert_same_rows(zone.read(SALES), records)
    assert zone.read(SALES, "2024050123", "2024050123").count() == 1_001


def test_aborted_compaction_and_late_batch_cause_no_loss_or_duplicates(
    spark, zone, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(RawZone, "commit", lambda *args: None)
        compact(zone, SALES)
    assert (zone.read(SALES).count(), count_files_by_day(zone)["20240501"]) == (
        2_004,
        15,
    )

    compact(zone, SALES)
    zone.land(sales(spark, 1_001, "2024-05-01 23:59:59"), 1)
    zone.land(sales(spark, 6, "2024-05-01 23:00:00"), 3)
    assert zone.read(SALES).count() == 2_010
    compact(zone, SALES)
    assert (zone.read(SALES).count(), count_files_by_day(zone)["20240501"]) == (
        2_010,
        1,
    )


def test_compaction_behaves_identically_in_scratch_and_caller_owned_folders(
    spark, folder
):
    for zone in (RawZone(new_scratch_folder(spark, "test")), RawZone(folder)):
        zone.land(sales(spark, 1_001, "2024-05-01"), 0)
        compact(zone, SALES)
        (obsolete_folder,) = list_obsolete_folders(zone.root)
        assert len(obsolete_folder.glob("part-*")) == 10
    purge_obsolete_folders(folder)
    assert (len(folder.glob("*/*/*/part-*")), zone.read(SALES).count()) == (1, 1_001)


def test_hour_range_read_does_not_list_other_partitions(zone, monkeypatch):
    compact(zone, SALES)
    listed, glob = set(), Folder.glob
    monkeypatch.setattr(
        Folder, "glob", lambda *args: listed.update(paths := glob(*args)) or paths
    )
    assert zone.read(SALES, "2024050123", "2024050200").count() == 1_004
    assert {name for name in listed if "batch_id" in name} == {
        "ingest_hour=2024050123/batch_id=1"
    }
