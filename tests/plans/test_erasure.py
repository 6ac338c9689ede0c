import re
from datetime import date
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from shoplake.plans.clickstream.store import LogStore
from shoplake.plans.search.index import StoredIndex
from shoplake.plans.warehouse.erasure import erase_users
from shoplake.plans.warehouse.refresh import refresh
from shoplake.plans.warehouse.store import Warehouse
from shoplake.schemas import SALES, USERS
from shoplake.sources.raw_zone import DAY, RawZone, get_stored_fields
from shoplake.sources.versioned import VersionedTable
from tests.support import (
    assert_same_rows,
    crash_at,
    purge_obsolete_folders,
    table,
    work_done,
)

USER_VISITS = [
    ("forgetme", 1),
    ("Forgetme ", 1),
    (None, 1),
    ("stays", 2),
    ("forgetme", 3),
]


@pytest.fixture
def lake(spark, folder):
    zone = RawZone(folder / "raw")
    warehouse = Warehouse(folder / "warehouse")
    logs = LogStore(folder / "logs")
    index = StoredIndex(folder / "index")
    sales = [
        ("s", user, 1.0, "Brush", 1, str(day), f"2024-01-0{day}")
        for user, day in USER_VISITS
    ]
    zone.load(SALES, table(spark, sales, **get_stored_fields(SALES)), DAY)
    refresh(zone, warehouse)
    visits = [
        (n, "web", f"2024-01-0{day}", user) for n, (user, day) in enumerate(USER_VISITS)
    ]
    fields = {"log_id": "bigint", "dataset": "string", "ingest_ts": "timestamp_ntz"}
    visits = table(spark, visits, **fields, user_id="string")
    logs.append(
        visits.selectExpr("*", "if(log_id = 1, 'other', user_id) AS message"), 0
    )
    index.catch_up(logs)
    return SimpleNamespace(zone=zone, warehouse=warehouse, logs=logs, index=index)


def list_data_files(root):
    return {path for path in root.rglob("part-*") if "request" not in path.parts}


def test_user_is_erased_from_data_files_after_crash_retry_and_purge(
    spark, lake, folder, tmp_path
):
    unaffected_files = {
        path
        for path in list_data_files(tmp_path)
        if re.search("=2024-?01-?02", str(path))
    }
    users_to_erase = table(spark, [("forgetme",), (None,)], user_id="string")
    with crash_at(VersionedTable, "release_history"):
        erase_users(users_to_erase, folder / "request", **vars(lake))
    erase_users(users_to_erase.limit(0), folder / "request", **vars(lake))
    purge_obsolete_folders(folder)
    refresh(lake.zone, lake.warehouse, null_keys_match=True)

    for df in (lake.zone.read(SALES), lake.warehouse.read("sales"), lake.logs.read()):
        assert_same_rows(df.select("user_id"), [("Forgetme ",), (None,), ("stays",)])
    assert_same_rows(lake.index.open().terms, [("other", 1), ("stays", 1)])
    assert unaffected_files and unaffected_files <= list_data_files(tmp_path)
    for path in list_data_files(tmp_path):
        content = (
            pq.read_table(path).to_pylist()
            if path.suffix == ".parquet"
            else path.read_text()
        )
        assert "forgetme" not in str(content)


def test_empty_erasure_request_leaves_data_files_unchanged(
    spark, lake, folder, tmp_path
):
    files_before = list_data_files(tmp_path)
    report = erase_users(
        table(spark, [], user_id="string"), folder / "request", **vars(lake)
    )
    changes = report.selectExpr("rows_before - rows_after", "users_erased").distinct()
    assert_same_rows(changes, [(0, 0)])
    assert list_data_files(tmp_path) == files_before


def test_counts_and_matches_rows_in_a_single_scan_per_store(spark, folder):
    zone = RawZone(folder / "raw")
    warehouse = Warehouse(folder / "warehouse")
    logs, num_rows = LogStore(folder / "logs"), 1_000
    df = spark.range(num_rows).selectExpr(
        *(
            f"CAST(id AS {data_type}) AS `{name}`"
            for name, data_type in SALES.fields.items()
        ),
        "TIMESTAMP_NTZ '2024-01-01 10:00:00' AS ingest_ts",
        "id AS message_id",
    )
    zone.load(SALES, df)
    warehouse.tables["sales"].overwrite(df)
    logs.append(df.selectExpr("user_id", "ingest_ts", "'web' AS dataset"), 0)

    unknown_user_df = table(spark, [("stranger",)], user_id="string")
    with work_done(spark) as metrics:
        erase_users(unknown_user_df, folder / "request", zone, warehouse, logs)
    assert 3 * num_rows <= metrics["read"] < 4 * num_rows


def test_rewrites_only_batches_and_datasets_containing_the_user(spark, folder):
    zone = RawZone(folder / "raw")
    warehouse = Warehouse(folder / "warehouse")
    logs = LogStore(folder / "logs")
    day = date(2024, 1, 1)
    fields = {"message_id": "bigint", "ingest_ts": "timestamp_ntz", "user_id": "string"}
    batches = {
        "": ["forgetme", "forgetme", None],
        "a/b": ["forgetme"],
        "web": ["", None, None],
    }
    for batch_id, (dataset, users) in enumerate(batches.items()):
        batch_df = table(
            spark, [(n, str(day), user) for n, user in enumerate(users)], **fields
        )
        zone.land(batch_df.selectExpr("*", "'sales' AS entity"), batch_id)
        logs.append(batch_df.selectExpr("*", f"'{dataset}' AS dataset"), batch_id)
    pending_changes = [(user, "Name", *[None] * 6) for user in ("forgetme", None)]
    warehouse.add_changes(
        USERS, table(spark, pending_changes, **warehouse.tables["users"].fields), 0
    )
    raw_partitions = set(zone.folders(SALES))
    log_partitions = set(logs.days())

    users_to_erase = table(
        spark, [("forgetme",), ("forgetme",), (None,)], user_id="string"
    )
    assert_same_rows(
        erase_users(users_to_erase, folder / "request", zone, warehouse, logs),
        [
            ("raw_sales", day, 7, 4, 1),
            ("site_logs", day, 7, 4, 1),
            ("warehouse_users", None, 2, 1, 1),
        ],
    )
    assert [
        partition.name for partition in raw_partitions & set(zone.folders(SALES))
    ] == ["ingest_hour=2024010100/batch_id=2"]
    assert [partition.dataset for partition in log_partitions & set(logs.days())] == [
        "web"
    ]


def test_erases_malformed_records_containing_the_user(spark, folder, tmp_path):
    zone = RawZone(folder / "raw")
    warehouse = Warehouse(folder / "warehouse")
    # Synthetic test data: lines with an invalid UTF-8 byte, and one line that is not JSON.
    malformed_line = (
        b'{"user_id":"%s","product":"Cr\xe8me","ingest_ts":"2024-01-01T00:00:00"}\n'
    )
    hour_dir = tmp_path / "raw" / "entity=sales" / "ingest_hour=2024010100"
    for batch_id, content in enumerate(
        [malformed_line % b"forgetme" + b"junk\n", malformed_line % b"stays"]
    ):
        (hour_dir / f"batch_id={batch_id}").mkdir(parents=True)
        (hour_dir / f"batch_id={batch_id}" / "part-0.json").write_bytes(content)
    unaffected_partition = zone.folders(SALES)[1]

    users_to_erase = table(spark, [("forgetme",)], user_id="string")
    erase_users(
        users_to_erase, folder / "request", zone, warehouse, LogStore(folder / "logs")
    )
    lines = zone.lines(SALES, zone.folders(SALES)).selectExpr("CAST(value AS BINARY)")
    assert_same_rows(lines, [(b"junk",), (malformed_line.strip() % b"stays",)])
    assert unaffected_partition in zone.folders(SALES)
