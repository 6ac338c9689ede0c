import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.sources.files import Folder
from shoplake.sources.versioned import VersionedTable
from tests.support import get_executed_plan, purge_obsolete_folders, table

FIELDS = {"id": "bigint"}


def ids(df):
    return sorted(row.id for row in df.collect())


def add(tbl, *new_ids, label=""):
    updates_df = table(tbl.folder.spark, zip(new_ids), **FIELDS)
    tbl.update(updates_df, DataFrame.union, F.floor(F.col("id") / 10), label)


def test_create_is_idempotent_and_earlier_versions_stay_readable(spark, folder):
    tbl = VersionedTable(folder, FIELDS)
    tbl.create()
    tbl.overwrite(spark.range(3))
    tbl.create()
    tbl.overwrite(tbl.read().filter("id > 5"))
    assert [ids(tbl.read(version)) for version in (0, 1, 2, None)] == [
        [],
        [0, 1, 2],
        [],
        [],
    ]
    with pytest.raises(LookupError):
        tbl.read(3)


def test_failed_overwrite_preserves_existing_data(spark, folder):
    tbl = VersionedTable(folder, FIELDS, initial=spark.range(2))
    failing_df = spark.range(0, 8, 1, 4).filter(F.assert_true(F.col("id") < 7).isNull())
    for expected_ids in ([0, 1], [0]):
        with pytest.raises(PySparkException):
            tbl.overwrite(failing_df)
        assert ids(tbl.read()) == expected_ids
        tbl.overwrite(spark.range(1))


def test_update_rewrites_only_affected_partitions(spark, folder):
    tbl = VersionedTable(folder, FIELDS)
    tbl.overwrite(table(spark, [(1,), (11,)], **FIELDS))
    add(tbl, 21)
    before = tbl.current_folders()
    add(tbl, 12, 31)
    after = tbl.current_folders()
    assert {
        partition for partition in after if after[partition] == before.get(partition)
    } == {"0", "2"}
    assert ids(VersionedTable(folder, FIELDS).read()) == [1, 11, 12, 21, 31]

    tbl.overwrite(spark.range(1))
    add(tbl, 41)
    assert ids(tbl.read()) == [0, 41]


def test_read_folders_tags_rows_with_source_folder_without_regex(spark, folder):
    tbl = VersionedTable(folder / "v1-lake" / "part=outer", FIELDS)
    assert tbl.read_folders([], "folder").isEmpty()
    tbl.overwrite(table(spark, [(1,), (11,)], **FIELDS))
    unpartitioned = tbl.current_folders()[""]
    assert dict(tbl.read_folders([unpartitioned], "folder").collect()) == {
        1: unpartitioned,
        11: unpartitioned,
    }

    add(tbl, 12)
    partitions = tbl.current_folders()
    tagged_df = tbl.read_folders(partitions.values(), "folder")
    assert dict(tagged_df.collect()) == {
        1: partitions["0"],
        11: partitions["1"],
        12: partitions["1"],
    }
    assert "regexp" not in get_executed_plan(tagged_df)


def test_duplicate_label_and_empty_update_create_no_version(folder):
    tbl = VersionedTable(folder, FIELDS)
    add(tbl, 1, label="batch-0")
    add(tbl, 1, label="batch-0")
    add(tbl, label="batch-1")
    assert (ids(tbl.read()), len(tbl.versions())) == ([1], 1)


def test_empty_update_leaves_unpartitioned_table_unchanged(spark, folder):
    tbl = VersionedTable(folder, FIELDS)
    add(tbl)
    assert tbl.versions() == []
    tbl.overwrite(spark.range(2))
    add(tbl)
    assert (ids(tbl.read()), len(tbl.versions())) == ([0, 1], 1)


def test_release_history_retains_data_referenced_by_last_two_versions(folder):
    tbl = VersionedTable(folder, FIELDS)
    for new_ids in ([1, 11], [2], [3], [4]):
        add(tbl, *new_ids)
        tbl.release_history()
    purge_obsolete_folders(folder)
    assert (ids(tbl.read()), ids(tbl.read(3))) == ([1, 2, 3, 4, 11], [1, 2, 3, 11])
    assert len(tbl.folder.glob("v*/part=*")) == 3
    with pytest.raises(LookupError):
        tbl.read(1)


def test_read_does_not_access_versions_pending_purge(spark, folder, monkeypatch):
    tbl = VersionedTable(folder, FIELDS)
    for row_count in range(5):
        tbl.overwrite(spark.range(row_count))
        tbl.release_history()
    accessed, original_hadoop = [], Folder.hadoop
    monkeypatch.setattr(
        Folder,
        "hadoop",
        lambda self: accessed.append(self.path) or original_hadoop(self),
    )
    assert ids(tbl.read()) == [0, 1, 2, 3]
    assert not any(
        name in path for path in accessed for name in ("v*/", "v00000001", "v00000003")
    )
