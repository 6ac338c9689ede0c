import pytest

from shoplake.sources import scratch
from shoplake.sources.files import Folder
from tests.support import get_executed_plan


def test_scratch_folder_is_under_session_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch.new_scratch_folder(spark, "test").path.startswith(checkpoint_dir)


def test_deletes_scratch_folder(spark):
    scratch_folder = scratch.new_scratch_folder(spark, "test").create()
    scratch.delete_scratch_folder(scratch_folder)
    assert not scratch_folder.exists()


def test_refuses_to_delete_caller_owned_folder(spark, folder, tmp_path):
    (tmp_path / "precious").write_text("kept")
    scratch_folder = scratch.new_scratch_folder(spark, "test").create()
    path_to_root = "../" * scratch_folder.hadoop()[1].depth()
    for target in (
        folder,
        Folder(spark, f"{scratch_folder.path}/{path_to_root}{tmp_path}"),
    ):
        with pytest.raises(ValueError):
            scratch.delete_scratch_folder(target)
    assert folder.glob("*") == {"precious"}


def test_intermediate_results_are_deleted_when_no_longer_needed(spark):
    def exists_on_disk(df):
        return Folder(spark, df.inputFiles()[0]).exists()

    steps = []

    @scratch.stored_result
    def run_job(df):
        iterations = scratch.IterationResults()
        for _ in range(2):
            steps.append(df := iterations.advance(df.selectExpr("id + 1 AS id")))
        assert [exists_on_disk(step) for step in steps] == [False, True]
        return df

    with scratch.temporary_steps():
        result = run_job(spark.range(1))
        assert result.collect() == [(2,)] and not exists_on_disk(steps[1])
    assert not exists_on_disk(result)


@pytest.mark.parametrize(
    ("count", "payload"),
    [
        (5_000_000, "0"),
        (100, "repeat('x', 1000000)"),
        (100, "array(struct(repeat('x', 1000000)))"),
    ],
)
def test_large_lookup_that_compresses_to_small_files_is_not_broadcast(
    spark, count, payload
):
    lookup_df = scratch.materialize_lookup(
        spark.range(count).selectExpr("id % 2 AS id", f"{payload} AS p")
    )
    assert "Broadcast" not in get_executed_plan(
        spark.range(10**9).join(lookup_df, "id")
    )


def test_lookup_is_broadcast_only_below_size_threshold(spark, monkeypatch):
    def get_join_plan():
        return get_executed_plan(
            spark.range(10**9).join(
                scratch.materialize_lookup(spark.range(1_000)), "id"
            )
        )

    assert "BroadcastHashJoin" in get_join_plan()
    monkeypatch.setattr(scratch, "BROADCAST_BYTES", 10)
    assert "Broadcast" not in get_join_plan()
