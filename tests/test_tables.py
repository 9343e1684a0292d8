from pathlib import Path
from types import SimpleNamespace

import pytest

from tallyhouse.sources import tables
from tallyhouse.sources.ranges import Span
from tallyhouse.sources.scratch import (
    Scratch,
    materialize_with_cleanup,
    materialize,
    get_checkpoint_dir,
)
from tallyhouse.sources.tables import TableStore
from tests.compare import rows
from tests.inputs import make_df


def test_failed_commit_leaves_tables_unchanged(spark, store):
    with store.commit() as commit:
        commit.replace("a", spark.range(2))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"), store.commit() as commit:
        commit.notes["done"] = True
        commit.append("a", spark.range(5))
        assert store.read("a").count() == 2
        commit.replace("b", spark.range(3).selectExpr("1 DIV id AS id"))

    snapshot = TableStore(spark, store.root.location).snapshot()
    assert (rows(snapshot.read("a")), snapshot.has("b"), snapshot.notes) == (
        [(0,), (1,)],
        False,
        {},
    )


def test_second_concurrent_writer_fails_to_commit(spark, store):
    with pytest.raises(FileExistsError), store.commit() as slow_commit:
        with TableStore(spark, store.root.location).commit() as quick_commit:
            quick_commit.notes["winner"] = "quick"
        slow_commit.notes["winner"] = "slow"
    assert store.snapshot().notes == {"winner": "quick"}


def test_replace_partitions_leaves_other_partitions_unchanged(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), range_bytes=1)
    large_id = 2**60
    with store.commit() as commit:
        commit.replace(
            "t",
            make_df(
                spark, "id bigint, n int", [(-large_id, 1), (None, 2), (large_id, 3)]
            ),
            "id",
        )
    previous_snapshot = store.snapshot()
    with store.commit() as commit:
        affected_partitions = commit.touched_by(
            make_df(spark, "id bigint", [(None,), (large_id,)]), "id"
        )
        assert rows(commit.read_partitions("t", affected_partitions), "n") == [
            (2,),
            (3,),
        ]
        commit.replace_partitions(
            "t", make_df(spark, "id bigint, n int", [(None, 20)]), affected_partitions
        )

    assert rows(store.read("t")) == [(None, 20), (-large_id, 1)]
    assert store.snapshot().locations("t")[0] == previous_snapshot.locations("t")[1]
    assert previous_snapshot.read("t").count() == 3


def test_reopened_store_reads_latest_commit(spark, store):
    for commit_no in range(1, 20):
        with store.commit() as commit:
            commit.notes["number"] = commit_no
        assert TableStore(spark, store.root.location).snapshot().notes == {
            "number": commit_no
        }


def test_append_rejects_schema_mismatch(spark, store):
    with pytest.raises(ValueError, match="differ"), store.commit() as commit:
        commit.append("t", spark.range(1))
        commit.append("t", spark.range(1).selectExpr("string(id) AS id"))


def test_compaction_preserves_rows_and_superseded_files(spark, store):
    for start in (0, 2):
        with store.commit() as commit:
            commit.append("t", spark.range(start, start + 2))
    original_locations = store.snapshot().locations("t")
    with store.commit() as commit:
        commit.compact("t")

    assert rows(store.read("t")) == [(0,), (1,), (2,), (3,)]
    assert store.snapshot().superseded_locations() == original_locations
    assert spark.read.parquet(*original_locations).count() == 4


@pytest.fixture
def merging_by_fours(monkeypatch):
    monkeypatch.setattr(tables, "MERGED_AT_ONCE", 4)


def test_auto_compaction_limits_folder_count_without_rewriting_large_folder(
    spark, store, merging_by_fours
):
    with store.commit() as commit:
        commit.replace("t", spark.range(-50_000, 0))
    (large_folder,) = store.snapshot().folders("t")
    for row_id in range(14):
        with store.commit() as commit:
            assert rows(commit.append("t", spark.range(row_id, row_id + 1))) == [
                (row_id,)
            ]
        assert large_folder in commit.folders("t") and len(commit.folders("t")) <= 7

    assert rows(store.read("t").where("id >= 0")) == rows(spark.range(14))
    assert store.snapshot(4).read("t").count() == 50_003


def test_auto_compaction_skips_folders_at_target_partition_size(
    spark, tmp_path, merging_by_fours
):
    with TableStore(spark, str(tmp_path), range_bytes=1000).commit() as commit:
        for _ in range(5):
            commit.append("t", spark.range(1000))
    assert len(commit.folders("t")) == 5


def test_auto_compaction_rewrites_only_appended_partition_and_preserves_buckets(
    spark, tmp_path, merging_by_fours
):
    store = TableStore(spark, str(tmp_path), range_bytes=16_000)
    with store.commit() as commit:
        stored_df = commit.replace("t", spark.range(6000))
        commit.bucket_together(["t"], "id")
        commit.replace("t", stored_df, "id")
    unaffected_folders = {
        folder for folder in commit.folders("t") if Span.of(folder).low > 7
    }
    with store.commit() as commit:
        for _ in range(4):
            commit.append("t", spark.range(7, 8))

    (compacted_folder,) = commit.written_since("t", commit.version)
    assert unaffected_folders and unaffected_folders < set(commit.folders("t"))
    assert (
        rows(
            commit.read_folders("t", [compacted_folder], in_buckets=True).where(
                "id = 7"
            )
        )
        == [(7,)] * 4
    )
    assert store.read("t").count() == 6004


def test_validated_appends_are_compacted_in_table_and_quarantine(
    spark, store, merging_by_fours
):
    with store.commit() as commit:
        for row_id in range(1, 5):
            validated_df = make_df(
                spark,
                "id bigint, error_code string",
                [(row_id, None), (-row_id, "missing")],
            )
            assert rows(commit.load("t", validated_df, ["id"], append=True)) == [
                (row_id,)
            ]

    assert len(commit.folders("t")) == len(commit.folders("t_rejects")) == 1
    assert rows(store.read("t")) == rows(spark.range(1, 5))
    assert rows(store.read("t_rejects"), "id") == rows(spark.range(-4, 0))


def test_scratch_tables_are_stored_in_checkpoint_dir_until_closed(spark):
    with Scratch(spark) as scratch:
        path = Path(
            scratch.materialize(spark.range(1)).inputFiles()[0].removeprefix("file://")
        )
        assert path.is_relative_to(get_checkpoint_dir(spark).removeprefix("file:"))
    assert not path.exists()


def test_materialize_deletes_replaced_scratch_table(spark):
    with Scratch(spark) as scratch:
        first_df = scratch.materialize(spark.range(3))
        path = Path(first_df.inputFiles()[0].removeprefix("file://"))
        second_df = scratch.materialize(first_df.where("id > 0"), replacing=first_df)
        assert not path.exists() and second_df.count() == 2


def test_materialized_result_is_readable_after_intermediate_table_cleanup(spark):
    intermediate_paths = []

    def build_result():
        intermediate_df = materialize_with_cleanup(
            spark, lambda: materialize(spark.range(3))
        )
        intermediate_paths.extend(
            Path(uri.removeprefix("file://")) for uri in intermediate_df.inputFiles()
        )
        return intermediate_df.where("id > 0")

    assert rows(materialize_with_cleanup(spark, build_result)) == [(1,), (2,)]
    assert intermediate_paths and not any(path.exists() for path in intermediate_paths)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_spark)
