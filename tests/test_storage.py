"""Tests for commit-log tables and intermediate results materialized to shared storage."""

import time
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from plyworks.operators.lineage import LoopState, StageStore, materialize
from plyworks.sources import folders
from plyworks.sources.commits import CommitLog, KeyedTable
from plyworks.sources.tables import literal_table
from tests.support.compare import collect_sorted_rows

SCHEMA = "k int, v string"


def rows(spark, *values):
    return literal_table(spark, values, SCHEMA)


def test_failed_commit_leaves_previous_commit_readable(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path), SCHEMA)
    assert commit_log.read_latest().isEmpty()
    commit_log.write(rows(spark, (1, "kept")), 0)

    def fail_validation(written_df):
        raise ValueError(written_df.first().v)

    with pytest.raises(ValueError, match="refused"):
        commit_log.write(rows(spark, (1, "refused")), 1, check=fail_validation)
    assert commit_log.next_number() == 1
    assert (
        collect_sorted_rows(commit_log.read_latest())
        == collect_sorted_rows(commit_log.read_all())
        == [(1, "kept")]
    )

    commit_log.write(rows(spark, (2, "retried")), 1)
    assert collect_sorted_rows(commit_log.read_all()) == [(1, "kept"), (2, "retried")]


def test_upsert_keeps_latest_row_per_key_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "COMMITS_PER_MERGE", 2)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["k"])
    assert table.read().isEmpty()

    expected = {}
    for version, keys in enumerate([[1, 2, 3], [2, 5], [], [3, 4], [2, 4], [6]]):
        updates = {key: f"commit {version}" for key in keys}
        table.upsert(rows(spark, *updates.items()))
        expected |= updates
        assert collect_sorted_rows(table.read()) == sorted(expected.items())

    assert [table.log.read(version).count() for version in range(6)] == [
        3,
        2,
        2,
        2,
        4,
        1,
    ]
    assert dict(collect_sorted_rows(table.read(as_of=1)))[2] == "commit 1"
    lookup_keys_df = rows(spark, (1, ""), (4, ""), (9, "")).select("k")
    assert collect_sorted_rows(table.lookup(lookup_keys_df)) == [
        (1, "commit 0"),
        (4, "commit 4"),
    ]

    obsolete_dirs = table.obsolete_folders()
    assert obsolete_dirs == [table.log.folder(version) for version in (1, 2, 3)]
    assert not any(
        directory in file
        for directory in obsolete_dirs
        for file in table.read().inputFiles()
    )


def test_materialize_writes_to_shared_directory(spark):
    root = folders.shared_root(spark).removeprefix("file:")
    assert all(root in path for path in materialize(spark.range(3)).inputFiles())


def test_materialize_cleans_up_upstream_shuffle_files(spark):
    def list_shuffle_files() -> set[str]:
        disk_manager = (
            spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        )
        return {
            name
            for name in disk_manager.getAllBlocks().mkString(" ").split()
            if "shuffle_" in name
        }

    files_before = list_shuffle_files()
    materialized_df = materialize(spark.range(1000).repartition(4, "id"))
    deadline = time.monotonic() + 5
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.05)
    assert list_shuffle_files() <= files_before
    assert materialized_df.count() == 1000


def test_shared_root_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        folders.shared_root(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_loop_state_replace_deletes_previous_state(spark):
    state = LoopState(spark.range(3))
    initial_file = state.rows.inputFiles()[0]
    state.replace(state.rows.withColumn("id", F.col("id") * 2))
    assert collect_sorted_rows(state.rows) == [(0,), (2,), (4,)]
    assert not folders.exists(spark, initial_file)


def test_scratch_scope_deletes_only_its_own_directories(spark):
    existing_df = materialize(spark.range(2))
    store = StageStore()
    dirs_before = set(folders.list_names(spark, folders.shared_root(spark)))
    for row_count in (3, 4):
        with folders.scratch_scope():
            latest_df = store.advance(materialize(spark.range(row_count)))
    assert (
        len(set(folders.list_names(spark, folders.shared_root(spark))) - dirs_before)
        == 1
    )
    assert (existing_df.count(), latest_df.count()) == (2, 4)
