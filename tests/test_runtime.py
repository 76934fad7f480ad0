"""Test scratch storage and Spark session helpers."""

from types import SimpleNamespace

import pytest

from gripewatch.runtime import files, scratch
from gripewatch.runtime.session import run_together, temporary_settings


def session_without_a_shared_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf={}, sparkContext=context)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    paths = scratch.materialize(spark.range(3)).inputFiles()
    assert paths and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in paths
    )


def test_scope_cleans_up_only_its_own_files(spark):
    unscoped_df = scratch.materialize(spark.range(3))
    with scratch.scope(spark):
        scoped_paths = run_together(
            spark, {"rows": lambda: scratch.materialize(unscoped_df)}
        )["rows"].inputFiles()
        assert scoped_paths and all(files.exists(spark, path) for path in scoped_paths)
    assert not any(files.exists(spark, path) for path in scoped_paths)
    assert scratch.materialize(unscoped_df).count() == 3


def test_save_table_overwrites_previous_output_but_not_unrelated_files(spark, tmp_path):
    for n_rows in (3, 2):
        assert (
            scratch.save_table(spark.range(n_rows), str(tmp_path / "result")).count()
            == n_rows
        )
    (tmp_path / "notes.txt").write_text("keep")
    for existing_path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            scratch.save_table(spark.range(1), str(existing_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_root(session_without_a_shared_folder(master))


def test_local_session_does_not_require_checkpoint_dir():
    assert scratch.shared_root(session_without_a_shared_folder("local[8]"))


def test_temporary_settings_respect_existing_config_and_revert_on_exit(spark):
    with temporary_settings(
        spark,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.files.maxPartitionNum": "5"},
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        assert spark.conf.get("spark.sql.files.maxPartitionNum") == "5"
    assert spark.conf.get("spark.sql.files.maxPartitionNum", None) is None


def test_concurrent_actions_inherit_caller_local_properties(spark):
    spark.sparkContext.setLocalProperty("owner", "nightly run")
    actions = {"seen": lambda: spark.sparkContext.getLocalProperty("owner")}
    assert run_together(spark, actions) == {"seen": "nightly run"}
