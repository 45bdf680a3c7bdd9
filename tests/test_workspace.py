"""Tests for the storage location and cleanup of materialized intermediate results."""

from types import SimpleNamespace

import pytest

from brewline.sources import storage
from brewline.sources.workspace import (
    CHECKPOINT_SETTING,
    WORK_DIR_VARIABLE,
    materialize,
    release_materialized,
    temporary_results,
    work_folder,
)


def session(master, conf):
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(5))
    assert materialized_df.count() == 5
    assert all(
        spark.conf.get(CHECKPOINT_SETTING) in file
        for file in materialized_df.inputFiles()
    )


def test_work_folder_returns_unique_path_under_shared_dir():
    cluster_session = session("yarn", {CHECKPOINT_SETTING: "hdfs:///shared/"})
    first_path = work_folder(cluster_session, "rows")
    second_path = work_folder(cluster_session, "rows")
    assert first_path != second_path and first_path.startswith(
        "hdfs:///shared/brewline/rows-"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        work_folder(session(master, {}), "rows")


def test_local_mode_uses_env_var_and_falls_back_to_warehouse_dir(monkeypatch):
    local_session = session("local[2]", {"spark.sql.warehouse.dir": "file:/tables"})
    monkeypatch.setenv(WORK_DIR_VARIABLE, "/scratch")
    assert work_folder(local_session, "rows").startswith("/scratch/brewline/")
    monkeypatch.delenv(WORK_DIR_VARIABLE)
    assert work_folder(local_session, "rows").startswith("file:/tables/brewline/")


def test_release_deletes_files_only_for_materialized_dataframes(spark):
    materialized_df = materialize(spark.range(5))
    files = materialized_df.inputFiles()
    release_materialized(spark.read.parquet(*files), materialized_df.filter("id > 1"))
    assert materialized_df.count() == 5
    release_materialized(materialized_df)
    assert not any(storage.exists(spark, file) for file in files)


def test_bucketed_results_are_grouped_without_a_shuffle(spark, capsys):
    grouped_df = (
        materialize(spark.range(50).selectExpr("id % 5 AS key"), bucket_by="key")
        .groupBy("key")
        .count()
    )
    grouped_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert sorted(grouped_df.collect()) == [(key, 10) for key in range(5)]


def test_temporary_results_cleans_up_only_its_own_scope(spark):
    outer_df = materialize(spark.range(5))
    with temporary_results(spark):
        files = materialize(outer_df).inputFiles()
    assert files and not any(storage.exists(spark, file) for file in files)
    assert outer_df.count() == 5
