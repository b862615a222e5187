from types import SimpleNamespace

import pytest

from munipanel.sources import scratch


def test_materialize_writes_to_shared_directory(spark):
    original_checkpoint_dir = spark.sparkContext.getCheckpointDir()
    materialized_df = scratch.materialize(spark.range(3))
    shared_dir = scratch.shared_folder(spark).removeprefix("file:")
    assert materialized_df.inputFiles() and all(
        shared_dir in path for path in materialized_df.inputFiles()
    )
    assert spark.sparkContext.getCheckpointDir() == original_checkpoint_dir


def test_staged_result_deletes_only_its_own_directory(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    (tmp_path / "someone else's").touch()
    with scratch.StagedResult(spark.range(3)) as staged:
        assert (
            staged.rows.count() == staged.count == 3
            and len(list(tmp_path.iterdir())) == 2
        )
    assert [path.name for path in tmp_path.iterdir()] == ["someone else's"]


def test_cluster_does_not_fall_back_to_local_directory():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:/work"}
    )
    assert scratch.shared_folder(configured_session) == "hdfs:/work"
