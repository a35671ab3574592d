from types import SimpleNamespace

import pytest

from ledgerlens.concurrency import run_concurrently
from ledgerlens.operators.staging import (
    CHECKPOINT_SETTING,
    scratch_scope,
    get_checkpoint_folder,
    stage,
)
from ledgerlens.sources import files


def make_stub_session(master: str, conf: dict[str, str]):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_stage_writes_to_checkpoint_folder(spark):
    staged = stage(spark.range(10), "numbers")
    assert staged.count() == 10
    assert all(
        get_checkpoint_folder(spark).removeprefix("file:") in path
        for path in staged.inputFiles()
    )


def test_cluster_uses_configured_checkpoint_folder():
    session = make_stub_session("yarn", {CHECKPOINT_SETTING: "hdfs:///shared/"})
    assert get_checkpoint_folder(session) == "hdfs:///shared"


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_without_checkpoint_folder_raises_error(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_folder(make_stub_session(master, {}))


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    outer_df = stage(spark.range(3), "before")
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, lambda: stage(outer_df, "inside"))
        paths = scoped_df.inputFiles()
        assert all(files.exists(spark, path) for path in paths)
    assert not any(files.exists(spark, path) for path in paths)
    assert stage(outer_df, "after").count() == 3
