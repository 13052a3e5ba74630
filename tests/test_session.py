"""Tests for session settings and scratch storage. The cluster address is a placeholder."""

import os
from types import SimpleNamespace

import pytest

from orderlake import build_session
from orderlake.session import RECOMMENDED_SETTINGS
from orderlake.sources import scratch


def make_fake_cluster_session(conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_user_settings_override_recommended_settings(spark, settings):
    assert {
        name: spark.conf.get(name) for name in RECOMMENDED_SETTINGS
    } == RECOMMENDED_SETTINGS
    with settings({"spark.sql.session.timeZone": "Europe/Oslo"}):
        assert build_session().conf.get("spark.sql.session.timeZone") == "Europe/Oslo"


def test_cluster_scratch_path_requires_shared_checkpoint_dir():
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs://nodes/work/"})
    assert scratch.new_scratch_path(session).startswith("hdfs://nodes/work/orderlake/")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(make_fake_cluster_session({}))


def test_scratch_files_are_deleted_on_context_exit(spark):
    with scratch.spooled(spark.range(3, numPartitions=1)) as df:
        path = df.inputFiles()[0].removeprefix("file://")
        assert os.path.exists(path)
    assert not os.path.exists(path)


def test_each_iteration_deletes_previous_scratch_files(spark):
    with scratch.successive() as materialize:
        first_df = materialize(spark.range(3, numPartitions=1))
        iteration_dfs = first_df, materialize(first_df)
        paths = [df.inputFiles()[0].removeprefix("file://") for df in iteration_dfs]
        assert list(map(os.path.exists, paths)) == [False, True]
    assert not os.path.exists(paths[1])
