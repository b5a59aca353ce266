"""Tests for shared storage and concurrent task execution."""

from types import SimpleNamespace

import pytest

from gridlake.runtime.storage import (
    exists,
    materialize,
    create_scratch_folder,
    scratch_scope,
    get_checkpoint_folder,
    stored_result,
)
from gridlake.runtime.tasks import run_concurrently
from tests.support import collect_sorted_rows


def make_fake_cluster_session(conf: dict) -> SimpleNamespace:
    """Return a stub cluster session with only the attributes that `get_checkpoint_folder` reads."""
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_cluster_requires_configured_checkpoint_folder():
    assert (
        get_checkpoint_folder(
            make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///steps/"})
        )
        == "hdfs:///steps"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(make_fake_cluster_session({}))


def test_scratch_scope_removes_only_its_own_folders(spark):
    outer_df = materialize(spark.range(1))
    with scratch_scope():
        scratch_folder = run_concurrently(
            spark, [lambda: create_scratch_folder(spark, "test")]
        )[0]
        assert exists(spark, scratch_folder)
    assert not exists(spark, scratch_folder)
    assert outer_df.count() == 1


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]


def test_stored_result_is_readable_after_intermediates_are_deleted(spark):
    intermediate_dfs = []

    @stored_result
    def double_ids(df):
        intermediate_dfs.append(materialize(df))
        return intermediate_dfs[0].selectExpr("2 * id AS id")

    assert collect_sorted_rows(double_ids(spark.range(2))) == [(0,), (2,)]
    assert not any(exists(spark, path) for path in intermediate_dfs[0].inputFiles())
