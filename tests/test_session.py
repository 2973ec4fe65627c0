"""Test that scratch data uses the configured checkpoint directory and that concurrent jobs fail fast."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tillworks.scratch import (
    checkpointed,
    make_scratch_path,
    scratch_scope,
    get_checkpoint_dir,
)
from tillworks.session import map_concurrently


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert make_scratch_path(spark, "work").startswith(
        spark.conf.get("spark.checkpoint.dir") + "/work-"
    )


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    def write_checkpoint(num_rows):
        return Path(
            checkpointed(spark.range(num_rows, numPartitions=1))
            .inputFiles()[0]
            .removeprefix("file://")
        )

    unscoped_file = write_checkpoint(1)
    with scratch_scope(spark):
        scoped_files = map_concurrently(spark, write_checkpoint, [2, 3])
        assert all(path.exists() for path in scoped_files)
    assert unscoped_file.exists() and not any(path.exists() for path in scoped_files)


def test_missing_checkpoint_dir_raises_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_map_concurrently_skips_pending_jobs_after_failure(spark):
    started = []

    def job(divisor):
        started.append(divisor)
        return 1 / divisor

    assert map_concurrently(spark, job, [1, 2, 4]) == [1, 0.5, 0.25]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, job, [0, 5], workers=1)
    assert 5 not in started
