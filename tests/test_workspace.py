"""Test staging and cleanup of intermediate tables."""

from contextlib import ExitStack
from pathlib import Path
from unittest.mock import Mock

import pytest

from turnout.session import tune_shuffle_partitions
from turnout.workspace import (
    materialize,
    session_options,
    get_shared_root,
    run_concurrently,
    temporary_stages,
)


def list_input_files(df) -> list[Path]:
    return [Path(file.removeprefix("file:")) for file in df.inputFiles()]


def test_temporary_stages_use_checkpoint_dir_and_delete_only_their_own_files(spark):
    outer_df = materialize(spark.range(3))
    with temporary_stages():
        temp_files = list_input_files(materialize(outer_df))
        assert all(
            file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            for file in temp_files
        )
    assert temp_files and not any(file.exists() for file in temp_files)
    assert outer_df.count() == 3


@pytest.mark.parametrize(
    "master", ["yarn", "spark://cluster.invalid:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = master
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_root(session)


def test_concurrent_steps_inherit_caller_job_group(spark):
    context = spark.sparkContext
    context.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        assert run_concurrently(
            spark, lambda: context.getLocalProperty("spark.jobGroup.id"), lambda: 2
        ) == ["nightly", 2]
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)


def test_shuffle_partitions_scale_with_input_unless_configured(spark):
    key = "spark.sql.shuffle.partitions"
    tune_shuffle_partitions(spark, 1024**4)
    assert spark.conf.get(key) == "8"
    spark.conf.unset(key)
    try:
        tune_shuffle_partitions(spark, 1024**4)
        assert spark.conf.get(key) == "16384"
        tune_shuffle_partitions(spark, 2 * 1024**4)
        assert spark.conf.get(key) == "32768"
    finally:
        spark.conf.set(key, "8")


def test_session_option_is_restored_after_last_overlapping_context_exits(spark):
    key = "spark.sql.maxConcurrentOutputFileWriters"
    original_conf = spark.conf.getAll
    with ExitStack() as first_context:
        first_context.enter_context(session_options(spark, {key: "3"}))
        with session_options(spark, {key: "4"}):
            first_context.close()
            assert spark.conf.get(key) == "4"
    assert spark.conf.getAll == original_conf
