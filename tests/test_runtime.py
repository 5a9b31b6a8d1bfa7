"""Test the shared checkpoint directory and the row limits for collecting to the driver."""

from unittest.mock import Mock

import pytest

from tabwright import runtime


def mock_cluster_session(configured_dir, current_dir):
    session = Mock()
    session.conf.get.return_value = configured_dir
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = current_dir
    return session


def test_scratch_paths_are_under_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in runtime.make_scratch_path(
        spark, "anything"
    )


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(mock_cluster_session(None, None))


def test_config_overrides_existing_checkpoint_dir():
    session = mock_cluster_session("hdfs:///shared", "file:/elsewhere/1")
    runtime.get_shared_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_collect_bounded_raises_above_row_limit(spark):
    with pytest.raises(ValueError, match="More than 3 classes"):
        runtime.collect_bounded(spark.range(4), 3, "classes")


def test_collect_if_small_returns_none_above_broadcast_threshold(spark):
    assert runtime.collect_if_small(spark.range(runtime.BROADCAST_ROWS + 1)) is None
