"""Tests that intermediate results use a directory accessible to all executors."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from riskframe.session import new_scratch_path, get_shared_dir


def make_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_path_uses_configured_checkpoint_dir():
    session = make_mock_session("yarn", "hdfs:///shared/")
    assert new_scratch_path(session, "raw").startswith("hdfs:///shared/raw-")
    session.sparkContext.setCheckpointDir.assert_not_called()


def test_cluster_requires_configured_checkpoint_dir():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(make_mock_session("yarn", None))


def test_local_mode_falls_back_to_temp_dir():
    session = make_mock_session("local[2]", None)
    get_shared_dir(session)
    assert Path(*session.sparkContext.setCheckpointDir.call_args.args).is_dir()
