"""Tests for resolving the checkpoint directory that holds intermediate results."""

from unittest.mock import Mock

import pytest

from scoreloom.session import CHECKPOINT_SETTING, shared_folder


def make_mock_session(master, conf):
    return Mock(
        conf=conf, sparkContext=Mock(master=master, getCheckpointDir=lambda: None)
    )


def test_uses_configured_checkpoint_dir():
    session = make_mock_session("yarn", {CHECKPOINT_SETTING: "hdfs:///shared/"})
    assert shared_folder(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        shared_folder(make_mock_session(master, {}))
