"""The work folder: read from the session, made fresh only for a local session without one."""

import os

import pytest

from layercake.session import work_dir


# Stand-ins for a session: the folder names and masters below are made up for the test.
class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" else default


class _Context:
    def __init__(self, master, checkpoint=None):
        self.master = master
        self.checkpoint = checkpoint

    def getCheckpointDir(self):
        return self.checkpoint

    def setCheckpointDir(self, path):
        self.checkpoint = path


class _Session:
    def __init__(self, setting, master, checkpoint=None):
        self.conf = _Conf(setting)
        self.sparkContext = _Context(master, checkpoint)


def test_configured_folder_is_used():
    assert work_dir(_Session("s3a://shared/checkpoints/", "yarn")) == "s3a://shared/checkpoints"


def test_local_session_without_folder_gets_a_fresh_one():
    session = _Session(None, "local[4]")
    path = work_dir(session)
    assert os.path.isdir(path) and session.sparkContext.checkpoint == path
    assert work_dir(session) == path


def test_cluster_session_without_folder_is_an_error():
    with pytest.raises(RuntimeError):
        work_dir(_Session(None, "yarn"))
