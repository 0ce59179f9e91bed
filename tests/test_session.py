"""The shared work folder comes from the session and is only invented when unset."""

import os

import pytest

from trellis.session import CHECKPOINT_CONF, ensure_checkpoint_dir, run_folder


def test_uses_the_session_setting(spark):
    root = spark.conf.get(CHECKPOINT_CONF)
    assert ensure_checkpoint_dir(spark) == root
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b and a.startswith(root.rstrip("/") + "/trellis-runs/job-")


class _Conf:
    def __init__(self):
        self.values = {}

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        raise RuntimeError("core settings cannot change at runtime")


class _Context:
    applicationId = "app-test-fallback"
    master = "local"

    def __init__(self):
        self.checkpoint_dir = None

    def getConf(self):
        return _Conf()

    def getCheckpointDir(self):
        return self.checkpoint_dir

    def setCheckpointDir(self, path):
        self.checkpoint_dir = path


class _Session:
    def __init__(self):
        self.conf = _Conf()
        self.sparkContext = _Context()


def test_falls_back_to_a_local_folder_once_when_unset():
    session = _Session()
    chosen = ensure_checkpoint_dir(session)
    assert os.path.isdir(chosen) and session.sparkContext.checkpoint_dir == chosen
    assert ensure_checkpoint_dir(session) == chosen


def test_prefers_an_existing_context_checkpoint_dir():
    session = _Session()
    session.sparkContext.applicationId = "app-test-context"
    session.sparkContext.checkpoint_dir = "hdfs://cluster/shared/ckpt"
    assert ensure_checkpoint_dir(session) == "hdfs://cluster/shared/ckpt"


def test_refuses_to_invent_a_folder_on_a_cluster():
    session = _Session()
    session.sparkContext.applicationId = "app-test-cluster"
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_CONF):
        ensure_checkpoint_dir(session)
