"""The shared checkpoint folder: required on a cluster, private only in local mode."""

from __future__ import annotations

import os

import pytest

from refundlens.session import checkpoint_root


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    """Stands in for a SparkContext; no cluster is started."""

    def __init__(self, master, values=None):
        self.master = master
        self._dir = None
        self._conf = _Conf(values or {})

    def getCheckpointDir(self):
        return self._dir

    def getConf(self):
        return self._conf

    def setCheckpointDir(self, path):
        self._dir = path


class _Session:
    def __init__(self, context):
        self.sparkContext = context
        self.conf = _Conf({})


def test_cluster_session_without_shared_folder_fails():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(_Session(_Context("yarn")))


def test_cluster_session_uses_the_configured_folder():
    ctx = _Context("yarn", {"spark.checkpoint.dir": "hdfs://shared/checkpoints"})
    assert checkpoint_root(_Session(ctx)) == "hdfs://shared/checkpoints"


def test_local_session_gets_a_private_folder():
    ctx = _Context("local[2]")
    root = checkpoint_root(_Session(ctx))
    assert os.path.isdir(root) and ctx.getCheckpointDir() == root
