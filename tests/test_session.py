"""Choice of the shared work folder."""

from __future__ import annotations

import pytest

from curbside.session import new_run_dir, work_root


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    """Just enough of a SparkContext for the folder choice."""

    def __init__(self, master, conf=None, checkpoint=None):
        self.master = master
        self._conf = _Conf(conf or {})
        self._checkpoint = checkpoint

    def getConf(self):
        return self._conf

    def getCheckpointDir(self):
        return self._checkpoint

    def setCheckpointDir(self, path):
        self._checkpoint = f"file:{path}/ckpt"


class _Session:
    def __init__(self, context):
        self.sparkContext = context


def test_configured_folder_wins():
    session = _Session(_Context("yarn", {"spark.checkpoint.dir": "hdfs:///shared/work/"}))
    assert work_root(session) == "hdfs:///shared/work"
    assert new_run_dir(session, "report").startswith("hdfs:///shared/work/curbside/report-")


def test_cluster_without_folder_is_refused():
    with pytest.raises(ValueError):
        work_root(_Session(_Context("spark://master:7077")))


def test_local_session_gets_a_private_folder():
    context = _Context("local[4]")
    first = work_root(_Session(context))
    assert first.startswith("file:") and work_root(_Session(context)) == first
