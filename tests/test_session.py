"""The folder for working tables: shared on a cluster, temporary only on one machine."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from wattlake.session import shared_root


def _session(master: str, folder: str | None, chosen: list[str]):
    """A stand-in with the few session members the rule reads."""
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None,
                              setCheckpointDir=chosen.append)
    return SimpleNamespace(sparkContext=context,
                           conf=SimpleNamespace(get=lambda key, default=None: folder or default))


@pytest.mark.parametrize("master", ["spark://head:7077", "yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_shared_folder_is_refused(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(_session(master, None, []))


def test_named_folder_is_used_on_any_master():
    assert shared_root(_session("yarn", "hdfs://store/work/", [])) == "hdfs://store/work"


def test_local_master_gets_a_temporary_folder():
    chosen: list[str] = []
    assert shared_root(_session("local[2]", None, chosen)) == chosen[0]
