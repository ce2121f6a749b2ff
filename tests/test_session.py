"""Where intermediate tables go when no checkpoint folder is set."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from ledgerline.session import shared_root


def made_up_session(master, warehouse, checkpoint=None):
    settings = {"spark.sql.warehouse.dir": warehouse, "spark.checkpoint.dir": checkpoint}
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=SimpleNamespace(get=lambda key, *default: settings[key]), sparkContext=context)


def test_clusters_refuse_a_local_work_folder():
    assert shared_root(made_up_session("local[4]", "file:/tmp/w")) == "file:/tmp/w/_ledgerline"
    assert shared_root(made_up_session("yarn", "s3a://bucket/w/")) == "s3a://bucket/w/_ledgerline"
    assert shared_root(made_up_session("yarn", "file:/tmp/w", "hdfs:///work/")) == "hdfs:///work"
    for master in ("yarn", "spark://host:7077", "local-cluster[2,1,1024]"):
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            shared_root(made_up_session(master, "file:/tmp/w"))
