"""Test scratch storage for intermediate results and session config parsing."""

from types import SimpleNamespace

import pytest

from quillmesh.scratch import CHECKPOINT_SETTING, get_shared_dir, store
from quillmesh.session import get_broadcast_threshold, run_in_parallel


def test_store_writes_to_shared_dir_or_explicit_path(spark, tmp_path):
    stored_df = store(spark.range(3), "numbers")
    assert all(get_shared_dir(spark) in path for path in stored_df.inputFiles())
    assert store(spark.range(3), "numbers", str(tmp_path / "chosen")).count() == 3
    assert (tmp_path / "chosen" / "_SUCCESS").exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


@pytest.mark.parametrize(
    ("setting", "limit"),
    [("-1", -1), ("10485760b", 10 << 20), ("64MB", 64 << 20), ("1g", 1 << 30)],
)
def test_broadcast_threshold_parses_size_units(spark, setting, limit):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", setting)
    assert get_broadcast_threshold(session) == limit


def test_run_in_parallel_preserves_order_and_propagates_errors(spark):
    assert run_in_parallel(spark, lambda n: spark.range(n).count(), [3, 1, 2]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, lambda n: 1 / n, [1, 0])
