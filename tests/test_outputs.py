"""Tests for versioned output directories and shared scratch space."""

from types import SimpleNamespace

import pytest

from tagferry import latest_version
from tagferry.runtime.scratch import CHECKPOINT_SETTING, new_scratch_path
from tagferry.sources.outputs import iter_finished_versions, publish
from tests.comparing import collect_sorted_rows


def make_stub_session(master: str, conf: dict) -> SimpleNamespace:
    """Return a minimal SparkSession stub for resolving scratch paths."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_only_finished_versions_are_visible(spark, output_dir):
    assert latest_version(spark, output_dir) is None
    with publish(spark, output_dir) as first:
        first.write_table("numbers", spark.range(1))
    with pytest.raises(KeyboardInterrupt), publish(spark, output_dir) as interrupted:
        interrupted.write_table("numbers", spark.range(2))
        raise KeyboardInterrupt
    assert collect_sorted_rows(latest_version(spark, output_dir).read("numbers")) == [
        (0,)
    ]

    with publish(spark, output_dir) as second:
        second.write_table("numbers", spark.range(3))
    assert list(iter_finished_versions(spark, output_dir)) == [second, first]
    assert [first.number, second.number] == [0, 1]


def test_scratch_paths_are_unique_and_under_shared_checkpoint_dir():
    cluster_session = make_stub_session("yarn", {CHECKPOINT_SETTING: "hdfs:///shared/"})
    scratch_paths = {new_scratch_path(cluster_session, "edges") for _ in range(2)}

    assert len(scratch_paths) == 2
    assert all(
        path.startswith("hdfs:///shared/tagferry/edges-") for path in scratch_paths
    )


def test_only_local_session_falls_back_to_temp_dir():
    assert new_scratch_path(make_stub_session("local[2]", {}), "edges").startswith(
        "file://"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_scratch_path(make_stub_session("yarn", {}), "edges")
