"""Tests for shared storage, runtime helpers and the CLI."""

import os
import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

import riskweave
from riskweave import runtime
from riskweave.cli import main
from riskweave.runtime import map_concurrently, get_shared_folder
from riskweave.sources.location import Location
from riskweave.sources.warehouse import Warehouse


def make_fake_session(master, conf):
    """Return a fake SparkSession and a list recording the checkpoint directories set on it."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master, getCheckpointDir=str, setCheckpointDir=checkpoint_dirs.append
    )
    return SimpleNamespace(sparkContext=context, conf=conf), checkpoint_dirs


def test_uses_configured_checkpoint_dir():
    session, checkpoint_dirs = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert [str(get_shared_folder(session))] == checkpoint_dirs == ["hdfs:///shared"]


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_without_checkpoint_dir_raises(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_session(master, {})[0])


def test_shuffle_partitions_scale_with_input_unless_configured(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(runtime, "INPUT_BYTES_PER_SHUFFLE_PARTITION", 10)
    (tmp_path / "table").write_bytes(bytes(5000))
    session = spark.newSession()
    session.conf.unset(runtime.SHUFFLE_SETTING)
    runtime.size_shuffles(session, Location(session, tmp_path))
    assert session.conf.get(runtime.SHUFFLE_SETTING) == "500"
    session.conf.set(runtime.SHUFFLE_SETTING, "3")
    runtime.size_shuffles(session, Location(session, tmp_path))
    assert session.conf.get(runtime.SHUFFLE_SETTING) == "3"


def test_map_concurrently_preserves_order_and_propagates_errors(spark):
    assert map_concurrently(
        spark, lambda size: spark.range(size).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda size: 1 / size, [1, 0])


def test_cli_help_runs_from_another_directory(tmp_path):
    environment = os.environ | {"PYTHONPATH": str(Path(riskweave.__file__).parents[1])}
    command = [sys.executable, "-m", "riskweave", "--help"]
    assert b"refresh" in subprocess.check_output(command, cwd=tmp_path, env=environment)


def test_commands_share_one_warehouse(spark, small_dir, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "store")
    late_dir = tmp_path / "late"
    late_dir.mkdir()
    bureau_balance = pq.read_table(f"{small_dir}/bureau_balance.parquet")
    pq.write_table(bureau_balance, late_dir / "bureau_balance.parquet")

    def run_cli(*args):
        main([*map(str, args), "--warehouse", str(warehouse.root), "--data", small_dir])

    def sum_months_tracked():
        return (
            warehouse.read("master_train_all")
            .groupBy()
            .sum("bb_total_months_tracked")
            .first()[0]
        )

    run_cli("master")
    months_before = sum_months_tracked()
    run_cli("refresh", late_dir, "--id", "sent-again")
    assert sum_months_tracked() == 2 * months_before

    run_cli("stream", "bureau-status", late_dir)
    assert warehouse.read("bureau_status").count() == len(
        bureau_balance["sk_id_bureau"].unique()
    )
