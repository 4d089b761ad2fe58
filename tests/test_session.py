"""Tests for Spark session configuration and concurrent job execution."""

import time

import pytest

from vacantia import session
from vacantia.sources import scratch

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def test_shuffle_partitions_scale_with_input_size_unless_set_by_user(spark, configure):
    def get_tuned_partition_count(input_bytes: int) -> int:
        session.tune_shuffle_partitions(spark, input_bytes)
        num_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))
        spark.conf.unset(SHUFFLE_PARTITIONS_KEY)
        return num_partitions

    configure({SHUFFLE_PARTITIONS_KEY: "3"})
    assert get_tuned_partition_count(1 << 40) == 3
    assert get_tuned_partition_count(1 << 40) == 16_384
    assert get_tuned_partition_count(1 << 50) == session.MAX_SHUFFLE_PARTITIONS
    assert get_tuned_partition_count(0) == spark.sparkContext.defaultParallelism


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    completed_jobs = []

    def run_slow_job() -> None:
        time.sleep(0.2)
        completed_jobs.append("slow")

    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(spark, lambda: 1 / 0, run_slow_job)
    assert completed_jobs == ["slow"]


def test_scratch_path_requires_shared_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(
        type(spark.conf), "get", lambda conf, key, default=None: default
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_path(spark, "anything")
