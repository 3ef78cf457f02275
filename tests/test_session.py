"""Tests for scratch and checkpoint locations and for running independent actions concurrently."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tillstream.session import (
    measure,
    run_concurrently,
    scratch_folder,
    get_checkpoint_dir,
)


def mock_cluster_session(**conf):
    """Return a mock SparkSession for a cluster with remote executors."""
    spark_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_cluster_uses_shared_checkpoint_dir_without_local_fallback():
    configured_session = mock_cluster_session(
        **{"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert scratch_folder(configured_session, "gold").startswith("hdfs:///shared/gold-")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_cluster_session())


def test_measure_writes_reliable_checkpoint(spark):
    get_checkpoint_dir(spark)
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    existing_paths = set(checkpoint_dir.iterdir())
    df, metrics = measure(spark.range(10), rows=F.count("*"), last=F.max("id"))
    assert (df.count(), metrics) == (10, {"rows": 10, "last": 9})
    assert set(checkpoint_dir.iterdir()) - existing_paths


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]
