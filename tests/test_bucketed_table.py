"""Tests for bucketed table upserts and the merge jobs built on them."""

import random
import shutil
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from tests import awkward
from tests.support import (
    assert_results_equal,
    append_raw_tables,
    make_events_df,
    make_orders_df,
    sorted_rows,
    run_sql,
)
from tillstream.jobs import merges
from tillstream.plans.sql import load_statements
from tillstream.session import settings
from tillstream.sources.bucketed_table import (
    NUM_BUCKETS_CONF_KEY,
    BucketedTable,
    merge_by_max,
    list_obsolete_paths,
)


def make_stock_table(spark, path):
    merge_latest = merge_by_max(["key"], "step")
    schema = "key bigint, step int, units int"
    is_live = F.col("units") > 0
    return BucketedTable(
        spark, str(path), schema, merge_latest, bucket_by=["key"], live=is_live
    )


def changes(spark, keys: range, step: int, units: int):
    keys_df = spark.range(keys.start, keys.stop, numPartitions=1).toDF("key")
    return keys_df.withColumns({"step": F.lit(step), "units": F.lit(units)})


def test_reads_latest_values_across_commits_and_version_cleanup(spark, tmp_path):
    table, expected, rng = make_stock_table(spark, tmp_path), {}, random.Random(1)
    for step in range(20):
        start_key = rng.randrange(8)
        units = rng.randrange(3)
        table.commit(changes(spark, range(start_key, start_key + 3), step, units))
        expected |= dict.fromkeys(range(start_key, start_key + 3), units)
        assert dict(sorted_rows(table.read().drop("step"))) == {
            k: v for k, v in expected.items() if v
        }
        for path in map(Path, list_obsolete_paths(spark, str(tmp_path))):
            shutil.rmtree(path) if path.is_dir() else path.unlink()
        assert len(list(tmp_path.glob("manifest-*"))) <= 2


def test_large_table_stores_one_row_per_key_and_rewrites_only_affected_buckets(
    spark, tmp_path
):
    merge_latest = merge_by_max(["key"], "step")
    schema = "key bigint, step int, units int, padding string"
    is_live = F.col("units") > 0
    table = BucketedTable(
        spark, str(tmp_path), schema, merge_latest, bucket_by=["key"], live=is_live
    )
    with settings(spark, {NUM_BUCKETS_CONF_KEY: "16"}):
        padding = F.sha2(F.col("key").cast("string"), 512)
        table.commit(
            changes(spark, range(200_000), 0, 1).withColumn("padding", padding)
        )
    assert sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) > 16 << 20

    initial_dirs = set(table.current_folders())
    table.commit(
        changes(spark, range(1), 1, 0).union(changes(spark, range(1, 2), 1, 7))
    )
    assert len(initial_dirs) == 16
    assert len(initial_dirs - set(table.current_folders())) <= 2
    stored_df = spark.read.parquet(*table.current_folders())
    assert stored_df.count() == 200_000 - 1
    assert sorted_rows(stored_df.filter("key < 3").drop("padding")) == [
        (1, 1, 7),
        (2, 0, 1),
    ]


def test_failed_commit_preserves_previous_version(spark, tmp_path):
    table = make_stock_table(spark, tmp_path)
    table.commit(changes(spark, range(1), 0, 5))
    with pytest.raises(PySparkException):
        table.commit(
            changes(spark, range(9), 1, 6).withColumn("units", F.raise_error("stopped"))
        )
    assert (table.version(), sorted_rows(table.read())) == (0, [(0, 0, 5)])
    table.commit(changes(spark, range(1), 1, 6))
    assert (table.version(), sorted_rows(table.read())) == (1, [(0, 1, 6)])


def test_replaying_latest_version_is_idempotent(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path), "id bigint")
    for version in (0, 1, 1):
        table.commit(spark.range(1), version)
    assert sorted_rows(table.read()) == [(0,), (0,)]
    with pytest.raises(ValueError, match="cannot go back"):
        table.commit(spark.range(1), 0)


def test_read_raises_on_missing_data_directory(spark, tmp_path):
    table = make_stock_table(spark, tmp_path)
    table.commit(changes(spark, range(20), 0, 1))
    shutil.rmtree(table.current_folders()[0])
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        table.read()


def test_merges_are_order_independent_and_idempotent(spark, tmp_path):
    tables = awkward.generate_raw_tables(seed=2)
    for batch_index in (2, 0, 2, 1):
        orders_df = make_orders_df(spark, *tables["transaction_events"][batch_index::3])
        merges.upsert_transaction_status(orders_df, f"{tmp_path}/status")
        merges.merge_dimensions(
            orders_df,
            make_events_df(spark, *tables["user_events"][batch_index::3]),
            str(tmp_path),
        )

    data_dir = append_raw_tables(tmp_path / "data", **tables)
    statements = load_statements()
    status_df = merges.status_table(spark, f"{tmp_path}/status").read()
    assert ("total", "decimal(18,2)") in status_df.dtypes
    actual_df = status_df.withColumn("total", F.col("total").cast("double"))
    assert_results_equal(
        actual_df, run_sql(data_dir, statements["upsert_transaction_status"])
    )
    dimensions_df = merges.read_dimensions(spark, str(tmp_path))
    assert_results_equal(
        dimensions_df, run_sql(data_dir, statements["merge_dimensions"])
    )
