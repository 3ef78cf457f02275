"""Tests for event deduplication in a single balanced shuffle. The malformed text is synthetic."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.support import (
    append_raw_tables,
    event,
    make_events_df,
    message,
    sorted_rows,
    iso_timestamp_at,
)
from tillstream.operators.skew import repartition_and_deduplicate
from tillstream.session import settings
from tillstream.sources.bucketed_table import NUM_BUCKETS_CONF_KEY
from tillstream.sources.tables import stream_table, get_table_path
from tillstream.sources.topics import ParquetLog
from tillstream.streaming.dedup import DistinctUserEvents


@pytest.fixture
def job(spark, tmp_path):
    return DistinctUserEvents(spark, f"{tmp_path}/job")


@pytest.fixture
def catch_up(spark, tmp_path, job):
    def process_events(*new_events):
        data_dir = append_raw_tables(tmp_path, user_events=new_events)
        return sorted_rows(job.catch_up(stream_table(spark, data_dir, "user_events")))

    return process_events


def test_backlog_requires_one_shuffle_and_one_sort(catch_up, monkeypatch, capsys):
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain()
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    assert len(catch_up(event(), event(), event("e2"))) == 2
    plan = capsys.readouterr().out
    assert (plan.count("- Exchange "), plan.count("- Sort ")) == (1, 1)


def test_keeps_distinct_edge_case_events_and_deduplicates_across_batches(
    spark, catch_up
):
    edge_case_events = [
        event(),
        event(user_id="u2"),
        event(page=None, device="home"),
        event(page="home", device=None),
        *(event(event_id) for event_id in (None, "", "E1", "e1 ")),
        *(
            event(timestamp=ts)
            for ts in (
                None,
                "",
                "noon",
                iso_timestamp_at(days=-30_000),
                iso_timestamp_at(days=9),
            )
        ),
        {"landed_at": event()["landed_at"]},
    ]
    expected = sorted_rows(make_events_df(spark, *edge_case_events).drop("landed_at"))
    with settings(spark, {NUM_BUCKETS_CONF_KEY: "4"}):
        assert catch_up(*edge_case_events, *edge_case_events) == expected
        assert catch_up(*edge_case_events) == expected


def test_strings_differing_only_in_invalid_utf8_bytes_remain_distinct(spark, job):
    invalid_pages = F.explode(
        F.array(*[F.lit(page) for page in (b"\xfe", b"\xff", b"\xff")])
    )
    batch_df = make_events_df(spark, event()).withColumn("page", invalid_pages)
    job.absorb(
        job.prepare(batch_df.withColumn("page", F.col("page").cast("string"))), 0
    )
    assert sorted_rows(job.read().select(F.hex("page"))) == [("FE",), ("FF",)]


def test_log_messages_are_read_once(tmp_path, job):
    data_dir = append_raw_tables(
        tmp_path, topic_messages=[message(offset, event()) for offset in range(3)]
    )
    query = job.follow(ParquetLog(get_table_path(data_dir, "topic_messages")))
    query.awaitTermination()
    assert (query.lastProgress.numInputRows, job.read().count()) == (3, 1)


@pytest.mark.parametrize(
    "key, day, distinct",
    [
        ("id DIV 2", "key % 10", 200_000),
        ("id DIV 2", "bigint(NULL)", 200_000),
        ("if(id % 2 = 0, id, NULL)", "key % 10", 200_001),
    ],
    ids=["even days", "one day", "a flood"],
)
def test_partitions_are_balanced_and_groups_span_few_partitions(
    spark, key, day, distinct
):
    input_df = spark.range(400_000).selectExpr(f"{key} AS key", f"{day} AS day")
    deduplicated_df = repartition_and_deduplicate(input_df, ["key"], ["day"])
    partition_day_counts = (
        deduplicated_df.groupBy(F.spark_partition_id().alias("task"), "day")
        .count()
        .toPandas()
    )
    partition_sizes = partition_day_counts.groupby("task")["count"].sum()
    assert partition_sizes.sum() == distinct
    assert partition_sizes.max() < 400_000 / int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    assert len(partition_day_counts) < len(partition_sizes) + 10


def test_heavily_duplicated_rows_are_aggregated_before_shuffle(spark, capsys):
    duplicates_df = spark.range(100_000).selectExpr("id % 2 AS key", "id % 2 AS day")
    repartition_and_deduplicate(duplicates_df, ["key"], ["day"]).explain()
    assert "HashAggregate" in capsys.readouterr().out.split("- Exchange ")[-1]
