"""Compact the transaction fact table from many small batches into a few files per event date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from tillstream.functions.times import parse_timestamp, utc_date
from tillstream.schemas import FACT_TRANSACTIONS, FACTS
from tillstream.sources import folders
from tillstream.sources.gold import read_gold_transactions
from tillstream.sources.parquet import (
    overwrite_partitions,
    tombstone_partitions,
    exclude_tombstoned_files,
)

_LINE_SCHEMA = FACTS[FACT_TRANSACTIONS]
_DATED_LINE_SCHEMA = StructType([*_LINE_SCHEMA, StructField("event_date", DateType())])


def compact_transactions(spark: SparkSession, gold: str, target: str) -> None:
    """Sync ``target`` to exactly the line items in gold, partitioned by UTC ``event_date``.

    Late-arriving rows go to their event date, and rows without a valid timestamp to the null
    partition. Later runs compare row counts and checksums and overwrite only the partitions that
    differ, which also repairs an interrupted run. Gold is not modified.
    """
    lines = read_gold_transactions(spark, gold).withColumn(
        "event_date", utc_date(parse_timestamp(F.col("timestamp")))
    )
    if folders.exists(spark, target):
        expected = _checksums(lines)
        actual = _checksums(read_compacted(spark, target))
        removed_dates = actual.keys() - expected.keys()
        tombstone_partitions(
            spark,
            target,
            [
                folders.get_partition_path(target, "event_date", d)
                for d in removed_dates
            ],
        )
        stale_dates = [day for day in expected if expected[day] != actual.get(day)]
        day = F.col("event_date")
        lines = lines.filter(
            day.isin(stale_dates) | (day.isNull() & F.lit(None in stale_dates))
        )
    overwrite_partitions(lines, target, "event_date")


def read_compacted(spark: SparkSession, path: str) -> DataFrame:
    """Read the compacted line items. Filtering on ``event_date`` enables partition pruning."""
    return exclude_tombstoned_files(
        spark.read.schema(_DATED_LINE_SCHEMA).parquet(path), path
    )


def totals_by_date(lines: DataFrame) -> DataFrame:
    """Compute daily control totals to reconcile compacted line items with the source fact table."""
    return lines.groupBy("event_date").agg(
        F.count("*").alias("lines"),
        F.count_distinct("transaction_id").alias("transactions"),
        F.sum("quantity").alias("units"),
        F.sum("total").alias("line_total"),
    )


def _checksums(lines: DataFrame) -> dict[date | None, list]:
    checksum = F.sum(F.xxhash64(*_LINE_SCHEMA.names).cast("decimal(38, 0)"))
    daily_stats = lines.groupBy("event_date").agg(F.count("*"), checksum).collect()
    return {day: stats for day, *stats in daily_stats}
