"""Write user event batches with schema drift, and read them back as one table."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillstream.operators.envelopes import drop_malformed
from tillstream.operators.facts import EVENT_COLUMNS, clean_user_events
from tillstream.schemas import USER_TOPIC
from tillstream.session import cached, measure, run_concurrently
from tillstream.sources.parquet import read_parquet_recursive, overwrite_partitions

OPTIONAL_FIELDS = ("search_query", "product_id", "app_version")


def write_batches(
    envelopes: DataFrame, folder: str, optional_fields: Sequence[str] = OPTIONAL_FIELDS
) -> None:
    """Write each batch's complete user events, omitting optional fields that are all null in it.

    Batches with the same columns are written together, so there is one write per distinct schema
    rather than per batch. Writing a batch again overwrites it.
    """
    payloads = envelopes.filter(F.col("topic") == USER_TOPIC).select("batch_id", "data")
    events = clean_user_events(
        drop_malformed(payloads, _string_schema(*EVENT_COLUMNS, *optional_fields))
    )
    populated_fields = F.array_compact(
        F.array(*[F.when(F.count(name) > 0, name) for name in optional_fields])
    )
    with cached(events):
        layouts, metrics = measure(
            events.groupBy("batch_id").agg(populated_fields.alias("layout")),
            layouts=F.collect_set("layout"),
        )
        writes = [
            partial(_write_layout, events, layouts, layout, folder)
            for layout in metrics["layouts"]
        ]
        run_concurrently(envelopes.sparkSession, writes)


def read_batches(
    spark: SparkSession, folder: str, optional_fields: Sequence[str] = OPTIONAL_FIELDS
) -> DataFrame:
    """Read all batches in one scan, resolving columns by name. Missing columns are null."""
    return read_parquet_recursive(
        spark, _string_schema("batch_id", *EVENT_COLUMNS, *optional_fields), folder
    )


def _write_layout(
    events: DataFrame, layouts: DataFrame, layout: list[str], folder: str
) -> None:
    rows = events.join(
        layouts.filter(F.col("layout") == F.lit(layout)), "batch_id", "left_semi"
    )
    output = rows.selectExpr("batch_id", *EVENT_COLUMNS, *layout, "batch_id AS batch")
    overwrite_partitions(output, folder, "batch")


def _string_schema(*names: str) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])
