"""Dimension tables: distinct fact values, their arrival time ranges, and product name history."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.times import MINUTE, time_slot
from tillstream.operators.facts import drop_null_rows, explode_product_ids
from tillstream.operators.sequences import (
    running_last,
    running_min,
    filter_timed_events,
    total,
    with_running_aggregates,
)
from tillstream.operators.skew import find_hot_keys
from tillstream.session import materialize


def build_dimension(fact: DataFrame, column: str) -> DataFrame:
    """Return a fact column's distinct values. ``schemas.DIMENSIONS`` lists the six gold dimensions."""
    return fact.select(column).distinct()


def dimension_members(
    fact: DataFrame, dimensions: Mapping[str, str], *passthrough_cols: str
) -> DataFrame:
    """Unpivot each fact row to one ``(table_name, member)`` row per dimension, in a single pass."""
    columns = [F.col(column).alias(table) for table, column in dimensions.items()]
    return fact.unpivot(list(passthrough_cols), columns, "table_name", "member")


def member_arrival_ranges(fact: DataFrame, dimensions: Mapping[str, str]) -> DataFrame:
    """Return the first and last arrival time of each ``member`` of the given dimensions."""
    return (
        dimension_members(fact, dimensions, "landed_at")
        .groupBy("table_name", "member")
        .agg(
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )


def widest_spans(spans: DataFrame) -> DataFrame:
    """Merge a dimension's arrival time ranges from several loads into one range per member."""
    return spans.groupBy("member").agg(
        F.min("first_landed_at").alias("first_landed_at"),
        F.max("last_landed_at").alias("last_landed_at"),
    )


def product_name_history(transactions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 product dimension from line items, with a new version per name change.

    Timestamp ties resolve to the smallest name. The current version has a null ``valid_to``.
    """
    time = F.col("time")
    minute = time_slot(F.col("time"), MINUTE)
    keys = ["product_id"]
    product_keys = find_hot_keys(explode_product_ids(transactions), *keys)
    asc_bucket = product_keys.cut(minute)
    desc_bucket = product_keys.cut(-minute)
    name_records = (
        drop_null_rows(
            filter_timed_events(transactions).select(time, F.inline("products")),
            *keys,
            "product_name"
        )
        .transform(product_keys.gather)
        .groupBy(*keys, time)
        .agg(F.min("product_name").alias("product_name"))
    )
    name_record = F.struct(time, "product_name")
    name_changes = (
        with_running_aggregates(
            name_records, keys, asc_bucket, [time], previous=running_last(name_record)
        )
        .filter(~F.col("previous.product_name").eqNullSafe(F.col("product_name")))
        .drop("previous")
    )
    if product_keys.hot:
        name_changes = materialize(name_changes)
    versions = with_running_aggregates(
        name_changes, keys, asc_bucket, [time], earlier=total(F.lit(1))
    )
    return with_running_aggregates(
        versions, keys, desc_bucket, [time.desc()], valid_to=running_min(time)
    ).select(
        "product_id",
        (F.col("earlier") + 1).cast("int").alias("version"),
        "product_name",
        time.alias("valid_from"),
        "valid_to",
    )
