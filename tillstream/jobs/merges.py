"""Merge incremental loads into the dimension, transaction status and user sketch tables.

Each merge is atomic. Dimension and transaction status merges are also idempotent and independent of
load order.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.operators.dimensions import member_arrival_ranges, widest_spans
from tillstream.operators.facts import fact_transactions, fact_user_events
from tillstream.operators.ledger import current_versions, transaction_versions
from tillstream.operators.sets import union_batches
from tillstream.operators.sketches import daily_user_sketches, merge_user_sketches
from tillstream.schemas import DIMENSIONS, FACT_TRANSACTIONS, FACT_USER_EVENTS
from tillstream.session import materialize, run_concurrently
from tillstream.sources.bucketed_table import BucketedTable


def dimension_tables(spark: SparkSession, base_path: str) -> dict[str, BucketedTable]:
    """Return the six cumulative dimensions: one row per member with its first and last arrival."""
    schema = "member string, first_landed_at timestamp, last_landed_at timestamp"
    return {
        name: BucketedTable(
            spark, f"{base_path}/{name}", schema, widest_spans, bucket_by=["member"]
        )
        for tables in DIMENSIONS.values()
        for name in tables
    }


def merge_dimensions(
    transactions: DataFrame, events: DataFrame, base_path: str
) -> None:
    """Upsert a load's members into the six dimensions, extending existing arrival ranges."""
    spark = transactions.sparkSession
    facts = {
        FACT_TRANSACTIONS: fact_transactions(transactions, "landed_at"),
        FACT_USER_EVENTS: fact_user_events(events, "landed_at"),
    }
    arrival_ranges = materialize(
        union_batches(member_arrival_ranges(facts[f], DIMENSIONS[f]) for f in facts)
    )
    commits = [
        partial(table.commit, arrival_ranges.filter(F.col("table_name") == name))
        for name, table in dimension_tables(spark, base_path).items()
    ]
    run_concurrently(spark, commits)


def read_dimensions(spark: SparkSession, base_path: str) -> DataFrame:
    """Read the members of all six dimensions, each tagged with its ``table_name``."""
    return union_batches(
        table.read().select(F.lit(name).alias("table_name"), "*")
        for name, table in dimension_tables(spark, base_path).items()
    )


def status_table(spark: SparkSession, path: str) -> BucketedTable:
    """Return the table that stores the current version of each transaction."""
    schema = """transaction_id string, status string, user_id string, total decimal(18, 2),
        event_time timestamp, landed_at timestamp"""
    return BucketedTable(
        spark, path, schema, current_versions, bucket_by=["transaction_id"]
    )


def upsert_transaction_status(transactions: DataFrame, path: str) -> None:
    """Upsert a load's transactions. An older version never overwrites a newer one."""
    latest_versions = current_versions(transaction_versions(transactions))
    status_table(transactions.sparkSession, path).commit(latest_versions)


def user_sketch_table(spark: SparkSession, path: str) -> BucketedTable:
    """Return the table of bounded-size daily summaries: event count and distinct-user sketch."""
    schema = "day date, events bigint, sketch binary"
    return BucketedTable(spark, path, schema, merge_user_sketches)


def add_user_sketches(
    events: DataFrame, path: str, load_number: int | None = None
) -> None:
    """Merge events into the daily summaries. Pass ``load_number`` to make retries idempotent."""
    user_sketch_table(events.sparkSession, path).commit(
        daily_user_sketches(events), load_number
    )
