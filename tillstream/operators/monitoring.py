"""Pipeline monitoring: topic volume drops and gold table completeness."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.aggregates import sum_or_zero
from tillstream.functions.times import batch_label, parse_batch_label, to_micros
from tillstream.operators.dimensions import dimension_members
from tillstream.operators.envelopes import (
    message_count,
    route_transactions,
    route_user_events,
)
from tillstream.operators.facts import fact_transactions, fact_user_events
from tillstream.operators.sets import union_batches
from tillstream.schemas import (
    DIMENSIONS,
    FACT_TRANSACTIONS,
    FACT_USER_EVENTS,
    TRANSACTION_TOPIC,
    USER_TOPIC,
)


def topic_volume_drops(
    envelopes: DataFrame,
    lookback: int = 5,
    low_ratio: float = 0.5,
    batch_interval: timedelta = timedelta(minutes=3),
    until: datetime | None = None,
) -> DataFrame:
    """Compare each batch's message count per topic with ``usual``, the trailing average.

    A topic is ``silent`` if it has no messages and ``low`` if its count is below
    ``low_ratio * usual``, e.g. when a producer is down. A batch is expected every
    ``batch_interval``. If it is overdue by at least half an interval when the next batch lands, or
    at ``until``, it is reported as ``missing`` and excluded from the average. Each topic's window
    holds one row per batch, ordered by ``batch_id``.
    """
    topic_counts = [
        F.col("transaction_messages").alias(TRANSACTION_TOPIC),
        F.col("user_messages").alias(USER_TOPIC),
    ]
    topic_window = Window.partitionBy("topic").orderBy("batch_id")
    messages = F.col("messages")
    state = F.when(messages == 0, "silent").when(
        messages < low_ratio * F.col("usual"), "low"
    )
    landed_batches = (
        message_count(envelopes)
        .unpivot("batch_id", topic_counts, "topic", "messages")
        .withColumn(
            "usual", F.avg(messages).over(topic_window.rowsBetween(-lookback, -1))
        )
        .withColumn("state", state.otherwise("ok"))
    )
    batch_time = F.unix_micros(parse_batch_label(F.col("batch_id")))
    step = F.lit(to_micros(batch_interval)).cast("long")
    next_batch_time = F.coalesce(
        F.lead(batch_time).over(topic_window),
        F.unix_micros(F.lit(until).cast("timestamp")),
    )
    missing_batches = (
        landed_batches.withColumn(
            "usual", F.avg(messages).over(topic_window.rowsBetween(1 - lookback, 0))
        )
        .filter(batch_time.isNotNull())
        .withColumn("last_due", next_batch_time - to_micros(batch_interval / 2))
        .filter(F.col("last_due") >= batch_time + step)
        .withColumn("due", F.explode(F.sequence(batch_time + step, "last_due", step)))
        .withColumn("batch_id", batch_label(F.timestamp_micros("due")))
        .selectExpr("batch_id", "topic", "0 AS messages", "usual", "'missing' AS state")
    )
    return landed_batches.unionByName(missing_batches)


def expected_gold_rows(envelopes: DataFrame) -> DataFrame:
    """Return ``(table_name, batch_id, expected_rows)`` for a gold load of the given envelopes."""
    facts = {
        FACT_TRANSACTIONS: fact_transactions(route_transactions(envelopes), "batch_id"),
        FACT_USER_EVENTS: fact_user_events(route_user_events(envelopes), "batch_id"),
    }
    # Treat each fact table as an extra dimension with a null member, so all its rows are counted.
    members = union_batches(
        dimension_members(
            df.withColumn("_row", F.lit(None).cast("string")),
            {fact_table: "_row", **DIMENSIONS[fact_table]},
            "batch_id",
        )
        for fact_table, df in facts.items()
    )
    row_count = F.count_distinct("member") + F.count_if(F.col("member").isNull())
    return members.groupBy("table_name", "batch_id").agg(
        row_count.alias("expected_rows")
    )


def count_stored(df: DataFrame) -> DataFrame:
    """Count stored rows per table and batch, returning ``(table_name, batch_id, stored_rows)``."""
    return df.groupBy("table_name", "batch_id").agg(F.count("*").alias("stored_rows"))


def check_completeness(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare ``expected_rows`` with ``stored_rows`` and assign a ``state`` per table and batch."""
    expected_rows = F.col("expected_rows")
    stored_rows = F.col("stored_rows")
    state = (
        F.when(stored_rows == expected_rows, "complete")
        .when(stored_rows == 0, "missing")
        .when(stored_rows < expected_rows, "short")
        .otherwise("surplus")
    )
    return (
        union_batches([expected, stored])
        .groupBy("table_name", "batch_id")
        .agg(
            sum_or_zero(expected_rows).alias("expected_rows"),
            sum_or_zero(stored_rows).alias("stored_rows"),
        )
        .withColumn("state", state)
    )
