"""Data quality reports on rejected, dropped, duplicate, missing and late data upstream of gold."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.aggregates import sum_or_zero
from tillstream.functions.bits import bit_mask, word_index
from tillstream.functions.payloads import decode_json, is_json, is_object, decode_utf8
from tillstream.functions.times import (
    HOUR,
    batch_label,
    iso_timestamp,
    to_micros,
    utc_date,
)
from tillstream.operators import facts, joins
from tillstream.operators.envelopes import (
    is_known_topic,
    filter_without_pushdown,
    parse_topic_record,
)
from tillstream.operators.ranking import exact_percentiles
from tillstream.operators.sequences import with_time
from tillstream.operators.sets import union_batches
from tillstream.schemas import (
    FACT_TRANSACTIONS,
    FACT_USER_EVENTS,
    PAYLOAD_SCHEMAS,
    RECORD_ID_COLUMNS,
    TRANSACTION_TOPIC,
    USER_TOPIC,
)
from tillstream.session import measure

_MICROS_PER_SECOND = 1_000_000


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Return the messages dropped by routing, each with the first applicable ``reason``.

    Rejection is determined by the decoder itself, so no message is both decoded and rejected.
    """
    text = decode_utf8(F.col("value"))
    reason = (
        F.when(~is_known_topic(F.col("topic")), "unknown_topic")
        .when(F.col("value").isNull() | (F.length("value") == 0), "no_value")
        .when(text.isNull(), "bad_utf8")
        .when(~is_json(text), "bad_json")
        .when(~is_object(text), "not_object")
        .otherwise("wrong_type")
    )
    is_rejected = F.lit(True)
    for topic, schema in PAYLOAD_SCHEMAS.items():
        is_rejected &= F.when(
            F.col("topic") == topic, decode_json(F.col("value"), schema)
        ).isNull()
    return messages.withColumn("reason", filter_without_pushdown(is_rejected, reason))


def partition_offsets_report(messages: DataFrame) -> DataFrame:
    """Report the offset range, offset gaps and hottest key's message count per log partition.

    Gaps are detected without sorting. Offsets are packed into two 64-bit masks: one for observed
    offsets and one for their successors. An offset set only in the first starts a contiguous run.
    """
    partition_cols = ["topic", "partition_id"]
    offset = F.col("log_offset")
    empty_mask = F.lit(0).cast("long")
    masks = F.stack(
        F.lit(2),
        *(word_index(offset), bit_mask(offset), empty_mask),
        *(word_index(offset + 1), empty_mask, bit_mask(offset + 1)),
    )
    run_starts = F.bit_or("present").bitwiseAND(F.bitwise_not(F.bit_or("follows")))
    offset_ranges = (
        messages.select(
            *partition_cols, offset, masks.alias("word", "present", "follows")
        )
        .groupBy(*partition_cols, "word")
        .agg(
            F.bit_count(F.bit_or("present")).alias("offsets"),
            F.bit_count(run_starts).alias("runs"),
            F.min(offset).alias("lowest"),
            F.max(offset).alias("highest"),
        )
        .groupBy(*partition_cols)
        .agg(
            F.min("lowest").alias("first_offset"),
            (F.max("highest") + 1).alias("next_offset"),
            (F.sum("runs") - 1).alias("gaps"),
            (F.max("highest") + 1 - F.min("lowest") - F.sum("offsets")).alias(
                "missing_offsets"
            ),
        )
    )
    keyed_count = F.when(F.col("key").isNotNull(), F.col("count")).otherwise(0)
    volumes = (
        messages.groupBy(*partition_cols, "key")
        .count()
        .groupBy(*partition_cols)
        .agg(
            F.sum("count").alias("messages"),
            F.max(keyed_count).alias("hottest_key_messages"),
        )
    )
    return volumes.join(offset_ranges, partition_cols).select(
        *partition_cols,
        "messages",
        *offset_ranges.columns[len(partition_cols) :],
        "hottest_key_messages",
    )


def batch_reconciliation(envelopes: DataFrame) -> DataFrame:
    """Reconcile each batch's envelope counts with its fact rows, parsing every payload once."""
    decoded = envelopes.select(
        "batch_id",
        is_known_topic(F.col("topic")).alias("routed"),
        parse_topic_record(TRANSACTION_TOPIC).alias("order"),
        parse_topic_record(USER_TOPIC).alias("event"),
    ).select("*", "order.*")
    is_order = F.col("order").isNotNull()
    is_event = F.col("event").isNotNull()
    line_count = F.coalesce(F.array_size("products"), F.lit(0))
    valid_lines = F.expr(
        f"filter(products, product -> {facts.all_not_null(facts.LINE_FIELDS.values())})"
    )
    is_complete = F.expr(
        facts.all_not_null(f"event.{name}" for name in facts.EVENT_COLUMNS)
    )
    return decoded.groupBy("batch_id").agg(
        F.count("*").alias("envelopes"),
        F.count_if(~F.col("routed")).alias("other_topic"),
        F.count_if(F.col("routed") & ~is_order & ~is_event).alias("invalid"),
        F.count_if(is_order).alias("transactions"),
        F.count_if(is_event).alias("events"),
        F.count_if(is_order & (line_count == 0)).alias("without_lines"),
        F.sum(line_count).alias("lines"),
        sum_or_zero(F.array_size(valid_lines)).alias("kept_lines"),
        F.count_if(is_complete).alias("kept_events"),
    )


def batch_readiness(envelopes: DataFrame) -> DataFrame:
    """Return ``(batch_id, table_name, has_rows)``, flagging fact tables with rows to write."""
    readiness = batch_reconciliation(envelopes).select(
        "batch_id",
        (F.col("kept_lines") > 0).alias(FACT_TRANSACTIONS),
        (F.col("kept_events") > 0).alias(FACT_USER_EVENTS),
    )
    return readiness.unpivot("batch_id", None, "table_name", "has_rows")


def cleaning_loss_report(transactions: DataFrame, events: DataFrame) -> DataFrame:
    """Count the rows dropped by cleaning, per fact table and required column.

    ``only_null_rows`` counts rows where that column is the only missing required value.
    """
    line_items = facts.flatten_transactions(facts.explode_products(transactions))
    return _count_dropped_rows(
        line_items, FACT_TRANSACTIONS, facts.LINE_COLUMNS
    ).unionByName(_count_dropped_rows(events, FACT_USER_EVENTS, facts.EVENT_COLUMNS))


def duplicate_deliveries(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Report record IDs delivered more than once per topic, with their distinct payload counts."""
    return union_batches(
        _prefilter_duplicate_candidates(df, RECORD_ID_COLUMNS[topic])
        .groupBy(*PAYLOAD_SCHEMAS[topic].names)
        .agg(
            F.count("*").alias("copies"),
            F.min("landed_at").alias("first"),
            F.max("landed_at").alias("last"),
        )
        .groupBy(
            F.lit(topic).alias("source"),
            F.col(RECORD_ID_COLUMNS[topic]).alias("record_id"),
        )
        .agg(
            F.sum("copies").alias("deliveries"),
            F.count("*").alias("versions"),
            F.min("first").alias("first_landed_at"),
            F.max("last").alias("last_landed_at"),
        )
        .filter(F.col("deliveries") > 1)
        for topic, df in sources.items()
    )


def normalize_event_times(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return each record's parsed event time, its ISO wire format and its landing batch label."""
    return _union_deliveries(sources).select(
        "source",
        "record_id",
        "timestamp",
        F.col("time").alias("event_time"),
        iso_timestamp(F.col("time")).alias("wire_text"),
        batch_label(F.col("landed_at")).alias("batch_label"),
    )


def arrival_lag_report(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Report arrival lag in seconds per topic and UTC landing date. Lag over an hour is late."""
    lag = F.col("lag")
    lags = _union_deliveries(sources).select(
        "source",
        utc_date(F.col("landed_at")).alias("landed_date"),
        (F.unix_micros("landed_at") - F.unix_micros("time")).alias("lag"),
    )
    percentiles = {"median_lag": 50, "p99_lag": 99, "max_lag": 100}
    daily_stats = exact_percentiles(
        lags,
        ["source", "landed_date"],
        "lag",
        percentiles,
        bin_width=_MICROS_PER_SECOND,
        deliveries=F.count("*"),
        untimed=F.count_if(lag.isNull()),
        early=F.count_if(lag < 0),
        late=F.count_if(lag > to_micros(HOUR)),
    )
    return daily_stats.withColumns(
        {name: F.col(name) / _MICROS_PER_SECOND for name in percentiles}
    )


def _prefilter_duplicate_candidates(df: DataFrame, id_col: str) -> DataFrame:
    """If few IDs are duplicated, filter out the unique ones to avoid shuffling their wide rows."""
    hashed = facts.drop_null_rows(df, id_col).withColumn("id_hash", F.xxhash64(id_col))
    duplicate_hashes = (
        hashed.groupBy("id_hash").count().filter("count > 1").drop("count")
    )
    duplicate_hashes, metrics = measure(duplicate_hashes, rows=F.count("*"))
    if metrics["rows"] > joins.BROADCAST_ROWS:
        return hashed
    return hashed.join(F.broadcast(duplicate_hashes), "id_hash", "left_semi")


def _union_deliveries(sources: Mapping[str, DataFrame]) -> DataFrame:
    return with_time(
        union_batches(
            df.select(
                F.lit(topic).alias("source"),
                F.col(RECORD_ID_COLUMNS[topic]).alias("record_id"),
                "timestamp",
                "landed_at",
            )
            for topic, df in sources.items()
        )
    )


def _count_dropped_rows(
    candidates: DataFrame, table: str, required_cols: Sequence[str]
) -> DataFrame:
    null_count_expr = " + ".join(f"int({name} IS NULL)" for name in required_cols)
    stack_args = ", ".join(
        f"'{name}', count_if({name} IS NULL), count_if({name} IS NULL AND missing = 1)"
        for name in required_cols
    )
    counts = candidates.selectExpr("*", f"{null_count_expr} AS missing").selectExpr(
        "count(*) AS candidate_rows",
        "count_if(missing > 0) AS dropped_rows",
        f"stack({len(required_cols)}, {stack_args}) AS (column_name, null_rows, only_null_rows)",
    )
    return counts.selectExpr(
        f"'{table}' AS table_name", "column_name", "* EXCEPT (column_name)"
    )
