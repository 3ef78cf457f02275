"""Convert records to messages and messages to envelopes, and parse both into typed records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from tillstream.functions.payloads import parse_records, encode_json, is_json
from tillstream.schemas import (
    PAYLOAD_SCHEMAS,
    TRANSACTION,
    TRANSACTION_TOPIC,
    USER_EVENT,
    USER_TOPIC,
)

# Field prefixes of the JSON lines written by the ingest job: {"Topic":<name>,"Data":<payload>}
_TOPIC_PREFIX = '{"Topic":'
_DATA_PREFIX = ',"Data":'


def to_messages(records: DataFrame, schema: StructType, topic: str) -> DataFrame:
    """Serialize the payload columns to ``(topic, key, value)`` messages keyed by ``user_id``."""
    message = encode_json(F.struct(*schema.names), F.col("user_id"), topic)
    return records.select(message.alias("message")).select("message.*")


def wrap_envelope(messages: DataFrame) -> DataFrame:
    """Return ``(topic, data)`` for each message containing one UTF-8 JSON value of any type."""
    text = F.col("value").cast("string")
    is_valid = F.is_valid_utf8(text) & is_json(text)
    return messages.select(
        "topic", filter_without_pushdown(is_valid, text).alias("data")
    )


def filter_without_pushdown(predicate: Column, value: Column) -> Column:
    """Return a generator column that yields ``value`` and drops rows that fail ``predicate``.

    Use this for expensive predicates. A regular filter would be pushed down into the scan and run
    on only the few cores that read a small table.
    """
    return F.explode(F.when(predicate, F.array(value)))


def format_envelope_line(topic: Column, data: Column) -> Column:
    """Format an envelope as a single JSON line without re-serializing the payload.

    Raw line breaks in valid JSON can only be whitespace, so replacing them with spaces is safe.
    """
    quoted_topic = F.btrim(F.to_json(F.array(topic)), F.lit("[]"))
    for line_break in "\r\n":
        data = F.replace(data, F.lit(line_break), F.lit(" "))
    return F.concat(
        F.lit(_TOPIC_PREFIX), quoted_topic, F.lit(_DATA_PREFIX), data, F.lit("}")
    )


def parse_envelope_lines(lines: DataFrame) -> DataFrame:
    """Parse ``(batch_id, value)`` lines into ``(batch_id, topic, data)`` envelopes.

    Inverse of :func:`format_envelope_line`. The payload was validated at ingestion, so it is
    extracted as a substring without being parsed.
    """
    header = F.substring_index("value", _DATA_PREFIX, 1)
    topic = F.get_json_object(F.concat(header, F.lit("}")), "$.Topic")
    start = F.octet_length(header) + len(_DATA_PREFIX) + 1
    data = F.substr(
        F.col("value").cast("binary"), start, F.octet_length("value") - start
    )
    return lines.select(
        "batch_id", topic.alias("topic"), data.cast("string").alias("data")
    )


def drop_malformed(
    df: DataFrame, schema: StructType, payload: str = "data"
) -> DataFrame:
    """Expand a string or binary payload into its fields, dropping rows that violate the schema."""
    other_cols = [name for name in df.columns if name != payload]
    text = F.col(payload).cast("string")
    if df.schema[payload].dataType == BinaryType():
        df = df.filter(F.is_valid_utf8(text))
    return df.select(*other_cols, F.inline(parse_records(text, schema)))


def route_transactions(df: DataFrame, payload: str = "data") -> DataFrame:
    """Parse valid transactions from envelopes, or from messages with ``payload="value"``."""
    return drop_malformed(
        df.filter(F.col("topic") == TRANSACTION_TOPIC), TRANSACTION, payload
    )


def route_user_events(df: DataFrame, payload: str = "data") -> DataFrame:
    """Parse valid user events from envelopes, or from messages with ``payload="value"``."""
    return drop_malformed(df.filter(F.col("topic") == USER_TOPIC), USER_EVENT, payload)


def parse_topic_record(topic: str) -> Column:
    """Parse an envelope into a typed record, or null if it is invalid or from another topic.

    Selecting one such column per topic routes both topics in a single pass.
    """
    records = parse_records(F.col("data"), PAYLOAD_SCHEMAS[topic])
    return F.when(F.col("topic") == topic, F.get(records, 0))


def with_text_fields(envelopes: DataFrame, *field_names: str) -> DataFrame:
    """Add top-level payload fields as unvalidated strings; null for non-object payloads."""
    return envelopes.select("*", F.json_tuple("data", *field_names).alias(*field_names))


def message_count(envelopes: DataFrame) -> DataFrame:
    """Count each batch's messages, in total and per topic, including invalid ones."""
    topic = F.col("topic")
    return envelopes.groupBy("batch_id").agg(
        F.count("*").alias("messages"),
        F.count_if(topic == TRANSACTION_TOPIC).alias("transaction_messages"),
        F.count_if(topic == USER_TOPIC).alias("user_messages"),
        F.count_if(~is_known_topic(topic)).alias("other_messages"),
    )


def is_known_topic(topic: Column) -> Column:
    """Return whether a topic exactly matches one of the two gold source topics. Never null."""
    return topic.isNotNull() & topic.isin(TRANSACTION_TOPIC, USER_TOPIC)
