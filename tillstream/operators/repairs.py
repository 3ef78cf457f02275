"""Repair rejected messages when the fix is lossless and unambiguous."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.payloads import decode_json, decode_utf8
from tillstream.operators.envelopes import filter_without_pushdown
from tillstream.schemas import PAYLOAD_SCHEMAS, TRANSACTION_TOPIC

_BYTE_ORDER_MARK = r"\A\uFEFF"

# Matches an integer quantity that is quoted or has a zero fractional part, such as "3" or 2.0.
_INTEGER_QUANTITY_PATTERN = (
    r'([{,]\s*"quantity"\s*:\s*)("?)(-?\d+)(?:\.0+)?\2(?=\s*[,}])'
)


def repair_messages(rejected: DataFrame) -> DataFrame:
    """Return the rejected messages that decode after repair, with ``new_topic`` and ``new_value``.

    Repairs are limited to trimming and lowercasing the topic, stripping a byte order mark, and
    rewriting whole-number transaction quantities as integers. Messages with invalid UTF-8 or an
    unparseable amount or quantity are dropped.
    """
    topic = F.lower(F.trim("topic"))
    text = F.regexp_replace(decode_utf8(F.col("value")), _BYTE_ORDER_MARK, "")
    transaction_text = F.regexp_replace(text, _INTEGER_QUANTITY_PATTERN, "$1$3")
    repaired_value = (
        F.when(topic == TRANSACTION_TOPIC, transaction_text)
        .otherwise(text)
        .cast("binary")
    )

    is_decodable = F.lit(False)
    for topic_name, schema in PAYLOAD_SCHEMAS.items():
        is_decodable |= (F.col("new_topic") == topic_name) & decode_json(
            F.col("_mended"), schema
        ).isNotNull()
    return (
        rejected.withColumns({"new_topic": topic, "_mended": repaired_value})
        .withColumn(
            "new_value", filter_without_pushdown(is_decodable, F.col("_mended"))
        )
        .drop("_mended")
    )
