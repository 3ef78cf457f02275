"""Names and Spark schemas for each pipeline stage: message, envelope, event, fact and dimension."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TRANSACTION_TOPIC = "transaction_events"
USER_TOPIC = "user_events"

# Money is decimal throughout, so that sums are exact and do not depend on partitioning.
PRICE = DecimalType(12, 2)
AMOUNT = DecimalType(18, 2)
AMOUNT_SUM = DecimalType(38, 2)


def _make_fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


def _string_fields(*names: str) -> list[StructField]:
    return _make_fields(StringType(), *names)


ADDRESS = StructType(_string_fields("street", "city", "state", "zip_code", "country"))

PRODUCT = StructType(
    _string_fields("product_id", "product_name", "category")
    + _make_fields(LongType(), "quantity")
    + _make_fields(PRICE, "unit_price")
)

TRANSACTION = StructType(
    _string_fields("transaction_id", "user_id", "transaction_type", "timestamp")
    + _string_fields("status", "payment_method", "currency")
    + _make_fields(ArrayType(PRODUCT), "products")
    + _make_fields(AMOUNT, "subtotal", "tax", "total")
    + _make_fields(ADDRESS, "billing_address", "shipping_address")
    + _string_fields("original_transaction_id")
)

# The producer sends the cart quantity as text, so every field of this payload is a string.
USER_EVENT = StructType(
    _string_fields("event_id", "user_id", "session_id", "event_type", "timestamp")
    + _string_fields("page", "device", "browser", "ip_address", "country", "city")
    + _string_fields("search_query", "element_id", "product_id", "quantity")
)

PAYLOAD_SCHEMAS = {TRANSACTION_TOPIC: TRANSACTION, USER_TOPIC: USER_EVENT}
RECORD_ID_COLUMNS = {TRANSACTION_TOPIC: "transaction_id", USER_TOPIC: "event_id"}

MESSAGE = StructType(
    _string_fields("topic")
    + _make_fields(LongType(), "partition_id", "log_offset")
    + _make_fields(TimestampType(), "broker_time")
    + _make_fields(BinaryType(), "key", "value")
)

# An envelope as stored in a landing file. Data remains a JSON string until it has been routed.
STORED_ENVELOPE = StructType(_string_fields("Topic", "Data"))

# An envelope as a row: its landing batch, its topic and its payload as a JSON string.
ENVELOPE = StructType(_string_fields("batch_id", "topic", "data"))

LANDING_FILE = StructType(
    _string_fields("file_path")
    + _make_fields(TimestampType(), "modified_at")
    + _string_fields("content")
)

FACT_TRANSACTIONS = "fact_transactions"
FACT_USER_EVENTS = "fact_user_events"

FACTS = {
    FACT_TRANSACTIONS: StructType(
        _string_fields(
            "transaction_id",
            "user_id",
            "product_name",
            "country",
            "currency",
            "payment_method",
        )
        + _make_fields(LongType(), "quantity")
        + _make_fields(PRICE, "unit_price")
        + _make_fields(AMOUNT, "total")
        + _string_fields("transaction_type", "timestamp")
    ),
    FACT_USER_EVENTS: StructType(
        _string_fields("user_id", "event_type", "browser", "device", "session_id")
    ),
}

# Maps each fact table to the dimension tables derived from it and their source columns.
DIMENSIONS = {
    FACT_TRANSACTIONS: {
        "dim_products": "product_name",
        "dim_country": "country",
        "dim_currency": "currency",
        "dim_payment_method": "payment_method",
    },
    FACT_USER_EVENTS: {"dim_users": "user_id", "dim_browser": "browser"},
}


def with_double_money_columns(schema: StructType) -> StructType:
    """Replace decimals with doubles in a flat schema, matching what legacy loaders wrote."""
    money_cols = {
        field.name for field in schema if isinstance(field.dataType, DecimalType)
    }
    return StructType(
        [
            StructField(f.name, DoubleType()) if f.name in money_cols else f
            for f in schema
        ]
    )


_BATCH_ID_FIELDS = _string_fields("batch_id")
_LANDED_AT_FIELDS = _make_fields(TimestampType(), "landed_at")

RAW_TABLES = {
    TRANSACTION_TOPIC: StructType(TRANSACTION.fields + _LANDED_AT_FIELDS),
    USER_TOPIC: StructType(USER_EVENT.fields + _LANDED_AT_FIELDS),
    "topic_messages": MESSAGE,
    "landing_envelopes": ENVELOPE,
    "landing_files": LANDING_FILE,
    # An archived landing directory, and the gold tables that a legacy loader built from it.
    "archive_files": LANDING_FILE,
    "gold_transactions": StructType(
        _BATCH_ID_FIELDS + with_double_money_columns(FACTS[FACT_TRANSACTIONS]).fields
    ),
    "gold_user_events": StructType(_BATCH_ID_FIELDS + FACTS[FACT_USER_EVENTS].fields),
    "gold_dimensions": StructType(
        _BATCH_ID_FIELDS + _string_fields("table_name", "member")
    ),
}
