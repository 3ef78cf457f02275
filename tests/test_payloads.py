"""Tests for strict JSON decoding and event publishing. The malformed payloads are synthetic."""

import json
from decimal import Decimal

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import (
    append_raw_tables,
    event,
    order,
    make_orders_df,
    payload,
    sorted_rows,
)
from tillstream.functions.payloads import decode_json, is_json
from tillstream.jobs.publish import publish_events
from tillstream.schemas import TRANSACTION, USER_EVENT
from tillstream.sources.tables import stream_table
from tillstream.sources.topics import KafkaLog, ParquetLog

JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats(-9, 9) | st.text(max_size=4),
    lambda children: (
        st.lists(children, max_size=3)
        | st.dictionaries(st.text(max_size=2), children, max_size=3)
    ),
    max_leaves=5,
)
JSON_FRAGMENTS = st.sampled_from(
    [*"[]{},:\"' \n", "NaN", "null", "1", ".5", "-", "e3", "0", '"x":']
)
JSON_LIKE_TEXT = st.lists(JSON_VALUES.map(json.dumps) | JSON_FRAGMENTS, max_size=4).map(
    "".join
)


def evaluate(spark, column_fn, values) -> list:
    input_df = spark.createDataFrame(pa.table({"value": values}))
    return input_df.select(column_fn(F.col("value"))).toArrow().column(0).to_pylist()


def reference_json_parse(text: str) -> list:
    """Return the parsed value in a single-element list, or an empty list for invalid JSON."""
    try:
        return [json.loads(text, parse_constant=int)]
    except ValueError:
        return []


def drop_null_fields(value):
    if isinstance(value, dict):
        return {
            key: drop_null_fields(item)
            for key, item in value.items()
            if item is not None
        }
    return (
        [drop_null_fields(item) for item in value] if isinstance(value, list) else value
    )


@settings(max_examples=25, deadline=None, database=None, derandomize=True)
@given(st.lists(JSON_LIKE_TEXT, min_size=30, max_size=60))
def test_json_validation_matches_standard_library(spark, payloads):
    def check_validity(col):
        return F.array(is_json(col), decode_json(col, USER_EVENT).isNotNull())

    parse_results = [reference_json_parse(text) for text in payloads]
    expected = [
        [bool(result), any(isinstance(value, dict) for value in result)]
        for result in parse_results
    ]
    assert evaluate(spark, check_validity, payloads) == expected


def test_type_mismatch_rejects_payload_even_if_field_is_not_selected(spark):
    fields = [
        '"total": "n/a"',
        '"total": 1e30',
        '"total": "12,50"',
        '"total": " 12"',
        '"total": true',
        '"products": [{"unit_price": "1,2,3"}]',
        '"tax": {"rate": "low"}',
        '"products": "none"',
        '"products": [1]',
        '"products": [{"quantity": 2.5}]',
        '"shipping_address": []',
        '"error": "an unknown field"',
    ]
    payloads = [f'{{"user_id": "u1", {field}}}' for field in fields]
    user_ids = evaluate(
        spark, lambda col: decode_json(col, TRANSACTION)["user_id"], payloads
    )
    assert user_ids == [None] * 11 + ["u1"]


def test_preserves_numeric_literals_in_strings_and_values_in_decimals(spark):
    values = [
        "12345678.9",
        "0.1234567890123456789",
        "1e400",
        "-0",
        "3",
        '{"a":[1.50," {"]}',
    ]
    payloads = [f'{{"quantity": {value}}}' for value in values]
    assert (
        evaluate(spark, lambda col: decode_json(col, USER_EVENT)["quantity"], payloads)
        == values
    )

    amounts = {
        "9999999999999999.99": "9999999999999999.99",
        '"12.5"': "12.50",
        "1005e-3": "1.01",
    }
    payloads = [f'{{"total": {amount}}}' for amount in amounts]
    totals = evaluate(
        spark, lambda col: decode_json(col, TRANSACTION)["total"], payloads
    )
    assert totals == list(map(Decimal, amounts.values()))


def test_invalid_utf8_is_rejected_instead_of_replaced(spark):
    payloads = ['{"city": "Łódź"}'.encode(), b'{"city": "\xc5"}', None]
    cities = evaluate(spark, lambda col: decode_json(col, USER_EVENT)["city"], payloads)
    assert cities == ["Łódź", None, None]


def test_string_field_accepts_any_json_value_as_text(spark):
    payloads = [
        f'{{"quantity": {value}}}'
        for value in ('"3"', "3", "true", "[1]", '""', "null")
    ]
    quantities = evaluate(
        spark, lambda col: decode_json(col, USER_EVENT)["quantity"], payloads
    )
    assert quantities == ["3", "3", "true", "[1]", "", None]


def test_max_amount_preserves_decimal_precision(spark):
    payloads = ['{"total": 9999999999999999.99}']
    totals = evaluate(
        spark, lambda col: decode_json(col, TRANSACTION)["total"], payloads
    )
    assert totals == [Decimal("9999999999999999.99")]


def test_streaming_publish_resumes_from_checkpoint(spark, tmp_path):
    sink = ParquetLog(f"{tmp_path}/log")
    for new_events in ([event("e1")], [event("e2"), event("e2")], []):
        data_dir = append_raw_tables(tmp_path / "data", user_events=new_events)
        stream_df = stream_table(spark, data_dir, "user_events")
        publish_events(stream_df, USER_EVENT, sink, "clicks", f"{tmp_path}/progress")
    stored_rows = sink.read(spark).collect()
    received = sorted(
        (row.topic, json.loads(row.value)["event_id"]) for row in stored_rows
    )
    assert received == [("clicks", "e1"), ("clicks", "e2"), ("clicks", "e2")]


def test_batch_publish_appends_to_log(spark, tmp_path):
    sink = ParquetLog(str(tmp_path))
    for _ in range(2):
        publish_events(make_orders_df(spark, order()), TRANSACTION, sink, "orders")
    received = [
        json.loads(value) for (value,) in sorted_rows(sink.read(spark).select("value"))
    ]
    assert received == [drop_null_fields(json.loads(payload(order())))] * 2


def test_streaming_publish_requires_checkpoint_location(spark, tmp_path):
    stream_df = stream_table(spark, append_raw_tables(tmp_path), "user_events")
    with pytest.raises(ValueError, match="progress"):
        publish_events(stream_df, USER_EVENT, KafkaLog("broker:9092"), "clicks")
