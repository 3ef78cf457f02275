"""Test data builders and result comparison helpers. All users and orders are synthetic."""

import json
import os
from collections import Counter
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillstream.schemas import RAW_TABLES

START = datetime(2026, 1, 5, 9, tzinfo=UTC)


def timestamp_at(minutes: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from ``START``."""
    return START + timedelta(minutes=minutes, **timedelta_kwargs)


def iso_timestamp_at(minutes: float = 0, **timedelta_kwargs: float) -> str:
    """Return ``timestamp_at`` as an ISO 8601 string in the source system's format."""
    return timestamp_at(minutes, **timedelta_kwargs).isoformat().replace("+00:00", "Z")


def make_line_item(
    product_id="p1", quantity=1, unit_price="10.00", **overrides
) -> dict:
    price = None if unit_price is None else Decimal(unit_price)
    item = {
        "product_id": product_id,
        "product_name": f"Name of {product_id}",
        "category": "toys",
    }
    return item | {"quantity": quantity, "unit_price": price} | overrides


def make_address(street="1 Elm Way", country="US", **overrides) -> dict:
    address = {"street": street, "city": "Town", "state": "ST", "zip_code": "11111"}
    return address | {"country": country} | overrides


def order(transaction_id="t1", user_id="u1", total="11.00", **overrides) -> dict:
    return {
        "transaction_id": transaction_id,
        "user_id": user_id,
        "transaction_type": "purchase",
        "timestamp": iso_timestamp_at(),
        "status": "completed",
        "payment_method": "paypal",
        "currency": "USD",
        "products": [make_line_item()],
        "subtotal": Decimal("10.00"),
        "tax": Decimal("1.00"),
        "total": None if total is None else Decimal(total),
        "billing_address": make_address(),
        "shipping_address": make_address(country="ZZ"),
        "original_transaction_id": None,
        "landed_at": timestamp_at(3),
    } | overrides


def event(event_id="e1", user_id="u1", event_type="page_view", **overrides) -> dict:
    return {
        "event_id": event_id,
        "user_id": user_id,
        "session_id": "s1",
        "event_type": event_type,
        "timestamp": iso_timestamp_at(),
        "page": "home",
        "device": "mobile",
        "browser": "Safari",
        "landed_at": timestamp_at(3),
    } | overrides


def payload(record: dict) -> str:
    """Serialize an order or event to its source JSON payload, omitting ``landed_at``."""
    return json.dumps(
        {k: v for k, v in record.items() if k != "landed_at"}, default=float
    )


def infer_topic(record: dict) -> str:
    return "transaction_events" if "transaction_id" in record else "user_events"


def message(
    offset: int, value: dict | str | bytes | None, topic=None, **overrides
) -> dict:
    if isinstance(value, dict):
        topic = topic or infer_topic(value)
        value = payload(value)
    return {
        "topic": topic or "transaction_events",
        "partition_id": 0,
        "log_offset": offset,
        "broker_time": timestamp_at(),
        "key": None,
        "value": value.encode() if isinstance(value, str) else value,
    } | overrides


def make_envelope(batch_id: str, record: dict) -> dict:
    return {"batch_id": batch_id, "topic": infer_topic(record), "data": payload(record)}


def landing_file_content(*records: dict) -> str:
    """Serialize records to the landing file format, a JSON array of envelopes."""
    envelopes = [
        {"Topic": infer_topic(r), "Data": json.loads(payload(r))} for r in records
    ]
    return json.dumps(envelopes, indent=2)


def write_landing_file(
    landing_dir: Path, name: str, content: str | bytes, minute: int = 0
) -> None:
    """Write a landing file with a modification time ``minute`` minutes after ``START``."""
    path = landing_dir / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)
    os.utime(path, (timestamp_at(minute).timestamp(),) * 2)


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(RAW_TABLES[table_name]))


def make_raw_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame with the schema of the given raw table."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), RAW_TABLES[table_name]
    )


def make_orders_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_raw_df(spark, "transaction_events", rows)


def make_events_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_raw_df(spark, "user_events", rows)


def append_raw_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Append a Parquet file to each given raw table and create other missing tables as empty."""
    for table_name in RAW_TABLES:
        table_dir = data_dir / f"{table_name}.parquet"
        if table_name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                make_arrow_table(table_name, tables.get(table_name, [])),
                table_dir / "_incoming",
            )
            (table_dir / "_incoming").rename(table_dir / f"{uuid4().hex}.parquet")
    return str(data_dir)


def delete_last_commit(checkpoint_dir: Path) -> None:
    """Simulate a crash after the last micro-batch wrote its output but before it was committed."""
    last_batch_id = max(
        int(path.name) for path in (checkpoint_dir / "commits").glob("[0-9]*")
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (checkpoint_dir / "commits" / name).unlink(missing_ok=True)


def run_sql(data_dir: Path | str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the raw tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_name in RAW_TABLES:
            path = Path(data_dir, f"{table_name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table_name)
        return pa.table(connection.sql(statement))


def sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return rows as sorted tuples, with timestamps in UTC and nulls last."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        column.cast(_normalize_type(column.type)).to_pylist()
        for column in table.columns
    ]
    return sorted(
        zip(*columns, strict=True), key=lambda row: [(v is None, v) for v in row]
    )


def assert_results_equal(result_df: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows (including duplicates) match in any row order."""
    actual = result_df.toArrow()
    assert _normalized_schema(actual) == _normalized_schema(expected), (
        actual.schema,
        expected.schema,
    )
    actual_rows = Counter(sorted_rows(actual))
    expected_rows = Counter(sorted_rows(expected))
    assert (
        actual_rows == expected_rows
    ), f"surplus {list(actual_rows - expected_rows)[:5]}, missing {list(expected_rows - actual_rows)[:5]}"


def _normalize_type(data_type: pa.DataType) -> pa.DataType:
    return pa.timestamp("us", "UTC") if pa.types.is_timestamp(data_type) else data_type


def _normalized_schema(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, _normalize_type(field.type)) for field in table.schema]
