"""Tests for the timestamp, money and KPI caption column expressions."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.awkward import INVALID_TIMESTAMPS
from tillstream.functions import money, times
from tillstream.functions.captions import format_kpi


@pytest.fixture
def value_of(spark):
    return lambda column: spark.range(1, numPartitions=1).select(column).first()[0]


@pytest.mark.parametrize(
    ("text", "written", "label"),
    [
        ("2026-01-05T09:30:00Z", "2026-01-05T09:30:00Z", "2026-01-05_09-30_batch"),
        ("2026-01-05T09:30:00.000Z", "2026-01-05T09:30:00Z", "2026-01-05_09-30_batch"),
        (
            "2026-01-05T00:00:59.05Z",
            "2026-01-05T00:00:59.050000Z",
            "2026-01-05_00-00_batch",
        ),
        # This wall-clock time falls in the DST gap of the session time zone.
        ("2026-03-08T02:30:00Z", "2026-03-08T02:30:00Z", "2026-03-08_02-30_batch"),
        (
            "1969-12-31T23:59:59.999999Z",
            "1969-12-31T23:59:59.999999Z",
            "1969-12-31_23-59_batch",
        ),
    ],
)
def test_timestamps_are_formatted_in_utc(value_of, text, written, label):
    timestamp = times.parse_timestamp(F.lit(text))
    assert value_of(times.iso_timestamp(timestamp)) == written
    assert value_of(times.batch_label(timestamp)) == label
    assert value_of(times.utc_date(timestamp)) == date.fromisoformat(text[:10])


@pytest.mark.parametrize(
    "text", [*INVALID_TIMESTAMPS, "0000-01-01T00:00:00Z", "1770000000000", "now"]
)
def test_invalid_timestamps_parse_to_null(value_of, text):
    assert value_of(times.parse_timestamp(F.lit(text))) is None


@pytest.mark.parametrize(
    ("kind", "tax", "total"),
    [
        ("purchase", "0.51", "10.61"),
        ("refund", "0.51", "-10.61"),
        ("chargeback", "0.51", "-10.61"),
    ],
)
def test_order_total_rounds_half_up_to_cents(value_of, kind, tax, total):
    amounts = money.order_total(
        F.lit(Decimal("10.10")), F.lit(Decimal("0.05")), F.lit(kind)
    )
    assert value_of(amounts) == (Decimal(tax), Decimal(total))


def test_chargebacks_reduce_revenue_only_on_request(value_of):
    amount = F.lit(5)
    transaction_type = F.lit("chargeback")
    assert value_of(money.signed_revenue(amount, transaction_type)) == 5
    assert (
        value_of(money.signed_revenue(amount, transaction_type, money.REVERSAL_TYPES))
        == -5
    )


@pytest.mark.parametrize(
    ("value", "kind", "caption"),
    [
        ("1234.50", "sales", "$1,234.50"),
        ("-0.05", "sales", "$-0.05"),
        ("12345678901234567890.01", "sales", "$12,345,678,901,234,567,890.01"),
        ("-1234.50", "spent", "Total Spent $-1234.50"),
        ("1234.00", "bought", "1234 bought"),
        ("1234.00", "used", "1234 times used"),
    ],
)
def test_formats_kpi_captions(value_of, value, kind, caption):
    assert value_of(format_kpi(F.lit(Decimal(value)), kind)) == caption
