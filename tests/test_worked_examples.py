"""Tests for reports on inputs small enough to verify by hand. All orders and events are synthetic."""

from datetime import date
from decimal import Decimal

from tests.support import (
    timestamp_at,
    make_envelope,
    event,
    make_events_df,
    make_raw_df,
    make_line_item,
    order,
    make_orders_df,
    sorted_rows,
    iso_timestamp_at,
)
from tillstream.operators import conversion, growth, ledger, monitoring, reconciliation

MONDAY = date(2026, 1, 5)


def test_redelivery_does_not_reset_pending_duration(spark):
    orders_df = make_orders_df(
        spark,
        order("stuck", status="pending", landed_at=timestamp_at()),
        order("stuck", status="pending", landed_at=timestamp_at(days=5)),
        order("settled", status="pending", landed_at=timestamp_at()),
        order("settled", landed_at=timestamp_at(1)),
        order("fresh", status="pending", landed_at=timestamp_at(1, days=4)),
    )
    assert sorted_rows(ledger.stuck_pending_orders(orders_df)) == [
        ("stuck", "u1", 11, timestamp_at(), 120)
    ]


def test_only_temporary_price_drops_in_same_currency_count_as_discounts(spark):
    price_histories = {
        ("rise", "USD"): [10] * 4 + [12] * 5,
        ("cut", "USD"): [12] * 5 + [10] * 4,
        ("dip", "USD"): [10, 7, 10, 12, 11, 12],
        ("dip", "EUR"): [5, 5],
    }
    orders = [
        order(
            f"t{n}",
            currency=currency,
            timestamp=iso_timestamp_at(n),
            products=[make_line_item(product, 2, price)],
        )
        for (product, currency), history in price_histories.items()
        for n, price in enumerate(history)
    ]
    assert sorted_rows(
        ledger.product_discounts(make_orders_df(spark, *orders, *orders))
    ) == [
        ("cut", "USD", 10, 18, 0, 0),
        ("dip", "EUR", 5, 4, 0, 0),
        ("dip", "USD", 12, 12, 4, 2 * 3 + 2 * 1),
        ("rise", "USD", 12, 18, 0, 0),
    ]


def test_reports_missing_batches_for_outage_but_not_one_minute_delay(spark):
    batch_sizes = {0: 4, 4: 2, 16: 1}
    envelopes = [
        make_envelope(f"2026-01-05_09-{minute:02}_batch", event())
        for minute, size in batch_sizes.items()
        for _ in range(size)
    ]
    result_df = monitoring.topic_volume_drops(
        make_raw_df(spark, "landing_envelopes", envelopes), until=timestamp_at(21)
    )
    assert [
        (row[0][14:16], *row[2:])
        for row in sorted_rows(result_df.filter("topic = 'user_events'"))
    ] == [
        ("00", 4, None, "ok"),
        ("04", 2, 4, "ok"),
        *[(minute, 0, 3, "missing") for minute in ("07", "10", "13")],
        ("16", 1, 3, "low"),
        ("19", 0, 7 / 3, "missing"),
    ]


def test_reversal_delays(spark):
    def make_refund(transaction_id, days, original_id="t1"):
        fields = {
            "timestamp": iso_timestamp_at(days=days),
            "original_transaction_id": original_id,
        }
        return order(transaction_id, transaction_type="refund", **fields)

    refunds = [
        make_refund("a", 0),
        make_refund("a", 9),
        make_refund("b", 3),
        make_refund("c", 3),
        make_refund("d", 3),
    ]
    result_df = ledger.reversal_delays(
        make_orders_df(spark, order(), *refunds, make_refund("e", 1, "unknown"))
    )
    assert sorted_rows(result_df) == [("refund", 0, 1, 0.25), ("refund", 3, 3, 1)]


def test_cohort_revenue(spark):
    orders_df = make_orders_df(
        spark,
        *[order("a", "u1", "10.00")] * 2,
        order("b", "u2", "20.00", currency="EUR"),
        order(
            "c",
            "u1",
            "-4.00",
            transaction_type="refund",
            timestamp=iso_timestamp_at(days=14),
        ),
    )
    assert sorted_rows(growth.cohort_revenue(orders_df)) == [
        (MONDAY, 0, 2, 32, 2, 16),
        (MONDAY, 2, 0, -4, 2, 14),
    ]


def test_trending_products(spark):
    first_week_order = order(
        "a", products=[make_line_item("up", 2), make_line_item("down", 9)]
    )
    second_week_items = [
        make_line_item("up", 5),
        make_line_item("down", 8),
        make_line_item("new", 4),
    ]
    second_week_order = order(
        "b", products=second_week_items, timestamp=iso_timestamp_at(days=7)
    )
    actual = sorted_rows(
        growth.trending_products(
            make_orders_df(
                spark, first_week_order, second_week_order, second_week_order
            )
        )
    )
    assert [row[1:] for row in actual] == [(1, "new", 4, 0), (2, "up", 5, 2)]


def test_sales_restatements(spark):
    orders_df = make_orders_df(
        spark,
        order("a"),
        order("a", landed_at=timestamp_at(days=6)),
        order("b", total="2.50", landed_at=timestamp_at(days=2)),
        order("c", status="failed"),
    )
    actual = sorted_rows(reconciliation.sales_restatements(orders_df))
    assert actual == [(MONDAY, "USD", 11, Decimal("13.50"), 1, 2)]


def test_search_conversion(spark):
    def make_search(event_id, minute, query, user_id="u1"):
        return event(
            event_id,
            user_id,
            "search",
            search_query=query,
            timestamp=iso_timestamp_at(minute),
        )

    cart_event = event("add", event_type="add_to_cart", timestamp=iso_timestamp_at(20))
    searches = [
        make_search("a", 9, "lamp"),
        make_search("b", 10, "lamp"),
        make_search("c", 19, "rug", "u2"),
    ]
    result_df = conversion.search_conversion(
        make_events_df(spark, cart_event, *searches, searches[1])
    )
    assert sorted_rows(result_df) == [("lamp", 2, 1, 0.5), ("rug", 1, 0, 0)]
