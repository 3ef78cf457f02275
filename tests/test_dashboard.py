"""Tests for dashboard metrics against hand-calculated results for a small landing file."""

from decimal import Decimal

import pytest

from tests.support import (
    make_address,
    landing_file_content,
    event,
    make_line_item,
    write_landing_file,
    order,
    make_orders_df,
    sorted_rows,
)
from tillstream.jobs.refresh import refresh_dashboard
from tillstream.jobs.transform import check_gold, transform_latest_batch
from tillstream.operators import dashboard, sales
from tillstream.operators.reconciliation import sales_bridge
from tillstream.sources.gold import read_gold_transactions, read_gold_user_events

ATLAS = make_line_item("p1", 2, "10.00", product_name="Atlas")
KITE = make_line_item("p2", 1, "30.00", product_name="Kite")
LAMP = make_line_item("p3", 1, "20.00", product_name="Lamp")

ORDERS = [
    order("t1", "u1", "55.00", products=[ATLAS, KITE]),
    order(
        "t2",
        "u2",
        "77.00",
        status="failed",
        billing_address=make_address(country="DE"),
        products=[KITE | {"quantity": 2}, make_line_item(None)],
    ),
    order(
        "t3", "u3", "-22.00", transaction_type="refund", currency="EUR", products=[LAMP]
    ),
    order("t4", "u3", "-33.00", transaction_type="chargeback", products=[KITE]),
    order("t5", "u4", "999.00", products=[]),
]
EVENTS = [
    event(event_type="add_to_cart"),
    event(event_type="click"),
    *[event(user_id="u5", event_type="click", browser="Chrome")] * 2,
    event(user_id="u6", device=None),
]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    root_dir = tmp_path_factory.mktemp("shop")
    write_landing_file(
        root_dir / "landing", "missed.json", landing_file_content(event())
    )
    write_landing_file(
        root_dir / "landing",
        "newest.json",
        landing_file_content(*ORDERS, *EVENTS),
        minute=3,
    )
    transform_latest_batch(spark, f"{root_dir}/landing", f"{root_dir}/gold")
    return root_dir


@pytest.fixture
def lines(spark, root):
    return read_gold_transactions(spark, f"{root}/gold")


def test_kpi_summary_returns_expected_metrics(spark, root, lines):
    kpis_df = dashboard.kpi_summary(lines, read_gold_user_events(spark, f"{root}/gold"))
    assert sorted_rows(kpis_df.drop("value")) == [
        ("Most Active User", "u1", "2 events"),
        ("Most Bought Product", "Kite", "3 bought"),
        ("Most Used Browser", "Chrome", "2 times used"),
        ("Top Buying Country", "US", "4 purchases"),
        ("Top Event", "click", "3 events"),
        ("Top Spender", "u1", "Total Spent $110.00"),
        ("Total Sales", None, "$132.00"),
    ]


def test_top_products_subtracts_refunds_but_not_chargebacks(spark, root):
    top_products_df = (
        refresh_dashboard(spark, f"{root}/gold")
        .filter("panel = 'top_products'")
        .drop("panel")
    )
    assert sorted_rows(top_products_df) == [
        (1, "Kite", 120),
        (2, "Atlas", 20),
        (3, "Lamp", -20),
    ]


def test_top_spender_differs_between_line_and_transaction_grain(lines):
    assert sorted_rows(sales.top_spender(lines)) == [
        ("line", "u1", 110),
        ("transaction", "u2", 77),
    ]


def test_sales_bridge_reconciles_dashboard_total_to_completed_usd_sales(spark):
    assert sorted_rows(sales_bridge(make_orders_df(spark, *ORDERS))) == [
        (1, "dashboard_total", 132, None),
        (2, "each_order_once", 77, -55),
        (3, "completed_only", 0, -77),
        (4, "known_currencies", 0, 0),
        (5, "in_dollars", Decimal("-2.20"), Decimal("-2.20")),
    ]


def test_check_gold_detects_missing_batch(spark, root):
    checks_df = check_gold(spark, f"{root}/landing", f"{root}/gold")
    batch_states_df = checks_df.select("batch_id", "state").distinct()
    assert sorted_rows(batch_states_df) == [
        ("missed", "missing"),
        ("newest", "complete"),
    ]
