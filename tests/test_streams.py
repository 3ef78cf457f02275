"""Tests that streaming jobs match batch results regardless of row order, batching and replays."""

import pytest
from pyspark.sql import functions as F

from tests import awkward
from tests.support import (
    assert_results_equal,
    timestamp_at,
    append_raw_tables,
    event,
    delete_last_commit,
    make_line_item,
    order,
    sorted_rows,
    run_sql,
    iso_timestamp_at,
)
from tillstream.operators.dashboard import SALES_PANELS, rank, tally
from tillstream.plans import REPORTS, streams
from tillstream.plans.catalog import clean_lines
from tillstream.plans.sql import load_statements
from tillstream.session import settings
from tillstream.sources.bucketed_table import NUM_BUCKETS_CONF_KEY, BucketedTable
from tillstream.sources.tables import stream_table
from tillstream.streaming.alerts import FailedPaymentAlerts
from tillstream.streaming.panels import LivePanels

STREAMING_REPORTS = [
    name for name, report in REPORTS.items() if report.__module__ == streams.__name__
]
REPORTS_WITH_HISTORY = [
    name
    for name in STREAMING_REPORTS
    if name.startswith("stream_") and "sales" not in name
]


@pytest.fixture
def resume(spark, tmp_path, monkeypatch):
    """Return a function that appends input rows and resumes a report's job from its checkpoint."""
    monkeypatch.setattr(streams, "scratch_folder", lambda *_: f"{tmp_path}/job")
    return lambda report, **tables: report(
        spark, append_raw_tables(tmp_path / "data", **tables)
    )


def make_cart_event(event_type, quantity, minutes):
    return event(
        event_type=event_type,
        product_id="p1",
        quantity=str(quantity),
        timestamp=iso_timestamp_at(minutes),
    )


@pytest.mark.parametrize("name", STREAMING_REPORTS)
def test_output_matches_reference_sql_after_every_run(tmp_path, resume, name):
    tables = awkward.generate_raw_tables(seed=3)
    for batch_index in range(4):
        result_df = resume(
            REPORTS[name],
            **{table: rows[batch_index::4] for table, rows in tables.items()},
        )
        if batch_index == 2:
            delete_last_commit(tmp_path / "job" / "progress")
            result_df = resume(REPORTS[name])
        assert_results_equal(
            result_df, run_sql(tmp_path / "data", load_statements()[name])
        )

    rerun_df = resume(REPORTS[name], **dict.fromkeys(tables, ()))
    assert sorted_rows(rerun_df) == sorted_rows(result_df)


def test_late_event_merges_two_sessions(resume):
    def update_sessions(*minutes):
        new_events = [event(timestamp=iso_timestamp_at(minute)) for minute in minutes]
        return [
            row[1:4]
            for row in sorted_rows(
                resume(streams.stream_user_sessions, user_events=new_events)
            )
        ]

    assert update_sessions(0, 60) == [
        (timestamp_at(0), timestamp_at(0), 1),
        (timestamp_at(60), timestamp_at(60), 1),
    ]
    assert update_sessions(30, 90.001) == [
        (timestamp_at(0), timestamp_at(60), 3),
        (timestamp_at(90.001), timestamp_at(90.001), 1),
    ]
    assert update_sessions(-30) == [
        (timestamp_at(-30), timestamp_at(60), 4),
        (timestamp_at(90.001), timestamp_at(90.001), 1),
    ]


def test_late_cart_event_is_applied_in_event_time_order(resume):
    def update_quantities(*cart_events):
        return [
            row[2]
            for row in sorted_rows(
                resume(streams.stream_cart_contents, user_events=cart_events)
            )
        ]

    assert update_quantities(make_cart_event("add_to_cart", 2, minutes=0)) == [2]
    assert update_quantities(make_cart_event("remove_from_cart", 5, minutes=600)) == []
    assert update_quantities(make_cart_event("add_to_cart", 3, minutes=300)) == []
    assert update_quantities(make_cart_event("add_to_cart", 4, minutes=-9000)) == [4]


def test_late_arriving_purchase_converts_abandoned_cart(resume):
    def update_conversions(**tables):
        return [
            row[3:]
            for row in sorted_rows(resume(streams.stream_cart_to_purchase, **tables))
        ]

    out_of_window_order = order(
        "t0", timestamp=iso_timestamp_at(days=1, microseconds=1)
    )
    cart_event = make_cart_event("add_to_cart", 1, minutes=0)
    assert update_conversions(
        user_events=[cart_event], transaction_events=[out_of_window_order]
    ) == [(None, None, True)]
    boundary_order = order("t1", timestamp=iso_timestamp_at(days=1))
    assert update_conversions(transaction_events=[boundary_order]) == [
        ("t1", timestamp_at(days=1), False)
    ]
    assert update_conversions(transaction_events=[order("t2")]) == [
        ("t2", timestamp_at(), False)
    ]


def test_late_failed_payment_triggers_alert_for_later_window(resume):
    def update_alerts(*minutes):
        failed_orders = [
            order(f"t{minute}", status="failed", timestamp=iso_timestamp_at(minute))
            for minute in minutes
        ]
        return sorted_rows(
            resume(
                streams.stream_failed_payment_alerts, transaction_events=failed_orders
            )
        )

    assert update_alerts(9, 15, 15) == []
    assert update_alerts(5) == [("u1", timestamp_at(15), 3)]
    assert update_alerts(6, 9) == [
        ("u1", timestamp_at(9), 3),
        ("u1", timestamp_at(15), 4),
    ]


def test_refund_promotes_unchanged_product_into_top_ten(resume):
    def update_top_products(*new_orders):
        rankings_df = resume(
            streams.live_product_rankings, transaction_events=new_orders
        )
        return {
            name for ranking, _, name, _ in sorted_rows(rankings_df) if ranking == "top"
        }

    assert "Name of p1" not in update_top_products(
        order(products=[make_line_item(f"p{n}", n) for n in range(1, 12)])
    )
    assert "Name of p1" in update_top_products(
        order(transaction_type="refund", products=[make_line_item("p11", 11)])
    )


def test_panels_emit_only_changed_aggregates_and_refill_exhausted_candidates(
    spark, tmp_path
):
    job = LivePanels(
        spark, f"{tmp_path}/job", "transaction_events", SALES_PANELS, reserve=1
    )

    def run_and_count_updates(transaction_type, product_numbers):
        line_items = [make_line_item(f"p{n}", n) for n in product_numbers]
        data_dir = append_raw_tables(
            tmp_path,
            transaction_events=[
                order(transaction_type=transaction_type, products=line_items)
            ],
        )
        query = job.start(stream_table(spark, data_dir, "transaction_events"))
        query.awaitTermination()
        expected_df = rank(
            tally(clean_lines(spark, data_dir), SALES_PANELS), SALES_PANELS
        )
        assert sorted_rows(job.read()) == sorted_rows(expected_df)
        return query.lastProgress.stateOperators[0].numRowsUpdated

    assert run_and_count_updates("purchase", range(1, 41)) == 3 + 2 * 40
    assert run_and_count_updates("refund", [40]) == 3 + 2
    assert run_and_count_updates("refund", range(33, 39)) == 3 + 2 * 6


@pytest.mark.parametrize("name", REPORTS_WITH_HISTORY)
def test_files_scanned_per_micro_batch_do_not_grow_with_history(
    spark, tmp_path, monkeypatch, name
):
    def make_raw_tables(days, users):
        records = [
            (f"{user}-{day}", user, iso_timestamp_at(days=day))
            for day in days
            for user in users
        ]
        cart_fields = {"event_type": "add_to_cart", "product_id": "p1", "quantity": "1"}
        return {
            "user_events": [
                event(key, user, timestamp=ts, **cart_fields)
                for key, user, ts in records
            ],
            "transaction_events": [
                order(f"{key}-{attempt}", user, timestamp=ts, status="failed")
                for key, user, ts in records
                for attempt in range(3)
            ],
        }

    def count_scanned_files(history_days):
        run_dir = tmp_path / str(history_days)
        scanned_files = set()
        original_scan = BucketedTable._scan

        def recording_scan(table, paths):
            if spark.streams.active:
                scanned_files.update(original_scan(table, paths).inputFiles())
            return original_scan(table, paths)

        with monkeypatch.context() as patch, settings(
            spark, {NUM_BUCKETS_CONF_KEY: "2"}
        ):
            patch.setattr(streams, "scratch_folder", lambda *_: f"{run_dir}/job")
            REPORTS[name](
                spark,
                append_raw_tables(
                    run_dir,
                    **make_raw_tables(range(-history_days, 0), ["u1", "u2", "u3"]),
                ),
            )
            patch.setattr(BucketedTable, "_scan", recording_scan)
            REPORTS[name](
                spark,
                append_raw_tables(run_dir, **make_raw_tables([0, -1.999], ["u1"])),
            )
        return len(scanned_files)

    assert 0 < count_scanned_files(20) <= count_scanned_files(2)


def test_failure_burst_is_counted_in_one_pass_with_inclusive_window_bounds(
    spark, tmp_path
):
    job = FailedPaymentAlerts(spark, str(tmp_path))
    failures_df = spark.range(200_002).selectExpr(
        "'u1' AS user_id",
        "string(id) AS transaction_id",
        "timestamp_millis(3 * id) AS time",
    )
    job.absorb(failures_df, 0)
    expected_window_count = F.least(F.unix_millis("failed_at") / 3, F.lit(200_000)) + 1
    assert (
        job.read().filter(F.col("failures") == expected_window_count).count() == 200_000
    )
