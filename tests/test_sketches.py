"""Tests that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import event, make_events_df, sorted_rows, run_sql, iso_timestamp_at
from tillstream.jobs.merges import add_user_sketches, user_sketch_table
from tillstream.operators import sketches
from tillstream.plans import insights
from tillstream.plans.sql import expand_macros


def test_distinct_users_per_period(spark, data_dir):
    statement = """WITH $stored_events, $timed_events
        SELECT t::DATE, user_id FROM timed_ue WHERE t IS NOT NULL AND user_id IS NOT NULL"""
    visits = sorted_rows(run_sql(data_dir, expand_macros(statement)))
    users_by_period = defaultdict(list)
    for day, user in visits:
        week_start = day - timedelta(days=day.weekday())
        for period in (("day", day), ("week", week_start), ("all", visits[0][0])):
            users_by_period[period].append(user)
    assert sorted_rows(insights.approx_distinct_users(spark, data_dir)) == [
        (*period, len(users), pytest.approx(len(set(users)), rel=0.02))
        for period, users in sorted(users_by_period.items())
    ]


def test_daily_sketch_stays_small_and_accurate_at_high_cardinality(spark):
    visits_df = spark.range(1_000_000).select(
        F.col("id").cast("string").alias("user_id"),
        F.lit(iso_timestamp_at()).alias("timestamp"),
    )
    sketches_df = sketches.daily_user_sketches(visits_df)
    assert len(sketches_df.first().sketch) < 40_000
    assert sketches.estimate_distinct_users(sketches_df).first().users == pytest.approx(
        1_000_000, rel=0.02
    )


def test_same_day_loads_merge_into_one_sketch(spark, tmp_path):
    for load_id, users in [(0, "ab"), (1, "bc"), (1, "bc")]:
        add_user_sketches(
            make_events_df(spark, *[event(user_id=u) for u in users]),
            str(tmp_path),
            load_id,
        )
    stored_df = user_sketch_table(spark, str(tmp_path)).read()
    assert stored_df.count() == 1
    assert {
        row[2:] for row in sorted_rows(sketches.estimate_distinct_users(stored_df))
    } == {(4, 3)}


def test_order_value_quantiles(spark, data_dir):
    statement = """SELECT currency, list(total::DOUBLE ORDER BY total) FROM (
        SELECT DISTINCT transaction_id, currency, total FROM transaction_events
        WHERE transaction_type = 'purchase' AND status = 'completed'
    ) WHERE COLUMNS(*) IS NOT NULL GROUP BY currency"""
    totals = dict(sorted_rows(run_sql(data_dir, statement)))
    actual = sorted_rows(insights.approx_order_value_quantiles(spark, data_dir))
    expected = [
        (currency, p, len(totals[currency]))
        for currency in totals
        for p in (50, 90, 99)
    ]
    assert [row[:3] for row in actual] == expected
    for currency, percentile, count, value in actual:
        min_rank = bisect_left(totals[currency], value) + 1
        max_rank = bisect_right(totals[currency], value)
        tolerance = count / 1000 + 1
        assert min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def assert_finds_frequent_items(estimates, exact_counts):
    total_count = exact_counts.total()
    frequent_items = {
        item for item in exact_counts if exact_counts[item] >= total_count / 200
    }
    assert frequent_items <= {row[0] for row in estimates}
    for item, estimated_count, reported_total in estimates:
        assert exact_counts[item] >= total_count / 250
        assert abs(estimated_count - exact_counts[item]) <= total_count / 1000
        assert reported_total == total_count


@pytest.mark.parametrize(
    ("kind", "items"),
    [("product", "product_name FROM fact_lines"), ("user", "user_id FROM fact_events")],
)
def test_heavy_hitters(spark, data_dir, kind, items):
    items_table = run_sql(
        data_dir, expand_macros(f"WITH $stored_events, $facts SELECT {items}")
    )
    report_rows = sorted_rows(insights.approx_heavy_hitters(spark, data_dir))
    estimates = [row[1:] for row in report_rows if row[0] == kind]
    assert_finds_frequent_items(estimates, Counter(items_table.column(0).to_pylist()))


@pytest.mark.parametrize("fan_in", [2, 1000])
def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(
    spark, monkeypatch, fan_in
):
    monkeypatch.setattr(sketches, "_SKETCHES_PER_MERGE", fan_in)
    bucket = F.pmod("id", F.lit(1000))
    value = (
        F.when(bucket < 5, "at the threshold")
        .when(bucket < 8, "below")
        .when(bucket < 300, "dominant")
    )
    values_df = spark.range(500_000).select(
        value.otherwise(F.col("id").cast("string")).alias("value")
    )
    exact_counts = Counter(values_df.toArrow().column(0).to_pylist())
    assert_finds_frequent_items(
        sorted_rows(sketches.find_heavy_hitters(values_df, "value")), exact_counts
    )
