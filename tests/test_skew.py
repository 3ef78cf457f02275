"""Tests that plans for hot keys and large lookups return the same results as the default plans."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import assert_results_equal, timestamp_at, sorted_rows, run_sql
from tillstream.operators import joins, ranking, skew
from tillstream.operators.sequences import asof_join
from tillstream.plans import REPORTS
from tillstream.plans.sql import load_statements

EXACT_REPORTS = (
    "arrival_lag_report",
    "duplicate_deliveries",
    "events_by_type",
    "page_transitions",
    "product_discounts",
    "product_name_history",
    "products_bought_together",
    "purchase_attribution",
    "search_conversion",
    "session_summary",
    "stream_cart_contents",
    "stream_cart_to_purchase",
    "stream_failed_payment_alerts",
)


@pytest.fixture
def scale_up(monkeypatch):
    """Return a function that lowers size thresholds to force the plans for large, skewed tables."""

    def lower_thresholds():
        monkeypatch.setattr(skew, "SAMPLED_SHARE", 1.0)
        monkeypatch.setattr(skew, "FEWEST_HOT_ROWS", 1)
        monkeypatch.setattr(skew, "MOST_COLD_ROWS", 4)
        monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
        monkeypatch.setattr(ranking, "ROWS_FOR_ONE_TASK", 0)

    return lower_thresholds


@pytest.mark.parametrize("name", EXACT_REPORTS)
def test_exact_reports_at_scale(spark, awkward_dir, scale_up, name):
    scale_up()
    assert_results_equal(
        REPORTS[name](spark, awkward_dir), run_sql(awkward_dir, load_statements()[name])
    )


@pytest.mark.parametrize(
    "name", ["chargeback_risk", "product_recommendations", "unusual_orders"]
)
def test_models_at_scale(spark, awkward_dir, scale_up, name):
    baseline_rows = sorted_rows(REPORTS[name](spark, awkward_dir))
    expected = [
        tuple(pytest.approx(v) if type(v) is float else v for v in row)
        for row in baseline_rows
    ]
    scale_up()
    assert sorted_rows(REPORTS[name](spark, awkward_dir)) == expected


@pytest.mark.parametrize("hot", ["'guest'", "NULL"])
def test_only_hot_keys_are_split(spark, monkeypatch, hot):
    monkeypatch.setattr(skew, "MOST_COLD_ROWS", 50_000)
    visits_df = spark.range(300_000).selectExpr(
        f"if(id % 3 = 0, {hot}, string(id % 500)) AS user"
    )
    hot_keys = skew.find_hot_keys(visits_df, "user")
    assert visits_df.filter(hot_keys.cut(F.lit(True))).count() == 100_000
    assert hot_keys.gather(visits_df) is visits_df


def test_uniform_keys_are_repartitioned_without_splitting(spark):
    visits_df = spark.range(300_000).selectExpr("id % 500 AS user")
    hot_keys = skew.find_hot_keys(visits_df, "user")
    assert hot_keys.cut(F.lit(True)) is None
    assert (
        hot_keys.gather(visits_df)
        .select("user", F.spark_partition_id())
        .distinct()
        .count()
        == 500
    )


@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("cut", [False, True])
def test_asof_join_matches_brute_force(spark, scale_up, forward, cut):
    rng = random.Random(1)
    tolerance = timedelta(minutes=7)

    def generate_rows(count, value_fn):
        users = rng.choices(["guest"] * 20 + [f"u{n}" for n in range(40)], k=count)
        timestamps = [timestamp_at(seconds=20 * rng.randrange(200)) for _ in users]
        return list(zip(users, timestamps, map(value_fn, range(count)), strict=True))

    probes = generate_rows(150, str)
    candidates = generate_rows(200, lambda _: rng.choice([None, "", "a", "b"]))
    expected = []
    for user, probe_time, name in probes:
        matches = [
            (distance, page is None, page, candidate_time)
            for candidate_user, candidate_time, page in candidates
            if candidate_user == user
            and timedelta(0)
            <= (
                distance := (
                    candidate_time - probe_time
                    if forward
                    else probe_time - candidate_time
                )
            )
            <= tolerance
        ]
        *_, page, candidate_time = min(matches, default=(None, None))
        expected.append((user, probe_time, name, candidate_time, page))

    if cut:
        scale_up()
    candidates_df = spark.createDataFrame(
        candidates, "user string, seen timestamp, page string"
    )
    joined_df = asof_join(
        spark.createDataFrame(probes, "user string, asked timestamp, name string"),
        candidates_df,
        skew.find_hot_keys(candidates_df, "user"),
        probe_time="asked",
        candidate_time="seen",
        tolerance=tolerance,
        forward=forward,
    )
    assert sorted_rows(joined_df) == sorted(expected, key=lambda row: row[:3])


def test_lookup_is_broadcast_only_within_size_thresholds(spark, monkeypatch):
    def has_broadcast_hint(lookup_df):
        materialized_df, _ = joins.materialize_lookup(lookup_df)
        return (
            "broadcast" in materialized_df._jdf.queryExecution().analyzed().toString()
        )

    monkeypatch.setattr(joins, "BROADCAST_ROWS", 10)
    monkeypatch.setattr(joins, "BROADCAST_TEXT_BYTES", 100)
    assert has_broadcast_hint(spark.range(10).selectExpr("repeat('x', 10) AS name"))
    assert not has_broadcast_hint(spark.range(10).selectExpr("repeat('x', 11) AS name"))
    assert not has_broadcast_hint(spark.range(11))
