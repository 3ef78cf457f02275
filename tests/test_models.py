"""Tests for model scoring coverage, holdout performance and temporal data leakage."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    make_address,
    event,
    make_events_df,
    order,
    make_orders_df,
    sorted_rows,
    run_sql,
    iso_timestamp_at,
)
from tillstream.functions.times import parse_timestamp
from tillstream.graphs.communities import product_communities
from tillstream.models import anomalies, chargebacks, customers, forecast, propensity
from tillstream.plans import insights
from tillstream.plans.catalog import transactions, user_events
from tillstream.plans.insights import BACKTEST_CUTOFF, DISPUTE_CUTOFF
from tillstream.plans.sql import expand_macros, load_statements

COMPLETED_PURCHASE_FILTER = "transaction_type = 'purchase' AND status = 'completed'"


@pytest.fixture
def large_dir(samples):
    return samples / "sf0.1"


def select(data_dir, statement):
    return sorted_rows(
        run_sql(
            data_dir, expand_macros(f"WITH $stored_events, $timed_events {statement}")
        )
    )


def filter_before_cutoff(df, cutoff):
    return df.where(parse_timestamp(F.col("timestamp")) < F.lit(cutoff))


def area_under_roc(predictions):
    labels = np.array([label for _, label, _ in predictions])
    positive_ranks = pd.Series([score for _, _, score in predictions]).rank()[labels]
    return (positive_ranks.mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def assert_same_predictions(full_df, truncated_df):
    assert [row[-1] for row in sorted_rows(full_df)] == pytest.approx(
        [row[-1] for row in sorted_rows(truncated_df)]
    )


def get_purchased_products(data_dir, comparison_op):
    pairs = select(
        data_dir,
        f"""SELECT * FROM (SELECT user_id, unnest(products).product_id FROM timed_tx
        WHERE {COMPLETED_PURCHASE_FILTER} AND t {comparison_op} '2026-03-02') WHERE COLUMNS(*) IS NOT NULL""",
    )
    products_by_user = defaultdict(set)
    for user, product in pairs:
        products_by_user[user].add(product)
    return products_by_user


def test_chargeback_risk_scores_every_holdout_purchase(spark, data_dir):
    expected = select(
        data_dir,
        """SELECT transaction_id, EXISTS (FROM tx WHERE transaction_type = 'chargeback'
            AND original_transaction_id = p.transaction_id)
        FROM timed_tx p WHERE transaction_type = 'purchase' AND transaction_id IS NOT NULL
        GROUP BY transaction_id HAVING min(t) >= '2026-02-23'""",
    )
    predictions = sorted_rows(insights.chargeback_risk(spark, data_dir))
    assert [row[:2] for row in predictions] == expected
    assert all(0 <= risk <= 1 for _, _, risk in predictions)


def test_chargeback_risk_meets_holdout_auc_threshold(spark, large_dir):
    assert (
        area_under_roc(sorted_rows(insights.chargeback_risk(spark, large_dir))) >= 0.75
    )


def test_chargeback_risk_ignores_reversals_after_cutoff(spark, samples):
    full_df = transactions(spark, samples / "sf0.01")
    is_purchase = F.col("transaction_type") == "purchase"
    truncated_df = full_df.where(is_purchase).unionByName(
        filter_before_cutoff(full_df.where(~is_purchase), DISPUTE_CUTOFF)
    )
    assert_same_predictions(
        *(
            chargebacks.chargeback_risk(df, DISPUTE_CUTOFF)
            for df in (full_df, truncated_df)
        )
    )


def test_chargeback_risk_uses_smoothed_base_rate_without_past_chargebacks(spark):
    holdout_order = order("t3", None, None, timestamp=iso_timestamp_at(days=60))
    orders_df = make_orders_df(spark, order("t1"), order("t2"), holdout_order)
    assert sorted_rows(chargebacks.chargeback_risk(orders_df, DISPUTE_CUTOFF)) == [
        ("t3", False, 0.25)
    ]


def test_propensity_scores_every_buyer_before_cutoff(spark, data_dir):
    expected = select(
        data_dir,
        f"""SELECT user_id, bool_or(t >= '2026-03-02' AND t < '2026-03-16') FROM timed_tx
        WHERE {COMPLETED_PURCHASE_FILTER} AND user_id IS NOT NULL GROUP BY user_id HAVING min(t) < '2026-03-02'""",
    )
    predictions = sorted_rows(insights.repeat_purchase_propensity(spark, data_dir))
    assert [row[:2] for row in predictions] == expected
    assert all(0 <= probability <= 1 for _, _, probability in predictions)


def test_propensity_meets_holdout_auc_threshold(spark, large_dir):
    assert (
        area_under_roc(
            sorted_rows(insights.repeat_purchase_propensity(spark, large_dir))
        )
        >= 0.78
    )


def test_propensity_ignores_events_after_cutoff(spark, samples):
    full_dfs = transactions(spark, samples / "sf0.01"), user_events(
        spark, samples / "sf0.01"
    )
    truncated_dfs = [filter_before_cutoff(df, BACKTEST_CUTOFF) for df in full_dfs]
    assert_same_predictions(
        *(
            propensity.repeat_purchase_propensity(*dfs, BACKTEST_CUTOFF)
            for dfs in (full_dfs, truncated_dfs)
        )
    )


def test_recommendations_match_brute_force_top_ten(spark, data_dir):
    history = get_purchased_products(data_dir, "<")
    buyer_counts = Counter(
        product for purchased in history.values() for product in purchased
    )
    train_df = filter_before_cutoff(
        transactions(spark, data_dir), BACKTEST_CUTOFF
    ).dropna(subset="user_id")
    communities = {p: p for p in buyer_counts} | {
        p: name for p, name, _ in sorted_rows(product_communities(train_df))
    }
    community_totals = Counter(
        communities[product] for product in buyer_counts.elements()
    )

    recommendations = defaultdict(list)
    for user, *recommendation in sorted_rows(
        insights.product_recommendations(spark, data_dir)
    ):
        recommendations[user].append(recommendation)
    assert recommendations.keys() <= history.keys()
    for user, purchased in history.items():
        affinity = Counter(communities[product] for product in purchased)
        scores = {
            p: buyer_counts[p]
            * (
                affinity[communities[p]] / community_totals[communities[p]]
                + 3 / buyer_counts.total()
            )
            for p in buyer_counts.keys() - purchased
        }
        top_scores = sorted(scores.values(), reverse=True)[:10]
        assert [position for position, _, _ in recommendations[user]] == list(
            range(1, len(top_scores) + 1)
        )
        assert [
            scores.pop(product) for _, product, _ in recommendations[user]
        ] == pytest.approx(top_scores)
        assert [
            score * (len(purchased) + 3) for _, _, score in recommendations[user]
        ] == pytest.approx(top_scores)


def test_recommendations_beat_popularity_baseline_on_holdout(spark, large_dir):
    history = get_purchased_products(large_dir, "<")
    holdout = get_purchased_products(large_dir, ">=")
    buyer_counts = Counter(
        product for purchased in history.values() for product in purchased
    )
    popular_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_hits = sum(
        len(
            holdout[user].intersection(
                [p for p in popular_products if p not in purchased][:10]
            )
        )
        for user, purchased in history.items()
    )
    recommendations = sorted_rows(insights.product_recommendations(spark, large_dir))
    assert (
        sum(product in holdout[user] for user, _, product, _ in recommendations)
        >= 1.6 * baseline_hits
    )


def daily_totals(data_dir):
    rows = select(
        data_dir,
        f"""SELECT currency, sold_on, sum(total)::DOUBLE FROM (
            SELECT transaction_id, currency, total, min(t)::DATE AS sold_on
            FROM timed_tx WHERE {COMPLETED_PURCHASE_FILTER} GROUP BY ALL
        ) WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL""",
    )
    return defaultdict(float, {(currency, day): total for currency, day, total in rows})


def test_forecast_covers_every_currency_and_day(spark, data_dir):
    totals = daily_totals(data_dir)
    days = [BACKTEST_CUTOFF.date() + timedelta(n) for n in range(14)]
    predictions = sorted_rows(insights.daily_revenue_forecast(spark, data_dir))
    expected_keys = [
        (currency, day) for currency in sorted(forecast.CURRENCIES) for day in days
    ]
    assert [row[:3] for row in predictions] == [
        (*key, totals[key]) for key in expected_keys
    ]
    assert all(0 <= row[3] < float("inf") for row in predictions)


def test_forecast_beats_seasonal_naive_baseline(spark, large_dir):
    totals = daily_totals(large_dir)
    last_monday = BACKTEST_CUTOFF.date() - timedelta(7)
    error = naive_error = 0
    for currency, day, actual, predicted in sorted_rows(
        insights.daily_revenue_forecast(spark, large_dir)
    ):
        error += abs(actual - predicted)
        naive_error += abs(
            actual - totals[currency, last_monday + timedelta(day.weekday())]
        )
    assert error < naive_error


def test_forecast_ignores_orders_after_cutoff(spark, samples):
    full_df = transactions(spark, samples / "sf0.01")
    input_dfs = full_df, filter_before_cutoff(full_df, BACKTEST_CUTOFF)
    assert_same_predictions(
        *(
            forecast.daily_revenue_forecast(df, BACKTEST_CUTOFF.date())
            for df in input_dfs
        )
    )


def test_forecast_is_exact_for_constant_revenue(spark):
    orders_df = make_orders_df(
        spark,
        *[
            order(f"t{day}", timestamp=iso_timestamp_at(days=day))
            for day in range(40, 56)
        ],
    )
    forecast_df = forecast.daily_revenue_forecast(
        orders_df, BACKTEST_CUTOFF.date(), currencies=["USD"]
    )
    assert [row[3] for row in sorted_rows(forecast_df)] == pytest.approx([11.0] * 14)


def test_forecast_extrapolates_linear_trend(spark):
    orders = [
        order(f"t{day}", total=100 + day // 7, timestamp=iso_timestamp_at(days=day))
        for day in range(56)
    ]
    orders_df = make_orders_df(spark, *orders)
    forecast_df = forecast.daily_revenue_forecast(
        orders_df, BACKTEST_CUTOFF.date(), currencies=["USD"]
    )
    assert [row[3] for row in sorted_rows(forecast_df)] == pytest.approx(
        [108] * 7 + [109] * 7
    )


def test_every_buyer_is_assigned_a_segment(spark, data_dir):
    segments = sorted_rows(insights.customer_segments(spark, data_dir))
    rfm_scores = sorted_rows(
        run_sql(data_dir, load_statements()["customer_rfm_scores"])
    )
    assert [row[:4] for row in segments] == [row[:4] for row in rfm_scores]
    assert {row[4] for row in segments} <= set(range(5))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_have_low_inertia_and_are_ordered_by_spend(spark, samples, scale):
    rows = np.array(
        [
            row[1:]
            for row in sorted_rows(insights.customer_segments(spark, samples / scale))
        ]
    )
    log_features = np.log1p(rows[:, :3].clip(0))
    labels = rows[:, 3].astype(int)
    scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
        axis=0
    )
    centroids = np.array(
        [scaled_features[labels == label].mean(axis=0) for label in range(5)]
    )
    nearest_labels = (
        ((scaled_features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    )
    assert (nearest_labels == labels).mean() >= 0.98
    assert ((scaled_features - centroids[labels]) ** 2).sum() <= 0.3 * (
        scaled_features**2
    ).sum()
    assert list(centroids[:, 2]) == sorted(centroids[:, 2], reverse=True)


@pytest.mark.parametrize(
    "totals", [["5.00"], ["5.00", "5.00"], ["9.00", "9.00", "1.00"]]
)
def test_identical_buyers_share_a_segment_with_fewer_buyers_than_clusters(
    spark, totals
):
    orders_df = make_orders_df(
        spark, *[order(f"t{n}", f"u{n}", total) for n, total in enumerate(totals)]
    )
    assert [row[4] for row in sorted_rows(customers.customer_segments(orders_df))] == [
        0,
        0,
        1,
    ][: len(totals)]


def test_flags_account_takeover_but_not_typical_orders_or_new_buyers(spark):
    typical_orders = [
        order(f"usual{day}", timestamp=iso_timestamp_at(days=day)) for day in range(12)
    ]
    bulk_orders = [
        order(f"bulk{day}", "u2", "900.00", timestamp=iso_timestamp_at(days=day))
        for day in range(12)
    ]
    guest_orders = [
        order(f"guest{n}", "guest", shipping_address=make_address(f"{n} Rd"))
        for n in range(30)
    ]
    takeover_order = order(
        "takeover", total="900.00", timestamp=iso_timestamp_at(days=20)
    )
    takeover_order["shipping_address"] = make_address("9 Drop St")
    visits = [
        event(timestamp=iso_timestamp_at(-5, days=day), country="US")
        for day in range(12)
    ]
    visits.append(event(timestamp=iso_timestamp_at(-5, days=20), country="AQ"))

    orders_df = make_orders_df(
        spark,
        *typical_orders,
        *bulk_orders,
        *guest_orders,
        takeover_order,
        order("first", "u3"),
    )
    flagged_df = anomalies.unusual_orders(
        orders_df, make_events_df(spark, *visits)
    ).where("flagged")
    assert sorted_rows(flagged_df.select("transaction_id", "reasons")) == [
        ("takeover", "amount,destination,visit_country")
    ]


def test_later_takeover_orders_do_not_change_first_anomaly_score(spark):
    def score_first_takeover_order(num_orders):
        typical_orders = [
            order(f"usual{day}", timestamp=iso_timestamp_at(days=day))
            for day in range(12)
        ]
        anomalous_fields = {
            "currency": "AUD",
            "payment_method": "card",
            "shipping_address": make_address("9 Drop"),
        }
        takeover_orders = [
            order(f"odd{n}", timestamp=iso_timestamp_at(n, days=20), **anomalous_fields)
            for n in range(num_orders)
        ]
        scored_df = anomalies.unusual_orders(
            make_orders_df(spark, *typical_orders, *takeover_orders),
            make_events_df(spark),
        )
        return scored_df.where("transaction_id = 'odd0'").first()

    assert score_first_takeover_order(4) == (baseline := score_first_takeover_order(1))
    assert baseline.flagged


def test_known_buyer_orders_are_scored_once_with_low_flag_rate(spark, data_dir):
    scored_rows = insights.unusual_orders(spark, data_dir).collect()
    expected_ids = select(
        data_dir,
        """SELECT transaction_id FROM timed_tx
        WHERE transaction_type = 'purchase' AND t IS NOT NULL AND transaction_id IS NOT NULL
        GROUP BY transaction_id HAVING count(user_id) = count(*)""",
    )
    row_counts = Counter(row.transaction_id for row in scored_rows)
    assert all(row_counts[transaction_id] == 1 for (transaction_id,) in expected_ids)
    assert all(row.score >= 0 for row in scored_rows)
    assert sum(row.flagged for row in scored_rows) <= 0.05 * len(scored_rows)
