"""Forecast daily revenue per currency."""

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.times import utc_date
from tillstream.operators.facts import filter_purchases
from tillstream.operators.sequences import filter_timed_events
from tillstream.session import materialize

# The currencies that the shop sells in.
CURRENCIES = ("USD", "EUR", "GBP", "CAD", "AUD")

# Exponential decay factor: the weight of a week relative to the following week.
_WEEKLY_DECAY = 0.75

_MIN_TREND_WEEKS = 4


def daily_revenue_forecast(
    transactions: DataFrame,
    start: date,
    horizon_days: int = 14,
    currencies: Sequence[str] = CURRENCIES,
) -> DataFrame:
    """Return ``(currency, sales_date, actual, forecast)`` for completed purchases from ``start``.

    The forecast is the currency's exponentially weighted weekly revenue before ``start``, times
    the weekday's share of orders and a trend factor. Seasonality and trend are pooled across
    currencies, so a single large order in a low-volume currency is not projected to recur.
    """
    dedup_keys = ["transaction_id", "currency", "total"]
    daily_sales = materialize(
        filter_timed_events(filter_purchases(transactions, "completed"), *dedup_keys)
        .filter(F.col("currency").isin(*currencies))
        .groupBy(*dedup_keys)
        .agg(utc_date(F.min("time")).alias("sales_date"))
        .groupBy("currency", "sales_date")
        .agg(F.count("*").alias("orders"), F.sum("total").alias("actual"))
    )
    history = daily_sales.withColumn(
        "age", F.datediff(F.lit(start), "sales_date") - 1
    ).filter("age >= 0")
    weight = F.pow(_WEEKLY_DECAY, F.floor(F.col("age") / 7))
    weighted_revenue = history.groupBy("currency").agg(
        F.sum(weight * F.col("actual")).alias("takings")
    )

    daily_shares = F.posexplode(
        F.lit(_forecast_revenue_shares(history, horizon_days))
    ).alias("ahead", "share")
    return (
        transactions.sparkSession.range(1, numPartitions=1)
        .select(daily_shares)
        .withColumn("sales_date", F.date_add(F.lit(start), "ahead"))
        .withColumn("currency", F.explode(F.lit(list(currencies))))
        .join(daily_sales, ["currency", "sales_date"], "left")
        .join(weighted_revenue, "currency", "left")
        .select(
            "currency",
            "sales_date",
            F.coalesce("actual", F.lit(0)).alias("actual"),
            F.greatest(F.col("share") * F.col("takings"), F.lit(0.0)).alias("forecast"),
        )
    )


def _forecast_revenue_shares(history: DataFrame, horizon_days: int) -> list[float]:
    """Forecast each day's revenue as a share of the total weighted historical revenue.

    The fit uses one row per calendar day. Days before the first order are treated as missing
    rather than zero, and only weeks with orders on every day contribute to the trend.
    """
    daily_totals = (
        history.groupBy("age").agg(F.sum("orders"), F.sum("actual")).collect()
    )
    if not daily_totals:
        return [0.0] * horizon_days
    observed_days = max(age for age, _, _ in daily_totals) + 1
    orders, revenue, observed_mask = np.zeros((3, -(-observed_days // 7), 7))
    observed_mask.flat[:observed_days] = 1
    for age, count, amount in daily_totals:
        orders.flat[age], revenue.flat[age] = count, amount

    weights = _WEEKLY_DECAY ** np.arange(len(orders))
    avg_weekday_orders = weights @ orders / np.maximum(weights @ observed_mask, 1)
    days_ahead = np.arange(horizon_days)
    trend_factor = _estimate_trend_factor(
        revenue.sum(axis=1), weights * orders.all(axis=1), days_ahead // 7
    )
    return (
        avg_weekday_orders[(-1 - days_ahead) % 7]
        / (weights @ orders).sum()
        * trend_factor
    ).tolist()


def _estimate_trend_factor(
    weekly_revenue: np.ndarray, weights: np.ndarray, weeks_ahead: np.ndarray
) -> np.ndarray:
    """Linearly extrapolate weekly revenue (latest week first), relative to its weighted mean."""
    if np.count_nonzero(weights) < _MIN_TREND_WEEKS or weights @ weekly_revenue <= 0:
        return np.ones(len(weeks_ahead))
    coefficients = np.polyfit(
        np.arange(len(weekly_revenue)), weekly_revenue, 1, w=np.sqrt(weights)
    )
    return np.polyval(coefficients, -1 - weeks_ahead) / np.average(
        weekly_revenue, weights=weights
    )
