"""Order anomaly detection based on each buyer's purchase and browsing history."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.aggregates import sum_if
from tillstream.functions.times import HOUR, MINUTE, time_slot
from tillstream.models.orders import get_placed_orders
from tillstream.operators.conversion import find_hot_users
from tillstream.operators.facts import drop_null_rows
from tillstream.operators.sequences import (
    asof_join,
    filter_timed_events,
    total,
    with_running_aggregates,
)
from tillstream.session import measure

_CATEGORICAL_FEATURES = (
    "payment_method",
    "currency",
    "destination",
    "time_of_day",
    "device",
    "browser",
    "visit_country",
)
_FEATURES = ("amount", *_CATEGORICAL_FEATURES)
_SORT_COLUMNS = ["time", "transaction_id"]

# Weight, in orders, of the shop-wide prior used to smooth each buyer's amount statistics.
_PRIOR_ORDERS = 5

# Minimum surprisal for a feature to be listed in ``reasons``.
_NOTABLE_SURPRISAL = 1.5


def unusual_orders(
    transactions: DataFrame, events: DataFrame, threshold: float = 5.0
) -> DataFrame:
    """Score every purchase by a known buyer, and flag those at or above ``threshold`` for review.

    ``score`` sums the per-buyer surprisal, in nats, of the order amount and each categorical
    feature: payment method, currency, destination, time of day, and the device, browser and country
    of the preceding visit. ``reasons`` lists the features with high surprisal. A buyer's baseline
    uses only that buyer's earlier orders, so later anomalies cannot mask the first one.
    """
    visits = filter_timed_events(events, "user_id").select(
        "user_id",
        F.col("time").alias("visited_at"),
        "device",
        "browser",
        F.col("country").alias("visit_country"),
    )
    hot_users = find_hot_users(events, transactions)
    orders = asof_join(
        drop_null_rows(get_placed_orders(transactions), "user_id"),
        visits,
        hot_users,
        probe_time="time",
        candidate_time="visited_at",
        tolerance=timedelta(hours=1),
    )
    time_of_day = F.pmod(time_slot(F.col("time"), 6 * HOUR), F.lit(4)).cast("string")
    output_columns = ["transaction_id", "user_id", "time", "total"]
    log_amount = F.col("log_total")
    orders, global_stats = measure(
        orders.withColumn("time_of_day", time_of_day).select(
            *output_columns, log_amount, *_CATEGORICAL_FEATURES
        ),
        mean=F.avg(log_amount),
        square=F.avg(log_amount**2),
    )

    chunk = hot_users.cut(time_slot(F.col("time"), MINUTE))
    feature_sums = [
        sum_if(F.col("trait") == feature, "surprise").alias(feature)
        for feature in _CATEGORICAL_FEATURES
    ]
    categorical_surprisals = (
        _compute_categorical_surprisal(orders, chunk)
        .groupBy("transaction_id")
        .agg(*feature_sums)
    )
    surprisals = (
        _with_amount_surprisal(
            orders.select(*output_columns, log_amount),
            chunk,
            global_stats["mean"],
            global_stats["square"],
        )
        .join(categorical_surprisals, "transaction_id", "left")
        .fillna(0.0, _FEATURES)
    )
    # Clip the sum rather than each feature, so noise cancels out instead of biasing the score upward.
    score = F.round(
        F.col("amount")
        + F.greatest(sum(map(F.col, _CATEGORICAL_FEATURES)), F.lit(0.0)),
        4,
    )
    reasons = [
        F.when(F.col(feature) >= _NOTABLE_SURPRISAL, feature) for feature in _FEATURES
    ]
    return surprisals.select(
        *output_columns,
        score.alias("score"),
        F.concat_ws(",", *reasons).alias("reasons"),
        (score >= threshold).alias("flagged"),
    ).withColumnRenamed("time", "ordered_at")


def _with_amount_surprisal(
    orders: DataFrame,
    chunk: Column | None,
    prior_mean: float | None,
    prior_mean_square: float | None,
) -> DataFrame:
    """Add half the squared z-score of the log amount against the buyer's history, or 0 below the mean."""
    log_amount = F.col("log_total")
    sum_inputs = {
        "orders": log_amount.isNotNull().cast("int"),
        "sum": log_amount,
        "squares": log_amount**2,
    }
    aggregates = {name: total(value) for name, value in sum_inputs.items()}
    weight = F.col("orders") + _PRIOR_ORDERS
    mean = (F.col("sum") + _PRIOR_ORDERS * F.lit(prior_mean)) / weight
    mean_square = (F.col("squares") + _PRIOR_ORDERS * F.lit(prior_mean_square)) / weight
    variance = F.greatest(mean_square - mean**2, F.lit(0.01))
    surprisal = F.greatest(log_amount - mean, F.lit(0.0)) ** 2 / (2 * variance)
    with_history = with_running_aggregates(
        orders, ["user_id"], chunk, _SORT_COLUMNS, **aggregates
    )
    return with_history.withColumn("amount", surprisal)


def _compute_categorical_surprisal(
    orders: DataFrame, chunk: Column | None
) -> DataFrame:
    """Compute each feature value's surprisal relative to the mean over the buyer's orders so far.

    The result is zero for a first order, and for a shared account where every value is distinct.
    It is negative for a value that is more frequent than the buyer's typical value.
    """
    feature_keys = ["user_id", "trait"]
    row_count = total(F.lit(1))
    features = drop_null_rows(
        orders.unpivot(
            [*_SORT_COLUMNS, "user_id"], _CATEGORICAL_FEATURES, "trait", "value"
        ),
        "value",
    )
    features = with_running_aggregates(
        features, [*feature_keys, "value"], chunk, _SORT_COLUMNS, same=row_count
    )
    # This order's increment to the sum of log(value count) over the buyer's orders.
    previous_count = F.col("same")
    count = F.col("same") + 1
    increment = count * F.log(count) - previous_count * F.log(
        F.greatest(previous_count, F.lit(1))
    )
    features = with_running_aggregates(
        features,
        feature_keys,
        chunk,
        _SORT_COLUMNS,
        orders=row_count,
        logs=total(increment),
    )
    mean_log_count = (F.col("logs") + increment) / (F.col("orders") + 1)
    surprisal = (mean_log_count - F.log(count)).alias("surprise")
    return features.select("transaction_id", "trait", surprisal)
