"""Predict the chargeback risk of new purchases."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.times import DAY, HOUR, MINUTE, to_micros, time_slot
from tillstream.models.logistic import with_predicted_probability
from tillstream.models.orders import get_placed_orders
from tillstream.operators.facts import drop_null_rows
from tillstream.operators.ledger import disputed_ids
from tillstream.operators.sequences import (
    filter_timed_events,
    total,
    with_running_aggregates,
)
from tillstream.operators.sets import union_batches
from tillstream.operators.skew import GroupingKeys, find_hot_keys
from tillstream.session import materialize

# Payment methods to one-hot encode. Any other value falls into the reference category.
PAYMENT_METHODS = (
    "credit_card",
    "debit_card",
    "paypal",
    "apple_pay",
    "google_pay",
    "bank_transfer",
)

# Approximate delay between a purchase and its chargeback.
_DISPUTE_DELAY = 5 * DAY


def chargeback_risk(transactions: DataFrame, cutoff: datetime) -> DataFrame:
    """Return ``(transaction_id, charged_back, risk)`` for each purchase at or after ``cutoff``.

    The model is trained on purchases and chargebacks before the cutoff. Later chargebacks appear
    in ``charged_back`` for evaluation and never leak into ``risk``.
    """
    is_before_cutoff = F.col("time") < F.lit(cutoff)
    disputes = filter_timed_events(
        transactions.filter(F.col("transaction_type") == "chargeback")
    ).filter(is_before_cutoff)
    features = _build_features(cutoff)
    buyer_keys = find_hot_keys(_with_buyer_key(transactions), "buyer")
    orders = materialize(
        _with_buyer_history(
            get_placed_orders(transactions), disputes, buyer_keys
        ).select(
            "transaction_id",
            "time",
            *[
                F.coalesce(f.cast("double"), F.lit(0.0)).alias(name)
                for name, f in features.items()
            ],
        )
    )
    training_df = materialize(
        _with_chargeback_label(orders.filter(is_before_cutoff), disputes)
    )
    scored = with_predicted_probability(
        orders.filter(~is_before_cutoff),
        "risk",
        training_df,
        [*features],
        "charged_back",
    )
    return _with_chargeback_label(scored, transactions).select(
        "transaction_id", "charged_back", "risk"
    )


def _build_features(cutoff: datetime) -> dict[str, Column]:
    age_micros = F.unix_micros(F.lit(cutoff)) - F.unix_micros("time")
    prior_orders = F.col("earlier_orders")
    prior_disputes = F.col("earlier_disputes")
    return {
        "log_total": F.col("log_total"),
        "no_total": F.coalesce(F.col("total") == 0, F.lit(True)),
        "ships_abroad": F.col("ships_abroad"),
        "ships_elsewhere": F.col("ships_elsewhere"),
        "declined": F.col("status").isin("failed", "cancelled"),
        "at_night": F.pmod(time_slot(F.col("time"), HOUR), F.lit(24)) < 6,
        "first_order": prior_orders == 0,
        "log_orders": F.log1p(prior_orders),
        "log_dispute_rate": F.log((prior_disputes + 1) / (prior_orders + 30)),
        # Labels just before the cutoff are right-censored: their disputes have not arrived yet.
        # This feature absorbs that bias in training and is 0 for the purchases being scored.
        "still_open": F.when(
            age_micros > 0, F.exp(-age_micros / to_micros(_DISPUTE_DELAY))
        ),
        **{
            f"pays_by_{method}": F.col("payment_method") == method
            for method in PAYMENT_METHODS
        },
    }


def _with_buyer_key(df: DataFrame) -> DataFrame:
    """Add a ``buyer`` key from the user ID, falling back to the transaction ID if it is null."""
    buyer_key = F.expr("coalesce('user ' || user_id, 'order ' || transaction_id)")
    return df.withColumn("buyer", buyer_key)


def _with_buyer_history(
    orders: DataFrame, disputes: DataFrame, buyer_keys: GroupingKeys
) -> DataFrame:
    """Add the buyer's prior order and dispute counts to each order."""
    first_disputes = (
        drop_null_rows(disputes, "user_id")
        .groupBy("user_id", "original_transaction_id")
        .agg(F.min("time").alias("time"))
    )
    is_order = F.col("transaction_id").isNotNull()
    timeline = with_running_aggregates(
        _with_buyer_key(
            union_batches([orders, first_disputes.select("user_id", "time")])
        ),
        buyer_keys.columns,
        buyer_keys.cut(time_slot(F.col("time"), MINUTE)),
        ["time", F.asc_nulls_last("transaction_id")],
        earlier_orders=total(is_order.cast("int")),
        earlier_disputes=total((~is_order).cast("int")),
    )
    return timeline.filter(is_order)


def _with_chargeback_label(orders: DataFrame, transactions: DataFrame) -> DataFrame:
    return orders.join(disputed_ids(transactions), "transaction_id", "left").fillna(
        False
    )
