"""Predict each buyer's repeat purchase propensity."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.aggregates import any_row
from tillstream.functions.times import DAY, to_micros
from tillstream.models.logistic import with_predicted_probability
from tillstream.operators.facts import filter_purchases
from tillstream.operators.sequences import filter_timed_events
from tillstream.session import materialize

# Imputed days since the last visit for a buyer who has never browsed. Also caps recency.
_DEFAULT_RECENCY_DAYS = 365


def repeat_purchase_propensity(
    transactions: DataFrame, events: DataFrame, cutoff: datetime, horizon_days: int = 14
) -> DataFrame:
    """Return ``(user_id, bought_again, propensity)`` for users with a purchase before ``cutoff``.

    Features are computed for two snapshots: a training snapshot one horizon before the cutoff,
    whose labels are known by the cutoff, and a scoring snapshot at the cutoff. Rows at or after
    the cutoff affect only ``bought_again``.
    """
    day_offset = F.floor(
        (F.unix_micros("time") - F.unix_micros(F.lit(cutoff))) / to_micros(DAY)
    )
    purchase_days, browsing_days = (
        filter_timed_events(df, "user_id").select(
            "user_id", day_offset.alias("day"), F.lit(is_purchase).alias("buys")
        )
        for df, is_purchase in (
            (filter_purchases(transactions, "completed"), True),
            (events, False),
        )
    )
    age = F.col("as_of") - F.col("day")
    is_purchase = F.col("buys")
    features = _build_features(age, is_purchase, horizon_days)
    snapshots = materialize(
        purchase_days.unionByName(browsing_days)
        .distinct()
        .withColumn("as_of", F.explode(F.lit([-horizon_days, 0])))
        .groupBy("user_id", "as_of")
        .agg(
            any_row(is_purchase & (age > 0)).alias("is_buyer"),
            any_row(is_purchase & age.between(1 - horizon_days, 0)).alias(
                "bought_again"
            ),
            *[F.log1p(feature).alias(name) for name, feature in features.items()],
        )
        .filter("is_buyer")
    )
    is_at_cutoff = F.col("as_of") == 0
    scored = with_predicted_probability(
        snapshots.filter(is_at_cutoff),
        "propensity",
        snapshots.filter(~is_at_cutoff),
        [*features],
        "bought_again",
    )
    return scored.select("user_id", "bought_again", "propensity")


def _build_features(
    age: Column, is_purchase: Column, horizon_days: int
) -> dict[str, Column]:
    """Build aggregates over a user's active days. ``age`` is 1 on the day before the snapshot."""
    features = {}
    for activity, matches_activity in (
        ("buying", is_purchase),
        ("browsing", ~is_purchase),
    ):
        days_ago = F.when(matches_activity & (age > 0), age)
        features |= {
            f"{activity}_days_lately": F.count_if(days_ago <= horizon_days),
            f"{activity}_days": F.count_if(days_ago <= 3 * horizon_days),
            f"days_since_{activity}": F.least(
                F.min(days_ago), F.lit(_DEFAULT_RECENCY_DAYS)
            ),
        }
    features["days_known"] = F.least(
        F.greatest(F.max(age), F.lit(0)), F.lit(3 * horizon_days)
    )
    features["never_browsed"] = (~any_row(~is_purchase & (age > 0))).cast("int")
    return features
