"""Recency, frequency and monetary (RFM) analysis: quintile scores and k-means segments."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.times import utc_date
from tillstream.operators.facts import filter_purchases
from tillstream.operators.joins import lookup_join
from tillstream.operators.sequences import (
    filter_timed_events,
    total,
    with_running_aggregates,
)
from tillstream.session import measure

_RFM_COLUMNS = ("recency_days", "frequency", "monetary")

# Distinct values are ranked in buckets of this width: at most 100,000 amounts per task.
_BUCKET_WIDTH = 1_000

_MAX_ITERATIONS = 1_000


def build_buyer_profiles(transactions: DataFrame) -> DataFrame:
    """Compute each buyer's recency in days, order count and spend from completed purchases.

    Recency is relative to the latest purchase overall. Amounts are summed without FX conversion.
    """
    dedup_keys = ["user_id", "transaction_id", "total"]
    buyers, global_stats = measure(
        filter_timed_events(filter_purchases(transactions, "completed"), *dedup_keys)
        .groupBy(*dedup_keys)
        .agg(F.max("time").alias("time"))
        .groupBy("user_id")
        .agg(
            F.unix_date(utc_date(F.max("time"))).alias("last_day"),
            F.count("*").alias("frequency"),
            F.sum("total").alias("monetary"),
        ),
        last_day=F.max("last_day"),
    )
    recency = F.lit(global_stats["last_day"]) - F.col("last_day")
    return buyers.withColumn("recency_days", recency).select("user_id", *_RFM_COLUMNS)


def customer_rfm_scores(transactions: DataFrame) -> DataFrame:
    """Score each buyer from 1 to 5 per RFM metric, by the share of buyers ranked strictly lower."""
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    buyers = build_buyer_profiles(transactions)
    unpivoted = buyers.withColumns(metrics).unpivot(
        buyers.columns, list(metrics), "scale", "merit"
    )
    cumulative_counts = with_running_aggregates(
        unpivoted.groupBy("scale", "merit").count(),
        ["scale"],
        F.floor(F.col("merit") / _BUCKET_WIDTH),
        ["merit"],
        worse=total(F.col("count")),
    )
    score = 1 + F.call_function("div", 5 * F.col("worse"), F.lit(buyers.count())).cast(
        "int"
    )
    return (
        lookup_join(unpivoted, cumulative_counts, ["scale", "merit"])
        .groupBy(*buyers.columns)
        .agg(
            *[
                F.max(F.when(F.col("scale") == name, score)).alias(name)
                for name in metrics
            ]
        )
    )


def customer_segments(
    transactions: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster buyers with k-means on standardised log RFM metrics. Segment 0 spends the most."""
    buyers = build_buyer_profiles(transactions)
    log_features = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in _RFM_COLUMNS
    ]
    moments = buyers.agg(
        *[F.array(F.avg(feature), F.stddev_pop(feature)) for feature in log_features]
    ).first()
    if not any(stddev for _, stddev in moments):
        return buyers.withColumn("segment", F.lit(0))

    scaled_features = [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(log_features, moments, strict=True)
    ]
    features_df = buyers.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = KMeans(k=num_segments, seed=seed, maxIter=_MAX_ITERATIONS, tol=0.005).fit(
        features_df
    )
    if model.summary.numIter >= _MAX_ITERATIONS:
        raise ArithmeticError(
            f"The segments have not converged in {_MAX_ITERATIONS} passes"
        )
    centroids = model.clusterCenters()
    clusters_by_spend = sorted(
        range(len(centroids)), key=lambda cluster: -centroids[cluster][-1]
    )
    segment = F.array_position(F.lit(clusters_by_spend), F.col("prediction")) - 1
    return model.transform(features_df).select(
        *buyers.columns, segment.cast("int").alias("segment")
    )
