"""Reports built on graph algorithms, sketches and ML models.

The predictive reports are backtests: they train on events before a fixed cutoff and return the
actual outcome with each prediction. ``tillstream.models`` accepts any cutoff.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.graphs import accounts, baskets, centrality, communities
from tillstream.jobs.merges import add_user_sketches, user_sketch_table
from tillstream.models import (
    anomalies,
    chargebacks,
    customers,
    forecast,
    propensity,
    recommendations,
)
from tillstream.operators import sketches
from tillstream.operators.sets import union_batches
from tillstream.plans.catalog import (
    clean_events,
    clean_lines,
    report,
    transactions,
    user_events,
)
from tillstream.session import scratch_folder

BACKTEST_CUTOFF = datetime(2026, 3, 2, tzinfo=UTC)

# Disputes are rare and arrive late, so their backtest uses a cutoff one week earlier.
DISPUTE_CUTOFF = datetime(2026, 2, 23, tzinfo=UTC)


@report
def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts connected through shared shipping addresses."""
    return accounts.linked_accounts(transactions(spark, data_dir))


@report
def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-purchased product pairs and their lift."""
    return baskets.products_bought_together(transactions(spark, data_dir))


@report
def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's centrality in the co-purchase graph."""
    return centrality.product_copurchase_rank(transactions(spark, data_dir))


@report
def product_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect product communities in the co-purchase graph."""
    return communities.product_communities(transactions(spark, data_dir))


@report
def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and overall distinct users from stored daily sketches."""
    path = scratch_folder(spark, "user-sketches")
    add_user_sketches(user_events(spark, data_dir), path)
    return sketches.estimate_distinct_users(user_sketch_table(spark, path).read())


@report
def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order value per currency."""
    return sketches.order_value_quantiles(transactions(spark, data_dir))


@report
def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the products and users that account for at least 0.5% of fact rows, in one pass."""
    hitters = {
        "product": sketches.find_heavy_hitters(
            clean_lines(spark, data_dir), "product_name"
        ),
        "user": sketches.find_heavy_hitters(clean_events(spark, data_dir), "user_id"),
    }
    return union_batches(
        hitters[kind].select(F.lit(kind).alias("kind"), "*") for kind in hitters
    )


@report
def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.customer_rfm_scores(transactions(spark, data_dir))


@report
def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value."""
    return customers.customer_segments(transactions(spark, data_dir))


@report
def chargeback_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recent purchase's predicted chargeback probability and actual outcome."""
    return chargebacks.chargeback_risk(transactions(spark, data_dir), DISPUTE_CUTOFF)


@report
def repeat_purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's predicted two-week repurchase probability and actual outcome."""
    return propensity.repeat_purchase_propensity(
        transactions(spark, data_dir), user_events(spark, data_dir), BACKTEST_CUTOFF
    )


@report
def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new products to each customer, based on all customers' orders."""
    return recommendations.product_recommendations(
        transactions(spark, data_dir), BACKTEST_CUTOFF
    )


@report
def daily_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 14-day revenue forecast per currency, alongside the actuals."""
    return forecast.daily_revenue_forecast(
        transactions(spark, data_dir), BACKTEST_CUTOFF.date()
    )


@report
def unusual_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each order against its customer's usual behavior and flag anomalies for review."""
    return anomalies.unusual_orders(
        transactions(spark, data_dir), user_events(spark, data_dir)
    )
