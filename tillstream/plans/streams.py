"""Reports that run a streaming job until it has caught up, then return its output table."""

from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators import dashboard
from tillstream.plans.catalog import report
from tillstream.schemas import TRANSACTION_TOPIC, USER_TOPIC
from tillstream.session import scratch_folder
from tillstream.sources.tables import stream_table, get_table_path
from tillstream.sources.topics import ParquetLog
from tillstream.streaming.alerts import FailedPaymentAlerts
from tillstream.streaming.carts import CartContents, CartOutcomes
from tillstream.streaming.dedup import DistinctUserEvents
from tillstream.streaming.job import TableJob
from tillstream.streaming.panels import LivePanels
from tillstream.streaming.sessions import UserSessions
from tillstream.streaming.windows import ActiveUsers, SalesWindows


@report
def live_sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four all-time sales KPI tiles, updated as transactions arrive."""
    ranked_df = _run_catch_up(
        spark, data_dir, LivePanels, TRANSACTION_TOPIC, dashboard.SALES_TILES
    )
    return dashboard.as_tiles(ranked_df)


@report
def live_activity_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top browser, the top user and the event type chart, updated as events arrive."""
    browser_tile, user_tile, _ = dashboard.ACTIVITY_TILES
    panels = [browser_tile, user_tile, *dashboard.ACTIVITY_CHARTS]
    ranked_df = _run_catch_up(spark, data_dir, LivePanels, USER_TOPIC, panels)
    return ranked_df.selectExpr("panel", "position", "label", "bigint(value) AS events")


@report
def live_product_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top and bottom ten products by all-time revenue, updated as orders arrive."""
    top_chart, bottom_chart = dashboard.SALES_CHARTS
    panels = [replace(top_chart, name="top"), replace(bottom_chart, name="bottom")]
    ranked_df = _run_catch_up(spark, data_dir, LivePanels, TRANSACTION_TOPIC, panels)
    return ranked_df.toDF("ranking", "position", "product_name", "revenue")


@report
def stream_sales_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales per currency in three-minute event-time windows, directly from the topic."""
    job = SalesWindows(spark, scratch_folder(spark, "stream"))
    job.follow(
        ParquetLog(get_table_path(data_dir, "topic_messages"))
    ).awaitTermination()
    return job.read()


@report
def stream_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active users per device in a one-hour window that slides every 15 minutes."""
    return _run_catch_up(spark, data_dir, ActiveUsers)


@report
def stream_dedup_user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate user events, regardless of how often or how late they are redelivered."""
    return _run_catch_up(spark, data_dir, DistinctUserEvents)


@report
def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events, splitting on inactivity gaps of more than 30 minutes."""
    return _run_catch_up(spark, data_dir, UserSessions)


@report
def stream_cart_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each add-to-cart event to a purchase within the next day, or mark it as abandoned."""
    return _run_catch_up(spark, data_dir, CartOutcomes)


@report
def stream_cart_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's cart contents after all additions and removals."""
    return _run_catch_up(spark, data_dir, CartContents)


@report
def stream_failed_payment_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a user has three failed payments within ten minutes."""
    return _run_catch_up(spark, data_dir, FailedPaymentAlerts)


def _run_catch_up(
    spark: SparkSession, data_dir: str, kind: type[TableJob], *setup: Any
) -> DataFrame:
    job = kind(spark, scratch_folder(spark, "stream"), *setup)
    return job.catch_up(*[stream_table(spark, data_dir, topic) for topic in job.topics])
