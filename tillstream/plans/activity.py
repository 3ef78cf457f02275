"""User activity and conversion reports."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators import activity, behaviour, conversion
from tillstream.operators.ranking import with_position
from tillstream.plans.catalog import (
    clean_events,
    clean_lines,
    report,
    transactions,
    user_events,
)


@report
def events_by_browser(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank browsers by event count."""
    counts = activity.events_by_browser(clean_events(spark, data_dir))
    return with_position(counts, "events", "browser")


@report
def events_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank event types by event count."""
    counts = activity.events_by_type(clean_events(spark, data_dir))
    return with_position(counts, "events", "event_type")


@report
def events_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per user."""
    return activity.events_by_user(clean_events(spark, data_dir))


@report
def most_used_browser(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the browser with the most events."""
    return activity.most_used_browser(clean_events(spark, data_dir))


@report
def most_active_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user with the most events."""
    return activity.most_active_user(clean_events(spark, data_dir))


@report
def top_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent event type."""
    return activity.top_event_type(clean_events(spark, data_dir))


@report
def top_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most frequent event types."""
    return activity.top_event_types(clean_events(spark, data_dir))


@report
def user_activity_and_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize activity and spend per user, including users found in only one fact table."""
    return activity.user_activity_and_spend(
        clean_events(spark, data_dir), clean_lines(spark, data_dir)
    )


@report
def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each session's span, size, entry and exit pages and whether it reached checkout."""
    return behaviour.session_summary(user_events(spark, data_dir))


@report
def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize page-to-page transitions within sessions."""
    return behaviour.page_transitions(user_events(spark, data_dir))


@report
def top_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent search terms."""
    return behaviour.top_search_terms(user_events(spark, data_dir))


@report
def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, weekly and four-week active users for each day."""
    return behaviour.rolling_active_users(user_events(spark, data_dir))


@report
def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention rates, with users grouped into cohorts by first active week."""
    return behaviour.retention_cohorts(user_events(spark, data_dir))


@report
def product_cart_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user conversion from add-to-cart to purchase for each product."""
    return conversion.product_cart_conversion(
        user_events(spark, data_dir), transactions(spark, data_dir)
    )


@report
def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily funnel from page view to cart to completed purchase."""
    return conversion.purchase_funnel(
        user_events(spark, data_dir), transactions(spark, data_dir)
    )


@report
def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the buyer's last-touch session, device and browser."""
    return conversion.purchase_attribution(
        user_events(spark, data_dir), transactions(spark, data_dir)
    )


@report
def search_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute search-to-cart conversion within 10 minutes for each search term."""
    return conversion.search_conversion(user_events(spark, data_dir))
