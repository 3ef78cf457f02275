"""Activity metrics over the user event fact table, and user profiles that join it to sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.aggregates import sum_if
from tillstream.functions.money import net_revenue
from tillstream.operators.ranking import top_k


def events_by_browser(events: DataFrame) -> DataFrame:
    """Count events per browser."""
    return _count_events_by(events, "browser")


def events_by_user(events: DataFrame) -> DataFrame:
    """Count events per user."""
    return _count_events_by(events, "user_id")


def events_by_type(events: DataFrame) -> DataFrame:
    """Count events per event type."""
    return _count_events_by(events, "event_type")


def most_used_browser(events: DataFrame) -> DataFrame:
    """Return the browser with the most events."""
    return top_k(events_by_browser(events), "events", "browser", 1).drop("position")


def most_active_user(events: DataFrame) -> DataFrame:
    """Return the user with the most events."""
    return top_k(events_by_user(events), "events", "user_id", 1).drop("position")


def top_event_types(events: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent event types."""
    return top_k(events_by_type(events), "events", "event_type", k)


def top_event_type(events: DataFrame) -> DataFrame:
    """Return the most frequent event type."""
    return top_event_types(events, 1).drop("position")


def user_activity_and_spend(events: DataFrame, line_items: DataFrame) -> DataFrame:
    """Build user profiles by aggregating each fact table per user, then full outer joining them."""
    browser = F.col("browser")
    event_count = F.col("events")
    is_browser_group = browser.isNotNull()
    main_browser = F.min(F.when(is_browser_group, F.struct(-event_count, browser)))[
        "browser"
    ]
    grouping_sets = [["user_id", "browser"], ["user_id", "session_id"]]
    user_activity = (
        events.groupingSets(grouping_sets, "user_id", "browser", "session_id")
        .agg(
            F.count("*").alias("events"),
            F.count_if(F.col("event_type") == "add_to_cart").alias("cart_adds"),
        )
        .groupBy("user_id")
        .agg(
            sum_if(is_browser_group, "events").alias("events"),
            sum_if(is_browser_group, "cart_adds").alias("cart_adds"),
            F.count("session_id").alias("sessions"),
            main_browser.alias("main_browser"),
        )
    )
    user_spend = line_items.groupBy("user_id").agg(
        F.count_distinct("transaction_id").alias("transactions"),
        F.sum(net_revenue()).alias("revenue"),
    )
    return user_activity.join(user_spend, "user_id", "full").fillna(0)


def _count_events_by(events: DataFrame, column: str) -> DataFrame:
    return events.groupBy(column).agg(F.count("*").alias("events"))
