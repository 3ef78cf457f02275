"""Conversion and attribution reports that combine user events with transactions."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.times import utc_date
from tillstream.operators.behaviour import get_search_events
from tillstream.operators.facts import explode_product_ids, filter_purchases
from tillstream.operators.joins import lookup_join
from tillstream.operators.sequences import asof_join, filter_timed_events
from tillstream.operators.skew import GroupingKeys, find_hot_keys


def product_cart_conversion(events: DataFrame, transactions: DataFrame) -> DataFrame:
    """Count the users who added each product to a cart, and those who then removed or bought it.

    An event type follows the first cart add if and only if its last occurrence does, so three
    timestamps per user and product are enough and no join is needed.
    """
    cart_events = filter_timed_events(
        _filter_event_types(events, "add_to_cart", "remove_from_cart"),
        "user_id",
        "product_id",
    )
    event_cols = ["user_id", "event_type", "time"]
    first_added_at = F.col("added")
    return (
        cart_events.select(*event_cols, "product_id")
        .unionByName(
            explode_product_ids(_get_purchase_events(transactions), *event_cols)
        )
        .groupBy("user_id", "product_id")
        .agg(
            F.min(_time_if_event_type("add_to_cart")).alias("added"),
            F.max(_time_if_event_type("remove_from_cart")).alias("removed"),
            F.max(_time_if_event_type("purchase")).alias("bought"),
        )
        .filter(first_added_at.isNotNull())
        .groupBy("product_id")
        .agg(
            F.count("*").alias("adding_users"),
            F.count_if(F.col("removed") >= first_added_at).alias("removing_users"),
            F.count_if(F.col("bought") >= first_added_at).alias("buying_users"),
        )
        .withColumn("conversion", F.col("buying_users") / F.col("adding_users"))
    )


def purchase_funnel(events: DataFrame, transactions: DataFrame) -> DataFrame:
    """Count users per UTC day at each ordered stage: page view, cart add, completed purchase."""
    user_day_keys = ["user_id", "funnel_date"]
    event_cols = [
        "user_id",
        utc_date(F.col("time")).alias("funnel_date"),
        "event_type",
        "time",
    ]
    views, cart_adds = (
        filter_timed_events(_filter_event_types(events, event_type), "user_id").select(
            *event_cols
        )
        for event_type in ("page_view", "add_to_cart")
    )
    time_bounds = (
        views.unionByName(_get_purchase_events(transactions).select(*event_cols))
        .groupBy(*user_day_keys)
        .agg(
            F.min(_time_if_event_type("page_view")).alias("first_view"),
            F.max(_time_if_event_type("purchase")).alias("last_purchase"),
        )
        .filter(F.col("first_view").isNotNull())
    )
    first_views = views.groupBy(*user_day_keys).agg(F.min("time").alias("first_view"))
    first_cart_adds = (
        lookup_join(cart_adds, first_views, user_day_keys)
        .filter(F.col("time") >= F.col("first_view"))
        .groupBy(*user_day_keys)
        .agg(F.min("time").alias("first_add"))
    )
    return (
        time_bounds.join(first_cart_adds, user_day_keys, "left")
        .groupBy("funnel_date")
        .agg(
            F.count("*").alias("viewed"),
            F.count("first_add").alias("carted"),
            F.count_if(F.col("last_purchase") >= F.col("first_add")).alias("purchased"),
        )
        .withColumn("conversion", F.col("purchased") / F.col("viewed"))
    )


def purchase_attribution(
    events: DataFrame,
    transactions: DataFrame,
    lookback: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Attribute each purchase, of any status, to the buyer's last event within ``lookback``."""
    orders = (
        filter_timed_events(filter_purchases(transactions), "transaction_id", "user_id")
        .groupBy("transaction_id", "user_id")
        .agg(F.min("time").alias("purchase_time"))
    )
    activity = filter_timed_events(events, "user_id").select(
        "user_id",
        F.col("time").alias("event_time"),
        "event_id",
        "session_id",
        "device",
        "browser",
    )
    return asof_join(
        orders,
        activity,
        find_hot_users(events, transactions),
        probe_time="purchase_time",
        candidate_time="event_time",
        tolerance=lookback,
    )


def search_conversion(
    events: DataFrame, conversion_window: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Count searches per term, and those followed by a cart add within ``conversion_window``.

    A frequent term with a low conversion rate indicates a product that users cannot find.
    """
    searches = filter_timed_events(get_search_events(events), "user_id").select(
        "term", "event_id", "user_id", "time"
    )
    cart_adds = filter_timed_events(
        _filter_event_types(events, "add_to_cart"), "user_id"
    )
    joined = asof_join(
        searches.distinct().drop("event_id"),
        cart_adds.select("user_id", F.col("time").alias("added_at")),
        find_hot_keys(events, "user_id"),
        probe_time="time",
        candidate_time="added_at",
        tolerance=conversion_window,
        forward=True,
    )
    return (
        joined.groupBy("term")
        .agg(F.count("*").alias("searches"), F.count("added_at").alias("carted"))
        .withColumn("conversion", F.col("carted") / F.col("searches"))
    )


def find_hot_users(events: DataFrame, transactions: DataFrame) -> GroupingKeys:
    """Find skewed user IDs with too many rows across both streams for a single task."""
    return find_hot_keys(
        events.select("user_id").union(transactions.select("user_id")), "user_id"
    )


def _filter_event_types(events: DataFrame, *event_types: str) -> DataFrame:
    return events.filter(F.col("event_type").isin(*event_types))


def _time_if_event_type(event_type: str) -> Column:
    return F.when(F.col("event_type") == event_type, F.col("time"))


def _get_purchase_events(transactions: DataFrame) -> DataFrame:
    completed = filter_timed_events(
        filter_purchases(transactions, "completed"), "user_id"
    )
    return completed.withColumn("event_type", F.lit("purchase"))
