"""Clickstream analytics on raw user events: sessions, page transitions, searches and retention."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.aggregates import any_row, sum_if
from tillstream.functions.searches import has_term, normalize_query
from tillstream.functions.times import (
    MINUTE,
    time_slot,
    utc_date,
    week_start,
    weeks_between,
)
from tillstream.operators.ranking import top_k
from tillstream.operators.sequences import (
    running_last,
    filter_timed_events,
    with_running_aggregates,
)
from tillstream.operators.skew import find_hot_keys

_SESSION_KEYS = ("user_id", "session_id")


def session_summary(events: DataFrame) -> DataFrame:
    """Return each session's time range, deduplicated event counts, and entry and exit pages."""
    page = F.col("page")
    epoch_micros = F.unix_micros("time")
    first_visit = F.min(F.when(page.isNotNull(), F.struct(epoch_micros, page)))
    last_visit = F.min(F.when(page.isNotNull(), F.struct(-epoch_micros, page)))
    return (
        filter_timed_events(events, *_SESSION_KEYS)
        .select(*_SESSION_KEYS, "event_id", "event_type", "time", "page")
        .transform(find_hot_keys(events, *_SESSION_KEYS).gather)
        .distinct()
        .groupBy(*_SESSION_KEYS)
        .agg(
            F.min("time").alias("started_at"),
            F.max("time").alias("ended_at"),
            F.count("*").alias("events"),
            F.count_if(F.col("event_type") == "add_to_cart").alias("cart_adds"),
            first_visit["page"].alias("entry_page"),
            last_visit["page"].alias("exit_page"),
            any_row(page == "checkout").alias("reached_checkout"),
        )
    )


def page_transitions(events: DataFrame) -> DataFrame:
    """Return each in-session page transition's count and share of transitions from its source."""
    session_keys = find_hot_keys(events, *_SESSION_KEYS)
    visit_cols = ["time", "page"]
    visits = session_keys.gather(
        filter_timed_events(events, *_SESSION_KEYS, "page").select(
            *_SESSION_KEYS, *visit_cols
        )
    ).distinct()
    minute_bucket = session_keys.cut(time_slot(F.col("time"), MINUTE))
    transitions = (
        with_running_aggregates(
            visits,
            _SESSION_KEYS,
            minute_bucket,
            visit_cols,
            previous=running_last(F.struct(*visit_cols)),
        )
        .filter(F.col("previous").isNotNull())
        .groupBy(
            F.col("previous.page").alias("from_page"), F.col("page").alias("to_page")
        )
        .agg(F.count("*").alias("transitions"))
    )
    outgoing_total = F.sum("transitions").over(Window.partitionBy("from_page"))
    return transitions.withColumn("share", F.col("transitions") / outgoing_total)


def get_search_events(events: DataFrame) -> DataFrame:
    """Return search events with a non-blank query, adding the normalised query as ``term``."""
    query = F.col("search_query")
    searches = events.filter((F.col("event_type") == "search") & has_term(query))
    return searches.withColumn("term", normalize_query(query))


def top_search_terms(events: DataFrame, k: int = 100) -> DataFrame:
    """Return the top ``k`` terms by deduplicated search count, ignoring case and spacing."""
    term_counts = (
        get_search_events(events)
        .select("term", "event_id", "user_id", "timestamp")
        .distinct()
        .groupBy("term")
        .agg(F.count("*").alias("searches"), F.count_distinct("user_id").alias("users"))
    )
    return top_k(term_counts, "searches", "term", k)


def rolling_active_users(
    events: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Count exact distinct users over trailing windows ending on each UTC date with activity.

    A user is counted once per date, by forward-filling their latest active day until the next one.
    Users are pre-aggregated by active day and gap to the next before the dates are exploded, so
    the fan-out does not grow with the number of users.
    """
    max_window_days = max(window_days)
    visits = filter_timed_events(events, "user_id").select(
        "user_id", utc_date(F.col("time")).alias("day")
    )
    next_active_day = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    age = F.col("age")
    counts = {
        f"users_{days}_day{'s' * (days > 1)}": sum_if(age < days, "count")
        for days in window_days
    }
    return (
        visits.distinct()
        .withColumn(
            "pause", F.least(F.datediff(next_active_day, "day"), F.lit(max_window_days))
        )
        .groupBy("day", "pause")
        .count()
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("pause") - 1)))
        .groupBy(F.date_add("day", age).alias("activity_date"))
        .agg(
            any_row(age == 0).alias("active"),
            *[c.alias(name) for name, c in counts.items()],
        )
        .filter("active")
        .drop("active")
    )


def retention_cohorts(events: DataFrame) -> DataFrame:
    """Compute weekly retention for each weekly cohort of new users. Weeks start on Monday."""
    week = week_start(utc_date(F.col("time"))).alias("week")
    week_offset = weeks_between(F.col("cohort_week"), F.col("week")).alias(
        "week_offset"
    )
    cohort_activity = (
        filter_timed_events(events, "user_id")
        .select("user_id", week)
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy("cohort_week", week_offset)
        .agg(F.count("*").alias("active_users"))
    )
    # Every member is active in the first week, so the maximum count is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return cohort_activity.withColumns(
        {"cohort_size": cohort_size, "retention": F.col("active_users") / cohort_size}
    )
