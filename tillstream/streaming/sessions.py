"""Sessionize user events by inactivity gap, since the recorded session IDs are unreliable."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.functions.times import DAY, HOUR, to_micros, time_slot
from tillstream.operators.sequences import filter_timed_events
from tillstream.schemas import USER_TOPIC
from tillstream.session import cached, materialize
from tillstream.sources.bucketed_table import BucketedTable
from tillstream.streaming.job import TableJob

_SESSION_COLUMNS = ["user_id", "started_at", "ended_at", "events", "cart_adds"]

# Sessions are partitioned by start day. The few that exceed this threshold, such as those of
# shared accounts, go in a dedicated partition to keep the lookback range bounded.
_LONG_SESSION_THRESHOLD = 6 * HOUR
_LONG_SESSION_PERIOD = -(2**31)


class UserSessions(TableJob):
    """Maintains one row per user session, open or closed, split on inactivity longer than ``gap``.

    A user's events in the same ``gap``-wide time slot always share a session. Each micro-batch is
    pre-aggregated into these partial sessions before any shuffle, so even the busiest account has
    at most 48 rows a day at the default gap. Partial sessions are then merged with nearby stored
    sessions; a late-arriving one may merge two existing sessions.
    """

    topics = (USER_TOPIC,)

    def __init__(
        self, spark: SparkSession, folder: str, gap: timedelta = timedelta(minutes=30)
    ) -> None:
        super().__init__(spark, folder)
        self.gap = gap

    def open_table(self, path: str) -> BucketedTable:
        schema = """user_id string, started_at timestamp, ended_at timestamp,
            events bigint, cart_adds bigint, absorbed boolean"""
        is_long = F.unix_micros("ended_at") - F.unix_micros("started_at") > to_micros(
            _LONG_SESSION_THRESHOLD
        )
        period = F.when(is_long, _LONG_SESSION_PERIOD).otherwise(
            time_slot(F.col("started_at"), DAY)
        )
        is_live = ~F.col("absorbed")
        return BucketedTable(
            self.spark,
            path,
            schema,
            _merge_session_versions,
            bucket_by=["user_id"],
            period=period,
            live=is_live,
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        return filter_timed_events(events, "user_id").select(
            "user_id", "time", "event_type"
        )

    def absorb(self, batch_df: DataFrame, epoch: int) -> None:
        partial_sessions = batch_df.groupBy(
            "user_id", time_slot(F.col("time"), self.gap)
        ).agg(
            F.min("time").alias("started_at"),
            F.max("time").alias("ended_at"),
            F.count("*").alias("events"),
            F.count_if(F.col("event_type") == "add_to_cart").alias("cart_adds"),
        )
        if epoch == 0:
            self.table.commit(self._join_up(partial_sessions), epoch)
            return
        with cached(partial_sessions.select(_SESSION_COLUMNS)) as incoming_df:
            stored_df = materialize(self._stored_near(incoming_df, epoch))
            sessions = self._join_up(incoming_df.unionByName(stored_df))
            live_keys = sessions.select("user_id", "started_at", "absorbed")
            previous_df = stored_df.join(
                live_keys, ["user_id", "started_at"], "left"
            ).fillna(True)
            self.table.commit(sessions.unionByName(previous_df), epoch)

    def read(self) -> DataFrame:
        return self.table.read().select(_SESSION_COLUMNS)

    def _stored_near(self, partial_sessions: DataFrame, epoch: int) -> DataFrame:
        """Read the same users' stored sessions from partitions that may hold merge candidates."""
        gap_micros = to_micros(self.gap)
        since = F.timestamp_micros(
            F.unix_micros("started_at")
            - gap_micros
            - to_micros(_LONG_SESSION_THRESHOLD)
        )
        until = F.timestamp_micros(F.unix_micros("ended_at") + gap_micros)
        days = F.sequence(time_slot(since, DAY), time_slot(until, DAY))
        periods = F.explode(F.array_append(days, _LONG_SESSION_PERIOD)).alias("period")
        lookup_df = partial_sessions.select("user_id", periods).distinct()
        stored_df = self.table.read_parts(lookup_df, F.col("period"), before=epoch)
        return stored_df.join(lookup_df, "user_id", "left_semi").select(
            _SESSION_COLUMNS
        )

    def _join_up(self, partial_sessions: DataFrame) -> DataFrame:
        user_window = Window.partitionBy("user_id").orderBy("started_at")
        prev_end = F.max("ended_at").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        idle_micros = F.unix_micros("started_at") - F.unix_micros(prev_end)
        return (
            partial_sessions.withColumn(
                "after_pause", idle_micros > to_micros(self.gap)
            )
            .withColumn("session", F.count_if("after_pause").over(user_window))
            .groupBy("user_id", "session")
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                F.sum("events").alias("events"),
                F.sum("cart_adds").alias("cart_adds"),
            )
            .select(*_SESSION_COLUMNS, F.lit(False).alias("absorbed"))
        )


def _merge_session_versions(versions: DataFrame) -> DataFrame:
    """Merge the versions of each session by taking the maximum of every non-key column.

    This is safe because sessions only grow, and the ``absorbed`` tombstone is never cleared once
    a session has been merged into an earlier one.
    """
    key_columns = ["user_id", "started_at"]
    return versions.groupBy(key_columns).agg(
        *[
            F.max(name).alias(name)
            for name in versions.columns
            if name not in key_columns
        ]
    )
