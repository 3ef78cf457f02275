"""Event-time window aggregations that are updated when late events arrive."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.aggregates import sum_if
from tillstream.functions.money import REVERSAL_TYPES
from tillstream.functions.times import DAY, HOUR, slot_start, time_slot
from tillstream.operators.sequences import filter_timed_events
from tillstream.schemas import TRANSACTION_TOPIC, USER_TOPIC
from tillstream.session import cached
from tillstream.sources.bucketed_table import BucketedTable, merge_by_max
from tillstream.streaming.history import EventHistory
from tillstream.streaming.job import TableJob


class SalesWindows(TableJob):
    """Aggregates messages, reversals and net total per currency in tumbling event-time windows.

    Each micro-batch writes only the windows that it changed.
    """

    topics = (TRANSACTION_TOPIC,)
    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, width: timedelta = timedelta(minutes=3)
    ) -> None:
        super().__init__(spark, folder)
        self.width = width

    def open_table(self, path: str) -> BucketedTable:
        schema = """window_start timestamp, currency string,
            messages bigint, reversals bigint, net_total decimal(38, 2)"""
        keep_latest = merge_by_max(["window_start", "currency"], "messages")
        return BucketedTable(
            self.spark, path, schema, keep_latest, period=_window_start_day()
        )

    def prepare(self, transactions: DataFrame) -> DataFrame:
        window_start = slot_start(time_slot(F.col("time"), self.width), self.width)
        return (
            filter_timed_events(transactions, "currency", "total")
            .groupBy(window_start.alias("window_start"), "currency")
            .agg(
                F.count("*").alias("messages"),
                F.count_if(F.col("transaction_type").isin(*REVERSAL_TYPES)).alias(
                    "reversals"
                ),
                F.sum("total").alias("net_total"),
            )
        )


class ActiveUsers(TableJob):
    """Counts user events and exact distinct users per device in sliding windows.

    Each micro-batch is pre-aggregated to one row per user, device and slide interval (``step``),
    so even the busiest account has at most 96 rows a day per device at the default step. A user is
    added to a window's count only if the event history does not already place them in that window.
    """

    topics = (USER_TOPIC,)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        width: timedelta = HOUR,
        step: timedelta = timedelta(minutes=15),
    ) -> None:
        if width % step:
            raise ValueError("The width of a window must be a multiple of its step")
        super().__init__(spark, folder)
        self.step = step
        self.steps = width // step
        schema = "user_id string, device string, time timestamp, events bigint"
        self.presence = EventHistory(
            spark,
            f"{folder}/presence",
            schema,
            ["user_id", "device"],
            step,
            reach=self.steps - 1,
        )

    def open_table(self, path: str) -> BucketedTable:
        schema = "window_start timestamp, device string, events bigint, users bigint"
        return BucketedTable(
            self.spark, path, schema, _sum_window_deltas, period=_window_start_day()
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        step_start = slot_start(time_slot(F.col("time"), self.step), self.step).alias(
            "time"
        )
        return filter_timed_events(events, "user_id", "device").select(
            "user_id", "device", step_start
        )

    def absorb(self, batch_df: DataFrame, epoch: int) -> None:
        slot = time_slot(F.col("time"), self.step)
        is_new = F.col("is_new")
        with cached(
            batch_df.groupBy(*batch_df.columns).agg(F.count("*").alias("events"))
        ) as incoming_df:
            self.presence.remember(incoming_df, epoch)
            history_df = self.presence.context(incoming_df, epoch).withColumn(
                "is_new", F.lit(False)
            )
            deltas = (
                incoming_df.withColumn("is_new", F.lit(True))
                .unionByName(history_df)
                .repartition("user_id", "device")
                .withColumn(
                    "first_slot", F.explode(F.sequence(slot - self.steps + 1, slot))
                )
                .withColumn("window_start", slot_start(F.col("first_slot"), self.step))
                .groupBy("window_start", "device", "user_id")
                .agg(
                    sum_if(is_new, "events").alias("events"),
                    F.bool_and(is_new).cast("long").alias("users"),
                )
                .filter(F.col("events") > 0)
            )
            self.table.commit(_sum_window_deltas(deltas), epoch)


def _window_start_day() -> Column:
    return time_slot(F.col("window_start"), DAY)


def _sum_window_deltas(gains: DataFrame) -> DataFrame:
    return gains.groupBy("window_start", "device").agg(
        F.sum("events").alias("events"), F.sum("users").alias("users")
    )
