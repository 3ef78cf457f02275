"""Alerts on bursts of failed payments."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.times import DAY, to_micros, time_slot
from tillstream.operators.facts import filter_purchases
from tillstream.operators.sequences import (
    filter_timed_events,
    total,
    with_running_aggregates,
)
from tillstream.operators.skew import find_hot_keys
from tillstream.schemas import TRANSACTION_TOPIC
from tillstream.sources.bucketed_table import BucketedTable, merge_by_max
from tillstream.streaming.history import EventHistory
from tillstream.streaming.job import TableJob


class FailedPaymentAlerts(TableJob):
    """Alerts at each failure time when a user has at least ``threshold`` failures within ``span``.

    Each micro-batch recounts the failed purchases around its own events, so a late event can create
    or update subsequent alerts. Counts only increase and the table keeps the maximum, which also
    discards partial counts at the boundaries of the recomputed range.
    """

    topics = (TRANSACTION_TOPIC,)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        threshold: int = 3,
        span: timedelta = timedelta(minutes=10),
    ) -> None:
        super().__init__(spark, folder)
        self.threshold = threshold
        self.span = span
        schema = "user_id string, transaction_id string, time timestamp"
        self.failures = EventHistory(
            spark, f"{folder}/failures", schema, ["user_id"], span, reach=1
        )

    def open_table(self, path: str) -> BucketedTable:
        schema = "user_id string, failed_at timestamp, failures bigint"
        merge_fn = merge_by_max(["user_id", "failed_at"], "failures")
        day = time_slot(F.col("failed_at"), DAY)
        return BucketedTable(
            self.spark, path, schema, merge_fn, bucket_by=["user_id"], period=day
        )

    def prepare(self, transactions: DataFrame) -> DataFrame:
        failures = filter_timed_events(
            filter_purchases(transactions, "failed"), "user_id", "transaction_id"
        )
        return failures.select("user_id", "transaction_id", "time")

    def absorb(self, batch_df: DataFrame, epoch: int) -> None:
        with self.failures.extended(batch_df, epoch) as failures:
            self.table.commit(self._alerts(failures), epoch)

    def _alerts(self, failures: DataFrame) -> DataFrame:
        """Compute alerts from a sliding-window failure count, implemented as a running sum.

        Each failure adds 1 at its event time and subtracts 1 just after ``span`` has elapsed, so
        the cost of a burst scales with its row count. Hot keys are split by second to limit skew.
        """
        event_micros = F.unix_micros("time")
        step = F.col("step")
        deltas = F.stack(
            F.lit(2),
            event_micros,
            F.lit(1),
            event_micros + to_micros(self.span) + 1,
            F.lit(-1),
        )
        hot_keys = find_hot_keys(failures, "user_id")
        net_deltas = (
            hot_keys.gather(failures)
            .select("user_id", deltas.alias("at", "step"))
            .groupBy("user_id", "at")
            .agg(F.sum(step).alias("change"), F.bool_or(step > 0).alias("has_failure"))
        )
        time_bucket = hot_keys.cut(
            F.floor(F.col("at") / to_micros(timedelta(seconds=1)))
        )
        return (
            with_running_aggregates(
                net_deltas,
                ["user_id"],
                time_bucket,
                ["at"],
                before=total(F.col("change")),
            )
            .withColumn("failures", F.col("before") + F.col("change"))
            .filter(F.col("has_failure") & (F.col("failures") >= self.threshold))
            .withColumn("failed_at", F.timestamp_micros("at"))
        )
