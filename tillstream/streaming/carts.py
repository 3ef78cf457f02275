"""Streaming jobs that track shopping cart contents, conversion and abandonment."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.functions.times import DAY, HOUR, MINUTE, time_slot
from tillstream.operators.facts import explode_product_ids, filter_purchases
from tillstream.operators.sequences import asof_join, filter_timed_events
from tillstream.operators.skew import find_hot_keys
from tillstream.schemas import TRANSACTION_TOPIC, USER_TOPIC
from tillstream.sources.bucketed_table import BucketedTable, merge_by_max
from tillstream.streaming.history import EventHistory
from tillstream.streaming.job import TableJob

_CART_ITEM_KEYS = ["user_id", "product_id"]


class CartOutcomes(TableJob):
    """Matches each cart addition to its first completed purchase within ``conversion_window``.

    Additions are written immediately and count as abandoned until matched. Whichever side arrives
    later is joined to the other through the event history. Once matched, an outcome can only be
    replaced by an earlier purchase.
    """

    topics = (USER_TOPIC, TRANSACTION_TOPIC)

    def __init__(
        self, spark: SparkSession, folder: str, conversion_window: timedelta = DAY
    ) -> None:
        super().__init__(spark, folder)
        self.patience = conversion_window
        schema = (
            "user_id string, product_id string, time timestamp, transaction_id string"
        )
        is_addition = F.col("transaction_id").isNull()
        self.signals = EventHistory(
            spark,
            f"{folder}/signals",
            schema,
            _CART_ITEM_KEYS,
            conversion_window,
            reach=1,
            looks_ahead=is_addition,
        )

    def open_table(self, path: str) -> BucketedTable:
        schema = """user_id string, product_id string, added_at timestamp,
            transaction_id string, purchased_at timestamp"""
        day = time_slot(F.col("added_at"), DAY)
        return BucketedTable(
            self.spark,
            path,
            schema,
            _keep_earliest_purchase,
            bucket_by=_CART_ITEM_KEYS,
            period=day,
        )

    def prepare(self, events: DataFrame, transactions: DataFrame) -> DataFrame:
        """Union cart additions and purchases. Additions have a null ``transaction_id``."""
        additions = filter_timed_events(
            events.filter(F.col("event_type") == "add_to_cart"), *_CART_ITEM_KEYS
        )
        orders = filter_timed_events(
            filter_purchases(transactions, "completed"), "user_id", "transaction_id"
        )
        purchases = explode_product_ids(orders, "user_id", "time", "transaction_id")
        return additions.select(*_CART_ITEM_KEYS, "time").unionByName(
            purchases, allowMissingColumns=True
        )

    def absorb(self, batch_df: DataFrame, epoch: int) -> None:
        is_addition = F.col("transaction_id").isNull()
        with self.signals.extended(batch_df, epoch) as events:
            additions = events.filter(is_addition).drop("transaction_id")
            purchases = events.filter(~is_addition).withColumnRenamed(
                "is_new", "is_new_purchase"
            )
            outcomes = asof_join(
                additions.withColumnRenamed("time", "added_at"),
                purchases.withColumnRenamed("time", "purchased_at"),
                find_hot_keys(events, *_CART_ITEM_KEYS),
                probe_time="added_at",
                candidate_time="purchased_at",
                tolerance=self.patience,
                forward=True,
            )
            self.table.commit(
                outcomes.filter(F.col("is_new") | F.col("is_new_purchase")), epoch
            )

    def read(self) -> DataFrame:
        return self.table.read().withColumn(
            "abandoned", F.col("transaction_id").isNull()
        )


class CartContents(TableJob):
    """Tracks product quantities in each user's cart, applying changes in event-time order.

    Quantities are clamped at zero, so order matters. Any run of consecutive changes can be
    summarized by its net sum and minimum prefix sum. The job stores this summary per cart item and
    hour, so a late event recomputes only its own hour before the summaries are merged in order.
    """

    topics = (USER_TOPIC,)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        change_schema = """user_id string, product_id string, time timestamp,
            event_id string, event_type string, quantity string"""
        summary_schema = """user_id string, product_id string, hour bigint,
            net bigint, lowest bigint, changed_at timestamp, changes bigint"""
        self.changes = EventHistory(
            spark, f"{folder}/changes", change_schema, _CART_ITEM_KEYS, HOUR, reach=0
        )
        merge_fn = merge_by_max([*_CART_ITEM_KEYS, "hour"], "changes")
        self.hours = BucketedTable(
            spark,
            f"{folder}/hours",
            summary_schema,
            merge_fn,
            bucket_by=_CART_ITEM_KEYS,
        )

    def open_table(self, path: str) -> BucketedTable:
        schema = """user_id string, product_id string,
            units bigint, changed_at timestamp, changes bigint"""
        merge_fn = merge_by_max(_CART_ITEM_KEYS, "changes")
        is_in_cart = F.col("units") > 0
        return BucketedTable(
            self.spark,
            path,
            schema,
            merge_fn,
            bucket_by=_CART_ITEM_KEYS,
            live=is_in_cart,
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        is_change = F.col("event_type").isin("add_to_cart", "remove_from_cart")
        changes = filter_timed_events(
            events.filter(is_change & F.col("quantity").rlike(r"\A\d{1,9}\z")),
            *_CART_ITEM_KEYS,
        )
        return changes.select(
            *_CART_ITEM_KEYS, "time", "event_id", "event_type", "quantity"
        )

    def absorb(self, batch_df: DataFrame, epoch: int) -> None:
        with self.changes.extended(batch_df, epoch) as changes:
            self.hours.commit(_aggregate_hourly_runs(changes), epoch)
            changed_keys = changes.select(_CART_ITEM_KEYS).distinct()
            carts = _merge_consecutive_runs(
                self.hours.read_parts(changed_keys).join(
                    changed_keys, _CART_ITEM_KEYS, "semi"
                ),
                _CART_ITEM_KEYS,
            )
            units = F.col("net") - F.least("lowest", F.lit(0))
            self.table.commit(carts.withColumn("units", units), epoch)

    def read(self) -> DataFrame:
        return self.table.read().drop("changes")


def _keep_earliest_purchase(outcomes: DataFrame) -> DataFrame:
    purchase = F.when(
        F.col("purchased_at").isNotNull(), F.struct("purchased_at", "transaction_id")
    )
    earliest = outcomes.groupBy(*_CART_ITEM_KEYS, "added_at").agg(
        F.min(purchase).alias("purchase")
    )
    return earliest.select(*_CART_ITEM_KEYS, "added_at", "purchase.*")


def _aggregate_hourly_runs(changes: DataFrame) -> DataFrame:
    """Summarize changes per cart item and hour.

    Additions are applied before removals on ties, so changes with the same timestamp can be summed.
    """
    quantity = F.col("quantity").cast("long")
    net = F.sum(
        F.when(F.col("event_type") == "add_to_cart", quantity).otherwise(-quantity)
    )
    hot_keys = find_hot_keys(changes, *_CART_ITEM_KEYS)
    changed_at = F.col("changed_at")
    runs = (
        hot_keys.gather(changes)
        .groupBy(*_CART_ITEM_KEYS, F.col("time").alias("changed_at"))
        .agg(net.alias("net"), net.alias("lowest"), F.count("*").alias("changes"))
    )
    if hot_keys.hot:
        runs = _merge_consecutive_runs(
            runs.withColumn("minute", time_slot(changed_at, MINUTE)),
            [*_CART_ITEM_KEYS, "minute"],
        )
    return _merge_consecutive_runs(
        runs.withColumn("hour", time_slot(changed_at, HOUR)), [*_CART_ITEM_KEYS, "hour"]
    )


def _merge_consecutive_runs(runs: DataFrame, keys: list[str]) -> DataFrame:
    """Merge consecutive runs into one summary per key, in event-time order."""
    net_before = F.sum("net").over(
        Window.partitionBy(keys).orderBy("changed_at")
    ) - F.col("net")
    return (
        runs.withColumn("dip", net_before + F.col("lowest"))
        .groupBy(keys)
        .agg(
            F.sum("net").alias("net"),
            F.min("dip").alias("lowest"),
            F.max("changed_at").alias("changed_at"),
            F.sum("changes").alias("changes"),
        )
    )
