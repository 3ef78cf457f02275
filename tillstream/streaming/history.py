"""Persisted event history, used to look up the events surrounding a late-arriving row."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.times import DAY, slot_start, time_slot
from tillstream.operators.joins import lookup_join
from tillstream.session import cached, materialize
from tillstream.sources.bucketed_table import BucketedTable

# Skip the IN filter on the slot column when a micro-batch needs more slots than this.
_MAX_LISTED_SLOTS = 1_000


class EventHistory:
    """Stores rows with non-null keys and ``time``, partitioned by day and key bucket.

    Time is divided into slots of ``width``. A row's context is the previously stored rows with the
    same key in its own slot and in ``reach`` slots on either side, which keeps lookups small even
    for hot keys. If each row needs only one direction, ``looks_ahead`` is true for rows that need
    later slots; the rest use earlier slots.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        width: timedelta,
        reach: int,
        looks_ahead: Column | None = None,
    ) -> None:
        self._keys = keys
        self._width = width
        self._back = self._ahead = F.lit(reach)
        if looks_ahead is not None:
            self._ahead = F.when(looks_ahead, reach).otherwise(0)
            self._back = reach - self._ahead
        day = time_slot(slot_start(F.col("slot"), width), DAY)
        self.table = BucketedTable(
            spark,
            path,
            f"{schema}, slot bigint",
            bucket_by=keys,
            period=day,
            sort_by=["slot"],
        )

    @contextmanager
    def extended(self, batch_df: DataFrame, epoch: int) -> Iterator[DataFrame]:
        """Append a micro-batch's previously unseen rows to the history.

        Yields the deduplicated union of the batch and its context; ``is_new`` flags appended rows.
        """
        if epoch == 0:
            deduped_df = materialize(batch_df.distinct())
            self.remember(deduped_df, epoch)
            yield deduped_df.withColumn("is_new", F.lit(True))
            return
        with cached(
            batch_df.distinct().withColumn("is_new", F.lit(True))
        ) as incoming_df:
            history_df = self.context(incoming_df, epoch).withColumn(
                "is_new", F.lit(False)
            )
            grouped = incoming_df.unionByName(history_df).groupBy(*batch_df.columns)
            with cached(
                grouped.agg(F.bool_and("is_new").alias("is_new"))
            ) as deduped_df:
                self.remember(deduped_df.filter("is_new"), epoch)
                yield deduped_df

    def remember(
        self, df: DataFrame, epoch: int, *, distinct_on: Sequence[str] = ()
    ) -> None:
        """Commit a micro-batch's rows, deduplicating on ``distinct_on`` if given."""
        self.table.commit(
            df.withColumn("slot", self._slot()), epoch, distinct_on=distinct_on
        )

    def context(self, df: DataFrame, epoch: int) -> DataFrame:
        """Return context rows for ``df`` from earlier micro-batches. ``df`` should be cached."""
        if epoch == 0:
            return self.table.read(before=epoch).drop("slot")
        slot = self._slot()
        nearby_slots = F.explode(
            F.sequence(slot - self._back, slot + self._ahead)
        ).alias("slot")
        lookup_df = df.select(*self._keys, nearby_slots)

        slot_ids = [
            s
            for (s,) in lookup_df.select("slot").distinct().take(_MAX_LISTED_SLOTS + 1)
        ]
        stored_df = self.table.read_parts(lookup_df, before=epoch)
        if len(slot_ids) <= _MAX_LISTED_SLOTS:
            stored_df = stored_df.filter(F.col("slot").isin(slot_ids))
        return lookup_join(
            stored_df, lookup_df.distinct(), lookup_df.columns, "left_semi"
        ).drop("slot")

    def _slot(self) -> Column:
        return time_slot(F.col("time"), self._width)
