"""Deduplicate user activity events, regardless of how late duplicates arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.times import MINUTE, parse_timestamp
from tillstream.schemas import USER_EVENT, USER_TOPIC
from tillstream.session import cached
from tillstream.sources.bucketed_table import BucketedTable
from tillstream.sources.topics import MessageLog
from tillstream.streaming.history import EventHistory
from tillstream.streaming.job import TableJob


class DistinctUserEvents(TableJob):
    """Appends each event whose payload has not been seen before.

    The output table also serves as the deduplication state. A duplicate has the same timestamp as
    the original, so only the SHA-256 digests for that minute are checked. Unlike a streaming
    ``dropDuplicates``, this needs no unbounded state store and drops duplicates before the shuffle.

    The first micro-batch processes the backlog and has no history to check. It is deduplicated in
    the shuffle that partitions the output files. This requires a second scan, so the optimization
    is skipped for message logs, where payloads would be decoded twice.
    """

    topics = (USER_TOPIC,)
    _follows_log = False

    def open_table(self, path: str) -> BucketedTable:
        schema = f"{USER_EVENT.toDDL()}, digest binary, time timestamp"
        self.seen = EventHistory(self.spark, path, schema, ["digest"], MINUTE, reach=0)
        return self.seen.table

    def prepare(self, events: DataFrame) -> DataFrame:
        return events.select(*USER_EVENT.names)

    def follow(self, log: MessageLog, interval: str | None = None) -> StreamingQuery:
        self._follows_log = True
        return super().follow(log, interval)

    def absorb(self, batch_df: DataFrame, epoch: int) -> None:
        dedup_cols = {
            "digest": F.unhex(F.sha2(F.to_json(F.array(*USER_EVENT.names)), 256)),
            "time": F.coalesce(
                parse_timestamp(F.col("timestamp")), F.timestamp_micros(F.lit(0))
            ),
        }
        if epoch == 0 and not self._follows_log:
            self.seen.remember(
                batch_df.withColumns(dedup_cols), epoch, distinct_on=USER_EVENT.names
            )
            return
        events = batch_df.distinct().withColumns(dedup_cols)
        if epoch == 0:
            self.seen.remember(events, epoch)
            return
        with cached(events):
            seen_digests = self.seen.context(events, epoch).select("digest")
            self.seen.remember(events.join(seen_digests, "digest", "left_anti"), epoch)

    def read(self) -> DataFrame:
        return self.table.read().select(*USER_EVENT.names)
