"""Base class and shared helpers for streaming jobs.

No job uses a watermark, because events can arrive days late and must still be counted. State with
one small row per key is kept in Spark's state store. State that requires the full event history is
kept in Parquet, where a micro-batch reads only the day partitions and key buckets it touches.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillstream.sources.bucketed_table import BucketedTable
from tillstream.sources.topics import MessageLog, read_records


def start(
    writer: DataStreamWriter, checkpoint_path: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that triggers every ``interval``, or with ``availableNow`` if none is given."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )


class TableJob(ABC):
    """A streaming job that maintains a table. Its checkpoint and tables share one directory.

    Commits are keyed by micro-batch ID (``epoch``), so a micro-batch replayed after a restart
    overwrites its own commits instead of duplicating them.
    """

    topics: Sequence[str]
    output_mode: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.progress = f"{folder}/progress"
        self.table = self.open_table(f"{folder}/table")

    @abstractmethod
    def open_table(self, path: str) -> BucketedTable:
        """Return the output table at ``path``."""

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming part of the plan from one record stream per entry in ``topics``."""

    def absorb(self, batch_df: DataFrame, epoch: int) -> None:
        """Apply a micro-batch of prepared rows to the output table."""
        self.table.commit(batch_df, epoch)

    def read(self) -> DataFrame:
        """Return the result as of the last completed micro-batch. Safe while the job is running."""
        return self.table.read()

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the job, running every ``interval`` (e.g. ``"1 minute"``) or until caught up."""
        writer = self.prepare(*streams).writeStream.outputMode(self.output_mode)
        return start(writer.foreachBatch(self.absorb), self.progress, interval)

    def follow(self, log: MessageLog, interval: str | None = None) -> StreamingQuery:
        """Start consuming valid records from this job's topics in a message log."""
        streams = [read_records(self.spark, log, topic) for topic in self.topics]
        return self.start(*streams, interval=interval)

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process the records that arrived since the last run and return the result."""
        self.start(*streams).awaitTermination()
        return self.read()
