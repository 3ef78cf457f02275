"""Message logs backed by a Kafka cluster or a Parquet table with the same schema."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import ClassVar, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.operators.envelopes import drop_malformed
from tillstream.schemas import MESSAGE, PAYLOAD_SCHEMAS
from tillstream.sources.parquet import repartition_small_table, stream_parquet


class MessageLog(Protocol):
    """Interface for a message source and sink."""

    connector: ClassVar[str]

    def subscribe(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        """Stream messages from the given topics, with the columns of ``schemas.MESSAGE``."""

    def sink_options(self) -> dict[str, str]:
        """Return the writer options for publishing ``(topic, key, value)`` rows to this log."""


@dataclass(frozen=True)
class KafkaLog:
    """A Kafka message log. Requires Spark's ``spark-sql-kafka-0-10`` package on the classpath.

    ``options`` are passed through to the connector. The first run starts at the latest offsets
    unless ``startingOffsets`` overrides this; ``maxOffsetsPerTrigger`` limits micro-batch size, and
    ``minPartitions`` splits a hot partition across multiple tasks.
    """

    bootstrap_servers: str
    options: Mapping[str, str] = field(default_factory=dict)
    connector: ClassVar[str] = "kafka"

    def subscribe(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        reader = spark.readStream.format(self.connector).options(**self.sink_options())
        records = reader.option("subscribe", ",".join(topics)).load()
        renames = {
            "partition": "partition_id",
            "offset": "log_offset",
            "timestamp": "broker_time",
        }
        return records.withColumnsRenamed(renames).to(MESSAGE)

    def sink_options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.bootstrap_servers, **self.options}


@dataclass(frozen=True)
class ParquetLog:
    """A Parquet message log, for replaying archived messages or running without a broker.

    ``options``, such as ``maxBytesPerTrigger``, are passed through to the file source.
    """

    path: str
    options: Mapping[str, str] = field(default_factory=dict)
    connector: ClassVar[str] = "parquet"

    def subscribe(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        messages = stream_parquet(spark, MESSAGE, self.path, **self.options)
        return repartition_small_table(
            messages.filter(F.col("topic").isin(*topics)), self.path
        )

    def sink_options(self) -> dict[str, str]:
        return {"path": self.path}

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all stored messages."""
        return spark.read.schema(MESSAGE).parquet(self.path)


def read_topics(spark: SparkSession, log: MessageLog, topics: str) -> DataFrame:
    """Stream messages from a comma-separated list of topics. Names must match exactly."""
    topic_names = [name for name in map(str.strip, topics.split(",")) if name]
    if not topic_names:
        raise ValueError("The subscription names no topic")
    return log.subscribe(spark, topic_names)


def read_records(spark: SparkSession, log: MessageLog, topic: str) -> DataFrame:
    """Stream valid records from the transaction topic or the user topic."""
    return drop_malformed(
        log.subscribe(spark, [topic]).select("value"), PAYLOAD_SCHEMAS[topic], "value"
    )


def publish_messages(messages: DataFrame, log: MessageLog) -> None:
    """Append ``(topic, key, value)`` rows to a message log."""
    messages.write.save(format=log.connector, mode="append", **log.sink_options())
