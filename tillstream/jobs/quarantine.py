"""Quarantine messages that cannot be decoded, so that they can be repaired and replayed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.operators.quality import rejected_messages
from tillstream.operators.repairs import repair_messages
from tillstream.schemas import MESSAGE
from tillstream.session import measure
from tillstream.sources.bucketed_table import BucketedTable
from tillstream.sources.topics import MessageLog, read_topics, publish_messages
from tillstream.streaming.job import start

_LOG_POSITION_COLUMNS = ["topic", "partition_id", "log_offset"]


def quarantine_table(spark: SparkSession, path: str) -> BucketedTable:
    """Return the table of rejected messages, with their original bytes and rejection ``reason``."""
    return BucketedTable(spark, path, f"{MESSAGE.toDDL()}, reason string")


def replay_table(spark: SparkSession, path: str) -> BucketedTable:
    """Return the table of messages replayed from quarantine, with their new topic and value."""
    schema = """topic string, partition_id bigint, log_offset bigint, reason string,
        new_topic string, new_value binary"""
    return BucketedTable(spark, f"{path}/replayed", schema)


def quarantine_messages(messages: DataFrame, path: str) -> None:
    """Quarantine invalid messages, skipping log positions that are already quarantined."""
    table = quarantine_table(messages.sparkSession, path)
    table.commit(
        rejected_messages(messages).join(
            table.read(), _LOG_POSITION_COLUMNS, "left_anti"
        )
    )


def quarantine_new_messages(
    spark: SparkSession, log: MessageLog, topics: str, path: str, checkpoint_dir: str
) -> None:
    """Quarantine invalid messages that arrived since the last run."""
    writer = read_topics(spark, log, topics).writeStream
    quarantine_writer = writer.foreachBatch(
        lambda messages, _: quarantine_messages(messages, path)
    )
    start(quarantine_writer, checkpoint_dir).awaitTermination()


def replay_quarantine(spark: SparkSession, path: str, log: MessageLog) -> int:
    """Publish the repairable quarantined messages not yet replayed, and return their count.

    Delivery is at-least-once: messages are recorded after they are published, so a failure between
    the two steps causes duplicates rather than data loss.
    """
    replayed = replay_table(spark, path)
    pending = (
        quarantine_table(spark, path)
        .read()
        .join(replayed.read(), _LOG_POSITION_COLUMNS, "left_anti")
    )
    repaired, metrics = measure(repair_messages(pending), messages=F.count("*"))
    if metrics["messages"]:
        publish_messages(
            repaired.selectExpr("new_topic AS topic", "key", "new_value AS value"), log
        )
        replayed.commit(repaired)
    return metrics["messages"]
