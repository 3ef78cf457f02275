"""Tests for how the library calls Spark's Kafka connector, using a fake that needs no broker."""

import json
from datetime import UTC, datetime

from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from tests.support import event, make_events_df, sorted_rows
from tillstream.jobs.publish import publish_events
from tillstream.schemas import USER_EVENT
from tillstream.sources.landing import read_landing
from tillstream.sources.topics import KafkaLog
from tillstream.streaming.ingest import ingest_batch


class EchoLog(KafkaLog):
    connector = "echo"


def make_echo_connector() -> type[DataSource]:
    """Build a fake connector that emits its options as one message and records writes to a file."""

    class Writer(DataSourceWriter):
        def __init__(self, options):
            self.options = options

        def write(self, messages):
            for message in messages:
                metadata = [
                    self.options["kafka.bootstrap.servers"],
                    message.topic,
                    message.key.decode(),
                ]
                with open(self.options["notes"], "a") as output_file:
                    print(
                        json.dumps([*metadata, json.loads(message.value)["event_id"]]),
                        file=output_file,
                    )
            return WriterCommitMessage()

    class Reader(SimpleDataSourceStreamReader):
        def __init__(self, options):
            timestamp = datetime(2026, 1, 5, tzinfo=UTC)
            self.message = (
                b"u1",
                json.dumps(options).encode(),
                "user_events",
                3,
                41,
                timestamp,
                0,
            )

        def initialOffset(self):
            return {"read": 0}

        def read(self, start):
            return self.readBetweenOffsets(start, {"read": 1}), {"read": 1}

        def readBetweenOffsets(self, start, end):
            return iter([self.message][start["read"] : end["read"]])

    class Connector(DataSource):
        @classmethod
        def name(cls):
            return "echo"

        def schema(self):
            return """key binary, value binary, topic string, partition int, offset bigint,
                timestamp timestamp, timestampType int"""

        def simpleStreamReader(self, schema):
            return Reader(dict(self.options))

        def writer(self, schema, overwrite):
            return Writer(dict(self.options))

    return Connector


def test_ingest_subscribes_with_given_options_and_writes_values_to_landing(
    spark, tmp_path
):
    spark.dataSource.register(make_echo_connector())
    log = EchoLog("broker:9092", {"startingOffsets": "earliest"})
    assert (
        ingest_batch(
            spark, log, f"{tmp_path}/landing", f"{tmp_path}/done", duration=None
        )
        == 1
    )

    [(_, topic, data)] = sorted_rows(read_landing(spark, f"{tmp_path}/landing"))
    assert topic == "user_events"
    assert json.loads(data) == {
        "kafka.bootstrap.servers": "broker:9092",
        "startingoffsets": "earliest",
        "subscribe": "transaction_events,user_events",
    }


def test_publish_sends_keyed_messages_to_configured_brokers(spark, tmp_path):
    spark.dataSource.register(make_echo_connector())
    log = EchoLog("broker:9092", {"notes": f"{tmp_path}/notes"})
    publish_events(make_events_df(spark, event("e7", "u7")), USER_EVENT, log, "clicks")
    assert json.loads((tmp_path / "notes").read_text()) == [
        "broker:9092",
        "clicks",
        "u7",
        "e7",
    ]
