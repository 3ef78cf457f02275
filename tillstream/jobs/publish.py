"""Publish records to a topic."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillstream.operators.envelopes import to_messages
from tillstream.sources.topics import MessageLog, publish_messages
from tillstream.streaming.job import start


def publish_events(
    records: DataFrame,
    schema: StructType,
    sink: MessageLog,
    topic: str,
    checkpoint_dir: str | None = None,
    trigger_interval: str | None = None,
) -> None:
    """Publish a batch or streaming DataFrame as JSON messages keyed by user, without cleaning it.

    ``schema`` is the payload schema, ``schemas.TRANSACTION`` or ``schemas.USER_EVENT``. A stream
    requires a ``checkpoint_dir`` to resume from. It runs every ``trigger_interval`` if one is
    given, and otherwise stops once it has processed all available data.
    """
    messages = to_messages(records, schema, topic)
    if not messages.isStreaming:
        publish_messages(messages, sink)
    elif checkpoint_dir is None:
        raise ValueError("Publishing a stream needs a progress folder")
    else:
        writer = messages.writeStream.format(sink.connector).options(
            **sink.sink_options()
        )
        start(writer, checkpoint_dir, trigger_interval).awaitTermination()
