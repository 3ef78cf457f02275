"""Ingest messages from the message log into the landing zone."""

import time

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.times import batch_label
from tillstream.operators.envelopes import wrap_envelope
from tillstream.schemas import PAYLOAD_SCHEMAS
from tillstream.sources.landing import write_landing
from tillstream.sources.topics import MessageLog, read_topics
from tillstream.streaming.job import start

DEFAULT_TOPICS = ", ".join(PAYLOAD_SCHEMAS)
DEFAULT_DURATION = 40.0

_POLL_SECONDS = 0.2


def ingest_batch(
    spark: SparkSession,
    log: MessageLog,
    landing: str,
    progress: str,
    topics: str = DEFAULT_TOPICS,
    duration: float | None = DEFAULT_DURATION,
) -> int:
    """Ingest the messages that arrived since the last run and return the number written.

    Runs for ``duration`` seconds or, if ``None``, until the backlog is drained. Messages that are
    not UTF-8 JSON are dropped without affecting the rest. Batches are named after the UTC minute
    in which they are written; runs within the same minute append files to the same batch.

    Offsets count as consumed only once their files are committed, so an interruption never loses
    or duplicates data. Each landing directory must use a single checkpoint directory, ``progress``.
    """
    envelopes = wrap_envelope(read_topics(spark, log, topics))
    observed_df = envelopes.observe("landed", F.count("*").alias("messages"))
    writer = write_landing(observed_df, landing, batch_label(F.current_timestamp()))
    interval = None if duration is None else f"{min(duration / 4, 10.0):.3f} seconds"
    query = start(writer, progress, interval)
    try:
        return _await_landed_count(
            query, float("inf") if duration is None else time.monotonic() + duration
        )
    finally:
        query.stop()


def _await_landed_count(query: StreamingQuery, deadline: float) -> int:
    """Wait for the query to terminate and return the total number of messages written.

    A micro-batch in progress at the deadline is allowed to finish. Otherwise, a backlog that takes
    longer than one run to process would never be ingested.
    """
    counts_by_batch: dict[int, int] = {}
    batches_before_deadline = 0
    while not query.awaitTermination(_POLL_SECONDS):
        counts_by_batch |= _get_landed_counts_by_batch(query)
        if time.monotonic() < deadline:
            batches_before_deadline = len(counts_by_batch)
        elif len(counts_by_batch) > batches_before_deadline or _is_idle(query):
            query.stop()
    return sum((counts_by_batch | _get_landed_counts_by_batch(query)).values())


def _is_idle(query: StreamingQuery) -> bool:
    return query.status["message"].startswith("Waiting")


def _get_landed_counts_by_batch(query: StreamingQuery) -> dict[int, int]:
    return {
        batch_progress.batchId: batch_progress.observedMetrics["landed"]["messages"]
        for batch_progress in query.recentProgress
        if "landed" in batch_progress.observedMetrics
    }
