"""Tests for log-to-landing ingestion and scheduled runs. Malformed messages are synthetic."""

import json
import threading
import time
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    append_raw_tables,
    event,
    delete_last_commit,
    make_raw_df,
    message,
    order,
    sorted_rows,
)
from tillstream.jobs import refresh
from tillstream.jobs.quarantine import quarantine_messages, quarantine_table
from tillstream.sources.landing import read_landing
from tillstream.sources.topics import ParquetLog
from tillstream.streaming.ingest import ingest_batch


@pytest.fixture
def log(tmp_path):
    return ParquetLog(f"{append_raw_tables(tmp_path)}/topic_messages.parquet")


@pytest.fixture
def send(tmp_path):
    return lambda *messages: append_raw_tables(tmp_path, topic_messages=messages)


@pytest.fixture
def ingest(spark, tmp_path, log):
    def run(duration=None, **options):
        paths = f"{tmp_path}/landing", f"{tmp_path}/progress"
        return ingest_batch(spark, log, *paths, duration=duration, **options)

    return run


@pytest.fixture
def landed(spark, tmp_path):
    return lambda: sorted_rows(
        read_landing(spark, f"{tmp_path}/landing").select("topic", "data")
    )


def test_writes_one_envelope_per_line_with_nested_payload(tmp_path, send, ingest):
    send(message(1, '{\r\n  "total": 1.10\n}'), message(2, '"ping"', "user_events"))
    assert ingest() == 2
    files = (tmp_path / "landing").glob("batch_id=*_batch/part-*")
    assert [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ] == [
        {"Topic": "transaction_events", "Data": {"total": 1.1}},
        {"Topic": "user_events", "Data": "ping"},
    ]


def test_subscribed_topics_are_trimmed_and_matched_exactly(send, ingest, landed):
    send(
        *[
            message(n, str(n), topic)
            for n, topic in enumerate(["a", "A", 'b"]', "a ", "c"])
        ]
    )
    assert ingest(topics=' a ,b"], ') == 2
    assert landed() == [("a", "0"), ('b"]', "2")]
    with pytest.raises(ValueError, match="no topic"):
        ingest(topics=" , ")


def test_payload_cannot_inject_envelope_fields(send, ingest, landed):
    send(message(1, '1, "Topic": "user_events"'), message(2, '{"a":1,"a":2}'))
    assert ingest() == 1
    assert landed() == [("transaction_events", '{"a":1,"a":2}')]


def test_ingest_resumes_from_checkpoint_and_counts_only_new_messages(
    tmp_path, send, ingest, landed
):
    send(message(1, "1"), message(2, "oops"))
    assert [ingest(), ingest()] == [1, 0]
    send(message(3, "1"), message(4, "2"))
    assert ingest() == 2
    delete_last_commit(tmp_path / "progress")
    ingest()
    assert [data for _, data in landed()] == ["1", "1", "2"]


def test_timed_run_ingests_messages_arriving_mid_run(send, ingest):
    send(message(1, "1"))
    threading.Timer(2, send, [message(2, "2")]).start()
    start_time = time.monotonic()
    assert ingest(duration=6) == 2
    assert 6 <= time.monotonic() - start_time < 20


def test_short_run_still_makes_progress_on_backlog(send, ingest):
    send(*[message(n, "1") for n in range(100)])
    assert ingest(duration=0.01) == 100


def test_scheduled_runs_are_incremental_and_recover_from_interruptions(
    spark, tmp_path, log, send
):
    def refresh_kpis():
        kpis_df = refresh.scheduled_run(spark, log, f"{tmp_path}/run")
        return {metric: (label, value) for metric, label, value in kpis_df.collect()}

    assert refresh_kpis() == {}
    send(message(1, event(user_id="u9")))
    assert refresh_kpis().keys() == {
        "most_used_browser",
        "most_active_user",
        "top_event_type",
    }
    send(message(2, order(total="5.00")), message(3, order(total="7.50")))
    final_kpis = refresh_kpis()
    assert final_kpis["total_sales"] == (None, Decimal("12.50"))
    assert final_kpis["most_active_user"] == ("u9", 1)
    for stage in ("ingest", "gold"):
        delete_last_commit(tmp_path / "run" / "progress" / stage)
        assert refresh_kpis() == final_kpis


def test_stage_failure_skips_downstream_stages(spark, tmp_path, log):
    (tmp_path / "topic_messages.parquet" / "torn.parquet").write_text("not Parquet")
    with pytest.raises(StreamingQueryException):
        refresh.scheduled_run(spark, log, f"{tmp_path}/run")
    assert not (tmp_path / "run" / "progress" / "gold").exists()


def test_quarantine_preserves_raw_bytes_and_is_idempotent(spark, tmp_path):
    initial_messages = [message(1, b"\xff\xfe"), message(2, order())]
    for messages in (
        initial_messages,
        initial_messages,
        [*initial_messages, message(3, b"\xff\xfe")],
    ):
        quarantine_messages(
            make_raw_df(spark, "topic_messages", messages), str(tmp_path)
        )
    quarantined_df = (
        quarantine_table(spark, str(tmp_path))
        .read()
        .select("log_offset", "value", "reason")
    )
    assert sorted_rows(quarantined_df) == [
        (1, b"\xff\xfe", "bad_utf8"),
        (3, b"\xff\xfe", "bad_utf8"),
    ]
