"""Tests for repairing and replaying quarantined messages. The malformed messages are synthetic."""

import json

from tests.support import make_raw_df, message, order, sorted_rows
from tillstream.jobs.quarantine import quarantine_messages, replay_quarantine
from tillstream.sources.topics import ParquetLog

REPAIRABLE_MESSAGES = [
    message(1, '{"user_id": "u1"}', " User_Events"),
    message(2, '\ufeff{"city": "Köln"}', "user_events"),
    message(3, '{"tax": 1.25, "products": [{"quantity": 2.0}]}'),
    message(4, '{"products": [{"product_id": "p1", "quantity": "3"}]}'),
]
UNREPAIRABLE_MESSAGES = [
    message(10, b'{"user_id": "K\xf6"}', "user_events"),
    message(11, '{"user_id": "u3", "total": "n/a"}'),
    message(12, '{"total": true}'),
    message(13, '{"total": "12,50"}'),
    message(14, '{"products": [{"quantity": 2.5}]}'),
    message(15, '{"products": [{"quantity": "two"}]}'),
    message(5, "{}", "stock_levels"),
    message(6, '{"user_id": "u'),
    message(7, "[]"),
    message(8, None),
]


def test_repairable_messages_are_replayed_once(spark, tmp_path):
    quarantine_path = f"{tmp_path}/quarantine"
    sink = ParquetLog(f"{tmp_path}/log")

    def quarantine_and_replay(*messages):
        quarantine_messages(
            make_raw_df(spark, "topic_messages", messages), quarantine_path
        )
        return replay_quarantine(spark, quarantine_path, sink)

    assert quarantine_and_replay(*UNREPAIRABLE_MESSAGES, message(9, order())) == 0
    assert quarantine_and_replay(*REPAIRABLE_MESSAGES[:3]) == 3
    assert quarantine_and_replay(*REPAIRABLE_MESSAGES) == 1
    replayed_rows = sorted_rows(sink.read(spark).select("topic", "value"))
    assert [(topic, json.loads(value)) for topic, value in replayed_rows] == [
        ("transaction_events", {"products": [{"product_id": "p1", "quantity": 3}]}),
        ("transaction_events", {"tax": 1.25, "products": [{"quantity": 2}]}),
        ("user_events", {"city": "Köln"}),
        ("user_events", {"user_id": "u1"}),
    ]
