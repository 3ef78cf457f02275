"""Tests that erasure removes only inactive users' records. All test data is synthetic."""

import json
from decimal import Decimal

from tests import awkward
from tests.support import (
    assert_results_equal,
    timestamp_at,
    append_raw_tables,
    event,
    make_events_df,
    write_landing_file,
    sorted_rows,
    run_sql,
)
from tillstream.cli import main
from tillstream.jobs.erasure import erase_inactive_users, read_erasure_audit
from tillstream.plans import REPORTS
from tillstream.plans.sql import load_statements
from tillstream.sources.landing import LandingArchive

INACTIVE_USER_ENVELOPE = '{"Topic":"other","Data":{"user_id":"gone"}}'
RETURNING_USER_ENVELOPE = (
    '{"Topic":"user_events","Data":{"user_id":"back","n":0.12345678901234567890123}}'
)
ELEMENTS_WITHOUT_USER = r'null, 12, "12", 1.50, true, "true", "", " [a", "q\"\n", ["x"], {"Data": {"user_id": 7}}'


def test_erasure_writes_filtered_copy_and_is_idempotent(spark, tmp_path, capsys):
    landing = tmp_path / "landing"
    gold = tmp_path / "gold"
    write_landing_file(
        landing,
        "c1/b1.json",
        f"[{INACTIVE_USER_ENVELOPE}, {RETURNING_USER_ENVELOPE}, {ELEMENTS_WITHOUT_USER}, {INACTIVE_USER_ENVELOPE}]",
    )
    write_landing_file(landing, "c2/b1.json.tmp", f"[{INACTIVE_USER_ENVELOPE}]")
    write_landing_file(landing, "c3/b1.json", f"[{INACTIVE_USER_ENVELOPE}")
    legacy_df = spark.sql(
        "VALUES ('gone', 1D), ('back', 0.125D), (NULL, 2D) AS t(user_id, total)"
    )
    legacy_df = legacy_df.withColumn("unit_price", legacy_df.total)
    legacy_df.write.parquet(f"{gold}/fact_transactions/b1_transformed")
    events = [
        event(user_id="back", landed_at=timestamp_at()),
        event(user_id="gone", landed_at=timestamp_at(-1)),
    ]

    first_output = erase_inactive_users(
        spark,
        str(landing),
        str(gold),
        timestamp_at(),
        [make_events_df(spark, *events)],
        str(tmp_path),
    )
    assert sorted_rows(read_erasure_audit(spark, first_output)) == [
        ("fact_transactions", "b1", 2, 1, 1),
        ("landing", "c1/b1.json", 12, 2, 1),
        ("landing", "c2/b1.json.tmp", 0, 1, 1),
        ("landing", "c3/b1.json", None, None, None),
    ]
    archived_rows = sorted_rows(spark.read.parquet(f"{first_output}/landing"))
    assert [
        json.loads(content, parse_float=Decimal) for *_, content in archived_rows
    ] == [
        json.loads(
            f"[{RETURNING_USER_ENVELOPE}, {ELEMENTS_WITHOUT_USER}]", parse_float=Decimal
        ),
        [],
    ]
    assert sorted_rows(
        spark.read.parquet(f"{first_output}/review").select("content")
    ) == [(f"[{INACTIVE_USER_ENVELOPE}",)]
    transactions_df = spark.read.parquet(f"{first_output}/gold/fact_transactions")
    assert sorted_rows(transactions_df.select("user_id", "total")) == [
        ("back", 0.125),
        (None, 2.0),
    ]
    assert INACTIVE_USER_ENVELOPE in (landing / "c1/b1.json").read_text()

    source_args = (
        f"--landing {first_output}/landing --archived --gold {first_output}/gold"
    )
    data_dir = append_raw_tables(tmp_path / "data", user_events=events)
    activity_args = f"--data {data_dir} --cutoff {timestamp_at().isoformat()}"
    main(f"erase {source_args} {activity_args} --target {tmp_path}".split(), spark)
    second_output = capsys.readouterr().out.split()[1].rstrip(";")
    assert [
        row[2:] for row in sorted_rows(read_erasure_audit(spark, second_output))
    ] == [(n, 0, 0) for n in (2, 12, 0)]


def test_json_lines_are_archived_as_arrays_per_batch(spark, tmp_path):
    write_landing_file(
        tmp_path / "landing",
        "batch_id=b2/part-0.txt",
        f"{RETURNING_USER_ENVELOPE}\n{INACTIVE_USER_ENVELOPE}\n{RETURNING_USER_ENVELOPE}\n",
    )
    activity_dfs = [make_events_df(spark, event(user_id="back"))]
    output_dir = erase_inactive_users(
        spark,
        f"{tmp_path}/landing",
        f"{tmp_path}/gold",
        timestamp_at(),
        activity_dfs,
        str(tmp_path),
    )
    retained_df = LandingArchive(spark, f"{output_dir}/landing").envelopes()
    assert (
        sorted_rows(retained_df)
        == [("b2", "user_events", RETURNING_USER_ENVELOPE.partition('"Data":')[2][:-1])]
        * 2
    )


def test_erasure_report_matches_sql_on_edge_case_files(spark, tmp_path):
    tables = awkward.generate_raw_tables(seed=2)
    events = [
        event(user_id=user, landed_at=timestamp_at(days=60))
        for user in ("guest", "", "u1", None)
    ]
    data_dir = append_raw_tables(
        tmp_path, archive_files=tables["landing_files"], user_events=events
    )
    name = "erase_inactive_users"
    assert_results_equal(
        REPORTS[name](spark, data_dir), run_sql(data_dir, load_statements()[name])
    )
