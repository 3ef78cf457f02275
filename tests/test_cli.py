"""End-to-end CLI tests, from publishing records to reading the dashboard."""

import pytest

from tests.support import (
    append_raw_tables,
    event,
    make_line_item,
    message,
    order,
    sorted_rows,
)
from tillstream.cli import build_parser, main
from tillstream.jobs import merges
from tillstream.streaming.catalog import JOBS


@pytest.fixture
def run(spark, capsys):
    def run_command(command: str) -> str:
        main(command.split(), spark)
        return capsys.readouterr().out

    return run_command


def test_end_to_end_pipeline_from_publish_to_dashboard(spark, tmp_path, run):
    data_dir = append_raw_tables(
        tmp_path / "data", transaction_events=[order()], user_events=[event(), event()]
    )
    log_arg, landing_arg, gold_arg = (
        f"--{name} {tmp_path}/{name}" for name in ("log", "landing", "gold")
    )
    for table_name in ("transaction_events", "user_events"):
        run(
            f"publish --records {data_dir}/{table_name}.parquet --payload {table_name} {log_arg}"
        )

    assert run(f"transform {landing_arg} {gold_arg}") == "Nothing has landed yet\n"
    assert (
        run(f"ingest {log_arg} {landing_arg} --progress {tmp_path}/p1 --drain")
        == "Landed 3 messages\n"
    )
    run(f"incremental {landing_arg} {gold_arg} --progress {tmp_path}/p2")
    assert run(f"backfill {landing_arg} {gold_arg}") == "Loaded 1 batches\n"
    run(f"refresh {gold_arg} --output {tmp_path}/panels")
    assert ("most_active_user", 1, "u1", 2) in sorted_rows(
        spark.read.parquet(f"{tmp_path}/panels")
    )

    run(f"compact {gold_arg} --target {tmp_path}/by_date")
    assert (tmp_path / "by_date" / "event_date=2026-01-05").is_dir()
    assert "11.00" in run(f"run {log_arg} --root {tmp_path}/root")
    assert "$11.00" in run(f"report kpi_summary --data {data_dir}")


@pytest.mark.parametrize("job", JOBS)
def test_streaming_job_consumes_log(spark, tmp_path, run, job):
    cart_event = event(event_type="add_to_cart", product_id="p1", quantity="2")
    records = [cart_event, *[order(f"t{i}", status="failed") for i in range(3)]]
    data_dir = append_raw_tables(
        tmp_path, topic_messages=[message(*entry) for entry in enumerate(records)]
    )
    run(f"follow {job} --log {data_dir}/topic_messages.parquet --target {tmp_path}/job")
    run(f"show {job} --target {tmp_path}/job --output {tmp_path}/result")
    assert not spark.read.parquet(f"{tmp_path}/result").isEmpty()


def test_invalid_message_is_quarantined_and_replayed(tmp_path, run):
    # The string-typed quantity is a synthetic error introduced for this test.
    data_dir = append_raw_tables(
        tmp_path,
        topic_messages=[message(1, order(products=[make_line_item(quantity="2")]))],
    )
    log_arg = f"--log {data_dir}/topic_messages.parquet"
    run(f"quarantine {log_arg} --target {tmp_path}/bad --progress {tmp_path}/progress")
    assert (
        run(f"replay {log_arg} --quarantine {tmp_path}/bad") == "Replayed 1 messages\n"
    )


def test_merges_batches_and_lists_obsolete_versions(spark, tmp_path, run):
    data_dir = append_raw_tables(
        tmp_path / "data", transaction_events=[order()], user_events=[event()]
    )
    for _ in range(3):
        run(f"merge --data {data_dir} --target {tmp_path}")
    first_version_paths = sorted(map(str, tmp_path.glob("*/[dm]*-0000000000-*")))
    assert run(f"obsolete --target {tmp_path}").split() == first_version_paths
    assert len(first_version_paths) == 2 * 7
    assert merges.read_dimensions(spark, str(tmp_path)).count() == 6
    assert (
        merges.status_table(spark, f"{tmp_path}/transaction_status").read().count() == 1
    )


def test_run_raises_on_missing_source_path(tmp_path, run):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        run(f"run --log {tmp_path}/nowhere --root {tmp_path}/root")


@pytest.mark.parametrize(
    ("options", "duration"), [("", 40), ("--duration 5", 5), ("--drain", None)]
)
def test_parses_ingest_duration(options, duration):
    command = (
        f"ingest --bootstrap-servers broker:9092 --landing l --progress p {options}"
    )
    assert build_parser().parse_args(command.split()).duration == duration
