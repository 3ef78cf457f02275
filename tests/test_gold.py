"""Tests for loading gold from landing and reading it back. Malformed files are synthetic."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import (
    landing_file_content,
    append_raw_tables,
    make_envelope,
    event,
    make_events_df,
    make_raw_df,
    make_line_item,
    write_landing_file,
    message,
    order,
    make_orders_df,
    sorted_rows,
    iso_timestamp_at,
)
from tillstream.jobs import compaction, drifting_batches, transform
from tillstream.jobs.adoption import migrate_gold
from tillstream.jobs.refresh import refresh_dashboard
from tillstream.jobs.transform import backfill, check_gold, transform_latest_batch
from tillstream.operators.facts import fact_transactions, fact_user_events
from tillstream.sources import gold as storage
from tillstream.sources.topics import ParquetLog
from tillstream.streaming.gold import run_incremental_gold
from tillstream.streaming.ingest import ingest_batch


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing"


@pytest.fixture
def gold(tmp_path):
    return tmp_path / "gold"


@pytest.fixture
def stored(spark, gold):
    """Return a callable that reads gold row counts keyed by table, batch and member."""
    return lambda: {
        row[:3]: row[3]
        for row in sorted_rows(storage.read_gold_inventory(spark, str(gold)))
    }


def expected_event_rows(batch, **counts):
    """Return the expected gold row counts, given the number of default events per user."""
    facts = {("fact_user_events", batch, user): count for user, count in counts.items()}
    users = {("dim_users", batch, user): 1 for user in counts}
    return facts | users | {("dim_browser", batch, "Safari"): 1}


def expected_order_rows(batch, count):
    """Return the expected gold row counts for `count` default orders."""
    members = dict(
        products="Name of p1", country="US", currency="USD", payment_method="paypal"
    )
    dimensions = {(f"dim_{name}", batch, member): 1 for name, member in members.items()}
    return dimensions | {("fact_transactions", batch, "u1"): count}


def list_parquet_files(directory):
    return sorted(directory.rglob("*.parquet"))


def test_latest_file_determines_batch_even_if_empty(spark, landing, gold, stored):
    write_landing_file(
        landing,
        "c1/b1.json",
        landing_file_content(order(), order() | {"total": "n/a"}, event()),
        minute=1,
    )
    write_landing_file(landing, "c2/b1.json", landing_file_content(event()), minute=1)
    write_landing_file(
        landing, "c3/b1.json", landing_file_content(event())[:-1], minute=1
    )
    write_landing_file(landing, "c4/b1.json", "", minute=5)
    write_landing_file(
        landing, "c1/b2.json", landing_file_content(event(user_id="u2")), minute=5
    )
    write_landing_file(
        landing, "c1/b3.json.tmp", landing_file_content(event(user_id="u3")), minute=9
    )
    for _ in range(2):
        assert transform_latest_batch(spark, str(landing), str(gold)) == "b1"
        assert stored() == expected_order_rows("b1", 1) | expected_event_rows(
            "b1", u1=2
        )


def test_writes_nothing_without_usable_input(spark, landing, gold):
    assert transform_latest_batch(spark, str(landing), str(gold)) is None
    landing.mkdir()
    assert backfill(spark, str(landing), str(gold)) == []
    write_landing_file(landing, "b1.json", "[]")
    assert transform_latest_batch(spark, str(landing), str(gold)) == "b1"
    assert not gold.exists()


def test_file_with_duplicate_json_key_is_loaded(spark, landing, gold, stored):
    content = landing_file_content(event(), event()).replace(
        '"page"', '"page": "cart", "page"', 1
    )
    write_landing_file(landing, "b1.json", content)
    backfill(spark, str(landing), str(gold))
    assert stored() == expected_event_rows("b1", u1=2)


def test_backfill_overwrites_only_requested_batches(spark, landing, gold, stored):
    write_landing_file(landing, "b1.json", landing_file_content(event()))
    write_landing_file(landing, "b 2%.json", landing_file_content(order(), event()))
    assert backfill(spark, str(landing), str(gold)) == ["b 2%", "b1"]
    b1_files = list_parquet_files(gold / "fact_user_events" / "batch=b1")

    write_landing_file(
        landing, "b1.json", landing_file_content(event(user_id="not asked for"))
    )
    write_landing_file(landing, "b 2%.json", landing_file_content(event(user_id="u2")))
    backfill(spark, str(landing), str(gold), ["b 2%"])
    assert stored() == expected_event_rows("b1", u1=1) | expected_event_rows(
        "b 2%", u2=1
    )
    assert list_parquet_files(gold / "fact_user_events" / "batch=b1") == b1_files
    with pytest.raises(ValueError, match="b9"):
        backfill(spark, str(landing), str(gold), ["b9"])


def test_backfill_reads_both_layouts_and_overwrites_streaming_output(
    spark, tmp_path, landing, gold, stored
):
    data_dir = append_raw_tables(
        tmp_path / "data", topic_messages=[message(1, order()), message(2, order())]
    )
    log = ParquetLog(f"{data_dir}/topic_messages.parquet")
    ingest_batch(spark, log, str(landing), f"{tmp_path}/ingested", duration=None)
    run_incremental_gold(spark, str(landing), str(gold), f"{tmp_path}/progress")
    write_landing_file(
        landing, "old/b1.json", landing_file_content(event()), minute=-(10**7)
    )

    streamed_batch, _ = backfill(spark, str(landing), str(gold))
    assert stored() == expected_order_rows(streamed_batch, 2) | expected_event_rows(
        "b1", u1=1
    )
    assert transform_latest_batch(spark, str(landing), str(gold)) == streamed_batch


@pytest.fixture
def stream_in(spark, tmp_path, gold):
    def run(*envelopes, progress="progress"):
        if envelopes:
            append_raw_tables(tmp_path / "data", landing_envelopes=envelopes)
        table_path = f"{tmp_path}/data/landing_envelopes.parquet"
        run_incremental_gold(
            spark, table_path, str(gold), f"{tmp_path}/{progress}", layout="parquet"
        )

    return run


def test_dimension_members_are_deduplicated_across_micro_batches(
    stream_in, gold, stored
):
    stream_in(make_envelope("b:1", event()), make_envelope("b2", order()))
    new_user_event = event(user_id="u2")
    stream_in(
        make_envelope("b:1", event()),
        make_envelope("b:1", new_user_event),
        make_envelope("b2", event()),
    )
    assert stored() == expected_event_rows("b:1", u1=2, u2=1) | expected_event_rows(
        "b2", u1=1
    ) | expected_order_rows("b2", 1)

    files_before = list_parquet_files(gold)
    stream_in()
    assert list_parquet_files(gold) == files_before
    with pytest.raises(ValueError, match="another progress folder"):
        stream_in(progress="elsewhere")


def test_restart_completes_partially_written_batch(stream_in, stored, monkeypatch):
    original_write = storage.write_gold_table

    def failing_write(df, gold, table, *args):
        if table in ("dim_users", "fact_transactions"):
            raise OSError("the disk is full")
        original_write(df, gold, table, *args)

    stream_in(make_envelope("b1", event()))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(storage, "write_gold_table", failing_write)
        stream_in(
            make_envelope("b1", event(user_id="u2")), make_envelope("b1", order())
        )
    stream_in()
    assert stored() == expected_event_rows("b1", u1=1, u2=1) | expected_order_rows(
        "b1", 1
    )


def test_parsed_envelopes_are_cached_before_fact_tables_are_written(
    stream_in, monkeypatch
):
    cache_loaded = []

    def spy_write_gold(facts, *args):
        for fact_df in facts.values():
            cache = fact_df._jdf.queryExecution().optimizedPlan().collectLeaves().head()
            cache_loaded.append(cache.cacheBuilder().isCachedColumnBuffersLoaded())
        return storage.write_gold(facts, *args)

    monkeypatch.setattr(transform, "write_gold", spy_write_gold)
    stream_in(make_envelope("b1", event()), make_envelope("b1", order()))
    assert cache_loaded == [True, True]


def test_keeps_duplicate_envelopes_and_drops_incomplete_ones(stream_in, stored):
    records = [
        order(),
        event(),
        order(user_id=None),
        order(products=[]),
        event(browser=None),
    ]
    envelopes = [make_envelope("b1", record) for record in records * 2]
    stream_in(
        *envelopes,
        *(envelopes[0] | override for override in ({"data": None}, {"data": ""})),
    )
    assert stored() == expected_order_rows("b1", 2) | expected_event_rows("b1", u1=2)


def test_streams_json_array_files(spark, tmp_path, landing, gold, stored):
    for consumer in ("c1", "c2"):
        write_landing_file(
            landing, f"{consumer}/b1.json", landing_file_content(event())
        )
        run_incremental_gold(
            spark, str(landing), str(gold), f"{tmp_path}/progress", layout="arrays"
        )
    assert stored() == expected_event_rows("b1", u1=2)


def test_dashboard_reads_recursively_and_tolerates_missing_fact_table(spark, gold):
    assert sorted_rows(refresh_dashboard(spark, str(gold))) == []
    (gold / "fact_transactions").mkdir(parents=True)
    for subdir in ("b1_transformed", "batch=b2/piece=7", "a/b/c"):
        fact_user_events(make_events_df(spark, event())).write.parquet(
            f"{gold}/fact_user_events/{subdir}"
        )
    assert sorted_rows(refresh_dashboard(spark, str(gold))) == [
        ("most_active_user", 1, "u1", 3),
        ("most_used_browser", 1, "Safari", 3),
        ("top_event_type", 1, "page_view", 3),
        ("top_event_types", 1, "page_view", 3),
    ]


def test_compacted_table_matches_gold_transactions(spark, tmp_path, landing, gold):
    def compact_and_count():
        backfill(spark, str(landing), str(gold))
        compaction.compact_transactions(spark, str(gold), f"{tmp_path}/by_date")
        compacted_df = compaction.read_compacted(spark, f"{tmp_path}/by_date")
        fact_df = storage.read_gold_transactions(spark, str(gold))
        assert sorted_rows(compacted_df.drop("event_date")) == sorted_rows(fact_df)
        return sorted_rows(compacted_df.groupBy("event_date").count())

    write_landing_file(
        landing,
        "b1.json",
        landing_file_content(
            order(products=[make_line_item(), make_line_item()]),
            order(timestamp="soon"),
        ),
    )
    write_landing_file(
        landing,
        "b2.json",
        landing_file_content(order(), order(timestamp=iso_timestamp_at(days=1))),
    )
    for _ in range(2):
        assert compact_and_count() == [
            (date(2026, 1, 5), 3),
            (date(2026, 1, 6), 1),
            (None, 1),
        ]
    initial_files = list_parquet_files(tmp_path / "by_date")
    assert len(initial_files) == 3

    write_landing_file(landing, "b2.json", landing_file_content(order()))
    assert compact_and_count() == [(date(2026, 1, 5), 3), (None, 1)]

    write_landing_file(
        landing,
        "b3.json",
        landing_file_content(
            order(timestamp=iso_timestamp_at(days=1)), order(timestamp="")
        ),
    )
    assert compact_and_count() == [
        (date(2026, 1, 5), 3),
        (date(2026, 1, 6), 1),
        (None, 2),
    ]
    assert [file.exists() for file in initial_files] == [True, False, False]


def test_floating_point_gold_migration_is_idempotent(spark, tmp_path, gold, stored):
    fact_df = fact_transactions(
        make_orders_df(spark, order(total="1234567.89"), order(total="-0.10"))
    )
    legacy_df = fact_df.withColumns(
        {name: fact_df[name].cast("double") for name in ("unit_price", "total")}
    )
    legacy_df.write.parquet(f"{tmp_path}/old/fact_transactions/b1_transformed")
    for _ in range(2):
        assert migrate_gold(spark, f"{tmp_path}/old", str(gold)) == ["b1"]
    assert stored() == expected_order_rows("b1", 2)
    assert sorted_rows(storage.read_gold_transactions(spark, str(gold))) == sorted_rows(
        fact_df
    )
    with pytest.raises(ValueError, match="into itself"):
        migrate_gold(spark, f"{tmp_path}/old", f"{tmp_path}/old/")


def test_money_is_stored_as_decimals(spark, landing, gold):
    write_landing_file(
        landing,
        "b1.json",
        landing_file_content(order()).replace("11.0", "1234567890123456.78"),
    )
    backfill(spark, str(landing), str(gold))
    expected_df = fact_transactions(
        make_orders_df(spark, order(total="1234567890123456.78"))
    )
    assert sorted_rows(storage.read_gold_transactions(spark, str(gold))) == sorted_rows(
        expected_df
    )
    assert spark.read.parquet(
        f"{gold}/fact_transactions"
    ).first().unit_price == Decimal("10.00")


def test_batches_with_schema_drift_store_only_their_own_columns(spark, tmp_path):
    envelopes = [
        make_envelope("plain", event()),
        make_envelope("plain", event(device=None, app_version="dropped")),
        make_envelope("versioned", event(app_version="4.0")),
    ]
    drifting_batches.write_batches(
        make_raw_df(spark, "landing_envelopes", envelopes), str(tmp_path)
    )
    plain_df, versioned_df = (
        spark.read.parquet(f"{tmp_path}/batch={b}") for b in ("plain", "versioned")
    )
    assert versioned_df.columns == [*plain_df.columns, "app_version"]
    merged_df = drifting_batches.read_batches(spark, str(tmp_path))
    assert sorted_rows(merged_df.select("batch_id", "search_query", "app_version")) == [
        ("plain", None, None),
        ("versioned", None, "4.0"),
    ]


def test_backfill_reads_hidden_directories_and_rejects_hidden_files(
    spark, tmp_path, landing, gold, stored
):
    for subdir in ("c0", "_c1", "deep/.c2/_c3"):
        write_landing_file(landing, f"{subdir}/b1.json", landing_file_content(event()))
    backfill(spark, str(landing), str(gold))
    assert stored() == expected_event_rows("b1", u1=3)
    with pytest.raises(ValueError, match="would skip"):
        run_incremental_gold(
            spark, str(landing), str(gold), f"{tmp_path}/progress", "arrays"
        )
    write_landing_file(landing, "c0/_b2.json", "[]")
    with pytest.raises(ValueError, match="cannot read"):
        backfill(spark, str(landing), str(gold))


def test_alternating_backfill_and_streaming_creates_no_duplicates(
    spark, tmp_path, landing, gold, stored
):
    def run_stream():
        run_incremental_gold(
            spark, str(landing), str(gold), f"{tmp_path}/progress", "arrays"
        )

    write_landing_file(landing, "c1/b1.json", landing_file_content(order()))
    backfill(spark, str(landing), str(gold))
    write_landing_file(landing, "c1/b2.json", landing_file_content(event()))
    run_stream()
    assert stored() == expected_order_rows("b1", 1) | expected_event_rows("b2", u1=1)

    write_landing_file(landing, "c2/b2.json", landing_file_content(event()))
    backfill(spark, str(landing), str(gold), ["b2"])
    write_landing_file(landing, "c3/b2.json", landing_file_content(event()))
    run_stream()
    assert stored() == expected_order_rows("b1", 1) | expected_event_rows("b2", u1=3)


def test_check_gold_classifies_missing_short_and_surplus_batches(spark, landing, gold):
    for batch in ("complete", "short", "surplus"):
        write_landing_file(
            landing, f"{batch}.json", landing_file_content(event(), event())
        )
    backfill(spark, str(landing), str(gold))
    for batch, size in {"missing": 1, "short": 3, "surplus": 1}.items():
        write_landing_file(
            landing, f"{batch}.json", landing_file_content(*[event()] * size)
        )
    result_df = check_gold(spark, str(landing), str(gold)).filter(
        "table_name = 'fact_user_events'"
    )
    assert [row[1:] for row in sorted_rows(result_df)] == [
        ("complete", 2, 2, "complete"),
        ("missing", 1, 0, "missing"),
        ("short", 3, 2, "short"),
        ("surplus", 1, 2, "surplus"),
    ]


def test_dashboard_reads_floating_point_batches_in_place(spark, landing, gold):
    def get_total_sales():
        return (
            refresh_dashboard(spark, str(gold))
            .filter("panel = 'total_sales'")
            .first()
            .value
        )

    totals = F.explode(F.lit([1.005, 19.99, float("nan"), float("inf"), 1e17]))
    legacy_df = fact_transactions(make_orders_df(spark, order())).withColumn(
        "unit_price", F.lit(0.1)
    )
    legacy_df.withColumn("total", totals).write.parquet(
        f"{gold}/fact_transactions/a/b0_transformed"
    )
    assert get_total_sales() == Decimal("21.00")

    write_landing_file(landing, "b1.json", landing_file_content(order()))
    backfill(spark, str(landing), str(gold))
    files_before = list_parquet_files(gold)
    assert get_total_sales() == Decimal("32.00")
    assert storage.read_gold_transactions(spark, str(gold)).count() == 6
    assert list_parquet_files(gold) == files_before
