"""Reports that build the gold layer and its auxiliary tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tillstream.jobs import compaction, drifting_batches, erasure, merges, transform
from tillstream.operators import dimensions, facts
from tillstream.operators.arrivals import split_by_arrival_time, with_arrival_batch
from tillstream.plans.catalog import (
    clean_events,
    clean_lines,
    report,
    transactions,
    user_events,
)
from tillstream.schemas import FACT_TRANSACTIONS
from tillstream.session import scratch_folder
from tillstream.sources.gold import read_gold_inventory, write_gold_table
from tillstream.sources.parquet import read_parquet_recursive
from tillstream.sources.tables import read_payloads, read_table, get_table_path
from tillstream.streaming import gold as streamed

# Number of incremental loads that the merge reports split the history into.
_NUM_LOADS = 3

# Users with no events since this cutoff are considered inactive.
_ACTIVE_SINCE = datetime(2026, 2, 16, tzinfo=UTC)


@report
def fact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the transaction fact table, with one complete row per line item."""
    return _write_and_read_back(clean_lines(spark, data_dir))


@report
def fact_user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the user event fact table, with one complete row per event."""
    return _write_and_read_back(clean_events(spark, data_dir))


@report
def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user dimension from the user event fact table. Order-only users are excluded."""
    return dimensions.build_dimension(clean_events(spark, data_dir), "user_id")


@report
def dim_browser(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the browser dimension from the user event fact table."""
    return dimensions.build_dimension(clean_events(spark, data_dir), "browser")


@report
def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product name dimension from the transaction fact table."""
    return dimensions.build_dimension(clean_lines(spark, data_dir), "product_name")


@report
def dim_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the billing country dimension from the transaction fact table."""
    return dimensions.build_dimension(clean_lines(spark, data_dir), "country")


@report
def dim_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the currency dimension from the transaction fact table."""
    return dimensions.build_dimension(clean_lines(spark, data_dir), "currency")


@report
def dim_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the payment method dimension from the transaction fact table."""
    return dimensions.build_dimension(clean_lines(spark, data_dir), "payment_method")


@report
def transform_latest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest landing batch into the eight gold tables and return their inventory."""
    landing_path = get_table_path(data_dir, "landing_files")
    gold_dir = scratch_folder(spark, "gold")
    transform.transform_latest_batch(spark, landing_path, gold_dir, archived=True)
    return read_gold_inventory(spark, gold_dir)


@report
def backfill_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the eight gold tables from all landing batches and return their inventory."""
    landing_path = get_table_path(data_dir, "landing_files")
    gold_dir = scratch_folder(spark, "gold")
    transform.backfill(spark, landing_path, gold_dir, archived=True)
    return read_gold_inventory(spark, gold_dir)


@report
def incremental_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landing envelopes into the eight gold tables and return their inventory."""
    root = scratch_folder(spark, "incremental")
    landing_path = get_table_path(data_dir, "landing_envelopes")
    streamed.run_incremental_gold(
        spark, landing_path, f"{root}/gold", f"{root}/progress", layout="parquet"
    )
    return read_gold_inventory(spark, f"{root}/gold")


@report
def merge_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge events into six cumulative dimensions and return their members."""
    output_dir = scratch_folder(spark, "dimensions")
    transaction_batches = split_by_arrival_time(
        transactions(spark, data_dir), _NUM_LOADS
    )
    event_batches = split_by_arrival_time(user_events(spark, data_dir), _NUM_LOADS)
    for batch_pair in zip(transaction_batches, event_batches, strict=True):
        merges.merge_dimensions(*batch_pair, output_dir)
    return merges.read_dimensions(spark, output_dir)


@report
def upsert_transaction_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally upsert transactions into a table holding the current version of each."""
    table_path = scratch_folder(spark, "status")
    for batch in split_by_arrival_time(transactions(spark, data_dir), _NUM_LOADS):
        merges.upsert_transaction_status(batch, table_path)
    return merges.status_table(spark, table_path).read()


@report
def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each user event batch with its own schema, then read them back as one table."""
    output_dir = scratch_folder(spark, "batches")
    drifting_batches.write_batches(
        read_table(spark, data_dir, "landing_envelopes"), output_dir
    )
    return drifting_batches.read_batches(spark, output_dir)


@report
def compact_gold_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write transaction facts by arrival batch, compact by event date and return daily totals."""
    root = scratch_folder(spark, "compaction")
    lines = facts.fact_transactions(
        with_arrival_batch(transactions(spark, data_dir)), "batch_id"
    )
    write_gold_table(lines, f"{root}/gold", FACT_TRANSACTIONS)
    compaction.compact_transactions(spark, f"{root}/gold", f"{root}/by_date")
    return compaction.totals_by_date(
        compaction.read_compacted(spark, f"{root}/by_date")
    )


@report
def product_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name history of each product ID, with validity intervals."""
    return dimensions.product_name_history(transactions(spark, data_dir))


@report
def erase_inactive_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the archive and gold without inactive users, returning erased and retained counts."""
    event_dfs = [transactions(spark, data_dir), user_events(spark, data_dir)]
    gold_tables = ("gold_transactions", "gold_user_events", "gold_dimensions")
    erased_copy = erasure.write_erased_copy(
        read_payloads(spark, data_dir, "archive_files"),
        {table: [read_table(spark, data_dir, table)] for table in gold_tables},
        erasure.active_users(event_dfs, _ACTIVE_SINCE),
        scratch_folder(spark, "erasure"),
    )
    return erasure.read_erasure_audit(spark, erased_copy).replace(
        "landing", "archive_files", "source"
    )


def _write_and_read_back(df: DataFrame) -> DataFrame:
    output_dir = scratch_folder(df.sparkSession, "fact")
    df.write.parquet(output_dir)
    return read_parquet_recursive(df.sparkSession, df.schema, output_dir)
