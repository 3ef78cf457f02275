"""Data quality reports for the message log, the landing zone and the events."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators import envelopes, landing_files, monitoring, quality
from tillstream.operators.schema_profile import infer_columns, schema_profile
from tillstream.operators.sets import union_batches
from tillstream.plans.catalog import report, transactions, user_events
from tillstream.schemas import FACT_TRANSACTIONS, FACT_USER_EVENTS, PAYLOAD_SCHEMAS
from tillstream.sources.tables import read_payloads, read_table


@report
def partition_offsets_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing offsets, the hottest key and the resume offset for each log partition."""
    return quality.partition_offsets_report(
        read_table(spark, data_dir, "topic_messages")
    )


@report
def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the health of each landing file to detect lost batches."""
    return landing_files.audit(read_payloads(spark, data_dir, "landing_files"))


@report
def landing_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and types observed in landed payloads, and when each first appeared."""
    return schema_profile(read_payloads(spark, data_dir, "landing_envelopes"))


@report
def read_landing_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred type and the content of every column in each landing batch."""
    return infer_columns(
        landing_files.unpack(read_payloads(spark, data_dir, "landing_files"))
    )


@report
def gold_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which archived batches a legacy loader missed, truncated or duplicated in gold."""
    landed_df = landing_files.unpack(read_payloads(spark, data_dir, "archive_files"))
    table_name_exprs = {
        "gold_transactions": f"'{FACT_TRANSACTIONS}'",
        "gold_user_events": f"'{FACT_USER_EVENTS}'",
        "gold_dimensions": "table_name",
    }
    gold_df = union_batches(
        read_table(spark, data_dir, table).selectExpr(
            f"{name_expr} AS table_name", "batch_id"
        )
        for table, name_expr in table_name_exprs.items()
    )
    expected_df = monitoring.expected_gold_rows(landed_df)
    return monitoring.check_completeness(expected_df, monitoring.count_stored(gold_df))


@report
def message_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages landed in each batch, in total and per topic."""
    return envelopes.message_count(read_table(spark, data_dir, "landing_envelopes"))


@report
def topic_volume_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each batch's message count per topic with its baseline to detect producer outages."""
    return monitoring.topic_volume_drops(
        read_table(spark, data_dir, "landing_envelopes")
    )


@report
def batch_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each landed batch has rows to write to each fact table."""
    return quality.batch_readiness(read_payloads(spark, data_dir, "landing_envelopes"))


@report
def batch_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each batch's landed envelopes with their processing outcomes."""
    return quality.batch_reconciliation(
        read_payloads(spark, data_dir, "landing_envelopes")
    )


@report
def cleaning_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which missing fields cause cleaning to drop rows from the two fact tables."""
    return quality.cleaning_loss_report(
        transactions(spark, data_dir), user_events(spark, data_dir)
    )


@report
def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs delivered more than once, distinguishing exact duplicates from changed payloads."""
    return quality.duplicate_deliveries(_read_events_by_topic(spark, data_dir))


@report
def normalize_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's parsed and normalized timestamp, with its landing batch."""
    events_by_topic = {
        topic: read_payloads(spark, data_dir, topic) for topic in PAYLOAD_SCHEMAS
    }
    return quality.normalize_event_times(events_by_topic)


@report
def arrival_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion lag and the number of late-arriving events per day."""
    return quality.arrival_lag_report(_read_events_by_topic(spark, data_dir))


def _read_events_by_topic(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {topic: read_table(spark, data_dir, topic) for topic in PAYLOAD_SCHEMAS}
