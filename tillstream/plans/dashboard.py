"""Reports that build the full dashboard."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillstream.jobs.refresh import refresh_dashboard, scheduled_run
from tillstream.operators import dashboard
from tillstream.operators.arrivals import with_arrival_batch
from tillstream.operators.facts import fact_transactions, fact_user_events
from tillstream.plans.catalog import (
    clean_events,
    clean_lines,
    report,
    transactions,
    user_events,
)
from tillstream.schemas import FACT_TRANSACTIONS, FACT_USER_EVENTS
from tillstream.session import run_concurrently, scratch_folder
from tillstream.sources.gold import write_gold_table
from tillstream.sources.tables import get_table_path
from tillstream.sources.topics import ParquetLog


@report
def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven dashboard KPI tiles with their titles and captions."""
    return dashboard.kpi_summary(
        clean_lines(spark, data_dir), clean_events(spark, data_dir)
    )


@report
def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both fact tables to gold in weekly batches, then compute every tile and chart."""
    gold_dir = scratch_folder(spark, "gold")
    lines = fact_transactions(
        with_arrival_batch(transactions(spark, data_dir)), "batch_id"
    )
    events = fact_user_events(
        with_arrival_batch(user_events(spark, data_dir)), "batch_id"
    )
    facts = {FACT_TRANSACTIONS: lines, FACT_USER_EVENTS: events}
    run_concurrently(
        spark,
        [partial(write_gold_table, facts[name], gold_dir, name) for name in facts],
    )
    return refresh_dashboard(spark, gold_dir)


@report
def topics_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled pipeline end to end: ingest topics, build gold and compute the tiles."""
    topic_log = ParquetLog(get_table_path(data_dir, "topic_messages"))
    return scheduled_run(spark, topic_log, scratch_folder(spark, "run"))
