"""Refresh the dashboard from gold, and run the scheduled pipeline that feeds it."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators.dashboard import dashboard_panels, dashboard_tiles
from tillstream.sources import folders
from tillstream.sources.gold import read_gold_transactions, read_gold_user_events
from tillstream.sources.topics import MessageLog
from tillstream.streaming.gold import run_incremental_gold
from tillstream.streaming.ingest import DEFAULT_TOPICS, ingest_batch

logger = logging.getLogger(__name__)


def refresh_dashboard(spark: SparkSession, gold: str) -> DataFrame:
    """Compute the data for every dashboard tile and chart from all gold data."""
    return dashboard_panels(
        read_gold_transactions(spark, gold), read_gold_user_events(spark, gold)
    )


def scheduled_run(
    spark: SparkSession,
    log: MessageLog,
    root: str,
    topics: str = DEFAULT_TOPICS,
    duration: float | None = None,
) -> DataFrame:
    """Ingest new messages, load them into gold, and return the dashboard tiles for all gold data.

    ``root`` contains ``landing``, ``gold`` and both stages' checkpoints under ``progress``. A failed
    stage raises, so later stages do not run, and the next call resumes each from its checkpoint.
    """
    landing, gold = f"{root}/landing", f"{root}/gold"
    landed_count = ingest_batch(
        spark, log, landing, f"{root}/progress/ingest", topics, duration
    )
    logger.info("Landed %d messages", landed_count)
    if folders.exists(spark, landing):
        run_incremental_gold(spark, landing, gold, f"{root}/progress/gold")
    return dashboard_tiles(
        read_gold_transactions(spark, gold), read_gold_user_events(spark, gold)
    )
