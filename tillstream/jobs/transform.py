"""Transform whole batches from the landing zone into gold tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators import facts
from tillstream.operators.envelopes import parse_topic_record
from tillstream.operators.landing_files import newest_file
from tillstream.operators.monitoring import check_completeness, expected_gold_rows
from tillstream.schemas import (
    FACT_TRANSACTIONS,
    FACT_USER_EVENTS,
    TRANSACTION_TOPIC,
    USER_TOPIC,
)
from tillstream.session import cached
from tillstream.sources.gold import TABLES, tombstone_batches, stored_rows, write_gold
from tillstream.sources.landing import open_landing

# A backfill loads this many batches in one pass: a day's worth at one batch every three minutes.
BATCHES_PER_PASS = 480

# Returns all landed envelopes for the given batch ids.
BatchReader = Callable[[Sequence[str]], DataFrame]


def load_envelopes(
    envelopes: DataFrame, gold: str, piece: int | None = None
) -> dict[str, set[str]]:
    """Route, flatten and clean envelopes into the eight gold tables; return batch ids per table.

    The envelopes are read and parsed once, and only the fields that gold needs are cached.
    """
    records = envelopes.select(
        "batch_id",
        parse_topic_record(TRANSACTION_TOPIC).alias("order"),
        parse_topic_record(USER_TOPIC).alias("event"),
    )
    projected = records.selectExpr(
        "batch_id",
        _project_struct_sql("order", facts.ORDER_FIELDS),
        _project_struct_sql("event", facts.EVENT_COLUMNS),
    )
    with cached(projected):
        # Warm the cache: both facts are read concurrently and would each parse the envelopes.
        projected.select().write.save(format="noop", mode="append")
        orders, events = (
            projected.select("batch_id", f"{name}.*") for name in ("order", "event")
        )
        fact_dfs = {
            FACT_TRANSACTIONS: facts.fact_transactions(orders, "batch_id"),
            FACT_USER_EVENTS: facts.fact_user_events(events, "batch_id"),
        }
        return write_gold(fact_dfs, gold, piece)


def reload_batches(read: BatchReader, gold: str, batches: Sequence[str]) -> None:
    """Reprocess the given batches from their envelopes, replacing all of their data in gold."""
    envelopes = read(batches)
    written = load_envelopes(envelopes, gold)
    for table in TABLES:
        tombstone_batches(
            envelopes.sparkSession, gold, table, set(batches) - written[table]
        )


def transform_latest_batch(
    spark: SparkSession, landing: str, gold: str, archived: bool = False
) -> str | None:
    """Load the batch of the most recently modified landing file, and return its id, if any.

    ``landing`` is a directory of files or, with ``archived``, a Parquet archive of them.
    """
    source = open_landing(spark, landing, archived)
    latest_file = newest_file(source.batches()).first()
    if latest_file is None:
        return None
    reload_batches(source.envelopes, gold, [latest_file.batch_id])
    return latest_file.batch_id


def backfill(
    spark: SparkSession,
    landing: str,
    gold: str,
    batches: Sequence[str] | None = None,
    archived: bool = False,
) -> list[str]:
    """Load the given batches, or all landed batches by default, and return their ids.

    Each batch overwrites its previous output, complete or partial; other batches are unchanged. An
    id that is not in landing raises ``ValueError``, so a typo cannot wipe a batch in gold.
    """
    source = open_landing(spark, landing, archived)
    landed_ids = {
        row.batch_id for row in source.batches().select("batch_id").distinct().collect()
    }
    batch_ids = sorted(landed_ids if batches is None else set(batches))
    if unknown_ids := [
        batch_id for batch_id in batch_ids if batch_id not in landed_ids
    ]:
        raise ValueError(f"{landing} holds no batch named {', '.join(unknown_ids)}")
    for start in range(0, len(batch_ids), BATCHES_PER_PASS):
        reload_batches(
            source.envelopes, gold, batch_ids[start : start + BATCHES_PER_PASS]
        )
    return batch_ids


def check_gold(
    spark: SparkSession, landing: str, gold: str, archived: bool = False
) -> DataFrame:
    """Reconcile the row counts expected from landing with those in gold, per table and batch.

    A batch whose ``state`` is not ``complete`` is missing or partial and should be backfilled.
    """
    envelopes = open_landing(spark, landing, archived).envelopes()
    return check_completeness(expected_gold_rows(envelopes), stored_rows(spark, gold))


def _project_struct_sql(struct_col: str, fields: Sequence[str]) -> str:
    projection = ", ".join(f"{struct_col}.{name}" for name in fields)
    return f"struct({projection}) AS {struct_col}"
