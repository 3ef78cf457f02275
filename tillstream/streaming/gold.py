"""Incrementally load gold tables from the landing zone."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.jobs.transform import BatchReader, load_envelopes, reload_batches
from tillstream.schemas import ENVELOPE
from tillstream.sources import folders
from tillstream.sources.gold import BatchAlreadyLoadedError, has_streaming_writes
from tillstream.sources.landing import LandingFolder, stream_landing
from tillstream.streaming.job import start


def start_incremental_gold(
    envelopes: DataFrame,
    gold: str,
    checkpoint_path: str,
    interval: str | None = None,
    read_batches: BatchReader | None = None,
) -> StreamingQuery:
    """Start loading the eight gold tables from a stream of ``(batch_id, topic, data)``.

    Each micro-batch writes its own increment (``piece``) to every batch it touches, and inserts
    only the dimension values missing from that batch's earlier increments. Replays are idempotent:
    they rewrite the same increment, completing a load that was interrupted between tables.

    A backfilled batch may already contain a micro-batch's rows, so it is fully reloaded with
    ``read_batches``. If no reader is provided, the stream fails before writing.
    """
    spark = envelopes.sparkSession
    if not folders.exists(spark, f"{checkpoint_path}/offsets") and has_streaming_writes(
        spark, gold
    ):
        raise ValueError(
            f"{gold} was filled from another progress folder; rows would be doubled"
        )
    writer = envelopes.writeStream.foreachBatch(
        partial(_load_micro_batch, gold, read_batches)
    )
    return start(writer, checkpoint_path, interval)


def run_incremental_gold(
    spark: SparkSession,
    landing_path: str,
    gold: str,
    checkpoint_path: str,
    layout: str = "lines",
) -> None:
    """Load the envelopes that landed since the last run. This is a no-op if there are none."""

    def read_batches(batch_ids: Sequence[str]) -> DataFrame:
        if layout == "parquet":
            landing_df = spark.read.schema(ENVELOPE).parquet(landing_path)
            return landing_df.filter(F.col("batch_id").isin(batch_ids))
        return LandingFolder(spark, landing_path).envelopes(batch_ids)

    envelopes = stream_landing(spark, landing_path, layout)
    start_incremental_gold(
        envelopes, gold, checkpoint_path, None, read_batches
    ).awaitTermination()


def _load_micro_batch(
    gold: str, read_batches: BatchReader | None, envelopes: DataFrame, epoch: int
) -> None:
    try:
        load_envelopes(envelopes, gold, piece=epoch)
    except BatchAlreadyLoadedError as exc:
        if read_batches is None:
            raise
        reload_batches(read_batches, gold, exc.batches)
        load_envelopes(
            envelopes.filter(~F.col("batch_id").isin(exc.batches)), gold, piece=epoch
        )
