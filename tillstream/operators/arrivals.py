"""Split stored events by arrival time to backfill a long history in batches."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.times import utc_date, week_start


def with_arrival_batch(events: DataFrame) -> DataFrame:
    """Add a ``batch_id`` derived from the UTC week of ``landed_at``."""
    arrival_week = week_start(utc_date(F.col("landed_at")))
    return events.withColumn(
        "batch_id", F.concat(arrival_week.cast("string"), F.lit("_week"))
    )


def split_by_arrival_time(events: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split events into ``num_batches`` consecutive, equal-length ``landed_at`` intervals."""
    landed_at = F.col("landed_at")
    min_micros, max_micros = events.agg(
        F.unix_micros(F.min(landed_at)), F.unix_micros(F.max(landed_at))
    ).first()
    if min_micros is None:
        return [events] * num_batches
    boundary_micros = (
        min_micros + (max_micros + 1 - min_micros) * i // num_batches
        for i in range(num_batches + 1)
    )
    boundaries = [F.timestamp_micros(F.lit(micros)) for micros in boundary_micros]
    return [
        events.filter((landed_at >= start) & (landed_at < end))
        for start, end in pairwise(boundaries)
    ]
