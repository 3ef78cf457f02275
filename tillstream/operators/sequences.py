"""Skew-resistant running aggregates and as-of joins over time-ordered rows.

A regular window sorts all rows of a key in one task, and a single account or product can hold a
third of the data. These operators split hot keys into chunks that are sorted independently; only
one summary row per chunk goes through the per-key window.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.times import MINUTE, to_micros, parse_timestamp
from tillstream.operators.facts import drop_null_rows
from tillstream.operators.skew import GroupingKeys


class RunningAggregate(NamedTuple):
    """A value and the functions that aggregate it.

    ``running`` aggregates ordered rows, ``summary`` aggregates unordered rows, and ``combine``
    merges two partial results.
    """

    value: Column
    running: Callable[[Column], Column]
    summary: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column) -> RunningAggregate:
    """Define a running sum, which is 0 for an empty window."""
    return RunningAggregate(
        value, F.sum, F.sum, lambda a, b: F.coalesce(a + b, a, b, F.lit(0))
    )


def running_last(value: Column) -> RunningAggregate:
    """Define a running last non-null value, which is null for an empty window.

    Values must be non-decreasing, so that the last one is also the maximum.
    """
    return RunningAggregate(value, partial(F.last, ignorenulls=True), F.max, F.greatest)


def running_min(value: Column) -> RunningAggregate:
    """Define a running minimum of non-null values, which is null for an empty window."""
    return RunningAggregate(value, F.min, F.min, F.least)


def with_time(events: DataFrame) -> DataFrame:
    """Parse ``timestamp`` into a new ``time`` column, which is null for invalid timestamps."""
    # The generator blocks predicate pushdown, which would parse the timestamp twice.
    return events.withColumn(
        "time", F.explode(F.array(parse_timestamp(F.col("timestamp"))))
    )


def filter_timed_events(events: DataFrame, *required_cols: str) -> DataFrame:
    """Return the events with a valid ``time`` and no nulls in the required columns."""
    return drop_null_rows(with_time(events), *required_cols, "time")


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    chunk: Column | None,
    order: Sequence[Column | str],
    **folds: RunningAggregate,
) -> DataFrame:
    """Add running aggregates over all preceding rows of the same key, excluding the current row.

    Args:
        keys: Non-null columns to partition by.
        chunk: A chunk ID that is non-decreasing in ``order``, such as the minute. It may be null
            for all rows of a key that fits in one task, or None if every key fits. See
            ``GroupingKeys.cut``.
        order: The sort order within each key.
        **folds: The aggregates to compute, keyed by output column name.
    """
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    if chunk is None:
        key_window = preceding.partitionBy(*keys).orderBy(*order)
        running = {
            name: agg.running(agg.value).over(key_window) for name, agg in folds.items()
        }
        results = {
            name: agg.combine(F.lit(None), F.col(name)) for name, agg in folds.items()
        }
        return rows.withColumns(running).withColumns(results)

    chunked = rows.withColumn("_chunk", chunk)
    chunk_summaries = (
        drop_null_rows(chunked, "_chunk")
        .groupBy(*keys, "_chunk")
        .agg(*[agg.summary(agg.value).alias(name) for name, agg in folds.items()])
    )
    key_window = preceding.partitionBy(*keys).orderBy("_chunk")
    prefix_aggs = [
        agg.summary(F.col(name)).over(key_window).alias(name)
        for name, agg in folds.items()
    ]
    chunk_prefixes = chunk_summaries.select(
        *keys, "_chunk", F.struct(*prefix_aggs).alias("_carry")
    )

    chunk_window = preceding.partitionBy(*keys, "_chunk").orderBy(*order)
    running = {
        name: agg.running(agg.value).over(chunk_window) for name, agg in folds.items()
    }
    results = {
        name: agg.combine(F.col("_carry")[name], F.col(name))
        for name, agg in folds.items()
    }
    return (
        chunked.withColumns(running)
        .join(chunk_prefixes, [*keys, "_chunk"], "left")
        .withColumns(results)
        .select(*rows.columns, *folds)
    )


def asof_join(
    probes: DataFrame,
    candidates: DataFrame,
    keys: GroupingKeys,
    *,
    probe_time: str,
    candidate_time: str,
    tolerance: timedelta,
    forward: bool = False,
) -> DataFrame:
    """Left as-of join each probe row to the nearest candidate with the same join key.

    The match is at or before the probe's time, or at or after it if ``forward`` is set. Ties are
    broken by the remaining candidate columns, in order, with nulls last. Probes with no match
    within ``tolerance`` get nulls.

    Both sides are unioned into one timeline, so the cost is linear however dense the timestamps
    are. ``keys`` must include the hot keys of both sides, which are split into one-minute chunks.
    """
    value_cols = [
        name
        for name in candidates.columns
        if name not in (*keys.columns, candidate_time)
    ]
    direction = -1 if forward else 1
    sort_time = F.col("_at")
    candidate = F.col("_offer")

    right = candidates.withColumn("_at", F.unix_micros(candidate_time) * direction)
    if keys.hot:
        # Spark also applies this rank limit before the shuffle, which reduces skew when many
        # candidates share a timestamp.
        rank_order = [F.asc_nulls_last(name) for name in ("_at", *value_cols)]
        rank = F.row_number().over(
            Window.partitionBy(sort_time, *keys.columns).orderBy(*rank_order)
        )
        right = right.withColumn("_rank", rank).filter("_rank = 1")
    right = right.select(
        *keys.columns, sort_time, F.struct(sort_time, *value_cols).alias("_offer")
    )
    left = probes.withColumn("_at", F.unix_micros(probe_time) * direction)
    timeline = with_running_aggregates(
        right.unionByName(left, allowMissingColumns=True),
        keys.columns,
        keys.cut(F.floor(sort_time / to_micros(MINUTE))),
        [
            sort_time,
            candidate.isNull(),
            *[candidate[name].desc_nulls_first() for name in value_cols],
        ],
        _match=running_last(candidate),
    )

    match = F.when(
        sort_time - F.col("_match._at") <= to_micros(tolerance), F.col("_match")
    )
    return timeline.filter(candidate.isNull()).select(
        *probes.columns,
        F.timestamp_micros(match["_at"] * direction).alias(candidate_time),
        *[match[name].alias(name) for name in value_cols],
    )
