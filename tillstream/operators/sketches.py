"""Approximate aggregates from mergeable, bounded-size sketches, for when exact ones are costly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.times import utc_date, week_start
from tillstream.operators.facts import drop_null_rows, filter_purchases
from tillstream.operators.sequences import filter_timed_events

# 2^15 HyperLogLog registers: a standard error of about 0.6% in at most 32 KiB per day.
_HLL_LOG_REGISTERS = 15

# A percentile's rank error is at most the row count divided by this value.
_QUANTILE_ACCURACY = 10_000

# Sketches are merged in two levels to limit the fan-in to any single task.
_SKETCHES_PER_MERGE = 1_000


def daily_user_sketches(events: DataFrame) -> DataFrame:
    """Compute the event count and a HyperLogLog sketch of user IDs per UTC ``day``."""
    # Hash the IDs first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("user_id"), _HLL_LOG_REGISTERS)
    return (
        filter_timed_events(events, "user_id")
        .groupBy(utc_date(F.col("time")).alias("day"))
        .agg(F.count("*").alias("events"), sketch.alias("sketch"))
    )


def merge_user_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches from multiple loads into one sketch per day."""
    return sketches.groupBy("day").agg(
        F.sum("events").alias("events"), F.hll_union_agg("sketch").alias("sketch")
    )


def estimate_distinct_users(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches to event counts and estimated users per day, per week and overall."""
    day = F.col("day")
    periods = sketches.withColumns(
        {"week": week_start(day), "all": F.lit(None).cast("date"), "first_day": day}
    ).unpivot(
        ["first_day", "events", "sketch"], ["day", "week", "all"], "grain", "period"
    )
    return (
        periods.groupBy("grain", "period")
        .agg(
            F.coalesce("period", F.min("first_day")).alias("period_start"),
            F.sum("events").alias("events"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("users"),
        )
        .drop("period")
    )


def order_value_quantiles(
    transactions: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate order total percentiles per currency over deduplicated completed purchases."""
    order_cols = ["transaction_id", "currency", "total"]
    quantiles = F.percentile_approx(
        "total", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    percentile_map = F.map_from_arrays(F.lit(list(percentiles)), "values")
    return (
        drop_null_rows(filter_purchases(transactions, "completed"), *order_cols)
        .select(*order_cols)
        .distinct()
        .groupBy("currency")
        .agg(F.count("*").alias("orders"), quantiles.alias("values"))
        .select("*", F.explode(percentile_map).alias("percentile", "order_value"))
        .select("currency", "percentile", "orders", "order_value")
    )


def find_heavy_hitters(
    rows: DataFrame, column: str, inverse_support: int = 200
) -> DataFrame:
    """Find the values that occur in at least ``1 / inverse_support`` of the non-null rows.

    Returns ``(item, occurrences, population)``. Runs in one pass with a frequent-items sketch per
    task and no shuffle by key. The count error is under 10% of the threshold, so there are no
    false negatives and no value below 80% of the threshold is reported.
    """
    max_tracked = 50 * inverse_support
    top_items = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(part, {max_tracked}), {2 * inverse_support})"
    )
    return (
        drop_null_rows(rows.select(column), column)
        .groupBy(F.floor(F.spark_partition_id() / _SKETCHES_PER_MERGE))
        .agg(
            F.expr(f"approx_top_k_accumulate({column}, {max_tracked}) part"),
            F.expr("count(*) rows"),
        )
        # Unlike a global aggregate, grouping by a constant returns no rows for empty input.
        .groupBy(F.lit("all"))
        .agg(top_items.alias("frequent"), F.sum("rows").alias("population"))
        .select(F.inline("frequent").alias("item", "occurrences"), "population")
        .filter(F.col("occurrences") >= 0.9 * F.col("population") / inverse_support)
    )
