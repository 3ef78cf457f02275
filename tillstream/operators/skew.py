"""Detect hot keys that are too large for one task, so only they incur skew-handling overhead."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A key is hot if its row count exceeds the average rows per core, clamped to these bounds.
FEWEST_HOT_ROWS = 10_000
MOST_COLD_ROWS = 5_000_000

# Sample fraction for estimating key sizes. Estimates only affect the plan, never the result.
SAMPLED_SHARE = 0.002

# Any key beyond this limit holds less than 0.01% of the rows.
_MAX_HOT_KEYS = 10_000

# Balancing partitions needs a more accurate estimate than detecting hot keys.
_SAMPLE_FRACTION = 0.02

# Approximate cap on rows sorted per deduplication task, regardless of the shuffle partition count.
_MAX_SORTED_ROWS = 500_000


@dataclass(frozen=True)
class GroupingKeys:
    """Grouping columns and the hashes of their hot key values."""

    columns: Sequence[str]
    hot: Sequence[int]

    def gather(self, rows: DataFrame) -> DataFrame:
        """Repartition by key so downstream steps share one shuffle, unless there are hot keys.

        With hot keys, each step instead partially aggregates before its own shuffle to avoid skew.
        """
        return rows if self.hot else rows.repartition(*self.columns)

    def cut(self, chunk: Column) -> Column | None:
        """Return ``chunk`` for hot keys and null for other keys, or None if no key is hot."""
        return (
            F.when(F.xxhash64(*self.columns).isin(*self.hot), chunk)
            if self.hot
            else None
        )


def find_hot_keys(rows: DataFrame, *columns: str) -> GroupingKeys:
    """Detect hot keys by sampling ``columns`` in one scan. Cheapest on unshuffled input."""
    sampled = rows.select(F.xxhash64(*columns).alias("key")).sample(
        SAMPLED_SHARE, seed=1
    )
    min_count = FEWEST_HOT_ROWS * SAMPLED_SHARE
    candidates = sampled.rollup("key").count().filter(F.col("count") >= min_count)
    key_counts = dict(candidates.orderBy(F.desc("count")).take(_MAX_HOT_KEYS + 1))
    rows_per_core = (
        key_counts.pop(None, 0) / rows.sparkSession.sparkContext.defaultParallelism
    )
    threshold = min(rows_per_core, MOST_COLD_ROWS * SAMPLED_SHARE)
    return GroupingKeys(
        columns, [key for key, count in key_counts.items() if count > threshold]
    )


def repartition_and_deduplicate(
    rows: DataFrame,
    keys: Sequence[str],
    group_cols: Sequence[str],
    order: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate rows and co-locate each group in a few partitions, using the same shuffle.

    All other columns must be functionally dependent on ``keys``. Each output partition is sorted
    by ``group_cols`` and ``order``. The input is sampled first to balance the partitions and to
    deduplicate heavily repeated keys before the shuffle.
    """
    group_hash = F.xxhash64(*group_cols)
    key_hash = F.xxhash64(*keys)
    # Unlike sample(), a filter is applied before the derived columns are computed.
    sampled = rows.filter(F.rand(seed=1) < _SAMPLE_FRACTION)
    counts = (
        sampled.select(group_hash.alias("group"), key_hash.alias("key"))
        .rollup("group", "key")
        .count()
    )
    counts = counts.filter(
        F.isnull("key") | (F.col("count") >= FEWEST_HOT_ROWS * _SAMPLE_FRACTION)
    )
    top_counts = counts.orderBy(F.desc("count")).take(_MAX_HOT_KEYS + 1)

    if hot_keys := [row.key for row in top_counts if row.key is not None]:
        rows = rows.filter(~key_hash.isin(hot_keys)).union(
            rows.filter(key_hash.isin(hot_keys)).distinct()
        )
    group_sizes = {row.group: row["count"] for row in top_counts if row.key is None}
    repartitioned = _repartition_evenly(rows, group_hash, key_hash, group_sizes)

    # Unlike distinct(), a window does not need a hash table in addition to the sort.
    dedup_window = Window.partitionBy(*group_cols, *order, *keys, "_task").orderBy(
        "_task"
    )
    numbered = repartitioned.withColumn("_copy", F.row_number().over(dedup_window))
    return numbered.filter("_copy = 1").select(*rows.columns)


def _repartition_evenly(
    rows: DataFrame, group_hash: Column, key: Column, group_sizes: dict[int | None, int]
) -> DataFrame:
    """Repartition rows by a ``_task`` partition ID derived from their group and key hashes.

    ``group_sizes`` holds the sampled row count of each large group, with the total under None.
    Large groups are assigned contiguous ranges that are split into equal-sized partitions. Other
    groups are not split.
    """
    spark = rows.sparkSession
    sample_size = group_sizes.get(None, 1)
    # Target half the average partition size to allow for sampling error.
    target_rows = (
        sample_size
        / _SAMPLE_FRACTION
        / int(spark.conf.get("spark.sql.shuffle.partitions"))
        / 2
    )
    num_partitions = ceil(
        sample_size
        / _SAMPLE_FRACTION
        / min(max(target_rows, FEWEST_HOT_ROWS), _MAX_SORTED_ROWS)
    )

    sizes = {group: size for group, size in group_sizes.items() if group is not None}
    ranges = {
        "_group": [*sizes],
        "_size": [*sizes.values()],
        "_end": [*accumulate(sizes.values())],
    }
    ranges = spark.createDataFrame(
        pa.table(ranges), "_group long, _size long, _end long"
    )
    offset = F.coalesce(
        F.col("_end") - 1 - F.pmod(key, "_size"), F.pmod(group_hash, F.lit(sample_size))
    )
    return (
        rows.join(F.broadcast(ranges), group_hash == F.col("_group"), "left")
        .select(
            *rows.columns,
            (offset * num_partitions / sample_size).cast("int").alias("_task"),
        )
        .repartitionById(num_partitions, "_task")
    )
