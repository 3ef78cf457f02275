"""An exact Hamming-distance self-join of 64-bit fingerprints, using vantage-point trees.

A node sorts its fingerprints by their distance to a vantage point. By the triangle inequality, two
fingerprints within a radius of each other differ by at most that radius in this distance (Yianilos
1993). The upper levels of a tree use this to partition the data into shards that overlap by the
radius, so every close pair is co-located in at least one shard. Each task builds the lower levels
over its shard and queries them with each fingerprint, pruning branches with the same bound.

Distances over all 64 bits concentrate around 32, so with a radius of 4 the shards would overlap
almost entirely. Instead, a forest is used, whose trees compare disjoint subsets of the bits with a
radius of 1 or 0. A close pair is always within the radius in at least one tree.
"""

import random
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators.joins import materialize_lookup
from tillstream.session import measure

SHARD_ROWS = 30_000

# Splits are chosen from a sample of each shard. Sampling affects shard balance, never the result.
_SAMPLE_ROWS = 16_384
_MIN_SAMPLES = 128
_VANTAGE_TRIALS = 8
_MAX_SPLIT_FRACTION = 0.9

_ROUTING_BATCH_SIZE = 1_000_000
_LEAF_ROWS = 16
_COMPARISON_BATCH_SIZE = 1 << 22

_ROUTED_SCHEMA = (
    "shard string, mask long, radius long, is_final boolean, fingerprint long"
)
_EdgeBatches = Iterator[tuple[np.ndarray, np.ndarray]]


class _Metric(NamedTuple):
    """A tree's bit mask for Hamming distance, and the radius within which pairs must be co-located."""

    mask: int
    radius: int

    def distance(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.bitwise_count(((left ^ right) & self.mask).view(np.uint64)).view(
            np.int8
        )


_ALL_BITS = -1


def find_close_pairs(
    points: DataFrame, max_distance: int, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Return the distinct ``fingerprint`` pairs ``left < right`` within ``max_distance`` bits."""

    def keep_all_edges(_: int, links: _EdgeBatches) -> _EdgeBatches:
        return links

    return _search_pairs(points, max_distance, shard_rows, keep_all_edges).distinct()


def find_spanning_pairs(
    points: DataFrame, max_distance: int, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Return pairs with the same connected components as :func:`find_close_pairs`, at most one per shard row."""
    return _search_pairs(points, max_distance, shard_rows, _build_spanning_forest)


def _search_pairs(
    points: DataFrame,
    max_distance: int,
    shard_rows: int,
    reduce_edges: Callable[[int, _EdgeBatches], _EdgeBatches],
) -> DataFrame:
    if not 0 <= max_distance < 64:
        raise ValueError("The distance must be between 0 and 63 bits")

    def search_shard(shard: pa.Table) -> pa.Table:
        values = np.sort(shard["fingerprint"].to_numpy())
        edges = reduce_edges(
            len(values), _find_edges(values, _get_shard_metric(shard), max_distance)
        )
        endpoints = np.concatenate([np.empty((2, 0), np.int64), *edges], axis=1)
        return pa.table(
            {
                "left": values[endpoints.min(axis=0)],
                "right": values[endpoints.max(axis=0)],
            }
        )

    shards = build_overlapping_shards(points, max_distance, shard_rows)
    # Shards are cheap to shuffle but expensive to search, so AQE must not coalesce the partitions.
    num_partitions = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_shard = shards.repartition(num_partitions, "shard").groupBy("shard")
    return by_shard.applyInArrow(search_shard, "left long, right long")


def build_overlapping_shards(
    points: DataFrame, max_distance: int, shard_rows: int
) -> DataFrame:
    """Assign distinct fingerprints to shards of up to about ``shard_rows``, each with its metric.

    Each pass splits every oversized shard several levels deep. Its rows are routed in slices, and
    every slice derives the same splits from the same sample. Passes repeat until no shard is oversized.
    """

    def route_slice(rows: pa.Table, shard_sample: pa.Table) -> pa.Table:
        return _route_to_shards(
            rows, np.sort(shard_sample["sampled"].to_numpy()), max_distance, shard_rows
        )

    root = {"shard": "", "mask": _ALL_BITS, "radius": max_distance}
    pending = points.select("fingerprint").dropna().distinct()
    pending = pending.withColumns({name: F.lit(value) for name, value in root.items()})
    final_shards = []
    while True:
        num_slices = F.ceil(F.count("*") / _ROUTING_BATCH_SIZE).alias("slices")
        shard_sizes, _ = materialize_lookup(
            pending.groupBy("shard").agg(F.count("*").alias("rows"), num_slices)
        )
        with_sizes = pending.join(shard_sizes, "shard")
        row_hash = F.xxhash64("shard", "fingerprint")
        sample = with_sizes.filter(
            F.pmod(row_hash, F.col("rows")) < _SAMPLE_ROWS
        ).select(
            F.col("shard").alias("sampled_shard"),
            F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"),
            F.col("fingerprint").alias("sampled"),
        )
        routed, stats = measure(
            with_sizes.withColumn("slice", F.pmod(row_hash, F.col("slices")))
            .groupBy("shard", "slice")
            .cogroup(sample.groupBy("sampled_shard", "slice"))
            .applyInArrow(route_slice, _ROUTED_SCHEMA),
            pending=F.count_if(~F.col("is_final")),
        )
        final_shards.append(routed.filter("is_final").drop("is_final"))
        if not stats["pending"]:
            return reduce(DataFrame.unionByName, final_shards)
        pending = routed.filter("NOT is_final").drop("is_final")


def _get_shard_metric(shard: pa.Table) -> _Metric:
    return _Metric(shard["mask"][0].as_py(), shard["radius"][0].as_py())


def _build_forest_metrics(max_distance: int, seed: str) -> list[_Metric]:
    """Build metrics on disjoint random bit masks. Exceeding all radii takes ``max_distance + 1`` bits."""
    bits = random.Random(seed).sample(
        [*(1 << bit for bit in range(63)), -(1 << 63)], 64
    )
    masks = [sum(bits[block :: max_distance + 1]) for block in range(max_distance + 1)]
    mask_groups = [masks[start : start + 2] for start in range(0, len(masks), 2)]
    return [_Metric(sum(group), len(group) - 1) for group in mask_groups]


def _find_best_split(
    sample: np.ndarray, metric: _Metric
) -> tuple[float, np.int64, int]:
    """Return the most balanced split as (larger side's fraction, vantage point, distance threshold)."""
    splits = []
    for vantage in sample[:: max(1, len(sample) // _VANTAGE_TRIALS)]:
        counts = np.bincount(
            metric.distance(sample, vantage), minlength=65 + metric.radius
        )
        cdf = np.cumsum(counts) / len(sample)
        larger_fractions = np.maximum(cdf[metric.radius :], 1 - cdf[:65])
        splits.append((larger_fractions.min(), vantage, int(larger_fractions.argmin())))
    return min(splits)


class _Node(NamedTuple):
    """A tree node, with the sampled fingerprints and input fingerprints routed to it."""

    path: str
    metric: _Metric
    sample: np.ndarray
    values: np.ndarray

    def children(self, max_distance: int) -> list["_Node"]:
        """Return two overlapping children, or the roots of a new forest if no split is balanced enough.

        A new root that still cannot be split varies in too few bits to be large, and becomes a leaf.
        """
        larger_fraction, vantage, threshold = _find_best_split(self.sample, self.metric)
        if self.path and larger_fraction <= _MAX_SPLIT_FRACTION:
            inner = self._ring("<", vantage, 0, threshold + self.metric.radius)
            return [inner, self._ring(">", vantage, threshold + 1, 64)]
        if self.path[-1:].isdigit():
            return []
        trees = enumerate(_build_forest_metrics(max_distance, self.path))
        return [
            self._replace(path=f"{self.path}/{n}", metric=metric) for n, metric in trees
        ]

    def _ring(
        self, path_suffix: str, vantage: np.int64, lower_bound: int, upper_bound: int
    ) -> "_Node":
        def filter_by_distance(values: np.ndarray) -> np.ndarray:
            distance = self.metric.distance(values, vantage)
            return values[(distance >= lower_bound) & (distance <= upper_bound)]

        return _Node(
            self.path + path_suffix,
            self.metric,
            filter_by_distance(self.sample),
            filter_by_distance(self.values),
        )


def _route_to_shards(
    rows: pa.Table, sample: np.ndarray, max_distance: int, shard_rows: int
) -> pa.Table:
    """Route one slice of a shard to child shards, splitting as deep as the sample size allows."""
    max_leaf_samples = shard_rows * len(sample) / rows["rows"][0].as_py()
    root = _Node(
        rows["shard"][0].as_py(),
        _get_shard_metric(rows),
        sample,
        rows["fingerprint"].to_numpy(),
    )
    stack, leaves = [root], []
    while stack:
        node = stack.pop()
        is_small = bool(node.path) and len(node.sample) <= max_leaf_samples
        has_enough_samples = node is root or len(node.sample) >= _MIN_SAMPLES
        children = (
            node.children(max_distance) if has_enough_samples and not is_small else []
        )
        stack += children
        if not children:
            labels = (node.path, *node.metric, is_small or has_enough_samples)
            columns = [
                *(pa.repeat(label, len(node.values)) for label in labels),
                node.values,
            ]
            leaves.append(
                pa.table(
                    columns, ["shard", "mask", "radius", "is_final", "fingerprint"]
                )
            )
    return pa.concat_tables(leaves)


def _find_edges(values: np.ndarray, metric: _Metric, max_distance: int) -> _EdgeBatches:
    """Yield indices of close pairs in bounded batches, covering all those within the metric's radius.

    The tree is balanced, so each level is a matrix with one row per node. Some fingerprints are
    duplicated as padding.
    """
    depth = max(0, (len(values) // _LEAF_ROWS).bit_length() - 1)
    nodes = (np.arange(-(-len(values) >> depth) << depth) % len(values))[None, :]
    levels = []
    for _ in range(depth):
        vantages = values[nodes[:, -1]]
        distances = metric.distance(values[nodes], vantages[:, None])
        order = np.argsort(distances, axis=1, kind="stable")
        nodes = np.take_along_axis(nodes, order, axis=1).reshape(2 * len(nodes), -1)
        distances = np.take_along_axis(distances, order, axis=1).reshape(nodes.shape)
        levels.append(
            (
                vantages,
                distances[:, 0] - metric.radius,
                distances[:, -1] + metric.radius,
            )
        )

    leaves = values[nodes]
    full_metric = _Metric(_ALL_BITS, max_distance)
    positions = nodes.ravel()
    leaf_values = leaves.ravel()
    batch_size = max(1, _COMPARISON_BATCH_SIZE // nodes.size)
    for start in range(0, nodes.size, batch_size):
        query = np.arange(start, min(start + batch_size, nodes.size))
        node = np.zeros_like(query)
        for vantages, lower_bounds, upper_bounds in levels:
            distance = metric.distance(leaf_values[query], vantages[node]).repeat(2)
            query = query.repeat(2)
            node = (2 * node[:, None] + [0, 1]).ravel()
            # Each pair is found from its leftmost endpoint, so skip nodes to the left of the query.
            is_at_or_after_query = node >= query // (nodes.size // len(lower_bounds))
            in_range = (lower_bounds[node] <= distance) & (
                distance <= upper_bounds[node]
            )
            to_visit = np.flatnonzero(is_at_or_after_query & in_range)
            query, node = query[to_visit], node[to_visit]
        is_close = (
            full_metric.distance(leaves.take(node, axis=0), leaf_values[query, None])
            <= max_distance
        )
        match_row, leaf_offset = np.divmod(np.flatnonzero(is_close), nodes.shape[1])
        left = positions[query[match_row]]
        right = nodes[node[match_row], leaf_offset]
        yield left[left != right], right[left != right]


def _build_spanning_forest(size: int, links: _EdgeBatches) -> _EdgeBatches:
    """Yield an edge from each non-root index to its component's smallest index, using union-find."""
    root = np.arange(size)
    for left, right in links:
        while (roots_differ := root[left] != root[right]).any():
            left = root[left[roots_differ]]
            right = root[right[roots_differ]]
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while (root != (grandparent := root[root])).any():
                root = grandparent
    non_roots = np.flatnonzero(root != np.arange(size))
    yield non_roots, root[non_roots]
