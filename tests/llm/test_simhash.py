"""Tests for SimHash fingerprints, close pairs and clusters against a brute-force reference."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.llm.support import make_docs_df, edge_case_rows, sorted_rows, random_text
from tillstream.llm.queries import simhash_groups
from tillstream.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tillstream.llm.vantage_trees import (
    find_close_pairs,
    build_overlapping_shards,
    find_spanning_pairs,
)


def simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingle_starts = range(max(len(words) - 3, bool(words)))
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return components


def brute_force_clusters(rows):
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in rows]
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (a[1] ^ b[1]).bit_count() <= 4
    ]
    components = connected_components(fingerprints, edges)
    return [
        (*row, min({doc_id for doc_id, _ in components[row]} - {None}, default=None))
        for row in fingerprints
    ]


def all_close_pairs(values, max_distance):
    left, right = np.nonzero(
        np.bitwise_count((values[:, None] ^ values).view("u8")) <= max_distance
    )
    return [(int(a), int(b)) for a, b in zip(values[left], values[right]) if a < b]


@pytest.fixture(scope="module")
def values():
    """Generate fingerprints: small clusters, one large one, and a set varying in only nine bits."""
    rng = np.random.default_rng(5)
    centres = rng.integers(-(2**63), 2**63, 500)
    points = np.r_[np.repeat(centres, 4), np.repeat(centres[0], 700)]
    for _ in range(4):
        points ^= rng.integers(0, 2, len(points)) << rng.integers(0, 64, len(points))
    return np.unique(np.r_[points, np.arange(400)])


def table(spark, fingerprints):
    return make_docs_df(
        spark, [(int(value),) for value in fingerprints], "fingerprint long"
    )


@pytest.mark.parametrize(
    ("distance", "shard_rows"), [(4, 30_000), (4, 250), (1, 60), (7, 900)]
)
def test_close_pairs_match_brute_force(spark, values, distance, shard_rows):
    pairs_df = find_close_pairs(table(spark, values), distance, shard_rows)
    assert sorted_rows(pairs_df) == sorted_rows(all_close_pairs(values, distance))


def test_spanning_pairs_preserve_connected_components_with_fewer_edges(spark, values):
    spanning_pairs = sorted_rows(find_spanning_pairs(table(spark, values), 4, 900))
    all_pairs = all_close_pairs(values, 4)
    assert connected_components(
        values.tolist(), spanning_pairs
    ) == connected_components(values.tolist(), all_pairs)
    assert len(spanning_pairs) < len(all_pairs) / 5


def test_sample_based_sharding_stays_near_target_size(spark):
    fingerprints_df = spark.range(60_000).select(F.xxhash64("id").alias("fingerprint"))
    shard_sizes = (
        build_overlapping_shards(fingerprints_df, 4, 10_000)
        .groupBy("shard")
        .count()
        .toPandas()["count"]
    )
    assert shard_sizes.max() < 12_000
    assert shard_sizes.sum() < 6 * 60_000


def test_clusters_edge_case_rows_and_keeps_one_document_per_cluster(spark):
    rows = [
        *edge_case_rows(),
        *((100 + i, f"{random_text(9, 600)} {i}") for i in range(30)),
    ]
    docs_df = make_docs_df(spark, rows)
    expected = brute_force_clusters(rows)
    groups = find_near_duplicate_groups(docs_df).collect()
    assert sorted_rows(
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in groups
    ) == sorted_rows(expected)

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    representatives = {
        row for row, (doc_id, _, group_id) in zip(rows, expected) if doc_id == group_id
    }
    assert sorted_rows(deduplicated_df.select("doc_id", "text")) == sorted_rows(
        representatives
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_docs_df(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample_documents(spark, samples):
    docs_df = spark.read.parquet(f"{samples}/sf0.001/documents.parquet").select(
        "doc_id", "text"
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in brute_force_clusters(docs_df.collect())
    ]
    assert sorted_rows(simhash_groups(spark, f"{samples}/sf0.001")) == sorted_rows(
        expected
    )
