"""Tests for suffix-sort deduplication against a brute-force sliding-window reference."""

import hashlib
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import make_docs_df, edge_case_rows, sorted_rows, random_text
from tillstream.llm import suffix_dedup
from tillstream.llm.arrays import lengths_to_offsets
from tillstream.llm.loser_tree import merge_runs, shared_prefixes
from tillstream.llm.queries import repeated_passages
from tillstream.llm.suffix_dedup import SortSizes, find_repeats, remove_repeats
from tillstream.llm.suffix_runs import KeyLayout, sample_suffixes


def brute_force_dedup(rows, window=50):
    ranked_texts = [
        (math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for rank, text in sorted(ranked_texts):
        for start in range(len(text) - window + 1):
            min_rank_by_window.setdefault(text[start : start + window], rank)
    for (doc_id, _), (rank, text) in zip(rows, ranked_texts):
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if min_rank_by_window[text[start : start + window]] < rank:
                duplicate_mask[start : start + window] = b"\1" * window
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )


def collect_dedup_results(spark, rows, *args):
    results = find_repeats(make_docs_df(spark, rows), *args).collect()
    return sorted_rows(
        (r.doc_id, r.n_bytes, list(map(tuple, r.spans)), bytes(r.kept)) for r in results
    )


def generate_overlapping_texts(seed, num_docs):
    """Build texts from random substrings of one source to produce matches of varying length."""
    rng = random.Random(seed)
    source = (
        random_text(seed, 500)
        + "a" * 200
        + "".join(rng.choices("a\0", k=600))
        + "xyz" * 70
    )

    def sample_substring():
        start = rng.randrange(len(source))
        return source[start : start + rng.choice([10, 30, 48, 49, 50, 51, 120])]

    return [
        (rng.randrange(num_docs), "".join(sample_substring() for _ in range(9)))
        for _ in range(num_docs)
    ]


@settings(deadline=None, database=None)
@given(st.integers(0, 2**32), st.lists(st.integers(0, 150), min_size=1, max_size=9))
def test_loser_tree_merges_runs_and_returns_common_prefix_lengths(seed, sizes):
    rng = np.random.default_rng(seed)
    runs = [(rng.random((size, 24)) < 0.07).astype(np.uint8) * 200 for size in sizes]
    runs = [run[np.lexsort(run.T[::-1])] for run in runs]
    keys = np.concatenate(runs)
    run_prefix_lengths = np.concatenate([*map(shared_prefixes, runs)])
    order, prefix_lengths = merge_runs(
        keys, run_prefix_lengths, lengths_to_offsets(sizes)
    )
    assert sorted(order) == list(range(len(keys)))
    assert keys[order].tolist() == sorted(keys.tolist())
    assert prefix_lengths.tolist() == shared_prefixes(keys[order]).tolist()


def test_matches_brute_force_on_edge_case_rows(spark):
    rows = [*edge_case_rows(), (9, "a" * 70 + random_text(6, 30_000)[1000:])]
    assert collect_dedup_results(spark, rows) == sorted_rows(brute_force_dedup(rows))


@pytest.mark.parametrize(
    ("window", "sizes"),
    [
        (50, SortSizes()),
        (16, SortSizes()),
        (50, SortSizes(shard_text_bytes=9000, most_pieces=2)),
    ],
)
def test_single_and_multi_level_sorts_find_matches_of_varying_length(
    spark, window, sizes
):
    rows = generate_overlapping_texts(window, 150)
    assert collect_dedup_results(spark, rows, window, sizes) == sorted_rows(
        brute_force_dedup(rows, window)
    )


def test_hot_route_splitting_reduces_skew_and_preserves_matches(spark, monkeypatch):
    phrase = "a phrase of forty bytes, said everywhere"
    rows = [
        (doc_id, f"{random_text(doc_id, 4)}{phrase}{random_text(doc_id % 1500, 4)}")
        for doc_id in range(2000)
    ]
    captured_routes = []
    original_hot_routes = suffix_dedup._hot_routes

    def capture_hot_routes(*args):
        captured_routes.append(original_hot_routes(*args))
        return captured_routes[0]

    monkeypatch.setattr(suffix_dedup, "_hot_routes", capture_hot_routes)
    assert collect_dedup_results(
        spark, rows, 50, SortSizes(shard_text_bytes=20_000)
    ) == sorted_rows(brute_force_dedup(rows))

    def get_max_route_size(hot_routes):
        ids, texts = zip(*rows)
        batch = pa.record_batch(
            {"doc_id": ids, "variant": ids, "text": [*map(str.encode, texts)]}
        )
        keys = np.concatenate(
            [part.keys for part in sample_suffixes(batch, layout, hot_routes)]
        )
        return np.unique(layout.routes(np.unique(keys, axis=0)), return_counts=True)[
            1
        ].max()

    layout = KeyLayout(50)
    assert (
        get_max_route_size(captured_routes[0])
        < get_max_route_size(captured_routes[0][:0]) / 2
    )


def test_remove_repeats_preserves_columns_and_utf8_boundaries(spark):
    passage = random_text(1, 30)
    docs_df = make_docs_df(
        spark, [(1, f"{passage}é"), (2, f"x{passage}èy"), (3, None), (4, passage)]
    )
    result_df = remove_repeats(docs_df)
    assert result_df.columns == docs_df.columns
    expected = [(1, f"{passage}é"), (2, "xy"), (3, None), (4, "")]
    assert sorted_rows(result_df.select("doc_id", "text")) == expected


def test_filter_on_deduplicated_text_does_not_reevaluate_udf(spark, capsys):
    docs_df = make_docs_df(spark, [(1, random_text(1, 30)), (2, random_text(1, 30))])
    filtered_df = remove_repeats(docs_df).filter("text != ''").select("doc_id", "text")
    filtered_df.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert sorted_rows(filtered_df) == [(1, random_text(1, 30))]


def test_handles_empty_input(spark):
    assert collect_dedup_results(spark, []) == []


def test_query_matches_brute_force_on_sample_documents(spark, samples):
    data_dir = samples / "sf0.001"
    rows = sorted_rows(
        spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    )
    assert sorted_rows(repeated_passages(spark, str(data_dir))) == sorted_rows(
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in brute_force_dedup(rows)
    )
