"""Test that sketch-based decontamination exactly matches a brute-force all-pairs comparison."""

import random
import re
from fractions import Fraction

import pytest

from tests.llm.support import make_docs_df, edge_case_rows, sorted_rows, random_text
from tillstream.llm.decontamination import (
    contained_items,
    contamination_report,
    drop_contaminated,
)
from tillstream.llm.queries import benchmark_contamination

ITEMS_SCHEMA = "item_id long, text string"


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(*(words[start:] for start in range(5))))


def brute_force_containment(docs, items, threshold="0.8"):
    shingled_items = [(key, shingles(text)) for key, text in set(items)]
    return [
        (doc_id, item_id, len(doc_shingles & item_shingles) / len(item_shingles))
        for doc_id, doc_shingles in ((key, shingles(text)) for key, text in set(docs))
        for item_id, item_shingles in shingled_items
        if item_shingles
        and Fraction(len(doc_shingles & item_shingles), len(item_shingles))
        >= Fraction(threshold)
    ]


@pytest.mark.parametrize("threshold", ["0.8", "0.3", "1"])
def test_matches_brute_force_on_partially_quoted_items(spark, threshold):
    rng = random.Random(3)
    prefixes = ["", "which of the following is true "]
    items = [
        (
            item_id,
            prefixes[item_id % 2] + random_text(100 + item_id, rng.randint(5, 150)),
        )
        for item_id in range(40)
    ]
    docs = []
    for doc_id in range(150):
        words = rng.choice(items)[1].split()
        excerpt = " ".join(words[: round(len(words) * rng.uniform(0.3, 1.3))])
        docs.append(
            (
                doc_id,
                f"{random_text(doc_id + 500, rng.choice([0, 30, 900]))}. {excerpt.upper()}!",
            )
        )
    matches_df = contained_items(
        make_docs_df(spark, docs),
        make_docs_df(spark, items, ITEMS_SCHEMA),
        5,
        float(threshold),
    )
    assert (
        sorted_rows(matches_df)
        == sorted_rows(brute_force_containment(docs, items, threshold))
        != []
    )


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    at_threshold = f"{random_text(2, 12)} zz zz"
    items = [
        (1, random_text(1, 20)),
        (1, random_text(1, 20)),
        (0, random_text(1, 20)),
        (None, at_threshold),
    ]
    docs = make_docs_df(spark, edge_case_rows())
    items = make_docs_df(spark, [*items, (3, None), (4, "One")], ITEMS_SCHEMA)
    report = contamination_report(docs, items).collect()
    assert len(report) == len(edge_case_rows())
    assert sorted_rows(row for row in report if row.contaminated) == sorted_rows(
        [(doc_id, True, 2, 0, 1.0) for doc_id in (5, 5, 6)]
        + [(doc_id, True, 1, None, 0.8) for doc_id in (6, None)]
    )
    clean_df = drop_contaminated(docs, items)
    assert clean_df.columns == docs.columns
    assert sorted_rows(clean_df.select("doc_id", "text")) == sorted_rows(
        edge_case_rows()[:4] + edge_case_rows()[9:]
    )


def test_handles_empty_input(spark):
    rows = [(1, random_text(1, 20))]
    assert (
        contamination_report(
            make_docs_df(spark, []), make_docs_df(spark, rows, ITEMS_SCHEMA)
        ).count()
        == 0
    )
    assert (
        drop_contaminated(
            make_docs_df(spark, rows), make_docs_df(spark, [], ITEMS_SCHEMA)
        ).count()
        == 1
    )


def test_query_flags_contaminated_sample_documents(spark, samples):
    sf_dir = samples / "sf0.01"
    docs = sorted_rows(
        spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    )
    items = sorted_rows(spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    flagged = (
        benchmark_contamination(spark, str(sf_dir)).filter("contaminated").collect()
    )
    expected = {match[0] for match in brute_force_containment(docs, items)}
    assert {row.doc_id for row in flagged} == expected != set()
