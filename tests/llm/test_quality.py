"""Tests for quality metrics and the accuracy of learned rules on held-out labels."""

import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tests.llm.support import make_docs_df, edge_case_rows, sorted_rows, random_text
from tillstream.llm import quality
from tillstream.llm.decision_list import Condition, Rule, first_match, learn_rules
from tillstream.llm.quality import (
    drop_low_quality,
    evaluate_quality,
    learn_quality_rules,
)
from tillstream.llm.queries import quality_verdicts

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)
LABELS_SCHEMA = "doc_id long, quality int"


def brute_force_quality_metrics(doc_id, text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = text.split("\n")
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(8)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        sum(
            line in lines[:i] and line.strip(" \t\v\f\r") != ""
            for i, line in enumerate(lines)
        ),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_quality_metrics_on_edge_cases_and_threshold_boundaries(spark):
    repeated_text = f"{random_text(7, 15)} x {random_text(7, 15)}"
    rows = [
        *edge_case_rows(),
        *(
            (n_words, f"{repeated_text} {random_text(8, n_words)}")
            for n_words in (68, 69)
        ),
    ]
    rows += [(n_words, random_text(9, n_words)) for n_words in (19, 20)]
    results = evaluate_quality(make_docs_df(spark, rows), []).collect()
    assert sorted_rows(
        [row[name] for name in BASE_COLUMNS] for row in results
    ) == sorted_rows(brute_force_quality_metrics(*row) for row in rows)
    assert [row.kept for row in results[-4:]] == [False, True, False, True]


def test_sequential_covering_recovers_true_rules_from_noisy_labels():
    rng = np.random.default_rng(1)
    features = pd.DataFrame(rng.random((6000, 4)), columns=list("abcd"))
    true_labels = (features.a > 0.9) | (features.b <= 0.3) & (features.c > 0.6)
    rules = learn_rules(
        features.assign(bad=true_labels ^ (rng.random(6000) < 0.04))[:4000], "bad"
    )
    matches = [
        np.all([condition.holds(features) for condition in rule.conditions], axis=0)
        for rule in rules
    ]
    assert (np.any(matches, axis=0) == true_labels)[4000:].mean() > 0.99
    assert sum(len(rule.conditions) for rule in rules) <= 8


def test_first_match_returns_name_of_first_matching_rule(spark):
    rules = [Rule((Condition("x", True, threshold),), 1, 1) for threshold in (1, 0)]
    matches = spark.range(3).select(first_match(rules, {"x": F.col("id")})).collect()
    assert [row[0] for row in matches] == [None, "x > 0", "x > 1"]


def test_drops_low_quality_documents_with_edge_case_labels(spark):
    bad_rows = [
        (doc_id, random_text(doc_id, 40).replace(" ", "$$$ "))
        for doc_id in range(100, 120)
    ]
    good_rows = [(doc_id, random_text(doc_id, 40)) for doc_id in range(200, 240)]
    labels = [
        (doc_id, int(doc_id >= 200)) for doc_id, _ in bad_rows[:12] + good_rows[:30]
    ]
    labels += [(None, 0), (230, None), (231, 0), (231, 1), (999, 0), labels[0]]
    docs_df = make_docs_df(
        spark,
        [*bad_rows, *good_rows, good_rows[0], (None, random_text(1, 40)), (1, None)],
    )
    filtered_df = drop_low_quality(
        docs_df,
        learn_quality_rules(docs_df, make_docs_df(spark, labels, LABELS_SCHEMA)),
    )
    assert filtered_df.columns == docs_df.columns
    assert sorted_rows(filtered_df.select("doc_id", "text")) == sorted_rows(
        [*good_rows, good_rows[0], (None, random_text(1, 40))]
    )


def test_rule_learning_computes_metrics_once_per_labelled_document(spark, monkeypatch):
    calls = spark.sparkContext.accumulator(0)
    original_count = quality._count
    monkeypatch.setattr(
        quality, "_count", lambda text: calls.add(1) or original_count(text)
    )
    docs_df = make_docs_df(
        spark, [(doc_id, random_text(doc_id, 40)) for doc_id in range(30)]
    )
    learn_quality_rules(
        docs_df,
        make_docs_df(
            spark, [(doc_id, doc_id % 2) for doc_id in range(30)], LABELS_SCHEMA
        ),
    )
    assert calls.value == 30


def test_handles_empty_input(spark):
    assert (
        learn_quality_rules(
            make_docs_df(spark, edge_case_rows()),
            make_docs_df(spark, [], LABELS_SCHEMA),
        )
        == []
    )
    assert (
        learn_quality_rules(
            make_docs_df(spark, []), make_docs_df(spark, [(1, 0)], LABELS_SCHEMA)
        )
        == []
    )
    assert evaluate_quality(make_docs_df(spark, []), []).collect() == []


def test_held_out_accuracy_on_sample_documents(spark, samples):
    docs_df = spark.read.parquet(f"{samples}/sf0.1/documents.parquet")
    labels_df = spark.read.parquet(f"{samples}/sf0.1/labels.parquet")
    rules = learn_quality_rules(
        docs_df, labels_df.where("doc_id % 2 = 0"), max_examples=1500
    )
    held_out_df = labels_df.where("doc_id % 2 = 1")
    results = (
        evaluate_quality(docs_df.join(held_out_df, "doc_id"), rules)
        .join(held_out_df, "doc_id")
        .toPandas()
    )
    is_good = results.quality == 1
    assert (results.kept == is_good).mean() > (
        ~results.base_failed == is_good
    ).mean() + 0.03
    assert results.kept[is_good & ~results.base_failed].mean() > 0.99


def test_query_matches_brute_force_on_sample_documents(spark, samples):
    docs_df = spark.read.parquet(f"{samples}/sf0.001/documents.parquet").select(
        "doc_id", "text"
    )
    expected = [brute_force_quality_metrics(*row) for row in docs_df.collect()]
    assert sorted_rows(
        quality_verdicts(spark, f"{samples}/sf0.001").select(BASE_COLUMNS)
    ) == sorted_rows(expected)
