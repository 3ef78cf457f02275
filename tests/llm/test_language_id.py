"""Test code lengths against a reference PPM model, and language ID accuracy on held-out data."""

import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import pyarrow as pa
import pytest
from pyspark import TaskContext

from tests.llm.support import make_docs_df, edge_case_rows, sorted_rows, random_text
from tillstream.llm import language_id
from tillstream.llm.language_id import (
    MAX_ENTRIES,
    predict_languages,
    train_language_models,
)
from tillstream.llm.queries import language_predictions

LABELLED_SCHEMA = "doc_id long, text string, lang string"
SYLLABLES = {"one": "ka lo mi né ru sa tö vi", "two": "sch ung ein ka der üb"}
TRAINING_ROWS = [
    (doc_id, random_text(doc_id, 50, SYLLABLES[lang]), lang)
    for lang in SYLLABLES
    for doc_id in range(9)
]


def context_byte_pairs(text, order):
    padded = b"\xff" * order + text.encode()
    return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]


def build_reference_model(texts, order):
    context_counts = defaultdict(Counter)
    for context, byte in (
        pair for text in texts for pair in context_byte_pairs(text, order)
    ):
        for start in range(order + 1):
            context_counts[context[start:]][byte] += 1

    @cache
    def probability(context, byte):
        excluded, escape_prob = set(), 1.0
        for start in range(order + 1):
            counts = {
                b: n
                for b, n in context_counts[context[start:]].items()
                if b not in excluded
            }
            if byte in counts:
                return escape_prob * counts[byte] / (sum(counts.values()) + len(counts))
            if counts:
                escape_prob *= len(counts) / (sum(counts.values()) + len(counts))
            excluded |= counts.keys()
        return escape_prob / (256 - len(excluded))

    return probability


@pytest.mark.parametrize(
    "order, broadcast", [(0, MAX_ENTRIES), (4, MAX_ENTRIES), (4, 400), (6, 50)]
)
def test_code_lengths_match_reference_on_edge_cases(spark, order, broadcast):
    invalid_rows = [(1, None, "one"), (2, "", "three"), (None, "zzz", None)]
    models = train_language_models(
        make_docs_df(spark, TRAINING_ROWS + invalid_rows, LABELLED_SCHEMA),
        order,
        broadcast,
    )
    assert (models.branches is None) == (broadcast == MAX_ENTRIES)
    rows = [
        *edge_case_rows(),
        (9, "12 + 3"),
        (10, "ka"),
        (11, random_text(77, 9, SYLLABLES["two"])),
    ]
    texts_by_lang = {
        lang: [text for _, text, label in TRAINING_ROWS if label == lang]
        for lang in SYLLABLES
    }
    reference_models = {
        lang: build_reference_model(texts, order)
        for lang, texts in texts_by_lang.items()
    }

    def predict(doc_id, text):
        if not any(map(str.isalpha, text or "")):
            return doc_id, "und", 0, None
        (best_bits, lang), (runner_up_bits, _) = sorted(
            (
                -sum(
                    math.log2(model(*pair)) for pair in context_byte_pairs(text, order)
                ),
                lang,
            )
            for lang, model in reference_models.items()
        )
        return doc_id, lang, 1 / (1 + 2 ** (best_bits - runner_up_bits)), best_bits

    def sort_predictions(predictions):
        return sorted(
            map(tuple, predictions), key=lambda row: (str(row[0]), row[3] or 0)
        )

    actual = sort_predictions(
        predict_languages(make_docs_df(spark, rows), models).collect()
    )
    assert actual == [
        pytest.approx(row) for row in sort_predictions(predict(*row) for row in rows)
    ]


def test_sharding_preserves_code_lengths(spark, samples, monkeypatch):
    monkeypatch.setattr(language_id, "_SHARD_CELLS", 50_000)
    docs = spark.read.parquet(f"{samples}/sf0.001/documents.parquet")
    unsharded = train_language_models(docs)
    sharded = train_language_models(docs, max_entries=5000)
    assert unsharded.shards == 0 and sharded.shards > 1

    def collect_code_lengths(models):
        return dict(
            predict_languages(docs, models).select("doc_id", "code_bits").collect()
        )

    assert collect_code_lengths(sharded) == pytest.approx(
        collect_code_lengths(unsharded), rel=1e-12
    )
    assert predict_languages(make_docs_df(spark, []), sharded).collect() == []
    assert sorted_rows(
        predict_languages(make_docs_df(spark, [(1, None)]), sharded)
    ) == [(1, "und", 0, None)]


@pytest.mark.parametrize("broadcast", [MAX_ENTRIES, 400])
def test_precomputing_frequent_ngrams_preserves_predictions(
    spark, monkeypatch, broadcast
):
    models = train_language_models(
        make_docs_df(spark, TRAINING_ROWS, LABELLED_SCHEMA), max_entries=broadcast
    )
    docs = make_docs_df(spark, [*edge_case_rows(), *(row[:2] for row in TRAINING_ROWS)])

    def collect_predictions(cache_size):
        monkeypatch.setattr(language_id, "_USUAL_CELLS", cache_size)
        return Counter(predict_languages(docs, models).collect())

    assert (
        collect_predictions(1)
        == collect_predictions(100)
        == collect_predictions(1 << 20)
    )


def test_tasks_traverse_trees_only_for_uncached_ngrams(spark, monkeypatch):
    models = train_language_models(make_docs_df(spark, TRAINING_ROWS, LABELLED_SCHEMA))
    traversal_count = spark.sparkContext.accumulator(0)
    original_code_lengths = language_id._code_lengths

    def code_lengths_spy(ngrams, *model_args):
        traversal_count.add(len(ngrams) if TaskContext.get() else 0)
        return original_code_lengths(ngrams, *model_args)

    monkeypatch.setattr(language_id, "_code_lengths", code_lengths_spy)
    predict_languages(
        make_docs_df(spark, [(1, TRAINING_ROWS[0][1] + "#")]), models
    ).collect()
    assert traversal_count.value == len(SYLLABLES)


def test_pruned_tree_probabilities_sum_to_one(spark):
    models = train_language_models(
        make_docs_df(spark, TRAINING_ROWS, LABELLED_SCHEMA), max_entries=400
    )
    assert (
        200 < sum(len(successors[0]) for successors, _ in models.trees.values()) <= 400
    )
    (ngrams, _), *_ = language_id._iter_byte_ngrams(
        pa.array([TRAINING_ROWS[0][1].encode() + b"xyz"]), models.order
    )
    for ngram in ngrams[::7]:
        continuations = pa.array(range(ngram >> 8 << 8, (ngram | 255) + 1)).to_numpy()
        bits = language_id._code_lengths(
            continuations, *models.trees["one"], models.order
        )
        assert (2**-bits).sum() == pytest.approx(1)


def test_text_spanning_multiple_slices_is_fully_scored(spark):
    models = train_language_models(make_docs_df(spark, TRAINING_ROWS, LABELLED_SCHEMA))
    rows = [(repeats, "kalo " * repeats) for repeats in (2, 1_000_002, 3)]
    predictions = predict_languages(make_docs_df(spark, rows), models).collect()
    two_repeat_bits, long_text_bits, three_repeat_bits = (
        row.code_bits for row in predictions
    )
    assert long_text_bits == pytest.approx(
        two_repeat_bits + 1_000_000 * (three_repeat_bits - two_repeat_bits)
    )


def test_handles_ties_and_empty_input(spark):
    docs = make_docs_df(spark, [(1, "abc")])
    tied_models = train_language_models(
        make_docs_df(spark, [(1, "ab", "y"), (1, "ab", "x")], LABELLED_SCHEMA)
    )
    assert sorted_rows(predict_languages(docs, tied_models).drop("code_bits")) == [
        (1, "x", 0.5)
    ]
    assert predict_languages(make_docs_df(spark, []), tied_models).collect() == []
    empty_models = train_language_models(make_docs_df(spark, [], LABELLED_SCHEMA))
    assert sorted_rows(predict_languages(docs, empty_models)) == [(1, "und", 0, None)]


def test_query_accuracy_on_held_out_data(spark, samples):
    docs = spark.read.parquet(f"{samples}/sf0.01/documents.parquet")
    rows = (
        language_predictions(spark, f"{samples}/sf0.01").join(docs, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    is_correct = [
        row.lang_pred == row.lang
        for row in rows
        if row.held_out and row.lang_pred != "und"
    ]
    assert len(rows) == docs.count()
    assert sum(is_correct) > 0.97 * len(is_correct) > 250
