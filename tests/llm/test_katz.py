"""Test Katz backoff scores against a reference implementation."""

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest

from tests.llm.support import make_docs_df, edge_case_rows
from tillstream.llm.katz import (
    good_turing_discounts,
    load_katz,
    score_texts,
    train_katz,
)
from tillstream.llm.queries import katz_scores


def ngrams(text, order):
    tokens = ["start"] * (order - 1) + (text or "").encode().lower().split() + ["end"]
    return [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]


class ReferenceKatzModel:
    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for ngram in (ngram for text in texts for ngram in ngrams(text, order)):
            for start in range(order):
                self.followers[ngram[start:-1]][ngram[-1]] += 1
        counts_of_counts = [Counter() for _ in range(order)]
        for context, word_counts in self.followers.items():
            counts_of_counts[len(context)].update(word_counts.values())
        self.discounts = [
            good_turing_discounts(histogram) for histogram in counts_of_counts
        ]
        self.distribution = cache(self.distribution)

    def distribution(self, context):
        counts = self.followers.get(context, Counter())
        discounts = self.discounts[len(context)]
        discounted = {
            word: count * discounts[min(count, 6)] for word, count in counts.items()
        }
        probs = {
            word: mass / (counts.total() + (discounted == counts))
            for word, mass in discounted.items()
        }
        lower_order_mass = (
            math.fsum(self.probability(context[1:], word) for word in probs)
            if context
            else 0
        )
        return probs, (1 - math.fsum(probs.values())) / (1 - lower_order_mass)

    def probability(self, context, word):
        probs, backoff_weight = self.distribution(context)
        return probs.get(word) or backoff_weight * (
            self.probability(context[1:], word) if context else 1
        )

    def score(self, doc_id, text):
        doc_ngrams = ngrams(text, self.order)
        unigram_counts = self.followers[()]
        counts = [unigram_counts[ngram[-1]] for ngram in doc_ngrams]
        total = unigram_counts.total() + len(unigram_counts) + 1
        return (
            doc_id,
            len(doc_ngrams),
            sum(count > 0 for count in counts),
            sum(math.log10((count + 1) / total) for count in counts),
            sum(
                math.log10(self.probability(ngram[:-1], ngram[-1]))
                for ngram in doc_ngrams
            ),
        )


def zipf_rows(seed, num_rows):
    rng = random.Random(seed)
    lengths = [rng.randrange(60) for _ in range(num_rows)]
    texts = [
        " ".join(f"W{int(rng.paretovariate(0.5))}" for _ in range(n)) for n in lengths
    ]
    return list(enumerate(texts, 1000 * seed))


def assert_close(actual_df, expected):
    def sort_and_flatten(rows):
        rows = sorted(rows, key=lambda row: repr(row[:3]))
        return [math.inf if value is None else value for row in rows for value in row]

    assert sort_and_flatten(map(tuple, actual_df.collect())) == pytest.approx(
        sort_and_flatten(expected), rel=1e-9
    )


def test_good_turing_discounts_match_hand_computed_values():
    counts_of_counts = {1: 120, 2: 40, 3: 20, 4: 12, 5: 8, 6: 5}
    discounts = good_turing_discounts(counts_of_counts)
    assert discounts == pytest.approx([1, 5 / 9, 2 / 3, 11 / 15, 7 / 9, 2 / 3, 1])
    reserved_mass = sum(
        (1 - discounts[count]) * count * num_ngrams
        for count, num_ngrams in counts_of_counts.items()
    )
    assert reserved_mass == pytest.approx(counts_of_counts[1])
    assert good_turing_discounts({}) == good_turing_discounts({1: 3, 2: 9}) == [1] * 7


def test_reference_probabilities_sum_to_one():
    model = ReferenceKatzModel([text for _, text in zipf_rows(1, 40)], order=3)
    for context in [*model.followers, ("never", "seen")]:
        words = [*model.followers[()], "unknown"]
        assert sum(model.probability(context, word) for word in words) == pytest.approx(
            1
        )


@pytest.mark.parametrize("order", [1, 3])
def test_saved_model_scores_seen_unseen_and_edge_case_rows(spark, tmp_path, order):
    train_rows = zipf_rows(1, 200) + edge_case_rows()[:8]
    held_out_rows = zipf_rows(2, 60) + edge_case_rows()[8:]
    train_katz(
        make_docs_df(spark, train_rows),
        str(tmp_path),
        order,
        block_bytes=4000,
        ranked_words=20,
    )
    scores_df = score_texts(
        make_docs_df(spark, train_rows + held_out_rows),
        load_katz(spark, str(tmp_path)),
        4000,
    )
    model = ReferenceKatzModel([text for _, text in train_rows], order)
    assert_close(scores_df, [model.score(*row) for row in train_rows + held_out_rows])


def test_handles_empty_input(spark, tmp_path):
    model = train_katz(make_docs_df(spark, []), str(tmp_path))
    assert_close(
        score_texts(make_docs_df(spark, [(1, "a b")]), model), [(1, 3, 0, 0, 0)]
    )
    assert score_texts(make_docs_df(spark, []), model).collect() == []


def test_query_holds_out_one_seventh_of_sample_data(spark, samples):
    docs = spark.read.parquet(f"{samples}/sf0.001/documents.parquet")
    rows = docs.select("doc_id", "text").collect()
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    model = ReferenceKatzModel(
        [text for doc_id, text in rows if doc_id not in held_out_ids], order=2
    )
    expected = [
        (
            doc_id,
            doc_id in held_out_ids,
            num_tokens,
            num_in_vocab,
            model.followers[()].total(),
            unigram_score,
            score,
        )
        for doc_id, num_tokens, num_in_vocab, unigram_score, score in (
            model.score(*row) for row in rows
        )
    ]
    assert_close(katz_scores(spark, f"{samples}/sf0.001"), expected)
