"""Quality filtering with fixed base checks, followed by a decision list learned from labelled texts."""

import string
from collections import Counter
from collections.abc import Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.corpus import limit_arrow_batch_size, text_bytes
from tillstream.llm.decision_list import Rule, first_match, learn_rules
from tillstream.operators.joins import materialize_lookup

MAX_EXAMPLES = 20_000

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW_WORDS = 8

# The bytes that each statistic counts. UTF-8 has one byte outside 0x80 to 0xBF per code point.
_COUNTED_BYTES = {
    "word_chars": bytes(
        {*range(256)} - {*range(0x80, 0xC0), *string.whitespace.encode()}
    ),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_punctuation": string.punctuation.encode(),
}
_STATISTICS = [
    "n_words",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_COUNTED_BYTES,
]

# Features available to rules besides ``n_words``, as (numerator, denominator) statistics.
_RATIOS = {
    "symbol_share": ("n_symbols", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> list[Rule]:
    """Learn an ordered list of rules that reject texts like those labelled ``quality = 0``.

    Training uses at most ``max_examples`` labelled documents, sampled by a hash of their id, and
    then excludes those that fail the base checks. Null labels, ids with conflicting labels and
    labels with no matching document are ignored, and duplicate rows count once. Returns no rules
    unless both classes have examples.
    """
    is_bad = F.col("quality") == 0
    valid_labels = (
        labels.groupBy("doc_id")
        .agg(F.bool_and(is_bad).alias("is_bad"), F.bool_or(is_bad).alias("is_ever_bad"))
        .where("is_bad = is_ever_bad")
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .select("doc_id", "is_bad", F.xxhash64("doc_id").alias("draw"))
    )
    sampled_labels, _ = materialize_lookup(
        valid_labels.orderBy("draw").limit(max_examples)
    )
    labelled_docs = (
        limit_arrow_batch_size(docs)
        .select("doc_id", "text")
        .join(sampled_labels, "doc_id")
    )
    # The explode blocks filter pushdown, which would recompute the statistics in a second worker.
    with_statistics = labelled_docs.withColumn(
        "of", F.explode(F.array(_compute_statistics()))
    )
    features = _build_features(F.col("of"))
    examples = (
        with_statistics.where(~_fails_base_checks(F.col("of")))
        .select(
            "draw", "is_bad", *[value.alias(name) for name, value in features.items()]
        )
        .distinct()
        .orderBy("draw", *features)
        .limit(max_examples)
    )
    return learn_rules(examples.toArrow().to_pandas().drop(columns="draw"), "is_bad")


def evaluate_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``doc_id``, text statistics, ``base_failed``, ``kept`` and ``rejected_by`` per row.

    Words are split on ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate an
    earlier line, and ``n_repeat_words`` counts words in 8-word windows that occur more than once.
    A text fails the base checks (``base_failed``) if it has fewer than 20 words or over 30% of
    them are repeated. Any other text is kept unless a rule matches, in which case ``rejected_by``
    is the first matching rule.

    A null text is treated as empty and fails. Rows are evaluated independently, regardless of
    their ids, and other columns are ignored.
    """
    statistics = F.col("statistics")
    base_failed = _fails_base_checks(statistics)
    matched_rule = first_match(rules, _build_features(statistics))
    return (
        limit_arrow_batch_size(docs)
        .select("doc_id", _compute_statistics().alias("statistics"))
        .select(
            "doc_id",
            "statistics.*",
            base_failed.alias("base_failed"),
            (~base_failed & matched_rule.isNull()).alias("kept"),
            F.when(~base_failed, matched_rule).alias("rejected_by"),
        )
    )


def drop_low_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that :func:`evaluate_quality` keeps, with all columns and without a shuffle."""
    statistics = F.col("statistics")
    is_kept = (
        ~_fails_base_checks(statistics)
        & first_match(rules, _build_features(statistics)).isNull()
    )
    rows = docs.select(
        F.struct("*").alias("row"), _compute_statistics().alias("statistics")
    )
    return limit_arrow_batch_size(rows).where(is_kept).select("row.*")


def _fails_base_checks(statistics: Column) -> Column:
    n_words = statistics["n_words"]
    n_repeat_words = statistics["n_repeat_words"]
    return (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words
    )


def _build_features(statistics: Column) -> dict[str, Column]:
    ratios = {
        name: statistics[numerator] / F.greatest(statistics[denominator], F.lit(1))
        for name, (numerator, denominator) in _RATIOS.items()
    }
    return ratios | {"n_words": statistics["n_words"].cast("double")}


def _compute_statistics() -> Column:
    """Return a struct of statistics for the ``text`` column."""

    @F.arrow_udf(", ".join(f"{name} long" for name in _STATISTICS))
    def text_statistics(texts: pa.Array) -> pa.Array:
        struct_type = pa.struct([(name, pa.int64()) for name in _STATISTICS])
        return pa.array([_count(text.as_py()) for text in texts], struct_type)

    return text_statistics(text_bytes())


def _count(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(set(words)),
        _count_repeated_words(words),
        len(lines),
        len(lines) - len(set(lines)),
        *(
            len(text) - len(text.translate(None, byte_set))
            for byte_set in _COUNTED_BYTES.values()
        ),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    windows = list(
        zip(*(islice(words, start, None) for start in range(REPEAT_WINDOW_WORDS)))
    )
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    n_covered = 0
    covered_until = 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            n_covered += start + REPEAT_WINDOW_WORDS - max(start, covered_until)
            covered_until = start + REPEAT_WINDOW_WORDS
    return n_covered
