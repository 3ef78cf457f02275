"""Detect licence statements by Dice similarity of word bigrams, using only DataFrame operations.

Dice(A, B) = 2 |A and B| / (|A| + |B|) can reach t only if the smaller set is at least t / (2 - t)
times the size of the larger. This bound prunes candidates without false negatives. A passage is
compared only with templates whose size is within the bound (length filtering), and only if that
fraction of its bigrams occurs in templates. A match must also cover that fraction of a template, so
it must contain a bigram from any subset larger than the remainder. Documents with no such bigram
are dropped before being split into passages (prefix filtering).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.llm.corpus import row_key, filter_by_keys, word_windows
from tillstream.llm.license_templates import get_standard_templates
from tillstream.operators.joins import lookup_join, materialize_lookup

DICE_THRESHOLD = 0.85

# Texts are split into segments at line and sentence boundaries.
_SEGMENT_DELIMITER = r"\n|[.!?]\s"

# Tolerance so that floating-point rounding does not reject a value exactly on a bound.
_EPSILON = 1e-9


def find_license_matches(
    docs: DataFrame,
    templates: DataFrame | None = None,
    threshold: float = DICE_THRESHOLD,
) -> DataFrame:
    """Return ``doc_id``, ``license`` and the highest ``dice`` for each licence in each document.

    A passage is any span of consecutive lines or sentences, so it may cover wrapped lines, several
    paragraphs or the whole text. Each passage is assigned the licence of its most similar template
    if the score reaches the threshold; ties go to the name that sorts first. Matching ignores case,
    punctuation, whitespace and the "licence"/"license" spelling difference.
    ``templates`` has ``license`` and ``text``, and defaults to :func:`get_standard_templates`.

    When matching passages overlap, the one with the highest count of bigrams in its template minus
    bigrams not in it determines the licence. Ties go to the higher Dice score, then fewer segments,
    then the earlier start. So the first two clauses of BSD-3-Clause do not count as BSD-2-Clause.

    Null texts and texts with fewer than two words never match. Duplicate rows count once, and rows
    with a null or shared ID are each matched on their own text. Other columns are ignored.
    """
    matches = _match_templates(docs, templates, threshold)
    return matches.select(F.col("key.id").alias("doc_id"), "license", "dice")


def build_license_report(
    docs: DataFrame,
    templates: DataFrame | None = None,
    threshold: float = DICE_THRESHOLD,
) -> DataFrame:
    """Return ``doc_id``, ``n_licenses``, and the best ``license`` with its ``dice`` for each row.

    Aggregates :func:`find_license_matches`. ``license`` and ``dice`` are null for unmatched rows.
    """
    matches_by_key = _match_templates(docs, templates, threshold).groupBy("key")
    summary = matches_by_key.agg(F.count("*").alias("n_licenses"), _best_match())
    return lookup_join(
        docs.select(row_key().alias("key")), summary, ["key"], "left"
    ).select(
        F.col("key.id").alias("doc_id"),
        F.coalesce("n_licenses", F.lit(0)).alias("n_licenses"),
        "best.license",
        "best.dice",
    )


def _best_match(*extra_cols: str) -> Column:
    return F.min(F.struct(-F.col("dice"), "license", "dice", *extra_cols)).alias("best")


def _words(text: Column | str) -> Column:
    """Tokenize a text into normalized words. A version number such as 2.0 is one word."""
    normalized = F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))
    return F.regexp_extract_all(
        normalized, F.lit(r"[0-9]++\.[0-9]++|[\p{L}\p{N}]++"), 0
    )


def _explode_bigrams(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with one row per distinct bigram, with the distinct count as ``size``."""
    bigrams = _distinct_bigrams(F.col("words"))
    # Exploding a one-element array keeps Catalyst from repeating the work in inferred filters.
    return (
        texts.withColumn("words", F.explode(F.array(_words("text"))))
        .withColumn("bigrams", F.explode(F.array(bigrams)))
        .withColumns({"size": F.size("bigrams"), "bigram": F.explode("bigrams")})
        .drop("text", "words", "bigrams")
    )


def _distinct_bigrams(words: Column) -> Column:
    bigrams = F.zip_with(words, F.slice(words, 2, F.size(words)), _make_bigram)
    return F.array_distinct(F.array_compact(bigrams))


def _make_bigram(first: Column, second: Column) -> Column:
    return F.concat(first, F.lit(" "), second)


def _match_templates(
    docs: DataFrame, templates: DataFrame | None, threshold: float
) -> DataFrame:
    """Return ``key``, ``license`` and ``dice`` for each licence matched in each distinct row."""
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    if templates is None:
        spdx_ids, texts = zip(*get_standard_templates())
        columns = F.lit(list(spdx_ids)).alias("license"), F.lit(list(texts)).alias(
            "text"
        )
        templates = docs.sparkSession.range(1).select(F.inline(F.arrays_zip(*columns)))
    min_ratio = threshold / (2 - threshold) - _EPSILON
    distinct_templates = templates.select("license", "text").dropna().distinct()
    template_index, _ = materialize_lookup(
        _explode_bigrams(
            distinct_templates.withColumn("template", F.xxhash64("text"))
        ).withColumnRenamed("size", "template_size")
    )

    candidate_docs = filter_by_keys(
        docs, _find_candidate_docs(docs, template_index, min_ratio)
    )
    texts = candidate_docs.select(row_key().alias("key"), "text")
    # Texts expand to many times their size as passages, so their partitions must not be coalesced.
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sizes = F.col("size"), F.col("template_size")
    return _resolve_overlaps(
        _find_candidate_passages(
            texts.repartition(num_partitions, "key").distinct(),
            template_index,
            min_ratio,
        )
        .join(template_index, "bigram")
        .filter(F.least(*sizes) >= min_ratio * F.greatest(*sizes))
        .groupBy("key", "start", "end", "license", "template", *sizes)
        .agg(F.count("*").alias("shared"))
        .withColumn("dice", 2 * F.col("shared") / sum(sizes))
        .filter(F.col("dice") >= threshold - _EPSILON)
        .withColumn("evidence", 2 * F.col("shared") - F.col("size"))
        .groupBy("key", "start", "end")
        .agg(_best_match("evidence"))
        .select("key", "start", "end", "best.license", "best.dice", "best.evidence")
    )


def _find_candidate_passages(
    texts: DataFrame, template_index: DataFrame, min_ratio: float
) -> DataFrame:
    """Return candidate passages as ``key``, ``start``, ``end``, ``size`` and ``bigram``.

    A passage has one row per distinct bigram that also occurs in a template, while ``size`` counts
    all its distinct bigrams. A passage whose last segment adds no new bigram is dropped in favour
    of the shorter equivalent, so repetitive text does not produce a quadratic number of passages.
    """
    max_template_size = template_index.select(F.max("template_size")).first()[0] or 0
    vocabulary, _ = materialize_lookup(
        template_index.select("bigram", F.lit(True).alias("known")).distinct()
    )
    segment_bigrams = _explode_segment_bigrams(
        texts, max_template_size, min_ratio
    ).join(vocabulary, "bigram", "left")
    start = F.explode(F.sequence("first_start", "last_start"))
    cumulative_window = Window.partitionBy("key", "start").orderBy("piece")
    passages = (
        segment_bigrams.groupBy("key", "piece", "first_start", "last_start")
        .agg(F.count("*").alias("size"), F.count("known").alias("known"))
        .withColumn("start", start)
        .groupBy("key", "start", "piece")
        .agg(F.sum("size").alias("size"), F.sum("known").alias("known"))
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in ("size", "known")}
        )
        .filter(F.least("known", F.lit(max_template_size)) >= min_ratio * F.col("size"))
        .select("key", "start", F.col("piece").alias("end"), "size")
    )
    known_bigrams = segment_bigrams.filter("known").select(
        "key", "piece", "bigram", start.alias("start")
    )
    return (
        passages.join(known_bigrams, ["key", "start"])
        .filter(F.col("piece") <= F.col("end"))
        .drop("piece")
    )


def _explode_segment_bigrams(
    texts: DataFrame, max_template_size: int, min_ratio: float
) -> DataFrame:
    """Return ``key``, each ``bigram`` and ``piece``, the index of the segment in which it ends.

    Segments without words are not counted. The row is the bigram's first occurrence in passages
    that start in segments ``first_start`` through ``last_start``. Passages that start earlier
    either already contain it or are too large for any template.
    """

    def get_segment_bigrams(words: Column, segment_idx: Column) -> Column:
        """Return the bigram crossing into a segment (null for the first), then those within it."""
        prev_word = F.try_element_at(F.get("words", segment_idx - 1), F.lit(-1))
        return F.concat(
            F.array(_make_bigram(prev_word, words[0])), _distinct_bigrams(words)
        )

    words = F.filter(
        F.transform(F.split("text", _SEGMENT_DELIMITER), _words),
        lambda segment: F.size(segment) > 0,
    )
    earliest_starts = _start_lower_bounds(
        F.col("bigrams"), max_template_size, min_ratio
    ).alias("earliest")
    occurrence_window = Window.partitionBy("key", "bigram").orderBy("piece", "place")
    return (
        texts.select("key", F.explode(F.array(words)).alias("words"))
        .select(
            "key",
            F.explode(F.array(F.transform("words", get_segment_bigrams))).alias(
                "bigrams"
            ),
        )
        .select(
            "key",
            F.posexplode(F.arrays_zip("bigrams", earliest_starts)).alias(
                "piece", "own"
            ),
        )
        .select("key", "piece", "own.*")
        .select(
            "key", "piece", "earliest", F.posexplode("bigrams").alias("place", "bigram")
        )
        .filter(F.col("bigram").isNotNull())
        .withColumn("last_start", F.col("piece") - (F.col("place") == 0).cast("int"))
        .withColumn(
            "first_start",
            F.greatest("earliest", F.lag("last_start").over(occurrence_window) + 1),
        )
        .filter(F.col("first_start") <= F.col("last_start"))
        .drop("earliest", "place")
    )


def _start_lower_bounds(
    bigrams: Column, max_template_size: int, min_ratio: float
) -> Column:
    """Given each segment's bigrams, return a lower bound on the start of any match containing it.

    Segments are grouped into blocks, and a block is closed once it is too large to match the
    largest template. A match can therefore start no earlier than the block before its last one.
    """

    def make_state(seen: Column, count: Column, block_starts: Column) -> Column:
        return F.struct(
            seen.alias("seen"), count.alias("count"), block_starts.alias("cuts")
        )

    def add_segment(acc: Column, segment_bigrams: Column) -> Column:
        seen = F.array_union(
            acc.seen, F.transform(segment_bigrams, lambda bigram: F.xxhash64(bigram))
        )
        count = acc["count"] + 1
        new_block_state = make_state(
            empty_hashes, count, F.concat(acc.cuts, F.array(count))
        )
        is_full = min_ratio * F.size(seen) > max_template_size
        return F.when(is_full, new_block_state).otherwise(
            make_state(seen, count, acc.cuts)
        )

    def expand_bounds(acc: Column) -> Column:
        def repeat_block_bound(block_start: Column, block_idx: Column) -> Column:
            length = (
                F.coalesce(F.get(acc.cuts, block_idx + 1), acc["count"]) - block_start
            )
            return F.array_repeat(acc.cuts[F.greatest(block_idx - 1, F.lit(0))], length)

        return F.flatten(F.transform(acc.cuts, repeat_block_bound))

    empty_hashes = F.array().cast("array<long>")
    return F.aggregate(
        bigrams,
        make_state(empty_hashes, F.lit(0), F.array(F.lit(0))),
        add_segment,
        expand_bounds,
    )


def _resolve_overlaps(matches: DataFrame) -> DataFrame:
    """Resolve overlaps greedily; return ``key``, each remaining ``license`` and its top ``dice``."""

    def append_if_disjoint(acc: Column, match: Column) -> Column:
        has_overlap = F.exists(
            acc, lambda other: (other.start <= match.end) & (match.start <= other.end)
        )
        return F.when(has_overlap, acc).otherwise(F.concat(acc, F.array(match)))

    sort_keys = (
        -F.col("evidence"),
        -F.col("dice"),
        F.col("end") - F.col("start"),
        "start",
    )
    ranked = F.sort_array(
        F.collect_list(F.struct(*sort_keys, "end", "license", "dice"))
    )
    selected = F.aggregate("ranked", F.slice("ranked", 1, 1), append_if_disjoint)
    same_license_matches = F.filter(
        "ranked", lambda match: match.license == F.col("license")
    )
    return (
        matches.groupBy("key")
        .agg(ranked.alias("ranked"))
        .withColumn("license", F.explode(F.array_distinct(selected.license)))
        .select("key", "license", F.array_max(same_license_matches.dice).alias("dice"))
    )


def _find_candidate_docs(
    docs: DataFrame, template_index: DataFrame, min_ratio: float
) -> DataFrame:
    """Return keys of documents that contain one of a template's longest bigrams (prefix filter)."""
    longest_first = Window.partitionBy("license", "template").orderBy(
        -F.length("bigram"), "bigram"
    )
    max_missing = F.col("template_size") - F.ceil(min_ratio * F.col("template_size"))
    words = F.split("bigram", " ")
    prefix_hashes, _ = materialize_lookup(
        template_index.withColumn("rank", F.row_number().over(longest_first))
        .filter(F.col("rank") <= max_missing + 1)
        .select(F.xxhash64(words[0], words[1]).alias("hash"))
        .distinct()
    )
    windows, word_cols = word_windows(
        docs.select(row_key().alias("key"), "text"), _words("text"), 2
    )
    doc_hashes = windows.select("key", F.xxhash64(*word_cols).alias("hash"))
    return doc_hashes.join(prefix_hashes, "hash", "left_semi").select("key").distinct()
