"""Detect short benchmark items in long documents using only DataFrame operations.

A document contains an item if it includes enough of the item's distinct word shingles. Their
Jaccard similarity is still close to zero, so fixed-length signatures would miss the pair. This
module uses containment MinHash instead (Broder 1997; Ondov et al., "Mash Screen", 2019):

1. Items are bucketed by size at powers of two. A bucket's upper bound sets the length of its
   bottom-k MinHash sketches: the number of missing shingles allowed at that size, plus a margin.
2. A document's sketch consists of its shingle hashes up to the maximum hash in any item sketch. It
   probes only the buckets whose items the document is large enough to contain.
3. A pair is a candidate if the number of sketch hashes missing from the document does not exceed
   the number of missing shingles allowed for the whole item. This guarantees no false negatives.
4. Candidates are verified by computing exact containment on the original shingles.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.llm.corpus import row_key, filter_by_keys, word_windows
from tillstream.operators.joins import lookup_join, materialize_lookup
from tillstream.session import materialize

SHINGLE_WORDS = 5
CONTAINMENT_THRESHOLD = 0.8

# Extra sketch hashes beyond the allowed misses, so one common phrase does not create a candidate.
_SPARE_HASHES = 3

# Shingles shared by more items than this (e.g. question templates) are ranked last for sketches.
_COMMON_SHINGLE_THRESHOLD = 8


def contained_items(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = CONTAINMENT_THRESHOLD,
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and ``containment`` for each pair that meets the threshold.

    ``items`` must have ``item_id`` and ``text`` columns. Words are sequences of letters and digits,
    compared case-insensitively. Text that is null or shorter than one shingle never matches.
    Duplicate rows count once, and rows with null or duplicate ids are each matched on their own
    text. Other columns are ignored, and empty input produces no pairs.
    """
    return _find_matches(docs, items, shingle_words, threshold).select(
        F.col("key.id").alias("doc_id"),
        F.col("item.id").alias("item_id"),
        "containment",
    )


def contamination_report(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = CONTAINMENT_THRESHOLD,
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items``, ``item_id`` and ``containment`` per row.

    The last two describe the row's best match from :func:`contained_items`, and are null if there
    is no match. Ties are broken by the smallest ``item_id``.
    """
    best_match = F.min(
        F.struct((-F.col("containment")).alias("negated"), F.col("item.id").alias("id"))
    )
    match_summary_df = (
        _find_matches(docs, items, shingle_words, threshold)
        .groupBy("key")
        .agg(F.count("*").alias("n_items"), best_match.alias("best"))
    )
    return lookup_join(
        docs.select(row_key().alias("key")), match_summary_df, ["key"], "left"
    ).select(
        F.col("key.id").alias("doc_id"),
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        F.col("best.id").alias("item_id"),
        (-F.col("best.negated")).alias("containment"),
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = CONTAINMENT_THRESHOLD,
) -> DataFrame:
    """Drop documents that have a match in :func:`contained_items`, preserving all columns."""
    return filter_by_keys(
        docs, _find_matches(docs, items, shingle_words, threshold), "left_anti"
    )


def _shingles(texts_df: DataFrame, key: Column, shingle_words: int) -> DataFrame:
    """Explode each text into shingles and their hashes. Column pruning skips whichever is unused."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    windows_df, word_columns = word_windows(
        texts_df.select(key.alias("key"), "text"), words, shingle_words
    )
    return windows_df.select(
        "key",
        "n_windows",
        F.concat_ws(" ", *word_columns).alias("shingle"),
        F.xxhash64(*word_columns).alias("hash"),
    )


def _min_overlap(num_shingles: Column, threshold: float) -> Column:
    """Return the overlap needed to meet the threshold, using decimals to avoid float rounding."""
    return F.ceil(num_shingles * F.lit(threshold).cast("decimal(10, 9)")).cast("long")


def _find_matches(
    docs: DataFrame, items: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return the document ``key``, ``item`` key and exact ``containment`` of each matching pair."""
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    num_shingles = F.count("*").over(Window.partitionBy("item"))
    item_shingles_df = materialize(
        _shingles(items, row_key("item_id"), shingle_words)
        .select(F.col("key").alias("item"), "shingle", "hash")
        .distinct()
        .withColumns(
            {"size": num_shingles, "needed": _min_overlap(num_shingles, threshold)}
        )
    )
    candidates_df = materialize(
        _find_candidate_pairs(
            docs, _build_sketches(item_shingles_df, threshold), shingle_words
        )
    )
    doc_shingles_df = _shingles(
        filter_by_keys(docs, candidates_df), row_key(), shingle_words
    )
    return (
        lookup_join(candidates_df, item_shingles_df, ["item"])
        .join(doc_shingles_df, ["key", "shingle"], "left_semi")
        .groupBy("key", "item", "size", "needed")
        .count()
        .filter("count >= needed")
        .select("key", "item", (F.col("count") / F.col("size")).alias("containment"))
    )


def _build_sketches(item_shingles_df: DataFrame, threshold: float) -> DataFrame:
    """Return one row per item and sketch hash, with the minimum hits and windows for a candidate."""
    bucket_upper_bound = F.pow(2, F.length(F.bin("size"))).cast("long")
    sketch_size = F.least(
        "size",
        bucket_upper_bound
        - _min_overlap(bucket_upper_bound, threshold)
        + _SPARE_HASHES,
    )
    common_flags_df = item_shingles_df.groupBy("hash").agg(
        (F.count("*") > _COMMON_SHINGLE_THRESHOLD).alias("is_common")
    )
    rank = F.row_number().over(Window.partitionBy("item").orderBy("is_common", "hash"))
    return (
        lookup_join(item_shingles_df, common_flags_df, ["hash"])
        .withColumn("rank", rank)
        .filter(F.col("rank") <= sketch_size)
        .select(
            "item",
            "hash",
            (sketch_size - (F.col("size") - F.col("needed"))).alias("fewest_hits"),
            _min_overlap(F.shiftright(bucket_upper_bound, 1), threshold).alias(
                "fewest_windows"
            ),
        )
    )


def _find_candidate_pairs(
    docs: DataFrame, sketches_df: DataFrame, shingle_words: int
) -> DataFrame:
    """Return the ``(key, item)`` pairs with enough sketch overlap to be candidates."""
    sketches_df = materialize(sketches_df)
    max_hash = sketches_df.select(F.max("hash")).first()[0]
    sketch_hashes_df, _ = materialize_lookup(sketches_df.select("hash").distinct())
    hits_df = (
        _shingles(docs, row_key(), shingle_words)
        .select("key", "n_windows", "hash")
        .filter(F.col("hash") <= F.lit(max_hash))
        .join(sketch_hashes_df, "hash", "left_semi")
        .distinct()
    )
    return (
        lookup_join(hits_df, sketches_df, ["hash"])
        .filter("n_windows >= fewest_windows")
        .groupBy("key", "item", "fewest_hits")
        .count()
        .filter("count >= fewest_hits")
        .select("key", "item")
    )
