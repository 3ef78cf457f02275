"""Near-duplicate detection with SimHash (Charikar 2002) and vantage-point tree search."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillstream.graphs.accounts import connected_components
from tillstream.llm.corpus import (
    limit_arrow_batch_size,
    row_key,
    filter_by_keys,
    text_bytes,
)
from tillstream.llm.vantage_trees import SHARD_ROWS, find_spanning_pairs
from tillstream.operators.joins import lookup_join
from tillstream.session import materialize, measure

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42
_VOTE_BATCH_SIZE = 32_768


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of the full text as a signed 64-bit integer.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A bit is set if it is set
    in the XXH64 of more than half of the word shingles, including duplicates. A text shorter than
    ``shingle_words`` words forms a single shingle. Null or blank texts have fingerprint 0.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(value.as_py(), shingle_words) for value in texts], pa.int64()
        )

    return simhash(text_bytes(text))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Return ``doc_id``, :func:`fingerprint` and ``component_id`` for every row.

    Documents are connected if the Hamming distance between their fingerprints is at most
    ``max_distance``, and ``component_id`` is the smallest id in the connected component. Identical
    fingerprints are searched only once. Texts without words are duplicates of each other. A row
    with a null or duplicate id is grouped by its own text, and a group with only null ids has a
    null ``component_id``. Other columns are ignored.
    """
    return _assign_duplicate_groups(
        docs, shingle_words, max_distance, shard_rows
    ).select(
        F.col("key.id").alias("doc_id"),
        "fingerprint",
        F.col("keeper.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Keep one row, with all its columns, per group from :func:`find_near_duplicate_groups`.

    The row with the smallest id is kept. Ties are broken by a hash of the text.
    """
    rows = _assign_duplicate_groups(docs, shingle_words, max_distance, shard_rows)
    key_counts = rows.groupBy(
        "key", (F.col("key") == F.col("keeper")).alias("stays")
    ).count()
    affected_keys, metrics = measure(
        key_counts.filter("NOT stays OR count > 1"), repeated=F.count_if("stays")
    )
    unaffected_docs = filter_by_keys(docs, affected_keys, "left_anti")
    if not metrics["repeated"]:
        return unaffected_docs
    exact_duplicates = filter_by_keys(docs, affected_keys.filter("stays"))
    keyed_duplicates = exact_duplicates.select(
        row_key().alias("key"), F.struct("*").alias("row")
    )
    return unaffected_docs.union(
        keyed_duplicates.dropDuplicates(["key"]).select("row.*")
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, shard_rows: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and its group's canonical row key (``keeper``)."""
    fingerprint_column = fingerprint("text", shingle_words).alias("fingerprint")
    rows = materialize(
        limit_arrow_batch_size(docs).select(row_key().alias("key"), fingerprint_column)
    )
    parents = connected_components(find_spanning_pairs(rows, max_distance, shard_rows))
    with_parent = lookup_join(
        rows, parents.toDF("fingerprint", "parent"), ["fingerprint"], "left"
    )
    with_root = with_parent.withColumn("root", F.coalesce("parent", "fingerprint"))
    min_key = F.min(F.struct(F.col("key.id").isNull(), "key"))["key"]
    canonical_keys = with_root.groupBy("root").agg(min_key.alias("keeper"))
    return lookup_join(with_root, canonical_keys, ["root"]).select(
        "key", "fingerprint", "keeper"
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    votes = np.zeros(64, np.int64)
    for offset in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[offset : offset + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)), "little", signed=True)
