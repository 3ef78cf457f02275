"""Integer encoding of texts, for models whose vocabulary is too large to broadcast.

Each word is encoded as its 63-bit hash. A bounded number of the most frequent words are encoded by
rank instead, which packs into far fewer bytes. No word is dropped. Words whose hashes collide are
treated as the same word; with a billion distinct words, the chance of any collision is about 5%.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillstream.llm.arrays import (
    expand_ranges,
    lengths_to_offsets,
    rebatch_by_text_size,
)
from tillstream.llm.corpus import find_count_threshold
from tillstream.session import materialize

MAX_RANKED_WORDS = 1 << 20

# Reserved ids. Rank-based ids start after these, and hash-based ids are negative.
START, END = 0, 1

_BLOCK_BYTES = 8 << 20


def find_frequent_words(
    texts: DataFrame, max_words: int = MAX_RANKED_WORDS
) -> DataFrame:
    """Return ``hash`` and ``count`` for up to ``max_words`` top words in the binary ``text`` column."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_text_size(batches, _BLOCK_BYTES):
            hashes, word_indices, _ = _words(block["text"])
            yield pa.record_batch({"hash": hashes, "count": np.bincount(word_indices)})

    partial_counts = texts.mapInArrow(count_words, "hash long, count long")
    totals = materialize(
        partial_counts.groupBy("hash").agg(F.sum("count").alias("count"))
    )
    return totals.filter(
        F.col("count")
        > find_count_threshold(totals.withColumn("size", F.lit(1)), max_words)
    )


def build_vocabulary(words: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes from :func:`find_frequent_words` and their ids, ending in a sentinel."""
    table = words.toArrow().sort_by([("count", "descending"), ("hash", "ascending")])
    hashes = np.r_[table["hash"].to_numpy(), 0]
    ranks = hashes.argsort()
    return hashes[ranks], ranks.astype(np.int32) + END + 1


def encode_token_stream(
    texts: pa.Array, vocabulary: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' word ids, with ``END`` appended to each text, and the per-text lengths."""
    (hashes, word_indices, offsets), (vocab_hashes, vocab_ids) = (
        _words(texts),
        vocabulary,
    )
    positions = np.searchsorted(vocab_hashes, hashes)
    ids = np.where(vocab_hashes[positions] == hashes, vocab_ids[positions], hashes)[
        word_indices
    ]
    pa.default_memory_pool().release_unused()
    return np.insert(ids, offsets[1:], END), np.diff(offsets) + 1


def build_ngrams(ids: np.ndarray, lengths: np.ndarray, order: int) -> np.ndarray:
    """Return the n-gram ending at each token as a column, left-padding each text with ``START``."""
    ngrams = np.empty((order, len(ids)), np.int64)
    starts = lengths_to_offsets(lengths)[:-1]
    for lag in range(order):
        ngrams[-1 - lag] = np.roll(ids, lag)
        ngrams[-1 - lag, expand_ranges(starts, np.minimum(lengths, lag))] = START
    return ngrams


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct word hashes, each word's index into them, and the per-text word offsets."""
    strings = texts.cast(pa.binary()).view(pa.string())
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(strings))
    is_word = pc.binary_length(word_lists.values).to_numpy() > 0
    encoded = word_lists.values.filter(is_word).view(pa.binary()).dictionary_encode()
    words = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64) | np.uint64(1 << 63)
    offsets = lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()]
    return hashes.view(np.int64), encoded.indices.to_numpy(), offsets
