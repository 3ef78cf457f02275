"""Language identification using prediction by partial matching (PPM; Cleary and Witten 1984).

Each language has a tree of byte contexts with next-byte counts. A byte is encoded in its longest
known context. If it was never observed there, an escape is encoded and the model backs off to the
next shorter context, excluding the bytes already ruled out. Escapes use method C (Moffat 1990).
Counts are frozen after training, and a text is assigned the language with the shortest code length.

A bounded number of frequent contexts are broadcast, so nearly every byte is scored map-side. Rare
contexts are stored in sharded tables, and only the bytes that may need them are shuffled. No
context is pruned, so code lengths are exact for a corpus of any size. Code lengths of the most
frequent n-grams are also precomputed and broadcast, to avoid recomputing them for every text block.

A byte n-gram is packed into an integer: a leading 1, followed by the bytes.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.arrays import (
    group_rows,
    lengths_to_offsets,
    pack_arrays,
    rebatch_by_text_size,
    unpack,
)
from tillstream.llm.corpus import (
    find_count_threshold,
    limit_arrow_batch_size,
    eager_shuffle_cleanup,
    valid_text_bytes,
)
from tillstream.llm.sharded_tables import (
    PARTIAL_SUMS_SCHEMA,
    LookupRequest,
    merge_partial_sums,
    join_sharded_tables,
    compute_partial_sums,
)
from tillstream.session import materialize, measure

ORDER = 4
MAX_ENTRIES = 2_000_000
UNDETERMINED = "und"

# This byte never occurs in UTF-8, so it can pad the context at the start of a text.
_START_PADDING = b"\xff"
_BLOCK_BYTES = 16 << 20
_SLICE_BYTES = 4 << 20

# Sizes in cells (n-grams x languages) of a rare-context shard and of a part scored in one pass.
_SHARD_CELLS = 1 << 20
_PART_CELLS = 1 << 18
_BATCHES_PER_GROUP = 32

# Maximum number of precomputed code lengths (n-grams x languages) broadcast with the trees.
_USUAL_CELLS = 1 << 20

_PARTS_SCHEMA = "origin long, doc_ids array<long>, packed binary"
_PREDICTIONS_SCHEMA = "doc_id long, lang_pred string, score double, code_bits double"

_Batches = Iterator[pa.RecordBatch]

# Sorted keys, and a matrix with one column per key plus a trailing zero column for missing keys.
_Table = tuple[np.ndarray, np.ndarray]
_Tree = tuple[_Table, _Table]


@dataclass(frozen=True)
class LanguageModels:
    """The trained context tree of each language, stored as two lookup tables.

    The first holds the count of each (context, next byte) pair. The second holds each context's
    total count, its number of distinct next bytes, and their total count in the parent context.
    ``trees`` holds the frequent contexts. ``branches`` holds the rare contexts, if any, as the same
    two tables split into ``shards`` shards, with the values of all languages stored together.
    """

    order: int
    trees: dict[str, _Tree]
    branches: DataFrame | None = None
    shards: int = 0


def train_language_models(
    docs: DataFrame, order: int = ORDER, max_entries: int = MAX_ENTRIES
) -> LanguageModels:
    """Train a model per ``lang`` by counting contexts of up to ``order`` bytes in its full texts.

    ``max_entries`` limits the number of broadcast counts and does not affect predictions.
    Unlabelled rows and null or empty texts are ignored, and duplicate rows are counted each time.
    Only ``text`` and ``lang`` are read.
    """
    if not 0 <= order <= 6:
        raise ValueError("The order must be between 0 and 6 bytes")

    def count_ngrams(batches: _Batches) -> _Batches:
        for block in rebatch_by_text_size(batches, _BLOCK_BYTES):
            langs = block["lang"].dictionary_encode()
            for lang_idx, rows in group_rows(langs.indices.to_numpy()).items():
                for grams, _ in _iter_byte_ngrams(block["text"].take(rows), order):
                    grams, counts = np.unique(grams, return_counts=True)
                    labels = pa.repeat(langs.dictionary[lang_idx], len(grams))
                    yield pa.record_batch({"lang": labels, "gram": grams, "n": counts})

    labelled = docs.select(
        F.col("lang").cast("string"), valid_text_bytes().alias("text")
    ).dropna()
    partial_counts = limit_arrow_batch_size(labelled).mapInArrow(
        count_ngrams, "lang string, gram long, n long"
    )
    suffixes = F.array(
        *[_ngram_suffix(F.col("gram"), length) for length in range(1, order + 2)]
    )
    counts = (
        partial_counts.groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .select("lang", F.explode(suffixes).alias("gram"), "n")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("context", F.shiftright("gram", 8))
    )
    with eager_shuffle_cleanup(docs.sparkSession):
        entries, metrics = measure(counts, rows=F.count("*"))
        frequent_contexts = _frequent_contexts(entries, max_entries)
        frequent_entries = (
            entries.join(frequent_contexts, "context", "left_semi")
            .select("lang", "gram", "n")
            .toArrow()
        )
        by_lang = frequent_entries.to_pandas().sort_values("gram").groupby("lang")
        trees = {
            lang: _build_context_tree(group.gram.values, group.n.values)
            for lang, group in by_lang
        }
        num_shards = -(
            -(metrics["rows"] - len(frequent_entries)) * len(trees) // _SHARD_CELLS
        )
        if not num_shards:
            return LanguageModels(order, trees)
        rare_entries = entries.join(frequent_contexts, "context", "left_anti")
        return LanguageModels(
            order,
            trees,
            _shard_rare_entries(rare_entries, entries, sorted(trees), num_shards),
            num_shards,
        )


def predict_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and the full text's ``code_bits`` for each row.

    ``score`` is the posterior probability of the language under a uniform prior. Ties go to the
    name that sorts first. If a text is null or has no letters, or no language was trained, the
    result is ``und`` with score 0 and null bits. A prediction depends only on the row's text.
    """
    text_with_letters = F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))
    texts = limit_arrow_batch_size(docs).select(
        F.col("doc_id").cast("long"), valid_text_bytes(text_with_letters).alias("text")
    )
    langs = sorted(models.trees)
    trees = [models.trees[lang] for lang in langs]
    frequent_contexts = (
        np.unique(np.hstack([keys for _, (keys, _) in trees]))
        if models.shards
        else None
    )
    cached_grams = _most_frequent_ngrams(trees, models.order)
    cached_lengths = [
        np.append(_code_lengths(cached_grams.values, *tree, models.order), 0)
        for tree in trees
    ]
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        (
            models.order,
            np.array(langs or [UNDETERMINED], object),
            trees,
            frequent_contexts,
            cached_grams,
            cached_lengths,
        )
    )

    def make_coder() -> _Coder:
        return _Coder(*broadcast_state.value)

    if not models.shards:
        return texts.mapInArrow(
            lambda batches: make_coder().predict(batches), _PREDICTIONS_SCHEMA
        )
    parts = texts.mapInArrow(lambda batches: make_coder().begin(batches), _PARTS_SCHEMA)
    scored_parts = join_sharded_tables(
        materialize(parts.withColumn("block", F.monotonically_increasing_id())),
        models.branches,
        models.shards,
        lambda part: make_coder().ask(part),
        lambda part, lookup_results: make_coder().finish(part, lookup_results),
        _PARTS_SCHEMA,
    )
    return scored_parts.groupBy("origin").applyInArrow(
        lambda group: make_coder().combine(group), _PREDICTIONS_SCHEMA
    )


def _frequent_contexts(entries: DataFrame, max_entries: int) -> DataFrame:
    """Return the most frequent contexts across languages that fit in ``max_entries`` entries."""
    # The root is always included, and any other context is at most as frequent as its parent.
    priority = (
        F.when(F.col("context") == 1, 2**63 - 1).otherwise(F.sum("n")).alias("count")
    )
    contexts = materialize(
        entries.groupBy("context").agg(priority, F.count("*").alias("size"))
    )
    threshold = find_count_threshold(contexts, max_entries)
    if threshold == 2**63 - 1:
        raise ValueError(f"There are too many languages for {max_entries} entries")
    return contexts.where(F.col("count") > threshold).select("context")


def _most_frequent_ngrams(trees: list[_Tree], order: int) -> pd.Index:
    """Return a bounded number of the trees' highest-order n-grams, ranked by total count."""
    if not trees:
        return pd.Index([], np.int64)
    counts = [
        pd.Series(n[0, :-1], grams)[grams >= 256 ** (order + 1)]
        for (grams, n), _ in trees
    ]
    return (
        pd.concat(counts)
        .groupby(level=0)
        .sum()
        .nlargest(_max_ngrams(_USUAL_CELLS, trees))
        .index
    )


def _shard_rare_entries(
    rare_entries: DataFrame, entries: DataFrame, langs: list[str], num_shards: int
) -> DataFrame:
    """Materialize the rare entries as the sharded tables ``followers`` and ``contexts``."""

    def to_partial_sums(batches: _Batches) -> _Batches:
        while batch_group := list(islice(batches, _BATCHES_PER_GROUP)):
            for batch in pa.table(pa.concat_batches(batch_group)).to_batches(
                _max_ngrams(_SHARD_CELLS, langs)
            ):
                lang_idx = pc.index_in(batch["lang"], pa.array(langs)).to_numpy()
                lang_mask = lang_idx == np.arange(len(langs))[:, None]
                grams, counts, parent_counts = (
                    batch[name].to_numpy() for name in ("gram", "n", "in_parent")
                )
                sums = np.vstack(
                    [lang_mask * counts, lang_mask, lang_mask * parent_counts]
                )
                yield compute_partial_sums(
                    "followers", grams[None], sums[: len(langs)], num_shards
                )
                yield compute_partial_sums(
                    "contexts", grams[None] >> 8, sums, num_shards
                )

    # An n-gram has at most 256 children, so this join has no hot key.
    marker = F.expr("shiftleft(1L, length(bin(context)) - 1)")
    parents = entries.select(
        "lang", F.col("gram").alias("parent"), F.col("n").alias("in_parent")
    )
    children = rare_entries.select(
        "lang", "gram", "n", (F.col("gram") % marker + marker).alias("parent")
    )
    return materialize(
        merge_partial_sums(
            children.join(parents, ["lang", "parent"]).mapInArrow(
                to_partial_sums, PARTIAL_SUMS_SCHEMA
            )
        )
    )


class _Coder(NamedTuple):
    """Executor-side scorer for the broadcast trees. ``frequent`` is None if they are complete.

    ``usual_lengths`` holds each language's precomputed code lengths for the n-grams in ``usual``,
    with a trailing 0 for cache misses.

    A part holds partial code lengths for each text in one block, identified by ``origin``, and a
    bounded number of that block's bytes that still need a lookup in the sharded tables.
    """

    order: int
    names: np.ndarray
    trees: list[_Tree]
    frequent: np.ndarray | None
    usual: pd.Index
    usual_lengths: list[np.ndarray]

    def predict(self, batches: _Batches) -> _Batches:
        for doc_ids, bits, _ in self._coded(batches):
            yield self._verdicts(doc_ids, bits)

    def begin(self, batches: _Batches) -> _Batches:
        part_size = _max_ngrams(_PART_CELLS, self.trees)
        first_origin = TaskContext.get().partitionId() << 32
        for origin, (doc_ids, bits, pending) in enumerate(
            self._coded(batches), first_origin
        ):
            for start in range(0, pending.shape[1] or 1, part_size):
                partial_bits = bits.ravel() * (start == 0)
                yield _pack_part(
                    origin,
                    doc_ids,
                    partial_bits,
                    *pending[:, start : start + part_size],
                )

    def ask(self, part: dict) -> dict[str, LookupRequest]:
        *_, grams = unpack(part["packed"])
        # 0 is never a valid n-gram; it is a placeholder that keeps the request non-empty.
        suffixes = np.unique(
            np.hstack(
                [0, *(_ngram_suffix(grams, n + 1) for n in range(self.order + 1))]
            )
        )
        suffixes = suffixes[~self._is_frequent(suffixes >> 8)]
        return {
            "followers": LookupRequest(suffixes[None], len(self.trees)),
            "contexts": LookupRequest(
                np.unique(suffixes >> 8)[None], 3 * len(self.trees)
            ),
        }

    def finish(self, part: dict, lookup_results: Mapping[str, np.ndarray]) -> pa.Table:
        (partial_bits, rows, grams), requests, num_langs = (
            unpack(part["packed"]),
            self.ask(part),
            len(self.trees),
        )
        unique_grams, inverse = np.unique(grams, return_inverse=True)
        for lang_idx, (lang_bits, tree) in enumerate(
            zip(partial_bits.reshape(num_langs, -1), self.trees)
        ):
            rare_tables = (
                _build_lookup_table(
                    requests[name].keys[0], lookup_results[name][lang_idx::num_langs]
                )
                for name in requests
            )
            bits_per_byte = _code_lengths(
                unique_grams, *tree, self.order, tuple(rare_tables)
            )[inverse]
            lang_bits += np.bincount(rows, bits_per_byte, len(lang_bits))
        return pa.table(
            _pack_part(
                part["origin"], pa.array(part["doc_ids"], pa.int64()), partial_bits
            )
        )

    def combine(self, parts: pa.Table) -> pa.Table:
        bits = sum(unpack(packed.as_py())[0] for packed in parts["packed"]).reshape(
            len(self.trees), -1
        )
        return pa.table(self._verdicts(parts["doc_ids"][0].values, bits))

    def _coded(
        self, batches: _Batches
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield each block's doc IDs, map-side code lengths and pending (row, n-gram) pairs."""
        for block in rebatch_by_text_size(batches, _SLICE_BYTES * 7 // 8):
            bits = np.zeros((len(self.names), len(block)))
            pending = [np.empty((2, 0), np.int64)]
            for grams, offsets in _iter_byte_ngrams(block["text"], self.order):
                pending_idx = self._add_bits(bits, grams, offsets)
                pending.append(
                    [
                        np.searchsorted(offsets, pending_idx, "right") - 1,
                        grams[pending_idx],
                    ]
                )
            yield block["doc_id"], bits, np.hstack(pending)

    def _add_bits(
        self, bits: np.ndarray, grams: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Add a slice's map-side code lengths to ``bits``; return indices of unscored n-grams."""
        inverse, unique_grams = pd.factorize(grams, size_hint=1)
        cache_idx = self.usual.get_indexer(unique_grams)
        is_scored = cache_idx >= 0
        cache_misses = np.flatnonzero(cache_idx < 0)
        # Lookups in the broadcast trees are faster with sorted keys.
        cache_misses = cache_misses[unique_grams[cache_misses].argsort()]
        to_score = cache_misses[self._is_frequent(unique_grams[cache_misses] >> 8)]
        is_scored[to_score] = True
        rows = np.flatnonzero(np.diff(offsets))
        for lang_bits, tree, cached_lengths in zip(
            bits, self.trees, self.usual_lengths
        ):
            lengths = cached_lengths[cache_idx]
            lengths[to_score] = _code_lengths(unique_grams[to_score], *tree, self.order)
            lang_bits[rows] += np.add.reduceat(lengths.take(inverse), offsets[rows])
        return np.flatnonzero(~is_scored[inverse])

    def _is_frequent(self, contexts: np.ndarray) -> np.ndarray:
        if self.frequent is None:
            return np.ones(len(contexts), bool)
        return (
            self.frequent.take(np.searchsorted(self.frequent, contexts), mode="clip")
            == contexts
        )

    def _verdicts(self, doc_ids: pa.Array, bits: np.ndarray) -> pa.RecordBatch:
        min_bits = bits.min(axis=0)
        return pa.record_batch(
            {
                "doc_id": doc_ids,
                "lang_pred": np.where(
                    min_bits > 0, self.names[bits.argmin(axis=0)], UNDETERMINED
                ),
                "score": (min_bits > 0) / np.exp2(min_bits - bits).sum(axis=0),
                "code_bits": pa.array(min_bits, mask=min_bits == 0),
            }
        )


def _max_ngrams(max_cells: int, langs: list) -> int:
    return max(1, max_cells // len(langs))


def _pack_part(origin: int, doc_ids: pa.Array, *columns: np.ndarray) -> pa.RecordBatch:
    doc_id_list = pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids)
    return pa.record_batch(
        {"origin": [origin], "doc_ids": doc_id_list, "packed": [pack_arrays(columns)]}
    )


def _ngram_suffix(
    grams: Column | np.ndarray, length: int | np.ndarray
) -> Column | np.ndarray:
    """Return the last ``length`` bytes of each n-gram."""
    return grams % 256**length + 256**length


def _iter_byte_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield slices of n-grams (each byte with its context) and the text offsets in each slice."""
    values = texts.tolist()
    padded = _START_PADDING * 7 + (_START_PADDING * order).join(values)
    data = np.frombuffer(padded, np.uint8)[7:]
    windows = np.ndarray(len(data), ">i8", padded, strides=1)
    offsets = lengths_to_offsets([len(text) for text in values])
    marker = 256 ** (order + 1)
    for start in range(0, len(data), _SLICE_BYTES):
        chunk = slice(start, start + _SLICE_BYTES)
        grams = windows[chunk].astype(np.int64)[data[chunk] != ord(_START_PADDING)]
        grams &= marker - 1
        grams |= marker
        yield grams, np.clip(offsets, 0, len(grams))
        offsets = offsets - len(grams)


def _build_lookup_table(keys: np.ndarray, values: np.ndarray) -> _Table:
    return keys, np.pad(values, [(0, 0), (0, 1)])


def _look_up_values(table: _Table, query_keys: np.ndarray) -> np.ndarray:
    keys, values = table
    indices = np.searchsorted(keys, query_keys)
    return values[
        :, np.where(keys.take(indices, mode="clip") == query_keys, indices, -1)
    ]


def _build_context_tree(grams: np.ndarray, counts: np.ndarray) -> _Tree:
    followers = _build_lookup_table(grams, counts[None])
    context_lengths = np.searchsorted(256 ** np.arange(2, 8), grams, "right")
    (parent_counts,) = _look_up_values(followers, _ngram_suffix(grams, context_lengths))
    contexts, group_starts = np.unique(grams >> 8, return_index=True)
    sums = np.add.reduceat(
        [counts, np.ones_like(counts), parent_counts], group_starts, axis=1
    )
    return followers, _build_lookup_table(contexts, sums)


def _code_lengths(
    grams: np.ndarray, followers: _Table, contexts: _Table, order: int, *branches: _Tree
) -> np.ndarray:
    """Return the code length, in bits, of each n-gram's last byte given its context."""
    trees = [(followers, contexts), *branches]
    bits = np.zeros(len(grams))
    pending_idx = np.arange(len(grams))
    excluded_distinct = excluded_total = np.zeros(len(grams), np.int64)
    for length in range(order + 1, 0, -1):
        suffixes = _ngram_suffix(grams[pending_idx], length)
        (count,) = sum(_look_up_values(table, suffixes) for table, _ in trees)
        total, num_distinct, parent_total = sum(
            _look_up_values(table, suffixes >> 8) for _, table in trees
        )
        escape_count = num_distinct - excluded_distinct
        # Escaping from a context with no new bytes costs zero bits.
        denominator = np.maximum(total - excluded_total + escape_count, 1)
        bits[pending_idx] += np.log2(
            denominator / np.where(count > 0, count, np.maximum(escape_count, 1))
        )
        is_unseen = count == 0
        pending_idx = pending_idx[is_unseen]
        excluded_distinct = num_distinct[is_unseen]
        excluded_total = parent_total[is_unseen]
    bits[pending_idx] += np.log2(256 - excluded_distinct)
    return bits
