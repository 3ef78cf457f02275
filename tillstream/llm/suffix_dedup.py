"""Remove substrings that occur in an earlier document, using a distributed suffix sort.

Tasks sort the suffixes of their texts into runs and send each shard a front-coded fragment of each
run. A shard merges its fragments with loser trees that reuse the encoded longest common prefix (LCP)
lengths, then scans the merged run for repeats. This follows Bingmann, Sanders and Schimek,
"Communication-Efficient String Sorting" (2020). When the shard count exceeds the maximum fan-out,
the merge takes several levels, each partitioning on one digit of a suffix's shard number.

Hot passages do not skew the shards: duplicates are dropped from every run at every level, and the
windows around a frequent short phrase are partitioned by a hash of their full content.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.arrays import (
    expand_ranges,
    group_rows,
    hash_columns,
    lengths_to_offsets,
    pack_arrays,
    rebatch_by_text_size,
    unpack,
)
from tillstream.llm.corpus import (
    limit_arrow_batch_size,
    estimate_num_partitions,
    eager_shuffle_cleanup,
    text_bytes,
)
from tillstream.llm.loser_tree import as_strings, merge_runs, shared_prefixes
from tillstream.llm.suffix_runs import (
    ANCHOR_BYTES,
    EARLIER_SOURCE,
    MARK_COLUMNS,
    SLICE_BYTES,
    KeyLayout,
    Suffixes,
    deduplicate_run,
    front_code,
    decode_runs,
    mark_repeated_windows,
    sample_suffixes,
    find_shared_anchor_positions,
)
from tillstream.operators.joins import lookup_join, materialize_lookup
from tillstream.session import materialize

MIN_BYTES = 50

_MAX_DOC_ID = 2**63 - 1
_BLOCK_BYTES = 1 << 20
_FRAGMENT_SCHEMA = "shard int, run binary, marks binary"
_MARK_SCHEMA = ", ".join(f"{name} long" for name in MARK_COLUMNS)

# Fraction of texts sampled to detect hot anchors. Sampling affects routing only, never results.
_SAMPLE_FRACTION = 0.02
_MAX_HOT_ANCHORS = 1_000_000


@dataclass(frozen=True)
class SortSizes:
    """Sort sizing: text bytes per run or shard, and the maximum number of fragments per run."""

    shard_text_bytes: int = 6 << 20
    most_pieces: int = 1024


def find_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, sizes: SortSizes = SortSizes()
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the ``spans`` to remove and the ``kept`` bytes per row.

    A byte is removed if it lies in a substring of ``min_bytes`` bytes that also occurs in a
    document with a smaller id. Texts are compared as UTF-8 bytes, before any removal. ``spans``
    lists the maximal removed ranges as ``(start, stop)`` byte offsets.

    A null text is treated as empty. Rows that share an id are never deduplicated against each
    other, and each gets the result for its own text. Null ids sort last. Other columns are ignored.
    """
    return _with_spans(docs.select("doc_id", "text"), min_bytes, sizes).select(
        "row.doc_id",
        F.octet_length(text_bytes("row.text")).cast("long").alias("n_bytes"),
        F.arrays_zip("start", "stop").alias("spans"),
        _remove_spans(whole_characters=False).alias("kept"),
    )


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, sizes: SortSizes = SortSizes()
) -> DataFrame:
    """Remove the spans found by :func:`find_repeats` from ``text``, keeping all rows and columns.

    A multi-byte character that overlaps a span is removed entirely. A null text stays null.
    """
    text = F.when(
        F.size("start") > 0, _remove_spans(whole_characters=True).cast("string")
    )
    row = F.col("row").withField("text", text.otherwise(F.col("row.text")))
    # The inline blocks pushdown of filters on the text, which would rerun the UDF in a second worker.
    return _with_spans(docs, min_bytes, sizes).select(F.inline(F.array(row)))


def _with_spans(docs: DataFrame, min_bytes: int, sizes: SortSizes) -> DataFrame:
    """Return each document as a ``row`` struct, with ``start`` and ``stop`` span offset arrays."""
    if not ANCHOR_BYTES <= min_bytes <= 255:
        raise ValueError(f"min_bytes must be between {ANCHOR_BYTES} and 255")
    spark = docs.sparkSession
    rows = _assign_variants(limit_arrow_batch_size(docs))
    texts = rows.select("doc_id", "variant", text_bytes("row.text").alias("text"))
    sort = _MergeSort.sized(
        KeyLayout(min_bytes),
        estimate_num_partitions(docs, sizes.shard_text_bytes),
        sizes,
    )
    hot_routes = spark.sparkContext.broadcast(_hot_routes(texts, sort))

    # Sort for determinism: a retried task must build the same runs and drop the same duplicates.
    sorted_texts = texts.sortWithinPartitions("doc_id", "variant")
    fragments = sorted_texts.mapInArrow(
        partial(sort.first_runs, hot_routes), _FRAGMENT_SCHEMA
    )
    for level in range(1, sort.levels):
        repartitioned = fragments.repartitionById(sort.shards, "shard")
        fragments = repartitioned.mapInArrow(
            partial(sort.merged_runs, level), _FRAGMENT_SCHEMA
        )
    marks = fragments.repartitionById(sort.shards, "shard").mapInArrow(
        sort.final_marks, _MARK_SCHEMA
    )

    @F.arrow_udf("struct<start: array<int>, stop: array<int>>")
    def compute_spans(mark_lists: pa.Array) -> pa.Array:
        return _marks_to_spans(mark_lists, min_bytes)

    mark = F.struct(*[F.col(name).cast("int").alias(name) for name in MARK_COLUMNS[2:]])
    marks_by_doc = marks.groupBy("doc_id", "variant").agg(
        F.collect_set(mark).alias("marks")
    )
    with eager_shuffle_cleanup(spark):
        spans = materialize(
            marks_by_doc.select(
                "doc_id", "variant", compute_spans("marks").alias("spans")
            )
        )
    bounds = [
        F.coalesce(f"spans.{bound}", F.array()).alias(bound)
        for bound in ("start", "stop")
    ]
    return lookup_join(rows, spans, ["doc_id", "variant"], "left").select(
        "row", *bounds
    )


def _assign_variants(docs: DataFrame) -> DataFrame:
    """Return ``row``, ``doc_id`` and ``variant``: a text hash if distinct texts share the id, else 0."""
    rows = docs.select(
        F.struct("*").alias("row"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ID)).alias("doc_id"),
    )
    digest = F.xxhash64("row.text")
    by_id = rows.groupBy("doc_id").agg(
        (F.min(digest) < F.max(digest)).alias("is_shared")
    )
    shared_ids, count = materialize_lookup(by_id.filter("is_shared"))
    if not count:
        return rows.withColumn("variant", F.lit(0).cast("long"))
    variant = F.when(F.col("is_shared"), digest).otherwise(0).alias("variant")
    return rows.join(shared_ids, "doc_id", "left").select("row", "doc_id", variant)


def _hot_routes(texts: DataFrame, sort: "_MergeSort") -> np.ndarray:
    """Estimate from a sample which anchors have enough distinct keys to fill half a shard."""
    partial_counts = texts.sample(_SAMPLE_FRACTION, seed=1).mapInArrow(
        sort.route_sizes, "route long, n long"
    )
    route_counts = partial_counts.groupBy("route").agg(F.sum("n").alias("n"))
    hot_routes = route_counts.filter(F.col("n") > _SAMPLE_FRACTION * sort.run_rows / 2)
    rows = hot_routes.orderBy(F.desc("n"), "route").take(_MAX_HOT_ANCHORS)
    return np.array(sorted(row.route for row in rows), np.int64)


_Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class _MergeSort:
    """Per-partition logic for each level of the distributed merge sort.

    A fragment holds either part of a run or the marks for duplicates dropped from a run. Marks need
    no merging, so they go to an arbitrary shard rather than piling up on their hot passage's shard.
    """

    layout: KeyLayout
    run_rows: int
    fan_out: int
    levels: int

    @classmethod
    def sized(cls, layout: KeyLayout, n_shards: int, sizes: SortSizes) -> "_MergeSort":
        levels = max(1, math.ceil(math.log(n_shards, sizes.most_pieces)))
        run_rows = 2 * sizes.shard_text_bytes // (layout.reach + 2)
        return cls(layout, run_rows, math.ceil(n_shards ** (1 / levels)), levels)

    @property
    def shards(self) -> int:
        return self.fan_out**self.levels

    def route_sizes(self, texts: _Batches) -> _Batches:
        """Count distinct keys per route in each run, omitting routes with only one key."""
        return map(self._route_sizes, self._runs(texts, np.empty(0, np.int64)))

    def first_runs(self, hot_routes: Broadcast, texts: _Batches) -> _Batches:
        current_shard = TaskContext.get().partitionId() * self.fan_out % self.shards

        def sort_and_partition(run: Suffixes) -> _Batches:
            return self._pieces(
                run, np.argsort(as_strings(run.keys)), current_shard, level=0
            )

        return chain.from_iterable(
            map(sort_and_partition, self._runs(texts, hot_routes.value))
        )

    def merged_runs(self, level: int, fragments: _Batches) -> _Batches:
        current_shard = TaskContext.get().partitionId()
        encoded_runs = []
        for marks in _unpack_fragments(fragments, encoded_runs):
            yield _make_fragment(current_shard, marks=marks)
        if encoded_runs:
            run, order, _ = self._merge(encoded_runs)
            yield from self._pieces(run, order, current_shard, level)

    def final_marks(self, fragments: _Batches) -> _Batches:
        encoded_runs = []
        for marks in _unpack_fragments(fragments, encoded_runs):
            yield pa.record_batch(unpack(marks), names=MARK_COLUMNS)
        if encoded_runs:
            run, order, lcp = self._merge(encoded_runs)
            candidates = find_shared_anchor_positions(lcp)
            run = run.take(order[candidates])
            run, lcp, duplicate_marks = deduplicate_run(
                run, lcp[candidates], self.layout
            )
            for marks in (
                duplicate_marks,
                mark_repeated_windows(run, lcp, self.layout),
            ):
                yield pa.record_batch(list(marks.T), names=MARK_COLUMNS)

    def _runs(self, texts: _Batches, hot_routes: np.ndarray) -> Iterator[Suffixes]:
        """Yield unsorted runs of suffixes. Runs share a buffer, so each overwrites the previous one."""
        capacity = self.run_rows + SLICE_BYTES
        n_buffered = 0
        run = Suffixes(
            np.empty((capacity, self.layout.width), np.uint8),
            np.empty((capacity, 3), np.int64),
        )
        for block in rebatch_by_text_size(texts, _BLOCK_BYTES):
            for keys, origins in sample_suffixes(block, self.layout, hot_routes):
                rows = slice(n_buffered, n_buffered + len(keys))
                run.keys[rows], run.origins[rows], n_buffered = keys, origins, rows.stop
                if n_buffered >= self.run_rows:
                    yield Suffixes(run.keys[:n_buffered], run.origins[:n_buffered])
                    n_buffered = 0
        if n_buffered:
            yield Suffixes(run.keys[:n_buffered], run.origins[:n_buffered])

    def _route_sizes(self, run: Suffixes) -> pa.RecordBatch:
        _, unique_indices = np.unique(
            hash_columns(run.keys.view("<u8").T), return_index=True
        )
        routes, counts = np.unique(
            self.layout.routes(run.keys)[unique_indices], return_counts=True
        )
        return pa.record_batch({"route": routes[counts > 1], "n": counts[counts > 1]})

    def _pieces(
        self, run: Suffixes, order: np.ndarray, current_shard: int, level: int
    ) -> _Batches:
        """Partition a run into sorted, deduplicated fragments by this level's shard number digit."""
        stride, duplicate_marks = self.fan_out**level, []
        shard_ids = hash_columns([self.layout.routes(run.keys)[order]]) % np.uint64(
            self.shards
        )
        for digit, indices in group_rows(
            shard_ids.astype(np.int64) // stride % self.fan_out
        ).items():
            fragment = run.take(order[indices])
            fragment, lcp, marks = deduplicate_run(
                fragment, shared_prefixes(fragment.keys), self.layout
            )
            target_shard = (
                current_shard
                + (digit - current_shard // stride % self.fan_out) * stride
            )
            yield _make_fragment(
                target_shard, run=front_code(fragment, lcp, self.layout)
            )
            duplicate_marks.append(marks)
        marks = np.concatenate(duplicate_marks).T
        if marks.size:
            routing_hash = (
                int(hash_columns(marks).sum()) + TaskContext.get().partitionId()
            )
            yield _make_fragment(
                routing_hash % self.shards,
                marks=pack_arrays(marks[:, np.lexsort(marks[2::-1])]),
            )

    def _merge(
        self, encoded_runs: list[bytes]
    ) -> tuple[Suffixes, np.ndarray, np.ndarray]:
        """Decode and clear ``encoded_runs``, returning their suffixes, merged order and LCP lengths."""
        run, lcp, offsets = decode_runs(encoded_runs, self.layout)
        encoded_runs.clear()
        return run, *merge_runs(run.keys, lcp, offsets)


def _make_fragment(
    shard: int, run: bytes | None = None, marks: bytes | None = None
) -> pa.RecordBatch:
    schema = pa.schema({"shard": pa.int32(), "run": pa.binary(), "marks": pa.binary()})
    return pa.record_batch([[shard], [run], [marks]], schema)


def _unpack_fragments(
    fragments: _Batches, encoded_runs: list[bytes]
) -> Iterator[bytes]:
    """Yield packed marks as fragments arrive, appending any runs to ``encoded_runs``."""
    for batch in fragments:
        encoded_runs += batch["run"].drop_null().tolist()
        yield from batch["marks"].drop_null().tolist()


def _marks_to_spans(mark_lists: pa.Array, window_bytes: int) -> pa.Array:
    """Convert each text's marks to the maximal byte ranges covered by its repeated windows."""
    marks = np.column_stack(
        [field.to_numpy() for field in mark_lists.flatten().flatten()]
    )
    offsets = lengths_to_offsets(mark_lists.value_lengths().to_numpy())
    starts, stops = [], []
    for begin, end in zip(offsets, offsets[1:]):
        start, count, source = marks[begin:end].T
        windows = expand_ranges(start, count)
        sources = expand_ranges(np.maximum(source, 0), count)
        is_repeated = np.zeros(max(windows.max(), sources.max()) + 1, bool)
        is_resolved = np.repeat(source == EARLIER_SOURCE, count)
        while is_resolved.any():
            is_repeated[windows[is_resolved]] = True
            windows = windows[~is_resolved]
            sources = sources[~is_resolved]
            is_resolved = is_repeated[sources]
        repeat_starts = np.flatnonzero(is_repeated)
        is_gap = np.ones(len(repeat_starts) + 1, bool)
        is_gap[1:-1] = np.diff(repeat_starts) > window_bytes
        starts.append(repeat_starts[is_gap[:-1]])
        stops.append(repeat_starts[is_gap[1:]] + window_bytes)
    bounds = [pa.array(bound).cast(pa.list_(pa.int32())) for bound in (starts, stops)]
    return pa.StructArray.from_arrays(bounds, ["start", "stop"])


def _remove_spans(whole_characters: bool) -> Column:
    """Return the bytes of ``row.text`` outside its spans. Only texts with spans are sent to Python."""

    def remove_from_text(text: bytes, starts: list[int], stops: list[int]) -> bytes:
        parts = [
            text[begin:end] for begin, end in zip([0, *stops], [*starts, len(text)])
        ]
        if whole_characters:
            parts = [part.decode(errors="ignore").encode() for part in parts]
        return b"".join(parts)

    @F.arrow_udf("binary")
    def remove_from_batch(
        texts: pa.Array, starts: pa.Array, stops: pa.Array
    ) -> pa.Array:
        columns = (column.to_pylist() for column in (texts, starts, stops))
        return pa.array(list(map(remove_from_text, *columns)), pa.binary())

    has_spans = F.size("start") > 0
    text = F.col("row.text")
    deduplicated = remove_from_batch(
        text_bytes(F.when(has_spans, text)), "start", "stop"
    )
    return F.when(has_spans, deduplicated).otherwise(text_bytes(text))
