"""Sampling, front coding and decoding of sorted runs for a sparse suffix array.

A *window* is a substring of the minimum match length. Its *anchor* (minimizer) is the position of
its 16-byte substring with the smallest hash (Grabowski and Raniszewski, "Sampling the Suffix Array
with Minimizers", 2015). Equal windows have the same anchor offset, and adjacent windows usually
share an anchor. It is therefore enough to sort only the suffixes that start at anchors, each with
the preceding bytes covered by its windows (its left context). No match is lost.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tillstream.llm.arrays import (
    expand_ranges,
    flatten_texts,
    hash_columns,
    lengths_to_offsets,
    pack_arrays,
    unpack,
    sliding_uint64_view,
)
from tillstream.llm.loser_tree import as_strings, shared_prefixes

ANCHOR_BYTES = 16

# A mark records that ``count`` windows starting at ``start`` duplicate those starting at ``source``
# in the same text. A source of ``EARLIER_SOURCE`` means they occur in an earlier document.
MARK_COLUMNS = ["doc_id", "variant", "start", "count", "source"]
EARLIER_SOURCE = -1

SLICE_BYTES = 1 << 17
_POSITION_BITS = np.uint64(20)


class Suffixes(NamedTuple):
    """Sort keys, each with the ``doc_id``, ``variant`` and ``start`` of its first window."""

    keys: np.ndarray
    origins: np.ndarray

    def take(self, rows: np.ndarray) -> "Suffixes":
        return Suffixes(self.keys.take(rows, axis=0), self.origins.take(rows, axis=0))


@dataclass(frozen=True)
class KeyLayout:
    """Byte layout of a sort key for a given window length.

    A key holds the suffix up to the end of its last window, then the reversed left context, each
    zero-padded. A three-byte trailer stores the lengths of those two parts and a flag that is set
    when the key represents a single window because its anchor is a hot key.
    """

    window: int

    @property
    def reach(self) -> int:
        return self.window - ANCHOR_BYTES

    @property
    def span(self) -> int:
        return self.window + self.reach

    @property
    def width(self) -> int:
        return (self.span + 3 + 7) // 8 * 8

    def is_text(
        self, lengths: np.ndarray, skip_lengths: np.ndarray | None = None
    ) -> np.ndarray:
        """Return a mask of the key bytes that hold text, excluding padding and skipped prefixes."""
        prefix_masks = np.tri(self.width + 1, self.width, -1, bool)
        mask = prefix_masks.take(lengths[:, 1] + np.int64(self.window), axis=0)
        mask[:, : self.window] = prefix_masks[:, : self.window].take(
            lengths[:, 0], axis=0
        )
        return (
            mask
            if skip_lengths is None
            else np.greater(mask, prefix_masks.take(skip_lengths, axis=0), out=mask)
        )

    def window_counts(self, keys: np.ndarray) -> np.ndarray:
        return keys[:, -3].astype(np.int64) + keys[:, -2] - self.window + 1

    def routes(self, keys: np.ndarray) -> np.ndarray:
        """Return a routing hash for each key. Keys that share a window get the same hash."""
        words = keys.view("<u8")
        hashes = hash_columns(words.T[: ANCHOR_BYTES // 8])
        hot_rows = np.flatnonzero(keys[:, -1])
        hashes[hot_rows] = hash_columns(words[hot_rows].T)
        return (hashes >> _POSITION_BITS).astype(np.int64)


def sample_suffixes(
    block: pa.RecordBatch, layout: KeyLayout, hot_routes: np.ndarray
) -> Iterator[Suffixes]:
    """Yield suffixes that cover every window of the texts exactly once, one byte slice at a time."""
    data, offsets = flatten_texts(block["text"])
    padded = np.pad(data, (layout.reach, layout.window))
    contexts = sliding_window_view(padded, layout.span)
    doc_ids = block["doc_id"].to_numpy()
    variants = block["variant"].to_numpy()
    for base in range(0, len(data) - layout.window + 1, SLICE_BYTES):
        minima = _window_minima(
            data[base : base + SLICE_BYTES + layout.window - 1], layout
        )
        is_first = np.r_[True, minima[1:] != minima[:-1]]
        is_first[
            offsets[slice(*np.searchsorted(offsets, [base, base + len(minima)]))] - base
        ] = True
        start = np.flatnonzero(is_first) + base
        row = np.searchsorted(offsets, start, "right") - 1
        stop = np.minimum(
            np.r_[start[1:], base + len(minima)], offsets[row + 1] - layout.window + 1
        )
        route, anchor = np.divmod(minima[is_first], np.uint64(1) << _POSITION_BITS)

        count, is_hot = np.maximum(stop - start, 0), _isin_sorted(
            route.astype(np.int64), hot_routes
        )
        repeats = np.where(is_hot, count, count > 0)
        start = expand_ranges(start, repeats)
        row, count, anchor, is_hot = (
            array.repeat(repeats) for array in (row, count, anchor, is_hot)
        )
        anchor = np.where(is_hot, start, anchor.astype(np.int64) + base)
        end = start + layout.window + np.where(is_hot, 0, count - 1)

        text = contexts[anchor]
        keys = np.zeros((len(anchor), layout.width), np.uint8)
        keys[:, : layout.window] = text[:, layout.reach :]
        keys[:, layout.window : layout.span] = text[:, : layout.reach][:, ::-1]
        trailer = np.column_stack([end - anchor, anchor - start, is_hot])
        keys *= layout.is_text(trailer).view(np.uint8)
        keys[:, -3:] = trailer
        yield Suffixes(
            keys, np.column_stack([doc_ids[row], variants[row], start - offsets[row]])
        )


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return np.searchsorted(sorted_values, values) < np.searchsorted(
        sorted_values, values, "right"
    )


def _window_minima(data: np.ndarray, layout: KeyLayout) -> np.ndarray:
    """Return each window's anchor, with its hash in the high bits and position in the low bits."""
    words = sliding_uint64_view(data).copy()
    minima = hash_columns([words[:-8], words[8:]]) >> _POSITION_BITS << _POSITION_BITS
    minima |= np.arange(len(minima), dtype=np.uint64)
    covered = 1
    while step := min(covered, layout.reach + 1 - covered):
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return minima


def deduplicate_run(
    run: Suffixes, lcp: np.ndarray, layout: KeyLayout
) -> tuple[Suffixes, np.ndarray, np.ndarray]:
    """Deduplicate a sorted run, keeping each key's first occurrence per variant of its earliest document.

    Returns the run, its longest common prefix (LCP) lengths and marks for the dropped keys, so
    later stages do not have to process every copy of a repeated passage.
    """
    is_duplicate = lcp == layout.width
    rows = np.flatnonzero(is_duplicate | np.r_[is_duplicate[1:], False])
    group = np.cumsum(~is_duplicate[rows])
    origins = run.origins.copy()
    origins[rows] = occurrences = origins[
        rows[np.lexsort([*origins[rows].T[::-1], group])]
    ]

    def find_group_starts(is_first: np.ndarray) -> np.ndarray:
        return np.maximum.accumulate(np.where(is_first, np.arange(len(rows)), 0))

    is_later_doc = (
        occurrences[:, 0] > occurrences[find_group_starts(~is_duplicate[rows]), 0]
    )
    is_first_in_text = ~is_duplicate[rows] | (
        occurrences[:, :2] != np.roll(occurrences[:, :2], 1, axis=0)
    ).any(axis=1)
    source = np.where(
        is_later_doc,
        EARLIER_SOURCE,
        occurrences[find_group_starts(is_first_in_text), 2],
    )
    marks = np.column_stack(
        [occurrences, layout.window_counts(run.keys[rows, -3:]), source]
    )
    is_dropped = is_later_doc | ~is_first_in_text
    retained_rows = np.delete(np.arange(len(lcp)), rows[is_dropped])
    return (
        Suffixes(run.keys, origins).take(retained_rows),
        lcp[retained_rows],
        marks[is_dropped],
    )


def front_code(run: Suffixes, lcp: np.ndarray, layout: KeyLayout) -> bytes:
    """Serialize a sorted run, omitting the prefix that each key shares with the previous key."""
    trailer = run.keys[:, -3:]
    return pack_arrays(
        [run.keys[layout.is_text(trailer, lcp)], lcp, *trailer.T, *run.origins.T]
    )


def decode_runs(
    encoded_runs: Sequence[bytes], layout: KeyLayout
) -> tuple[Suffixes, np.ndarray, np.ndarray]:
    """Decode front-coded runs into concatenated suffixes, stored LCP lengths and run offsets."""
    runs = [_unpack_run(run, layout) for run in encoded_runs]
    keys, origins, lcp = map(np.concatenate, zip(*runs))
    rows = np.arange(len(keys))
    for position in range(layout.span):
        rows = rows[lcp[rows] > position]
        source_rows = np.maximum.accumulate(
            np.where(lcp[rows - 1] <= position, rows - 1, 0)
        )
        keys[rows, position] = keys[source_rows, position]
    return (
        Suffixes(keys, origins),
        lcp,
        lengths_to_offsets([len(run[0]) for run in runs]),
    )


def _unpack_run(
    encoded_run: bytes, layout: KeyLayout
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack a run into its keys (with shared prefixes zeroed), origins and LCP lengths."""
    tails, lcp, *columns = unpack(encoded_run)
    keys = np.zeros((len(lcp), layout.width), np.uint8)
    keys[:, -3:] = np.column_stack(columns[:3])
    keys[layout.is_text(keys[:, -3:], lcp)] = tails
    return keys, np.column_stack(columns[3:]), lcp


def find_shared_anchor_positions(lcp: np.ndarray) -> np.ndarray:
    """Return the indices in a sorted run that share an anchor with a neighbour. Only these can match."""
    matches_previous = lcp >= ANCHOR_BYTES
    return np.flatnonzero(matches_previous | np.r_[matches_previous[1:], False])


def mark_repeated_windows(
    run: Suffixes, lcp: np.ndarray, layout: KeyLayout
) -> np.ndarray:
    """Return marks for the windows of a merged run that also occur in an earlier document.

    Two windows that start ``context_len`` bytes before their anchors are equal if their suffixes lie
    in the same LCP interval with a long enough common prefix, and those leading bytes match.
    """
    rows = find_shared_anchor_positions(lcp)
    (keys, origins), lcp = run.take(rows), lcp[rows]
    doc_ids = origins[:, 0].copy()
    bytes_after = keys[:, -3].copy()
    bytes_before = keys[:, -2].copy()
    reversed_contexts = keys[:, layout.window :].copy()
    context_order = np.argsort(as_strings(reversed_contexts))
    context_lcp = shared_prefixes(reversed_contexts[context_order])
    context_rank = np.argsort(context_order)

    is_repeated = np.zeros((len(rows), layout.reach + 3), np.int8)
    for context_len in range(layout.reach + 1):
        matches_previous = lcp >= layout.window - context_len
        has_window = (bytes_before >= context_len) & (
            bytes_after >= layout.window - context_len
        )
        candidates = np.flatnonzero(
            has_window & (matches_previous | np.r_[matches_previous[1:], False])
        )
        suffix_group = np.cumsum(~matches_previous)
        context_group = np.cumsum(context_lcp < context_len)
        group_keys = (
            suffix_group[candidates] * (len(rows) + 1)
            + context_group[context_rank[candidates]]
        )
        window_ids = np.unique(group_keys, return_inverse=True)[1]
        min_doc_ids = np.full(len(candidates), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, window_ids, doc_ids[candidates])
        is_repeated[candidates, layout.reach - context_len + 1] = (
            doc_ids[candidates] > min_doc_ids[window_ids]
        )

    row, boundary = np.nonzero(np.diff(is_repeated, axis=1))
    row = row[::2]
    first = boundary[::2]
    count = boundary[1::2] - boundary[::2]
    start = origins[row, 2] + bytes_before[row] - layout.reach + first
    return np.column_stack(
        [origins[row, :2], start, count, np.full(len(row), EARLIER_SOURCE)]
    )
