"""K-way merge of sorted byte strings that skips known common prefixes when comparing.

This is the LCP-aware tournament tree of Bingmann, Eberle and Sanders, "Engineering Parallel String
Sorting" (2017). Each node stores the loser of its match and the length of the loser's longest
common prefix (LCP) with the winner. When the overall winner is emitted, its successor is compared
only with strings that lost to that winner. The string with the longer LCP is smaller, so no bytes
are read. Bytes are compared only when the LCPs are equal, starting after the common prefix.

The key space is range-partitioned into lanes, each with its own tree. All trees advance in
lockstep, so one match across all lanes is a single vectorized operation.
"""

import numpy as np

from tillstream.llm.arrays import lengths_to_offsets, sliding_uint64_view

# Sentinel LCP for an exhausted run, which loses every match.
_EXHAUSTED = -1

_MAX_NODES = 1 << 19
_MIN_LANE_ROWS = 32
_SAMPLES_PER_LANE = 8


def as_strings(keys: np.ndarray) -> np.ndarray:
    """View the rows of a byte matrix as fixed-width strings that NumPy can sort."""
    return keys.view(f"S{keys.shape[1]}").ravel()


def shared_prefixes(keys: np.ndarray) -> np.ndarray:
    """Return each row's LCP length with the previous row, or 0 for the first row."""
    is_mismatch = np.ones((len(keys), keys.shape[1] + 1), bool)
    np.not_equal(keys[1:], keys[:-1], out=is_mismatch[1:, :-1])
    return is_mismatch.argmax(axis=1).astype(np.int16)


def merge_runs(
    keys: np.ndarray, run_lcps: np.ndarray, run_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the permutation that merges sorted runs, and the merged :func:`shared_prefixes`.

    The runs are consecutive rows of the byte matrix ``keys``, split at ``run_offsets``.
    ``run_lcps`` holds the LCP lengths within each run.
    """
    starts, ends = _partition_into_lanes(keys, run_offsets)
    lane_offsets = lengths_to_offsets((ends - starts).sum(axis=1))
    trees = _LoserTrees(
        keys, starts, np.where(starts < ends, 0, _EXHAUSTED).astype(np.int16)
    )
    row_to_run = np.repeat(np.arange(len(run_offsets) - 1), np.diff(run_offsets))
    order = np.empty(len(keys), np.int64)
    merged_lcps = np.empty(len(keys), np.int16)

    lane, out_pos, (row, lcp) = (
        np.arange(len(starts)),
        lane_offsets[:-1],
        trees.first_winners,
    )
    while (is_active := lcp != _EXHAUSTED).any():
        lane = lane[is_active]
        out_pos = out_pos[is_active]
        row = row[is_active]
        lcp = lcp[is_active]
        order[out_pos], merged_lcps[out_pos] = row, lcp
        run = row_to_run[row]
        successor = row + 1
        out_pos = out_pos + 1
        lcp = np.where(
            successor < ends[lane, run],
            run_lcps.take(successor, mode="clip"),
            _EXHAUSTED,
        )
        row, lcp = trees.replay(lane, run, successor, lcp)

    boundaries = lane_offsets[(lane_offsets > 0) & (lane_offsets < len(keys))]
    merged_lcps[boundaries] = trees.compare(
        order[boundaries - 1], order[boundaries], merged_lcps[boundaries]
    )[1]
    return order, merged_lcps


def _partition_into_lanes(
    keys: np.ndarray, run_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return start and end offsets per lane and run, padded with empty runs to a power of two."""
    strings = as_strings(keys)
    num_leaves = 1 << (len(run_offsets) - 2).bit_length()
    rows_per_lane = max(_MIN_LANE_ROWS, len(keys) * num_leaves // _MAX_NODES)
    sample = np.sort(strings[:: rows_per_lane // _SAMPLES_PER_LANE])
    splitters = sample[_SAMPLES_PER_LANE::_SAMPLES_PER_LANE]
    boundaries = np.zeros((len(splitters) + 2, num_leaves), np.int64)
    for run, (start, end) in enumerate(zip(run_offsets, run_offsets[1:])):
        boundaries[:, run] = np.r_[
            start, start + np.searchsorted(strings[start:end], splitters), end
        ]
    return boundaries[:-1], boundaries[1:]


class _LoserTrees:
    """One loser tree per lane. Node 1 is the root, and node n has children 2n and 2n + 1."""

    def __init__(self, keys: np.ndarray, rows: np.ndarray, lcp: np.ndarray):
        self._width = keys.shape[1]
        self._bytes = np.concatenate([keys.ravel(), np.zeros(8, np.uint8)])
        self._words = sliding_uint64_view(self._bytes)
        num_lanes, self._leaves = rows.shape
        self._losers = np.zeros(rows.size, np.int64)
        self._known = np.zeros(rows.size, np.int16)

        rows = rows.ravel()
        lcp = lcp.ravel()
        level_size = self._leaves
        while level_size := level_size // 2:
            nodes = (
                np.arange(num_lanes)[:, None] * self._leaves
                + np.arange(level_size, 2 * level_size)
            ).ravel()
            self._losers[nodes], self._known[nodes] = rows[::2], lcp[::2]
            rows, lcp = self._play(nodes, rows[1::2], lcp[1::2])
        self.first_winners = rows, lcp

    def replay(
        self, lane: np.ndarray, run: np.ndarray, row: np.ndarray, lcp: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Replay matches from leaf to root for a run's next row; return each lane's new winner."""
        tree_offset = lane * self._leaves
        node = run + self._leaves
        for _ in range(self._leaves.bit_length() - 1):
            node >>= 1
            row, lcp = self._play(tree_offset + node, row, lcp)
        return row, lcp

    def _play(
        self, nodes: np.ndarray, row: np.ndarray, lcp: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compare rows with those stored at ``nodes``; store the losers and return the winners."""
        stored_row = self._losers[nodes]
        stored_lcp = self._known[nodes]
        stored_wins = stored_lcp > lcp
        pair_lcp = np.minimum(stored_lcp, lcp)
        tied = np.flatnonzero((stored_lcp == lcp) & (lcp != _EXHAUSTED))
        if len(tied):
            stored_wins[tied], pair_lcp[tied] = self.compare(
                stored_row[tied], row[tied], lcp[tied]
            )
        self._losers[nodes], self._known[nodes] = (
            np.where(stored_wins, row, stored_row),
            pair_lcp,
        )
        return np.where(stored_wins, stored_row, row), np.maximum(stored_lcp, lcp)

    def compare(
        self, left: np.ndarray, right: np.ndarray, known_lcp: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return whether each left key is <= the right, and their LCP, skipping ``known_lcp`` bytes."""
        left = left * self._width
        right = right * self._width
        lcp = known_lcp.astype(np.int64)
        pending_idx = np.flatnonzero(lcp < self._width)
        while len(pending_idx):
            offset = lcp[pending_idx]
            diff_bits = (
                self._words[left[pending_idx] + offset]
                ^ self._words[right[pending_idx] + offset]
            )
            offset += np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
            lcp[pending_idx] = np.minimum(offset, self._width)
            pending_idx = pending_idx[(diff_bits == 0) & (offset < self._width)]
        is_smaller = self._bytes[left + lcp] < self._bytes[right + lcp]
        return is_smaller | (lcp == self._width), lcp
