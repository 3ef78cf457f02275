"""Small helpers for the NumPy and Arrow arrays that tasks work on."""

import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

# A shorter plane of bytes does not repay a code table of its own.
_SEPARATE_ENCODING_BYTES = 256


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in order, regrouped so that a block ends once it has ``size`` bytes of text."""
    held, room = [], size
    for batch in batches:
        while batch.num_rows:
            ends = np.cumsum(
                pc.binary_length(batch["text"]).to_numpy() + 1, dtype=np.int64
            )
            taken = min(int(np.searchsorted(ends, room)) + 1, len(ends))
            held.append(batch.slice(0, taken))
            batch = batch.slice(taken)
            room = room - ends[taken - 1]
            if room <= 0:
                yield pa.concat_batches(held)
                held, room = [], size
                pa.default_memory_pool().release_unused()
    if held:
        yield pa.concat_batches(held)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Where each of some consecutive pieces starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flatten_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of some texts end to end, and the offsets of the texts in them."""
    values = texts.to_numpy(zero_copy_only=False)
    return np.frombuffer(b"".join(values), np.uint8), lengths_to_offsets(
        [len(text) for text in values]
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of an array, cut at some offsets that count its elements."""
    cuts = pa.array(offsets.astype(np.int64) * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, cuts, pa.py_buffer(data)]
    )


def to_little_endian(ids: pa.Array) -> pa.Array:
    """Each list of token ids as the bytes of little-endian unsigned 32-bit integers."""
    lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
    return binary_array(
        ids.flatten().to_numpy().astype("<u4"), lengths_to_offsets(lengths)
    )


def expand_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The ranges ``start, ..., start + count - 1``, one after the other."""
    offsets = lengths_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def hash_columns(columns: Iterable[np.ndarray]) -> np.ndarray:
    """An unsigned 64-bit hash of each row of some 64-bit columns."""
    hashes = _GOLDEN_RATIO
    for column in columns:
        hashes = (hashes ^ column.view(np.uint64)) * _GOLDEN_RATIO
        hashes ^= hashes >> np.uint64(32)
    return hashes


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """A view in which element i holds the bytes i to i + 7, as a little-endian integer."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=1)


def group_rows(labels: np.ndarray) -> dict[int, np.ndarray]:
    """For each label that occurs, the ascending positions at which it does."""
    order = np.argsort(
        labels.astype(np.min_scalar_type(labels.max(initial=0))), kind="stable"
    )
    groups = np.split(order, np.flatnonzero(np.diff(labels[order])) + 1)
    return {int(labels[rows[0]]): rows for rows in groups if len(rows)}


def pack_arrays(columns: Iterable[np.ndarray]) -> bytes:
    """Some flat arrays as one compressed value, to be shuffled or stored.

    All first bytes of an array's elements come first, then all second bytes, and so on. Small
    numbers in a wide type then cost little more than their entropy.
    """
    columns = [np.ascontiguousarray(column) for column in columns]
    header = (
        json.dumps([(column.dtype.str, len(column)) for column in columns]).encode()
        + b"\n"
    )
    size = len(header) + sum(column.nbytes for column in columns)
    stream = zstandard.ZstdCompressor(level=1).compressobj(size)
    parts = [stream.compress(header)]
    for column in columns:
        for plane in column.view(np.uint8).reshape(-1, column.itemsize).T.copy():
            parts.append(stream.compress(plane))
            if len(plane) >= _SEPARATE_ENCODING_BYTES:
                parts.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*parts, stream.flush()])


def unpack(packed: bytes) -> list[np.ndarray]:
    """The arrays that :func:`pack` was given."""
    raw = zstandard.decompress(packed)
    place = raw.index(b"\n") + 1
    columns = []
    for kind, length in json.loads(raw[:place]):
        column = np.empty(length, kind)
        for plane in column.view(np.uint8).reshape(-1, column.itemsize).T:
            plane[:] = np.frombuffer(raw, np.uint8, length, place)
            place += length
        columns.append(column)
    return columns
