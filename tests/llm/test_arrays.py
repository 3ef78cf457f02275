"""Test that array packing is lossless and rebatching preserves all rows in order."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tillstream.llm.arrays import pack_arrays, rebatch_by_text_size, unpack


@settings(deadline=None, database=None)
@given(
    st.lists(arrays(st.sampled_from(["u1", "<i2", "<i8", "<f8"]), st.integers(0, 400)))
)
def test_pack_unpack_round_trip_is_lossless(columns):
    unpacked = unpack(pack_arrays(columns))
    assert [(a.dtype, a.tobytes()) for a in unpacked] == [
        (a.dtype, a.tobytes()) for a in columns
    ]


def test_rebatch_splits_at_size_threshold():
    texts = [b"x" * size for size in (0, 3, 50, 1, 1, 1, 4, 4, 2)]
    batches = pa.table({"text": texts}).to_batches(max_chunksize=2)
    rebatched = [
        batch["text"].to_pylist() for batch in rebatch_by_text_size(batches, 10)
    ]
    assert rebatched == [texts[:3], texts[3:7], texts[7:]]
