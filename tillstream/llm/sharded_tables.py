"""Grouped sums and joins for tables with billions of small numeric rows.

Per-row shuffle overhead far exceeds the size of a few integers, so tasks exchange packed fragments
instead, each holding all rows from one input block for one shard. Keys are matrices with one column
per table row, hash-partitioned on the full key. Each block deduplicates its keys before the shuffle,
which limits skew: a hot key reaches its shard at most once per block.
"""

from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.arrays import group_rows, hash_columns, pack_arrays, unpack
from tillstream.llm.corpus import eager_shuffle_cleanup
from tillstream.session import materialize

PARTIAL_SUMS_SCHEMA = "name string, shard long, keys binary, values binary"
_PARTIAL_SUMS_ARROW_SCHEMA = pa.schema(
    {
        "name": pa.string(),
        "shard": pa.int64(),
        "keys": pa.binary(),
        "values": pa.binary(),
    }
)
_REQUEST_SCHEMA = "name string, shard long, asker long, keys binary"
_RESPONSE_SCHEMA = "name string, shard long, asker long, values binary"


class LookupRequest(NamedTuple):
    """The keys to look up in a table, and that table's number of values per key."""

    keys: np.ndarray
    width: int


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique keys in ascending order, and the inverse index of each input key."""
    inverse = _dense_ranks(keys[0])
    for component in keys[1:]:
        inverse *= len(component)
        inverse += _dense_ranks(component)
        order = inverse.argsort()
        inverse[order] = (
            np.cumsum(np.diff(inverse[order], prepend=-1) > 0, dtype=np.int32) - 1
        )
    unique_keys = np.empty((len(keys), inverse.max(initial=-1) + 1), keys.dtype)
    for output_component, component in zip(unique_keys, keys):
        output_component[inverse] = component
    return unique_keys, inverse


def _dense_ranks(values: np.ndarray) -> np.ndarray:
    """Compute dense ranks with a hash table that grows with cardinality rather than input size."""
    return pd.factorize(values, sort=True, size_hint=1)[0]


def pack_keys(keys: np.ndarray) -> bytes:
    """Serialize ascending keys, delta-encoding their first component."""
    return pack_arrays([np.diff(keys[0], prepend=0), *keys[1:]])


def unpack_keys(packed: bytes) -> np.ndarray:
    """Deserialize keys written by :func:`pack_keys`."""
    deltas, *rest = unpack(packed)
    return np.stack([np.cumsum(deltas), *rest])


def compute_partial_sums(
    name: str, keys: np.ndarray, values: np.ndarray, n_shards: int
) -> pa.RecordBatch:
    """Sum ``values`` by key and pack the results by shard for :func:`merge_partial_sums`."""
    keys, values = _sum_by_key(keys, values)
    partial_sums = [
        _pack_shard_row(
            name, shard, keys.take(indices, axis=1), values.take(indices, axis=1)
        )
        for shard, indices in _group_by_shard(keys, n_shards).items()
    ]
    return pa.RecordBatch.from_pylist(partial_sums, _PARTIAL_SUMS_ARROW_SCHEMA)


def merge_partial_sums(partial_sums: DataFrame) -> DataFrame:
    """Merge partial sums into per-key totals, with one row per table name and shard."""

    def merge_shard(group: pa.Table) -> pa.Table:
        keys = np.hstack([unpack_keys(packed.as_py()) for packed in group["keys"]])
        values = np.hstack([unpack(packed.as_py()) for packed in group["values"]])
        name = group["name"][0].as_py()
        shard = group["shard"][0].as_py()
        return pa.Table.from_pylist(
            [_pack_shard_row(name, shard, *_sum_by_key(keys, values))],
            _PARTIAL_SUMS_ARROW_SCHEMA,
        )

    return partial_sums.groupBy("name", "shard").applyInArrow(
        merge_shard, PARTIAL_SUMS_SCHEMA
    )


def join_sharded_tables(
    blocks: DataFrame,
    tables: DataFrame,
    n_shards: int,
    get_requests: Callable[[dict], Mapping[str, LookupRequest]],
    build_output: Callable[[dict, Mapping[str, np.ndarray]], pa.Table],
    schema: str,
) -> DataFrame:
    """Join blocks of rows to sharded tables. Neither side has to fit on one machine.

    ``get_requests`` returns the keys a block needs from each table. ``build_output`` receives the
    block and the looked-up values (zero for missing keys) and returns rows matching ``schema``.
    Responses omit the keys and are matched to requests by position, so ``blocks`` must be
    materialized and have a unique ``block`` column. When blocks far outnumber shards, each shard
    is replicated and its requests are spread across the replicas.
    """

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            row.as_py() for batch in batches for row in batch.to_struct_array()
        ):
            for name, request in get_requests(block).items():
                keys, _ = distinct(request.keys)
                indices_by_shard = _group_by_shard(keys, n_shards)
                packed = [
                    pack_keys(keys.take(indices, axis=1))
                    for indices in indices_by_shard.values()
                ]
                names = [name] * len(indices_by_shard)
                block_ids = [block["block"]] * len(indices_by_shard)
                yield pa.record_batch(
                    {
                        "name": names,
                        "shard": list(indices_by_shard),
                        "asker": block_ids,
                        "keys": packed,
                    }
                )

    def look_up_values(shard_requests: pa.Table, shard_data: pa.Table) -> pa.Table:
        shard_requests = shard_requests.drop_columns("copy")
        if not len(shard_requests) or not len(shard_data):
            return shard_requests.slice(0, 0).rename_columns({"keys": "values"})
        keys = [
            unpack_keys(packed.as_py())
            for packed in [*shard_data["keys"], *shard_requests["keys"]]
        ]
        unique_keys, inverse = distinct(np.hstack(keys))
        stored_indices, *requested_indices = np.split(
            inverse, np.cumsum([part.shape[1] for part in keys[:-1]])
        )
        stored_values = unpack(shard_data["values"][0].as_py())
        values = np.zeros((len(stored_values), unique_keys.shape[1]))
        values[:, stored_indices] = stored_values
        packed = pa.array(
            [pack_arrays(values.take(indices, axis=1)) for indices in requested_indices]
        )
        return shard_requests.drop_columns("keys").append_column("values", packed)

    def join_responses(block_table: pa.Table, block_responses: pa.Table) -> pa.Table:
        (block,) = block_table.to_pylist()
        packed_values = {
            (row["name"], row["shard"]): row["values"]
            for row in block_responses.to_pylist()
        }
        values_by_table = {}
        for name, request in get_requests(block).items():
            keys, inverse = distinct(request.keys)
            values = np.zeros((request.width, keys.shape[1]))
            for shard, indices in _group_by_shard(keys, n_shards).items():
                if (name, shard) in packed_values:
                    values[:, indices] = unpack(packed_values[name, shard])
            values_by_table[name] = values.take(inverse, axis=1)
        return build_output(block, values_by_table)

    n_replicas = max(1, blocks.count() // n_shards)
    group_columns = ["name", "shard", "copy"]
    requests = blocks.mapInArrow(emit_requests, _REQUEST_SCHEMA)
    requests = requests.withColumn("copy", F.pmod(F.hash("asker"), F.lit(n_replicas)))
    replicated_tables = tables.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
    )
    by_shard = requests.groupBy(group_columns).cogroup(
        replicated_tables.groupBy(group_columns)
    )
    with eager_shuffle_cleanup(blocks.sparkSession):
        responses = materialize(by_shard.applyInArrow(look_up_values, _RESPONSE_SCHEMA))
    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("asker"))
        .applyInArrow(join_responses, schema)
    )


def _sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys, inverse = distinct(keys)
    return keys, np.stack([np.bincount(inverse, column) for column in values])


def _group_by_shard(keys: np.ndarray, n_shards: int) -> dict[int, np.ndarray]:
    return group_rows(hash_columns(keys) % np.uint64(n_shards))


def _pack_shard_row(
    name: str, shard: int, keys: np.ndarray, values: np.ndarray
) -> dict:
    return {
        "name": name,
        "shard": shard,
        "keys": pack_keys(keys),
        "values": pack_arrays(values),
    }
