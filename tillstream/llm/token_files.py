"""ORC storage for a tokenized corpus, supporting sequential reads and lookups by document id.

``<folder>/shards`` holds one row per document, sorted by ``doc_id`` within and across files.
ORC stores the token ids with integer run-length encoding, in stripes that tasks read independently.
Each stripe has a row index with min/max statistics, and Bloom filters on ``doc_id``.
``<folder>/manifest`` records each file's offset in the global token stream. It is written last,
so a partially written corpus cannot be read by mistake.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.llm.arrays import to_little_endian
from tillstream.llm.corpus import (
    SUCCESS_MARKER_OPTIONS,
    limit_arrow_batch_size,
    is_complete,
    estimate_num_partitions,
    valid_text_bytes,
)
from tillstream.llm.token_ids import make_block_encoder
from tillstream.operators.joins import materialize_lookup

_SHARD_SCHEMA = "doc_id long, shard int, offset long, n_tokens long, ids array<int>"
_MANIFEST_SCHEMA = (
    "shard int, shard_start long, shard_tokens long, shard_documents long"
)


@dataclass(frozen=True)
class TokenFileLayout:
    """File, stripe and row group sizes, which set the granularity of data skipping."""

    shard_text_bytes: int = 128 << 20
    stripe_bytes: int = 16 << 20
    stripe_rows: int = 5000
    index_rows: int = 1000
    bloom_false_positives: float = 0.01

    def orc_options(self) -> dict[str, object]:
        return {
            "compression": "zstd",
            "orc.write.format": "0.12",
            "orc.stripe.size": self.stripe_bytes,
            "orc.stripe.row.count": self.stripe_rows,
            "orc.rows.between.memory.checks": min(self.index_rows, 10_000),
            "orc.create.index": True,
            "orc.row.index.stride": self.index_rows,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_false_positives,
        }


def write_token_files(
    docs: DataFrame,
    tokenizer_path: str,
    folder: str,
    end_id: int,
    layout: TokenFileLayout = TokenFileLayout(),
) -> None:
    """Tokenize each text in full, append ``end_id``, and write to ``folder``, which must be new.

    A null or empty text is stored as just ``end_id``. Rows are not deduplicated: null document ids
    sort first, and rows with the same id are ordered by a hash of their text. Empty input produces
    an empty corpus. Other columns are ignored.
    """
    spark = docs.sparkSession
    encode = make_block_encoder(spark, tokenizer_path)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for block, ids in encode(batches):
            offsets = ids.offsets.to_numpy().astype(np.int64)
            values = np.insert(ids.values.to_numpy(), offsets[1:], end_id)
            offsets += np.arange(len(offsets))
            terminated_ids = pa.ListArray.from_arrays(
                pa.array(offsets, pa.int32()), values
            )
            yield pa.record_batch(
                [
                    *block.columns,
                    tokens_written + offsets[:-1],
                    np.diff(offsets),
                    terminated_ids,
                ],
                names=[*block.schema.names, "offset", "n_tokens", "ids"],
            )
            tokens_written += len(values)

    # The last key lets range partitioning split a large group of identical rows across shards.
    sort_keys = ["doc_id", F.xxhash64("text"), "origin"]
    (
        limit_arrow_batch_size(docs)
        .select(
            F.col("doc_id").cast("long"), "text", F.spark_partition_id().alias("origin")
        )
        .repartitionByRange(
            estimate_num_partitions(docs, layout.shard_text_bytes), *sort_keys
        )
        .sortWithinPartitions(*sort_keys)
        .select(
            "doc_id",
            F.spark_partition_id().alias("shard"),
            valid_text_bytes().alias("text"),
        )
        .mapInArrow(encode_shard, _SHARD_SCHEMA)
        .write.options(**layout.orc_options())
        .orc(f"{folder}/shards")
    )
    shard_sizes = (
        _read_shards(spark, folder)
        .groupBy("shard")
        .agg(
            F.sum("n_tokens").alias("shard_tokens"),
            F.count("*").alias("shard_documents"),
        )
    )
    shard_end = F.sum("shard_tokens").over(Window.orderBy("shard"))
    manifest = shard_sizes.withColumn("shard_start", shard_end - F.col("shard_tokens"))
    manifest.write.options(**SUCCESS_MARKER_OPTIONS).orc(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a corpus as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    Filters on ``doc_id`` are pushed down to the ORC reader, which skips files, stripes and row
    groups using their statistics and Bloom filters. ``ids`` is only decoded when selected.
    """
    if not is_complete(spark, f"{folder}/manifest"):
        raise FileNotFoundError(f"{folder} holds no corpus that was written to its end")
    manifest, _ = materialize_lookup(
        spark.read.schema(_MANIFEST_SCHEMA).orc(f"{folder}/manifest")
    )
    start = (F.col("shard_start") + F.col("offset")).alias("start")
    return (
        _read_shards(spark, folder)
        .join(manifest, "shard")
        .select("doc_id", start, "n_tokens", "ids")
    )


def ids_crc32(ids: Column | str) -> Column:
    """Compute the unsigned CRC-32 of token ids serialized as little-endian uint32 values."""

    @F.arrow_udf("long")
    def checksums(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            [
                zlib.crc32(id_bytes.as_buffer())
                for id_bytes in to_little_endian(id_lists)
            ],
            pa.int64(),
        )

    return checksums(ids)


def _read_shards(spark: SparkSession, folder: str) -> DataFrame:
    return limit_arrow_batch_size(
        spark.read.schema(_SHARD_SCHEMA).orc(f"{folder}/shards")
    )
