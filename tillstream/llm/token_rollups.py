"""Incrementally maintained token totals by source, language and tokenizer version.

A change is a row of counts with a ``sign``: +1 for an insert and -1 for a delete. An update is a
delete plus an insert. A commit aggregates its changes with the previous totals, so its cost scales
with the size of the batch rather than the size of the corpus.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream.llm.corpus import (
    SUCCESS_MARKER_OPTIONS,
    limit_arrow_batch_size,
    is_complete,
    valid_text_bytes,
)
from tillstream.llm.token_ids import make_block_encoder
from tillstream.session import measure
from tillstream.sources.folders import list_child_names
from tillstream.sources.parquet import create_empty_df

GROUP_COLUMNS = ["source", "lang", "tokenizer"]
_COUNT_COLUMNS = ["doc_id", *GROUP_COLUMNS, "n_tokens"]
_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_documents long, n_tokens long"
)


def count_tokens(
    docs: DataFrame, tokenizer_path: str, version: str | None = None
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``lang``, ``tokenizer`` and ``n_tokens`` for each row.

    ``tokenizer`` is ``version``, defaulting to the file stem. Texts are not truncated, and a null
    or empty text has zero tokens. Rows are not deduplicated. Other columns are ignored.
    """
    encode = make_block_encoder(docs.sparkSession, tokenizer_path)

    def add_token_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, ids in encode(batches):
            yield block.append_column("n_tokens", ids.value_lengths().cast(pa.int64()))

    label_columns = [F.col(name).cast("string") for name in ("source", "lang")]
    return (
        limit_arrow_batch_size(docs)
        .select(
            F.col("doc_id").cast("long"),
            *label_columns,
            valid_text_bytes().alias("text"),
        )
        .mapInArrow(
            add_token_counts, "doc_id long, source string, lang string, n_tokens long"
        )
        .withColumn("tokenizer", F.lit(version or Path(tokenizer_path).stem))
        .select(_COUNT_COLUMNS)
    )


def build_inserts(counts: DataFrame) -> DataFrame:
    """Build change rows that add the given document counts to the totals."""
    return counts.select(*_COUNT_COLUMNS, F.lit(1).alias("sign"))


def build_deletes(counts: DataFrame) -> DataFrame:
    """Build change rows that remove documents. ``counts`` must match what was inserted."""
    return counts.select(*_COUNT_COLUMNS, F.lit(-1).alias("sign"))


def build_updates(before: DataFrame, after: DataFrame) -> DataFrame:
    """Build change rows that update documents' token count, source, language or tokenizer."""
    return build_deletes(before).unionByName(build_inserts(after))


@dataclass(frozen=True)
class TokenRollup:
    """Token totals stored in a folder. Supports a single writer and concurrent readers.

    Each commit writes a folder ``<sequence>-<batch digest>-<attempt>``, which becomes visible once
    Spark writes its success marker. The marker atomically publishes the totals and records the
    batch, so an interrupted commit has no effect and is safe to retry.
    """

    spark: SparkSession
    folder: str

    def totals(self) -> DataFrame:
        """Return ``n_documents`` and ``n_tokens`` for each non-empty group, including null keys."""
        latest_commit = next(self._commits(), None)
        if latest_commit is None:
            return create_empty_df(self.spark, StructType.fromDDL(_TOTALS_SCHEMA))
        return self.spark.read.schema(_TOTALS_SCHEMA).parquet(
            f"{self.folder}/{latest_commit}"
        )

    def commit(self, changes: DataFrame, batch_id: str | int) -> bool:
        """Apply a batch idempotently. Return True if applied, False if its id was already committed.

        Null counts are treated as zero. A batch that deletes more than a group contains raises
        ``ValueError`` and changes nothing. The signature matches ``writeStream.foreachBatch``.
        """
        batch_digest = sha256(str(batch_id).encode()).hexdigest()
        if any(self._commits(batch_digest)):
            return False
        sign = F.col("sign").cast("long")
        token_delta = sign * F.coalesce("n_tokens", F.lit(0))
        deltas = changes.select(
            *GROUP_COLUMNS, sign.alias("n_documents"), token_delta.alias("n_tokens")
        )
        sums = [F.sum(name).alias(name) for name in ("n_documents", "n_tokens")]
        is_invalid = (
            "n_documents < 0 OR n_tokens < 0 OR (n_documents = 0 AND n_tokens > 0)"
        )
        totals, stats = measure(
            self.totals().unionByName(deltas).groupBy(GROUP_COLUMNS).agg(*sums),
            impossible=F.count_if(F.expr(is_invalid)),
        )
        if stats["impossible"]:
            raise ValueError(f"Batch {batch_id!r} deletes counts that were never added")
        sequence = int(next(self._commits(), "0").partition("-")[0]) + 1
        commit_path = f"{self.folder}/{sequence:012d}-{batch_digest}-{uuid.uuid4().hex}"
        totals.filter("n_documents > 0").write.options(
            **SUCCESS_MARKER_OPTIONS
        ).parquet(commit_path)
        return True

    def _commits(self, batch_digest: str = "") -> Iterator[str]:
        """Return the names of completed commits, newest first, optionally filtered to one batch."""
        names = [
            name
            for name in reversed(list_child_names(self.spark, self.folder))
            if batch_digest in name
        ]
        return (
            name for name in names if is_complete(self.spark, f"{self.folder}/{name}")
        )
