"""A Katz backoff language model (Katz 1987) of any size, stored in hash-partitioned tables.

Let c be the count of an n-gram, and h' the context h without its first word::

    P(w | h) = discount(c) * c(h w) / total(h)    if h w was seen
             = weight(h) * P(w | h')              otherwise

Counts up to 5 use Good-Turing discounting. ``weight(h)`` redistributes exactly the leftover
probability mass over the words not seen after h, so every distribution sums to one. The leftover
unigram mass is the probability of an unknown word. If discounting leaves no mass for a context, its
total is incremented by one instead, so no text has zero probability. N-grams are never pruned.

Text is split on ASCII whitespace, with A-Z lowercased. An end token is appended to each text.
"""

import json
from collections.abc import Iterator, Mapping
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.arrays import (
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
from tillstream.llm.sharded_tables import (
    PARTIAL_SUMS_SCHEMA,
    LookupRequest,
    merge_partial_sums,
    join_sharded_tables,
    compute_partial_sums,
    unpack_keys,
)
from tillstream.llm.word_ids import (
    MAX_RANKED_WORDS,
    find_frequent_words,
    build_ngrams,
    build_vocabulary,
    encode_token_stream,
)
from tillstream.session import materialize

ORDER = 2
MAX_DISCOUNTED_COUNT = 5
BLOCK_BYTES = 8 << 20

_Batches = Iterator[pa.RecordBatch]
_LookupResults = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class KatzModel:
    """Storage location and global statistics of a trained model.

    Under ``folder``, the ``counts-n`` table stores n-gram counts, and ``contexts-n`` stores the
    total count and backoff weight of each n-gram context. ``discounts[n - 1][c]`` is the discount
    for an n-gram seen c times; the last entry applies to all higher counts.
    """

    folder: str
    shards: int
    discounts: list[list[float]]
    train_tokens: int
    distinct_tokens: int
    unigram_total: int
    unknown_probability: float

    @property
    def order(self) -> int:
        return len(self.discounts)

    def discounted(self, order: int, counts: np.ndarray) -> np.ndarray:
        return counts * np.take(
            self.discounts[order - 1], counts.astype(np.int64), mode="clip"
        )

    def probability(self, order: int, lookup_results: _LookupResults) -> np.ndarray:
        """Compute P(last word | preceding ``order - 1`` words) from the table lookup results."""
        (counts,) = lookup_results[f"counts-{order}"]
        if order == 1:
            total = self.unigram_total
            backoff_prob = self.unknown_probability
        else:
            total, weight = lookup_results[f"contexts-{order}"]
            backoff_prob = np.where(total > 0, weight, 1) * self.probability(
                order - 1, lookup_results
            )
        return np.where(
            counts > 0,
            self.discounted(order, counts) / np.maximum(total, 1),
            backoff_prob,
        )


def train_katz(
    docs: DataFrame,
    model_dir: str,
    order: int = ORDER,
    block_bytes: int = BLOCK_BYTES,
    ranked_words: int = MAX_RANKED_WORDS,
) -> KatzModel:
    """Train on the full text of every document and write the model to a new ``model_dir``.

    Null text is treated as empty and contributes only an end token. Rows are not deduplicated, and
    only ``text`` is read. With empty input, every token is unknown and has probability one.
    ``block_bytes`` and ``ranked_words`` control the work per task and the size of the vocabulary
    broadcast; neither affects the model's probabilities.
    """
    spark = docs.sparkSession
    texts_df = limit_arrow_batch_size(docs).select(text_bytes().alias("text"))
    num_shards = estimate_num_partitions(docs, block_bytes)
    with eager_shuffle_cleanup(spark):
        find_frequent_words(texts_df, ranked_words).write.parquet(f"{model_dir}/words")
        vocab_bc = spark.sparkContext.broadcast(
            build_vocabulary(spark.read.parquet(f"{model_dir}/words"))
        )

        def count_ngrams(batches: _Batches) -> _Batches:
            for block in rebatch_by_text_size(batches, block_bytes):
                yield from _count(
                    build_ngrams(
                        *encode_token_stream(block["text"], vocab_bc.value), order
                    ),
                    num_shards,
                )

        _write_tables(
            merge_partial_sums(texts_df.mapInArrow(count_ngrams, PARTIAL_SUMS_SCHEMA)),
            model_dir,
        )
        model = _summarise(spark, model_dir, num_shards, order)
        for n in range(2, order + 1):
            _write_tables(_compute_backoff_weights(spark, model, n), model_dir)
    spark.range(1).select(F.lit(json.dumps(asdict(model)))).write.text(
        f"{model_dir}/summary"
    )
    return model


def load_katz(spark: SparkSession, model_dir: str) -> KatzModel:
    """Load the model written to ``model_dir`` by a completed :func:`train_katz` run."""
    summary = json.loads(spark.read.text(f"{model_dir}/summary").first()[0])
    return replace(KatzModel(**summary), folder=model_dir)


def score_texts(
    docs: DataFrame, model: KatzModel, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``score`` is the model's log10 probability of the full text, and ``base_score`` is a unigram
    baseline with add-one smoothing. ``n_known`` counts the tokens seen in training. Null text is
    treated as empty. Rows are scored independently, regardless of ``doc_id``. Other columns are
    ignored.
    """
    spark = docs.sparkSession
    vocab_bc = spark.sparkContext.broadcast(
        build_vocabulary(spark.read.parquet(f"{model.folder}/words"))
    )

    def encode_blocks(batches: _Batches) -> _Batches:
        for block in rebatch_by_text_size(batches, block_bytes):
            doc_ids = pa.ListArray.from_arrays([0, len(block)], block["doc_id"])
            token_stream = pack_arrays(
                encode_token_stream(block["text"], vocab_bc.value)
            )
            yield pa.record_batch({"doc_ids": doc_ids, "stream": [token_stream]})

    def build_requests(block: dict) -> dict[str, LookupRequest]:
        return _build_lookup_requests(
            build_ngrams(*unpack(block["stream"]), model.order)
        )

    def aggregate_by_document(block: dict, lookup_results: _LookupResults) -> pa.Table:
        (_, doc_lengths), (counts,) = (
            unpack(block["stream"]),
            lookup_results["counts-1"],
        )
        token_metrics = {
            "n_known": (counts > 0).astype(np.int64),
            "base_score": np.log10(
                (counts + 1) / (model.train_tokens + model.distinct_tokens + 1)
            ),
            "score": np.log10(model.probability(model.order, lookup_results)),
        }
        doc_offsets = lengths_to_offsets(doc_lengths)[:-1]
        doc_metrics = {
            name: np.add.reduceat(values, doc_offsets)
            for name, values in token_metrics.items()
        }
        doc_ids = pa.array(block["doc_ids"], pa.int64())
        return pa.table({"doc_id": doc_ids, "n_tokens": doc_lengths} | doc_metrics)

    blocks_df = materialize(
        limit_arrow_batch_size(docs)
        .select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
        .mapInArrow(encode_blocks, "doc_ids array<long>, stream binary")
        .withColumn("block", F.monotonically_increasing_id())
    )
    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double"
    return join_sharded_tables(
        blocks_df,
        _read_tables(spark, model.folder),
        model.shards,
        build_requests,
        aggregate_by_document,
        schema,
    )


def good_turing_discounts(count_frequencies: Mapping[int, int]) -> list[float]:
    """Compute the Katz discounts for counts 0 to 6 from the number of n-grams with each count.

    A discount falls back to 1 when sparse or irregular frequencies put its estimate outside (0, 1].
    """
    cutoff = MAX_DISCOUNTED_COUNT + 1
    discounts = [1.0] * (cutoff + 1)
    correction = (
        cutoff * count_frequencies.get(cutoff, 0) / count_frequencies[1]
        if count_frequencies.get(1)
        else 1
    )
    for count in range(1, cutoff):
        if correction < 1 and count_frequencies.get(count):
            ratio = (
                (count + 1)
                * count_frequencies.get(count + 1, 0)
                / (count * count_frequencies[count])
            )
            if correction < ratio < 1:
                discounts[count] = (ratio - correction) / (1 - correction)
    return discounts


def _count(ngrams: np.ndarray, num_shards: int) -> _Batches:
    ones = np.broadcast_to(1.0, (1, ngrams.shape[1]))
    for n in range(1, len(ngrams) + 1):
        yield compute_partial_sums(f"counts-{n}", ngrams[-n:], ones, num_shards)


def _write_tables(tables_df: DataFrame, model_dir: str) -> None:
    tables_df.write.partitionBy("name").parquet(
        f"{model_dir}/tables", "append", compression="none"
    )


def _read_tables(spark: SparkSession, model_dir: str) -> DataFrame:
    return spark.read.schema(PARTIAL_SUMS_SCHEMA).parquet(f"{model_dir}/tables")


def _build_lookup_requests(ngrams: np.ndarray) -> dict[str, LookupRequest]:
    """Build lookup requests for every n-gram suffix and context used by the backoff recursion."""
    orders = range(1, len(ngrams) + 1)
    count_requests = {
        f"counts-{n}": LookupRequest(ngrams[-n:], width=1) for n in orders
    }
    return count_requests | {
        f"contexts-{n}": LookupRequest(ngrams[-n:-1], width=2) for n in orders[1:]
    }


def _summarise(
    spark: SparkSession, model_dir: str, num_shards: int, order: int
) -> KatzModel:
    """Compute the model's global statistics from a capped histogram of n-gram counts per order."""

    def compute_histograms(batches: _Batches) -> _Batches:
        for batch in batches:
            for table_name, packed_values in zip(batch["name"], batch["values"]):
                counts, frequencies = np.unique(
                    unpack(packed_values.as_py())[0], return_counts=True
                )
                columns = [
                    pa.repeat(table_name, len(frequencies)),
                    counts.astype(np.int64),
                    frequencies,
                ]
                yield pa.record_batch(columns, names=["name", "seen", "grams"])

    histogram_rows = (
        _read_tables(spark, model_dir)
        .select("name", "values")
        .mapInArrow(compute_histograms, "name string, seen long, grams long")
        .groupBy(
            "name", F.least("seen", F.lit(MAX_DISCOUNTED_COUNT + 2)).alias("times")
        )
        .agg(
            F.sum("grams").alias("grams"),
            F.sum(F.col("seen") * F.col("grams")).alias("tokens"),
        )
        .collect()
    )
    rows_by_order = [
        [row for row in histogram_rows if row.name == f"counts-{n + 1}"]
        for n in range(order)
    ]
    discounts = [
        good_turing_discounts({row.times: row.grams for row in rows})
        for rows in rows_by_order
    ]
    tokens_by_count = {row.times: row.tokens for row in rows_by_order[0]}
    num_tokens = sum(tokens_by_count.values())
    vocab_size = sum(row.grams for row in rows_by_order[0])
    leftover_mass = sum(
        (1 - discount) * tokens_by_count.get(count, 0)
        for count, discount in enumerate(discounts[0])
    )
    total = num_tokens + (leftover_mass == 0)
    return KatzModel(
        model_dir,
        num_shards,
        discounts,
        num_tokens,
        vocab_size,
        total,
        (leftover_mass or 1) / total,
    )


def _compute_backoff_weights(
    spark: SparkSession, model: KatzModel, order: int
) -> DataFrame:
    """Compute each context's total count and backoff weight. Requires all lower-order tables."""

    def build_requests(shard: dict) -> dict[str, LookupRequest]:
        return _build_lookup_requests(unpack_keys(shard["keys"])[1:])

    def aggregate_by_context(shard: dict, lookup_results: _LookupResults) -> pa.Table:
        (counts,), contexts = unpack(shard["values"]), unpack_keys(shard["keys"])[:-1]
        leftover_mass = counts - model.discounted(order, counts)
        values = np.stack(
            [counts, leftover_mass, model.probability(order - 1, lookup_results)]
        )
        return pa.table(
            compute_partial_sums(f"contexts-{order}", contexts, values, model.shards)
        )

    def normalise_weights(batches: _Batches) -> _Batches:
        for batch in batches:
            packed_values = []
            for total, leftover_mass, lower_order_mass in map(
                unpack, batch["values"].tolist()
            ):
                total = total + (leftover_mass == 0)
                leftover_mass = np.where(leftover_mass == 0, 1, leftover_mass)
                packed_values.append(
                    pack_arrays([total, leftover_mass / total / (1 - lower_order_mass)])
                )
            values = pa.array(packed_values, pa.binary())
            yield batch.drop_columns(["values"]).append_column("values", values)

    counts_df = _read_tables(spark, model.folder).filter(
        F.col("name") == f"counts-{order}"
    )
    blocks_df = counts_df.select(F.col("shard").alias("block"), "keys", "values")
    is_lower_order = F.substring_index("name", "-", -1).cast("int") < order
    lower_order_df = _read_tables(spark, model.folder).filter(is_lower_order)
    context_sums_df = merge_partial_sums(
        join_sharded_tables(
            blocks_df,
            lower_order_df,
            model.shards,
            build_requests,
            aggregate_by_context,
            PARTIAL_SUMS_SCHEMA,
        )
    )
    return context_sums_df.mapInArrow(normalise_weights, PARTIAL_SUMS_SCHEMA)
