"""Shared column expressions and filters for document DataFrames."""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.functions.aggregates import sum_or_zero
from tillstream.operators.joins import materialize_lookup
from tillstream.session import settings
from tillstream.sources.folders import exists

# :func:`is_complete` relies on these write options, as some clusters disable the _SUCCESS marker.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def text_bytes(text: Column | str = "text") -> Column:
    """Cast a text column to binary, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def valid_text_bytes(text: Column | str = "text") -> Column:
    """Return :func:`text_bytes` with invalid UTF-8 sequences replaced by U+FFFD."""
    return text_bytes(F.make_valid_utf8(text))


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size at a few megabytes and return ``df`` unchanged.

    With long texts, Spark's default batches use hundreds of megabytes of off-heap memory per task.
    The limit is read at execution time, so it stays set. A user-configured limit is preserved.
    """
    if df.sparkSession.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(_ARROW_BATCH_BYTES_CONF, _BATCH_BYTES)
    return df


def row_key(id_column: str = "doc_id") -> Column:
    """Build a composite ``(id, text hash)`` key to distinguish rows with duplicate or null ids."""
    return F.struct(F.col(id_column).alias("id"), F.xxhash64("text").alias("digest"))


def filter_by_keys(
    docs: DataFrame, keys_df: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep documents whose :func:`row_key` is in ``keys_df.key``, or drop them with ``left_anti``.

    Documents are shuffled only if the measured size of the keys is too large to broadcast.
    """
    lookup_df, _ = materialize_lookup(keys_df.select("key"))
    keyed_df = docs.select(F.struct("*").alias("row"), row_key().alias("key"))
    return keyed_df.join(lookup_df, "key", how).select("row.*")


def word_windows(
    df: DataFrame, words: Column, window_size: int
) -> tuple[DataFrame, list[Column]]:
    """Explode a word array into one row per sliding window of ``window_size`` words.

    Returns the exploded DataFrame, which includes ``n_windows``, and a column for each word in the
    window. Unlike a higher-order array function, this supports whole-stage code generation.
    """
    num_windows = F.greatest(F.size("words") - (window_size - 1), F.lit(0))
    windows_df = df.withColumn("words", words).select(
        "*",
        F.posexplode(F.array_repeat(num_windows, num_windows)).alias(
            "place", "n_windows"
        ),
    )
    return windows_df, [
        F.col("words")[F.col("place") + offset] for offset in range(window_size)
    ]


def estimate_num_partitions(docs: DataFrame, partition_bytes: int) -> int:
    """Estimate the partition count for about ``partition_bytes`` of text each, minimum one per core."""
    total_bytes = docs.select(sum_or_zero(F.octet_length("text"))).first()[0]
    return max(
        -(-total_bytes // partition_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )


def find_count_threshold(entries_df: DataFrame, size_budget: int) -> int:
    """Return the lowest count such that the total ``size`` of entries above it fits the budget.

    Operates on the histogram of ``count``, which has at most sqrt(2 * sum of counts) rows.
    """
    histogram_df = entries_df.groupBy("count").agg(F.sum("size").alias("size"))
    cumulative_df = histogram_df.withColumn(
        "spent", F.sum("size").over(Window.orderBy(F.desc("count")))
    )
    return (
        cumulative_df.filter(F.col("spent") > size_budget)
        .select(F.max("count"))
        .first()[0]
        or 0
    )


def is_complete(spark: SparkSession, output_dir: str) -> bool:
    """Return whether a write to ``output_dir`` using :data:`SUCCESS_MARKER_OPTIONS` completed."""
    return exists(spark, f"{output_dir}/_SUCCESS")


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files as soon as their action finishes, for plans built in this context."""
    return settings(spark, {_SHUFFLE_CLEANUP_CONF: "true"})
