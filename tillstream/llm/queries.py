"""Queries that run each corpus operator with production settings on a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality) and ``benchmark`` (item_id, text), each stored as ``<name>.parquet``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.bpe import round_trip
from tillstream.llm.decontamination import contamination_report
from tillstream.llm.katz import score_texts, train_katz
from tillstream.llm.language_id import predict_languages, train_language_models
from tillstream.llm.licenses import build_license_report
from tillstream.llm.quality import evaluate_quality, learn_quality_rules
from tillstream.llm.simhash import find_near_duplicate_groups
from tillstream.llm.suffix_dedup import find_repeats
from tillstream.llm.token_files import ids_crc32, read_token_files, write_token_files
from tillstream.session import scratch_folder
from tillstream.sources.parquet import repartition_small_table
from tillstream.sources.tables import get_table_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(get_table_path(data_dir, table))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents, repartitioning if there are too few files to use every core."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return repartition_small_table(docs, get_table_path(data_dir, "documents"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as ORC token files and read it back, replacing token ids with their CRC-32."""
    output_dir = scratch_folder(spark, "token-files")
    write_token_files(
        read_documents(spark, data_dir),
        get_tokenizer_path(BYTE_TOKENIZER),
        output_dir,
        0,
    )
    return (
        read_token_files(spark, output_dir)
        .withColumn("ids_crc32", ids_crc32("ids"))
        .drop("ids")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least 80% of a benchmark item's five-word shingles."""
    benchmark_items = read_corpus_table(spark, data_dir, "benchmark")
    return contamination_report(read_documents(spark, data_dir), benchmark_items)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document results of removing 50-byte substrings found in earlier documents.

    Includes the removed byte and span counts and a SHA-256 digest of the remaining bytes.
    """
    return find_repeats(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn quality rules from ``labels`` and return each document's statistics and filter result."""
    docs = read_documents(spark, data_dir)
    rules = learn_quality_rules(docs, read_corpus_table(spark, data_dir, "labels"))
    statistic_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    results = evaluate_quality(docs, rules)
    return results.select(
        "doc_id", *statistic_columns, "base_failed", "kept", "rejected_by"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def with_digests(encoded: DataFrame, *extra_columns: str) -> DataFrame:
    """Summarize a BPE round trip as ``doc_id``, ``n_tokens``, SHA-256 digests and ``extra_columns``."""
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("id_bytes", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        *extra_columns,
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's BPE token ids and decoded text."""
    return with_digests(
        round_trip(read_documents(spark, data_dir), get_tokenizer_path(WORD_TOKENIZER))
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licence declared in each document, if any."""
    return build_license_report(read_documents(spark, data_dir))


def katz_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a Katz model trained on 6/7 of the corpus."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(2, folds=7)
    model = train_katz(docs.filter(~held_out), scratch_folder(spark, "katz-model"))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with models trained on 2/3 of the corpus."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(1, folds=3)
    predictions = predict_languages(docs, train_language_models(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *predictions.columns[1:]
    )


def _in_fold(fold: int, folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` assigns a row to ``fold``. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)
