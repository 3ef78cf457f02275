"""Corpus pipeline that filters, deduplicates, decontaminates and tokenizes raw documents.

Each stage consumes the output of the previous one, and all but the last preserve the input
columns. Rows with null or duplicate IDs are evaluated on their own text, nulls in other
columns pass through, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.bpe import round_trip
from tillstream.llm.decontamination import drop_contaminated
from tillstream.llm.quality import drop_low_quality, learn_quality_rules
from tillstream.llm.queries import (
    WORD_TOKENIZER,
    read_corpus_table,
    read_documents,
    get_tokenizer_path,
    with_digests,
)
from tillstream.llm.simhash import drop_near_duplicates
from tillstream.llm.suffix_dedup import remove_repeats
from tillstream.session import scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive or fail the rules learned from ``labels``."""
    rules = learn_quality_rules(docs, read_corpus_table(spark, sf_dir, "labels"))
    return drop_low_quality(docs, rules)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash near-duplicate cluster, choosing the smallest ID."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages seen in earlier documents, drop null or empty texts, update ``n_chars``."""
    deduplicated_df = remove_repeats(docs).filter(F.col("text") != "")
    return deduplicated_df.withColumn("n_chars", F.length("text").cast("long"))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Rows with null text are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return BPE ``ids`` with digests of the IDs and decoded text. Null text yields no tokens."""
    return with_digests(round_trip(docs, get_tokenizer_path(WORD_TOKENIZER)), "ids")


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate_documents),
    ("suffix_array_dedup", deduplicate_passages),
    ("benchmark_decontamination", decontaminate),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in shared scratch storage."""
    scratch_dir = scratch_folder(spark, "corpus-pipeline")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
