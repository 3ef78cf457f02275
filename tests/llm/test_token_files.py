"""Tests for token file round trips, document ordering and ORC data skipping."""

import struct
import zlib

import pyarrow.orc
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.support import make_docs_df, edge_case_rows, sorted_rows, random_text
from tillstream.llm.queries import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    token_files,
    get_tokenizer_path,
)
from tillstream.llm.token_files import (
    TokenFileLayout,
    read_token_files,
    write_token_files,
)


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_edge_case_rows_round_trip_with_contiguous_offsets(spark, tmp_path, name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    rows = edge_case_rows()
    write_token_files(
        make_docs_df(spark, rows), get_tokenizer_path(name), str(tmp_path), end_id=7
    )
    stored = read_token_files(spark, str(tmp_path)).orderBy("start").collect()

    expected = [
        (doc_id, [*tokenizer.encode(text or "").ids, 7]) for doc_id, text in rows
    ]
    assert sorted_rows((row.doc_id, row.ids) for row in stored) == sorted_rows(expected)
    assert [row.doc_id for row in stored] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id),
    ]
    assert [row.start for row in stored] == [
        0,
        *(row.start + len(row.ids) for row in stored[:-1]),
    ]


def test_query_returns_offsets_and_checksums(spark, samples):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))
    data_dir = samples / "sf0.001"
    expected, offset = [], 0
    for row in (
        spark.read.parquet(f"{data_dir}/documents.parquet").orderBy("doc_id").collect()
    ):
        token_ids = [*tokenizer.encode(row.text).ids, 0]
        checksum = zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids))
        expected.append((row.doc_id, offset, len(token_ids), checksum))
        offset += len(token_ids)
    assert sorted_rows(token_files(spark, str(data_dir))) == sorted_rows(expected)


def test_empty_corpus_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    args = make_docs_df(spark, []), get_tokenizer_path(BYTE_TOKENIZER), str(tmp_path), 0
    write_token_files(*args)
    assert read_token_files(spark, str(tmp_path)).count() == 0
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(*args)


@pytest.fixture(scope="module")
def striped(spark, tmp_path_factory):
    """Write a corpus with only even document IDs, in ORC stripes of 2,000 rows."""
    output_dir = tmp_path_factory.mktemp("striped")
    docs_df = spark.range(0, 160_000, 2).select(
        F.col("id").alias("doc_id"),
        F.concat(F.lit(random_text(1, 5)), F.xxhash64("id")).alias("text"),
    )
    layout = TokenFileLayout(stripe_rows=2000)
    write_token_files(
        docs_df, get_tokenizer_path(BYTE_TOKENIZER), str(output_dir), 0, layout
    )
    return output_dir / "shards"


def count_scanned_rows(spark, shards_dir, doc_id):
    lookup_df = spark.read.orc(str(shards_dir)).filter(F.col("doc_id") == doc_id)
    lookup_df.collect()
    scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_row_index_limits_lookup_to_one_row_group(spark, striped):
    assert (
        0 < count_scanned_rows(spark, striped, 70_000) <= TokenFileLayout().index_rows
    )


def test_bloom_filters_skip_missing_ids_within_stored_range(spark, striped):
    scanned_row_counts = [
        count_scanned_rows(spark, striped, doc_id)
        for doc_id in range(70_001, 70_009, 2)
    ]
    assert scanned_row_counts.count(0) >= 3


def test_multi_stripe_file_is_split_across_tasks(spark, striped):
    largest_file = max(striped.glob("*.orc"), key=lambda path: path.stat().st_size)
    assert pyarrow.orc.ORCFile(largest_file).nstripes > 1
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 8192)
    assert (
        session.read.orc(str(largest_file))
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 1
    )


def test_read_raises_on_incomplete_manifest(spark, tmp_path):
    for subdir in ("shards", "manifest/_temporary"):
        (tmp_path / subdir).mkdir(parents=True)
    with pytest.raises(FileNotFoundError, match="written to its end"):
        read_token_files(spark, str(tmp_path))
