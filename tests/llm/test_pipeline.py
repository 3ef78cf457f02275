"""Test the corpus pipeline end to end against reference implementations of its stages."""

from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm import test_bpe, test_decontamination, test_simhash, test_suffix_dedup
from tests.llm.support import make_docs_df, edge_case_rows, sorted_rows
from tillstream.llm.queries import WORD_TOKENIZER, quality_verdicts, get_tokenizer_path

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_pipeline_matches_reference_on_sample_data(spark, samples):
    sf_dir = f"{samples}/sf0.001"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    filtered_df = docs.join(quality_verdicts(spark, sf_dir).filter("kept"), "doc_id")
    filtered_rows = sorted_rows(filtered_df.select("doc_id", "text"))
    unique_rows = [
        row
        for row, assignment in zip(
            filtered_rows, test_simhash.brute_force_clusters(filtered_rows)
        )
        if row[0] == assignment[2]
    ]
    dedup_results = test_suffix_dedup.brute_force_dedup(unique_rows)
    deduped_rows = [
        (doc_id, text_bytes.decode(errors="ignore"))
        for doc_id, _, _, text_bytes in dedup_results
    ]
    items = sorted_rows(spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    contaminated_ids = {
        match[0]
        for match in test_decontamination.brute_force_containment(deduped_rows, items)
    }
    assert (
        docs.count() > len(filtered_rows) > len(unique_rows)
        and deduped_rows != unique_rows
        and contaminated_ids
    )

    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))
    expected = [
        test_bpe.expected_digests(tokenizer, *row)
        for row in deduped_rows
        if row[1] and row[0] not in contaminated_ids
    ]
    assert sorted_rows(corpus_pipeline.run(spark, sf_dir).drop("ids")) == sorted_rows(
        expected
    )


def test_each_stage_handles_edge_cases_and_empty_input(spark, samples):
    docs = make_docs_df(spark, edge_case_rows(), DOCUMENTS_SCHEMA)
    row_counts = []
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, docs, f"{samples}/sf0.001")
        assert name == "bpe_encoding" or result_df.dtypes == docs.dtypes
        assert (
            stage(
                spark, make_docs_df(spark, [], DOCUMENTS_SCHEMA), f"{samples}/sf0.001"
            ).collect()
            == []
        )
        row_counts.append(len(result_df.collect()))
    assert row_counts == [7, 10, 11, 13, 13]
