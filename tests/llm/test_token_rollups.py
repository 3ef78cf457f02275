"""Tests for token rollup inserts, deletes, updates and idempotent batch commits."""

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.support import make_docs_df, edge_case_rows, sorted_rows
from tillstream.llm.queries import BYTE_TOKENIZER, get_tokenizer_path
from tillstream.llm.token_rollups import (
    TokenRollup,
    count_tokens,
    build_deletes,
    build_inserts,
    build_updates,
)
from tillstream.session import settings


def make_counts_df(spark, *rows):
    schema = "doc_id long, source string, lang string, tokenizer string, n_tokens long"
    return make_docs_df(spark, rows, schema)


def test_token_counts_match_tokenizer_on_edge_case_rows(spark):
    tokenizer_path = get_tokenizer_path(BYTE_TOKENIZER)
    docs_df = make_docs_df(spark, edge_case_rows()).withColumns(
        {"source": F.lit(None), "lang": F.lit("en")}
    )
    encode = Tokenizer.from_file(tokenizer_path).encode
    expected = [
        (doc_id, None, "en", "v1", len(encode(text or "").ids))
        for doc_id, text in edge_case_rows()
    ]
    assert sorted_rows(
        count_tokens(docs_df, tokenizer_path, version="v1")
    ) == sorted_rows(expected)


def test_applies_changes_and_ignores_replayed_batches(spark, tmp_path):
    rollup = TokenRollup(spark, str(tmp_path / "totals"))
    assert rollup.totals().count() == 0
    web_row = (1, "web", "en", "v1", 10)
    book_row = (2, "books", "de", "v1", 7)
    null_row = (None,) * 5
    inserts_df = build_inserts(
        make_counts_df(spark, web_row, web_row, book_row, null_row)
    )
    updates_df = build_updates(
        make_counts_df(spark, book_row),
        make_counts_df(spark, (2, "books", "de", "v2", 5)),
    )

    assert rollup.commit(inserts_df, 0)
    assert rollup.commit(
        updates_df.union(build_deletes(make_counts_df(spark, web_row))), "a/b"
    )
    assert rollup.commit(build_inserts(make_counts_df(spark)), "empty")
    assert not rollup.commit(inserts_df, 0)
    assert sorted_rows(TokenRollup(spark, rollup.folder).totals()) == sorted_rows(
        [
            ("web", "en", "v1", 1, 10),
            ("books", "de", "v2", 1, 5),
            (None, None, None, 1, 0),
        ]
    )


def test_incomplete_commit_is_ignored_until_retried(spark, tmp_path):
    rollup = TokenRollup(spark, str(tmp_path))
    batch_df = build_inserts(make_counts_df(spark, (1, "a", "b", "c", 3)))
    rollup.commit(batch_df, "x")
    next(tmp_path.glob("*/_SUCCESS")).unlink()
    assert rollup.totals().count() == 0
    assert rollup.commit(batch_df, "x")
    assert sorted_rows(rollup.totals()) == [("a", "b", "c", 1, 3)]


def test_commit_succeeds_when_session_disables_success_markers(spark, tmp_path):
    rollup = TokenRollup(spark, str(tmp_path))
    batch_df = build_inserts(make_counts_df(spark, (1, "a", "b", "c", 3)))
    with settings(spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}):
        assert rollup.commit(batch_df, "x")
        assert not rollup.commit(batch_df, "x")
    assert sorted_rows(rollup.totals()) == [("a", "b", "c", 1, 3)]


def test_rejects_delete_without_prior_insert(spark, tmp_path):
    rollup = TokenRollup(spark, str(tmp_path))
    counts_df = make_counts_df(spark, (1, "a", "b", "c", 3))
    with pytest.raises(ValueError, match="never added"):
        rollup.commit(build_deletes(counts_df), "x")
    assert rollup.commit(build_inserts(counts_df), "x")
