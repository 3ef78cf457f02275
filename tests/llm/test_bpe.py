"""Test the BPE automaton against sequential merging and the ``tokenizers`` library."""

import hashlib
import random
import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import make_docs_df, edge_case_rows, sorted_rows
from tillstream.llm.bpe import decode, encode, round_trip
from tillstream.llm.bpe_automaton import compile_merges
from tillstream.llm.queries import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    bpe_round_trip,
    get_tokenizer_path,
)


def apply_merges_sequentially(tokens, merges):
    for left, right in merges:
        merged = []
        for token in tokens:
            if merged and (merged[-1], token) == (left, right):
                merged[-1] += token
            else:
                merged.append(token)
        tokens = merged
    return tokens


@settings(deadline=None, database=None, max_examples=300)
@given(st.integers(0, 2**32), st.sampled_from(["", "$"]))
def test_automaton_matches_sequential_merges(seed, word_suffix):
    rng, merges = random.Random(seed), []
    tokens = list(dict.fromkeys(["a", "b", f"a{word_suffix}", f"b{word_suffix}"]))
    for _ in range(25):
        left, right = (rng.choice(tokens[: rng.randint(1, 15)]) for _ in range(2))
        if "$" not in left and left + right not in tokens:
            merges.append((left, right))
            tokens.append(left + right)
    automaton = compile_merges(
        {token: token_id for token_id, token in enumerate(tokens)}, merges, word_suffix
    )
    for _ in range(30):
        word = "".join(rng.choices("aab", k=rng.randint(1, 25)))
        expected = apply_merges_sequentially(
            [*word[:-1], word[-1] + word_suffix], merges
        )
        assert [tokens[token_id] for token_id in automaton.encode(word)] == expected


def test_rejects_out_of_order_merges_and_unknown_symbols():
    with pytest.raises(ValueError, match="out of order"):
        compile_merges({"a": 0, "aa": 1, "aaa": 2}, [("aa", "a"), ("a", "a")])
    with pytest.raises(ValueError, match="cannot spell"):
        compile_merges({"a": 0}, []).encode("ab")


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_matches_tokenizers_library_on_edge_cases_and_random_text(spark, name):
    rng = random.Random(2)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    characters = [
        *map(chr, range(0x3100)),
        *" \n'sdetao1." * 900,
        *["<|startoftext|>"] * 99,
    ]
    rows = edge_case_rows() + [
        (doc_id, "".join(rng.choices(characters, k=400))) for doc_id in range(10, 200)
    ]
    rows.append((200, "".join(rng.choices("etaoinsh", k=50_000))))
    encodings = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for _, text in rows
    ]
    expected = [
        (
            doc_id,
            len(token_ids),
            token_ids,
            tokenizer.decode(token_ids, skip_special_tokens=False),
        )
        for (doc_id, _), token_ids in zip(rows, encodings)
    ]
    result_df = round_trip(make_docs_df(spark, rows), get_tokenizer_path(name)).drop(
        "id_bytes"
    )
    assert sorted_rows(result_df) == sorted_rows(expected)


def test_byte_level_round_trip_is_lossless(spark):
    path = get_tokenizer_path(BYTE_TOKENIZER)
    decoded_df = decode(encode(make_docs_df(spark, edge_case_rows()), path), path)
    assert sorted_rows(decoded_df) == sorted_rows(
        (doc_id, text or "") for doc_id, text in edge_case_rows()
    )


def test_decode_skips_null_and_unknown_ids(spark):
    rows = [(1, None), (2, [0, None, 10**6, -1, 1]), (3, [2])]
    encoded_df = make_docs_df(spark, rows, "doc_id long, ids array<int>")
    assert sorted_rows(decode(encoded_df, get_tokenizer_path(WORD_TOKENIZER))) == [
        (1, ""),
        (2, '! "'),
        (3, "#"),
    ]


def test_handles_empty_input(spark):
    assert (
        round_trip(
            make_docs_df(spark, []), get_tokenizer_path(WORD_TOKENIZER)
        ).collect()
        == []
    )


def expected_digests(tokenizer, doc_id, text):
    ids = tokenizer.encode(text, add_special_tokens=False).ids
    payloads = struct.pack(f"<{len(ids)}I", *ids), tokenizer.decode(ids, False).encode()
    return (
        doc_id,
        len(ids),
        *(hashlib.sha256(payload).hexdigest() for payload in payloads),
    )


def test_query_matches_expected_digests_on_sample_data(spark, samples):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))
    docs = spark.read.parquet(f"{samples}/sf0.001/documents.parquet").select(
        "doc_id", "text"
    )
    expected = [expected_digests(tokenizer, *row) for row in docs.collect()]
    assert sorted_rows(bpe_round_trip(spark, f"{samples}/sf0.001")) == sorted_rows(
        expected
    )
