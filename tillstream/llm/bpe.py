"""Distributed BPE encoding and decoding using a DFA compiled from a tokenizer's merge rules.

During encoding, the ``tokenizers`` library is used only for normalisation and pre-tokenization. The
DFA is compiled once and broadcast; its size depends only on the vocabulary. No shuffle is required.
"""

import json
import re
import struct
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.arrays import lengths_to_offsets, rebatch_by_text_size
from tillstream.llm.bpe_automaton import Automaton, compile_merges
from tillstream.llm.corpus import limit_arrow_batch_size, valid_text_bytes
from tillstream.llm.token_ids import load_tokenizer

_BLOCK_BYTES = 1 << 19
_CACHE_BYTES = 48 << 20
_CACHE_ENTRY_BYTES = 150

_ENCODED_SCHEMA = "doc_id long, n_tokens long, ids array<int>, id_bytes binary"
_BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``n_tokens``, ``ids`` and ``id_bytes``.

    ``ids`` matches the ``tokenizers`` output for the full text, with no inserted tokens, truncation
    or padding. ``id_bytes`` holds the same ids as little-endian bytes. Special tokens that appear
    in the text map to their own ids, and null text produces no ids. Rows are encoded independently,
    regardless of ``doc_id``. Other columns are ignored.
    """
    return _prepare_texts(docs).mapInArrow(
        _make_encoder(docs.sparkSession, tokenizer_path), _ENCODED_SCHEMA
    )


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's ``ids`` to text, returning ``doc_id`` and ``decoded``.

    Special tokens are kept. Null and unknown ids are skipped, and a null array decodes to an empty
    string.
    """
    decode_fn = _make_decoder(encoded_df.sparkSession, tokenizer_path)
    ids_df = encoded_df.select(
        F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")
    )
    schema = "doc_id long, ids array<int>, decoded string"
    return limit_arrow_batch_size(ids_df).mapInArrow(decode_fn, schema).drop("ids")


def round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return the columns of both :func:`encode` and :func:`decode`, computed in a single pass."""
    encode_fn = _make_encoder(docs.sparkSession, tokenizer_path)
    decode_fn = _make_decoder(docs.sparkSession, tokenizer_path)
    schema = f"{_ENCODED_SCHEMA}, decoded string"
    return _prepare_texts(docs).mapInArrow(
        lambda batches: decode_fn(encode_fn(batches)), schema
    )


def _prepare_texts(docs: DataFrame) -> DataFrame:
    texts_df = docs.select(
        F.col("doc_id").cast("long"), valid_text_bytes().alias("text")
    )
    return limit_arrow_batch_size(texts_df)


class _TokenCache:
    """Size-bounded cache mapping strings to packed token ids. Misses are computed in batches."""

    def __init__(self, compute_fn: Callable[[list], Iterable[bytes]]):
        self._compute = compute_fn
        self._known = {}
        self._room = _CACHE_BYTES

    def joined(self, groups: list[list]) -> list[bytes]:
        """Return the concatenated packed ids for each group of strings."""
        misses = list(set(chain.from_iterable(groups)).difference(self._known))
        ids = list(self._compute(misses))
        self._known.update(zip(misses, ids))
        packed_ids = [b"".join(map(self._known.__getitem__, group)) for group in groups]
        self._room -= sum(map(len, misses + ids)) + len(misses) * _CACHE_ENTRY_BYTES
        if self._room < 0:
            for key in misses:
                del self._known[key]
        return packed_ids


def _make_encoder(spark: SparkSession, tokenizer_path: str) -> _BatchTransform:
    tokenizer = load_tokenizer(tokenizer_path)
    config = json.loads(tokenizer.to_str())
    _require_plain_bpe(config)
    model = config["model"]
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    automaton = compile_merges(
        model["vocab"], model["merges"], model["end_of_word_suffix"] or ""
    )
    automaton_bc = spark.sparkContext.broadcast(tuple(automaton))
    special_ids = {
        token["content"]: _pack_ids([token["id"]]) for token in config["added_tokens"]
    }
    escaped_tokens = map(re.escape, sorted(special_ids, key=len, reverse=True))
    special_pattern = re.compile(f"({'|'.join(escaped_tokens) or '(?!)'})")

    def pre_tokenize(text: str) -> list[str | bytes]:
        """Split text into normalised words, replacing special tokens with their packed ids."""
        words = []
        for segment in filter(None, special_pattern.split(text)):
            if segment in special_ids:
                words.append(special_ids[segment])
            else:
                normalized = (
                    normalizer.normalize_str(segment)
                    if normalizer is not None
                    else segment
                )
                words += [
                    word for word, _ in pre_tokenizer.pre_tokenize_str(normalized)
                ]
        return words

    # If whitespace is only a delimiter, split on it first: the chunks repeat and are worth caching.
    splits_on_whitespace = pre_tokenize("a b\t\n\v\f\r c ") == ["a", "b", "c"]

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_word = Automaton(*automaton_bc.value).encode
        word_cache = _TokenCache(
            lambda misses: (
                _pack_ids(encode_word(w)) if isinstance(w, str) else w for w in misses
            )
        )
        chunk_cache = _TokenCache(
            lambda misses: word_cache.joined(
                [pre_tokenize(chunk.decode()) for chunk in misses]
            )
        )
        for block in rebatch_by_text_size(batches, _BLOCK_BYTES):
            texts = block["text"].tolist()
            packed_ids = chunk_cache.joined(
                [text.split() if splits_on_whitespace else [text] for text in texts]
            )
            offsets = lengths_to_offsets(
                [len(id_bytes) // 4 for id_bytes in packed_ids]
            )
            flat_ids = np.frombuffer(b"".join(packed_ids), "<i4")
            ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat_ids)
            columns = [
                block["doc_id"],
                np.diff(offsets),
                ids,
                pa.array(packed_ids, pa.binary()),
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "n_tokens", "ids", "id_bytes"]
            )

    return encode_batches


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _make_decoder(spark: SparkSession, tokenizer_path: str) -> _BatchTransform:
    tokenizer = load_tokenizer(tokenizer_path)
    vocab_size = max(tokenizer.get_vocab().values()) + 1
    decoder = tokenizer.decoder
    vocab_bc = spark.sparkContext.broadcast(
        pa.array(map(tokenizer.id_to_token, range(vocab_size)))
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["ids"].flatten().fill_null(-1).to_numpy()
            tokens = vocab_bc.value.take(
                pa.array(ids, mask=(ids < 0) | (ids >= vocab_size))
            )
            offsets = lengths_to_offsets(
                batch["ids"].value_lengths().fill_null(0).to_numpy()
            )
            if tokens.null_count:
                offsets = lengths_to_offsets(
                    tokens.is_valid().to_numpy(zero_copy_only=False)
                )[offsets]
            tokens_by_doc = pa.LargeListArray.from_arrays(offsets, tokens.drop_null())
            if decoder is None:
                texts = pc.binary_join(tokens_by_doc, " ")
            else:
                texts = pa.array(
                    [
                        decoder.decode(doc_tokens.as_py())
                        for doc_tokens in tokens_by_doc
                    ],
                    pa.string(),
                )
            yield batch.append_column("decoded", texts)

    return decode_batches


def _require_plain_bpe(config: dict) -> None:
    """Reject tokenizer configs whose output is not determined by the merge rules alone."""
    model = config["model"]
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    added_token_options = ("single_word", "lstrip", "rstrip", "normalized")
    unsupported = {option for option in model_options if model.get(option)}
    unsupported |= {
        option
        for token in config["added_tokens"]
        for option in added_token_options
        if token[option]
    }
    if model["type"] != "BPE" or config["pre_tokenizer"] is None:
        raise ValueError("The tokenizer must be a BPE model with a pre-tokenizer")
    if unsupported:
        raise ValueError(
            f"Tokenizer options that are not supported: {', '.join(sorted(unsupported))}"
        )
