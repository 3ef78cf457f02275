"""Tokenization with a ``tokenizers`` file, using a per-task cache to avoid re-encoding words."""

import json
import os
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillstream.llm.arrays import (
    binary_array,
    flatten_texts,
    lengths_to_offsets,
    rebatch_by_text_size,
)

_BLOCK_BYTES = 6 << 20
_WORD_CACHE_BYTES = 12 << 20
_WORDS_PER_CALL = 256
_ID_LIST_TYPE = pa.list_(pa.int32())

EncodedBlocks = Iterator[tuple[pa.RecordBatch, pa.ListArray]]


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer from a JSON file, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def make_block_encoder(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[Iterable[pa.RecordBatch]], EncodedBlocks]:
    """Return an executor-side function that tokenizes the UTF-8 ``text`` column of record batches.

    The function yields blocks of the remaining columns in order, each paired with the token ids of
    its full texts. No special tokens are added.
    """
    driver_tokenizer = load_tokenizer(tokenizer_path)
    tokenizer_broadcast = spark.sparkContext.broadcast(
        (driver_tokenizer, _token_widths(driver_tokenizer))
    )

    def encode(batches: Iterable[pa.RecordBatch]) -> EncodedBlocks:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer, widths = tokenizer_broadcast.value
        encode_texts = (
            partial(_encode, tokenizer)
            if widths is None
            else _WordEncoder(tokenizer, widths)
        )
        for block in rebatch_by_text_size(batches, _BLOCK_BYTES):
            yield block.drop_columns(["text"]), encode_texts(block["text"])

    return encode


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    encode = partial(tokenizer.encode_batch_fast, add_special_tokens=False)
    ids = [
        np.array(encode([text.decode()])[0].ids, np.int32) for text in texts.tolist()
    ]
    return pa.array(ids, _ID_LIST_TYPE)


def _token_widths(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return token byte lengths indexed by id, or None unless the tokenizer is plain byte-level BPE.

    Such a tokenizer is lossless and never merges a visible character with a following space.
    """
    config = json.loads(tokenizer.to_str())
    model = config["model"]
    added_tokens = config["added_tokens"]
    byte_level = {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}
    if (
        config["normalizer"]
        or not byte_level.items() <= (config["pre_tokenizer"] or {}).items()
        or model["type"] != "BPE"
        or not model["vocab"].keys() >= set(ByteLevel.alphabet())
        or any(
            map(
                model.get,
                ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
            )
        )
        or any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in added_tokens
        )
    ):
        return None
    widths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    widths |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    return np.array(
        [widths.get(token_id, 0) for token_id in range(max(widths) + 1)], np.int32
    )


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets where a space follows a visible ASCII character."""
    is_visible = (data > ord(" ")) & (data <= ord("~"))
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = is_visible[:-1] & (data[1:] == ord(" "))
    return is_start


class _WordEncoder:
    """Encodes texts word by word, with a size-limited cache of each word's token ids."""

    def __init__(self, tokenizer: Tokenizer, widths: np.ndarray):
        self._tokenizer, self._widths = tokenizer, widths
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], _ID_LIST_TYPE)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = flatten_texts(texts)
        is_boundary = _word_starts(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        ids = self._ids_of(binary_array(data, word_offsets))
        id_offsets = ids.offsets.take(np.searchsorted(word_offsets, text_offsets))
        return pa.ListArray.from_arrays(id_offsets, ids.values)

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        num_cached = len(self._words)
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        pa.default_memory_pool().release_unused()
        ids = pa.concat_arrays(
            [self._ids, self._encode_new(encoded.dictionary[num_cached:])]
        )
        if encoded.dictionary.nbytes <= _WORD_CACHE_BYTES:
            self._words, self._ids = encoded.dictionary, ids
        return ids.take(encoded.indices[num_cached:])

    def _encode_new(self, words: pa.Array) -> pa.ListArray:
        """Encode uncached words in concatenated batches, then split the ids by token byte length."""
        data, offsets = flatten_texts(words)
        is_boundary = ~_word_starts(data)[offsets]
        is_boundary[::_WORDS_PER_CALL] = True
        ids = _encode(self._tokenizer, binary_array(data, offsets[is_boundary])).values
        id_offsets = np.searchsorted(
            lengths_to_offsets(self._widths[ids.to_numpy()]), offsets
        )
        return pa.ListArray.from_arrays(pa.array(id_offsets, pa.int32()), ids)
