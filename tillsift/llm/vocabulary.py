"""Tokenizer loading utilities and a word-level cache that avoids re-encoding repeated words."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillsift.llm.arrays import to_list_array, release_memory, split_words

TOKEN_IDS = pa.list_(pa.int32())
CACHE_BYTES = 48 << 20
SLICE_BYTES = 4 << 20

Encoder = Callable[[list[str]], pa.ListArray]


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to `TOKENIZER_DIR`."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a `tokenizers` JSON file to the executors. Its size is independent of the corpus."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    """Load a tokenizer from its JSON definition, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def splits_on_whitespace(tokenizer: Tokenizer) -> bool:
    """Check that the tokenizer discards whitespace and that no token spans it."""
    words = ["It", "'s", "a", "1", "2", ".", ".", "the", "end"]
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    expected_ids = [token for word in words for token in encode(word)]
    separators = [" ", "  ", "\t", "\n", "\v", "\f", "\r"]
    return all(encode(sep.join(words)) == expected_ids for sep in separators) and all(
        text.split() == [text] for text in added_tokens
    )


class TextEncoder:
    """Encodes the texts of a single task.

    If the tokenizer splits on whitespace, token ids are cached per word and only cache misses are encoded. The
    cache is bounded: when full, it evicts the most recently added half, which holds the rarer words.
    """

    def __init__(
        self, tokenizer: Tokenizer, encoder: Encoder, memory_bytes: int = CACHE_BYTES
    ) -> None:
        self._encoder = encoder
        self._by_word = splits_on_whitespace(tokenizer)
        self._memory_bytes = memory_bytes
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], TOKEN_IDS)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. The batch of texts should total about `SLICE_BYTES`."""
        return (
            self._encode_by_word(texts)
            if self._by_word
            else self._encoder(texts.to_pylist())
        )

    def _encode_by_word(self, texts: pa.Array) -> pa.ListArray:
        words = split_words(texts)
        cache_indices = self._remember(words.distinct.cast(pa.string()))
        ids = self._ids.take(cache_indices).take(words.codes)
        return to_list_array(ids.offsets.to_numpy()[words.bounds], ids.values)

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Encode and cache any uncached words, and return each word's cache index. `words` must be distinct."""
        if self._words.nbytes + self._ids.nbytes > self._memory_bytes:
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        matches = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        release_memory()
        self._ids = pa.concat_arrays(
            [self._ids, self._encoder(words.take(misses).to_numpy(False).tolist())]
        )
        release_memory()
        return cache_indices
