"""Byte-pair encoding (BPE) using an index of pair occurrences, and the corresponding decoding.

Instead of merging word by word, each task stores all unseen words of a batch as linked lists of symbols and
indexes every adjacent pair by merge rank. Each rank that occurs is then applied once, to all of its
positions together. The output matches the `tokenizers` library for byte-level BPE files, using the
normalizer, pre-tokenizer and decoder configured in the file.

Rows are processed independently, so null and duplicate document IDs pass through and no shuffle is needed.
"""

import heapq
import json
import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col

from tillsift.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    find_run_offsets,
    iter_text_slices,
)
from tillsift.llm.corpus import doc_id, sanitized_text
from tillsift.llm.vocabulary import (
    SLICE_BYTES,
    TextEncoder,
    load_tokenizer,
    broadcast_tokenizer,
)

_NONE = -1
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def encode_documents(
    documents: DataFrame, tokenizer_file: str, *, with_decoded: bool = False
) -> DataFrame:
    """Encode each row as `(doc_id, ids)`. Special tokens are not added, but are recognized in the text.

    Null or empty text produces no token IDs. `with_decoded` adds a `decoded` column with the round-tripped text.
    Text is never truncated, and the leftmost of equal pairs merges first. Null and duplicate document IDs pass
    through. Other columns are ignored, and empty input produces empty output.
    """
    tokenizer_broadcast = broadcast_tokenizer(documents.sparkSession, tokenizer_file)
    _check_supported(json.loads(tokenizer_broadcast.value))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = BytePairCodec(tokenizer_broadcast.value)
        encoder = TextEncoder(codec.tokenizer, codec.encode)
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in iter_text_slices(batch["text"], SLICE_BYTES)
        ):
            token_ids = encoder.encode(rows["text"])
            decoded = {"decoded": codec.decode(token_ids)} if with_decoded else {}
            yield pa.record_batch(
                {"doc_id": rows["doc_id"], "ids": token_ids, **decoded}
            )

    schema = "doc_id long, ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    return documents.select(doc_id(), sanitized_text()).mapInArrow(
        encode_batches, schema
    )


def decode_documents(encoded_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode `(doc_id, ids)` to `(doc_id, text)`, keeping special tokens and skipping null or unknown token IDs."""
    tokenizer_broadcast = broadcast_tokenizer(encoded_df.sparkSession, tokenizer_file)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = BytePairCodec(tokenizer_broadcast.value)
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": codec.decode(batch["ids"])}
            )

    token_ids = coalesce(col("ids").cast("array<int>"), array()).alias("ids")
    return encoded_df.select(doc_id(), token_ids).mapInArrow(
        decode_batches, "doc_id long, text string"
    )


class PairIndex:
    """An index from merge rank to pair positions, over words stored as linked lists of symbols.

    `merges` has one row per rank: the left, right and merged symbols. Deletion is lazy: positions invalidated
    by an adjacent merge stay in the index until their rank is processed.
    """

    def __init__(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        merges: np.ndarray,
        ranks: pd.Index,
    ) -> None:
        self._merges, self._ranks = merges, ranks
        # Append a sentinel that represents a missing neighbor.
        self._symbols = np.append(symbols, _NONE).astype(np.int32)
        self._next = np.arange(1, len(symbols) + 2, dtype=np.int32)
        self._previous = self._next - 2
        self._previous[offsets] = self._next[offsets - 1] = _NONE
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []
        self._register(np.arange(len(symbols), dtype=np.int32))

    def merge_all(self) -> np.ndarray:
        """Apply merges in ascending rank order. Return the symbol at each position, or -1 if a merge removed it."""
        while self._active:
            self._apply(heapq.heappop(self._active))
        return self._symbols[:-1]

    def _apply(self, rank: int) -> None:
        left, right, merged = self._merges[rank].tolist()
        positions = np.concatenate(self._positions.pop(rank))
        positions = positions[
            (self._symbols[positions] == left)
            & (self._symbols[self._next[positions]] == right)
        ]
        if not len(positions):
            return
        if left == right:
            positions = self._leftmost_of_overlapping(np.sort(positions))
        right_positions = self._next[positions]
        next_positions = self._next[right_positions]
        self._symbols[positions], self._symbols[right_positions] = merged, _NONE
        self._next[positions], self._previous[next_positions] = (
            next_positions,
            positions,
        )
        self._register(np.union1d(positions, self._previous[positions]))

    def _leftmost_of_overlapping(self, positions: np.ndarray) -> np.ndarray:
        """Select every other pair, starting from the left, in runs of a repeated symbol such as `aaaaa`."""
        indices = np.arange(len(positions))
        is_run_start = np.append(True, self._next[positions[:-1]] != positions[1:])
        return positions[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]

    def _register(self, positions: np.ndarray) -> None:
        ranks = self._ranks.get_indexer(
            _pack_pair_keys(
                self._symbols[positions], self._symbols[self._next[positions]]
            )
        )
        order = np.argsort(ranks)
        ranks, positions = ranks[order], positions[order]
        offsets = find_run_offsets(ranks)
        for rank, (start, end) in zip(
            ranks[offsets[:-1]].tolist(), pairwise(offsets.tolist())
        ):
            if rank in self._positions:
                self._positions[rank].append(positions[start:end])
            elif rank != _NONE:
                self._positions[rank] = [positions[start:end]]
                heapq.heappush(self._active, rank)


class BytePairCodec:
    """A BPE encoder and decoder for one tokenizer file, with lookup tables built once per task."""

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = load_tokenizer(tokenizer_json)
        config = json.loads(tokenizer_json)
        self._vocabulary = config["model"]["vocab"]
        self._word_end = config["model"].get("end_of_word_suffix") or ""
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        ]
        symbols = [
            self._vocabulary[token]
            for left, right in pairs
            for token in (left, right, left + right)
        ]
        self._merges = np.array(symbols, np.int64).reshape(-1, 3)
        self._ranks = pd.Index(_pack_pair_keys(self._merges[:, 0], self._merges[:, 1]))

        tokens = self._vocabulary | self._added
        self._token_ids = pa.array(tokens.values(), pa.int32())
        self._token_texts = pa.array(list(tokens))

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Encode each text as a list of token IDs."""
        pretokens, added_token_ids, text_offsets = self._split(texts)
        symbols, pretoken_offsets = self._initial_symbols(pretokens, added_token_ids)
        symbols = PairIndex(
            symbols, pretoken_offsets, self._merges, self._ranks
        ).merge_all()
        keep_mask = symbols != _NONE
        return to_list_array(
            lengths_to_offsets(keep_mask)[pretoken_offsets[text_offsets]],
            symbols[keep_mask],
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to text. If no decoder is configured, join the tokens with spaces."""
        indices = pc.index_in(token_ids.flatten(), self._token_ids)
        offsets = lengths_to_offsets(indices.is_valid().to_numpy(False))[
            lengths_to_offsets(token_ids.value_lengths().to_numpy())
        ]
        tokens = to_list_array(offsets, self._token_texts.take(indices.drop_null()))
        if (decoder := self.tokenizer.decoder) is None:
            return pc.binary_join(tokens, " ")
        return pa.array(
            [decoder.decode(row) for row in tokens.to_pylist()], pa.string()
        )

    def _split(self, texts: list[str]) -> tuple[list[str], dict[int, int], list[int]]:
        """Return the pre-tokens within which symbols merge, added token IDs by pre-token index, and text offsets."""
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        pretokens, added_token_ids, offsets = [], {}, [0]
        for text in texts:
            for segment in self._added_pattern.split(text):
                if segment in self._added:
                    added_token_ids[len(pretokens)] = self._added[segment]
                    pretokens.append(" ")
                else:
                    normalized = (
                        segment
                        if normalizer is None
                        else normalizer.normalize_str(segment)
                    )
                    pretokens += [
                        pretoken
                        for pretoken, _ in pre_tokenizer.pre_tokenize_str(normalized)
                    ]
            offsets.append(len(pretokens))
        return pretokens, added_token_ids, offsets

    def _initial_symbols(
        self, pretokens: list[str], added_token_ids: dict[int, int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return one symbol per in-vocabulary character, and the pre-token offsets."""
        offsets = lengths_to_offsets([len(pretoken) for pretoken in pretokens])
        codes, code_points = pd.factorize(
            np.frombuffer("".join(pretokens).encode("utf-32-le"), np.uint32)
        )
        char_ids, word_end_ids = (
            np.array(
                [
                    self._vocabulary.get(chr(code_point) + suffix, _NONE)
                    for code_point in code_points
                ],
                np.int32,
            )
            for suffix in ("", self._word_end)
        )
        symbols = char_ids[codes]
        symbols[offsets[1:] - 1] = word_end_ids[codes[offsets[1:] - 1]]
        symbols[offsets[list(added_token_ids)]] = list(added_token_ids.values())
        in_vocabulary = symbols != _NONE
        return symbols[in_vocabulary], lengths_to_offsets(in_vocabulary)[offsets]


def _pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Pack each symbol pair into a 64-bit key. If either symbol is missing, the key is negative and has no rank."""
    return left.astype(np.int64) << 32 | right


def _check_supported(config: dict) -> None:
    model = config["model"]
    if model["type"] != "BPE" or not config["pre_tokenizer"]:
        raise ValueError("The tokenizer file must hold a BPE model and a pre-tokenizer")
    unsupported = {name for name in _UNSUPPORTED_MODEL_OPTIONS if model.get(name)}
    unsupported |= {
        name
        for name in _UNSUPPORTED_TOKEN_OPTIONS
        for token in config["added_tokens"]
        if token[name]
    }
    if unsupported:
        raise ValueError(
            f"Unsupported tokenizer options: {', '.join(sorted(unsupported))}"
        )
