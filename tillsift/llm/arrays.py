"""Vectorized helpers for code that runs on executors.

Variable-length rows are stored contiguously in one flat array. Their `offsets` hold the start index of each
row, followed by the end index of the last row.
"""

import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2 << 20
SPACE = ord(" ")

# The odd multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_A, _MIX_B = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows with equal keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges `start .. start + length - 1` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit values that mixes all bits."""
    values = (values ^ (values >> 30)) * _MIX_A
    values = (values ^ (values >> 27)) * _MIX_B
    return values ^ (values >> 31)


def generate_odd_multipliers(count: int) -> np.ndarray:
    """Generate deterministic, pseudorandom odd 64-bit integers."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * _GOLDEN) | 1


def iter_text_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield slices of whole rows with about `target_bytes` of text each, to limit a task's memory usage."""
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    release_memory()
    for start, end in pairwise(find_run_offsets(byte_offsets // target_bytes).tolist()):
        yield slice(start, end)
    release_memory()


def release_memory() -> None:
    """Release unused memory to the operating system.

    Arrow and NumPy use separate allocators that retain freed memory, and workers are reused across tasks.
    Without this, a worker would hold the sum of both allocators' peaks over all the stages it has run.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by numeric keys so that no group is split. Yield each batch with its group offsets."""
    remainder = None
    for batch in batches:
        rows = batch if remainder is None else pa.concat_batches([remainder, batch])
        offsets = find_run_offsets(*(rows[key].to_numpy() for key in keys))[:-1]
        if len(offsets) > 1:
            yield rows[: offsets[-1]], offsets
        remainder = rows[offsets[-1] :] if len(offsets) else None
    if remainder is not None:
        yield remainder, np.array([0, len(remainder)])


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: `distinct[codes]` lists them in order, and `bounds` holds the per-text offsets."""

    codes: np.ndarray
    distinct: pa.Array
    bounds: np.ndarray

    def gram_starts(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions of n-grams that fit within one text, and the n-gram count per text."""
        counts = np.maximum(np.diff(self.bounds) - ngram_size + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), counts

    def gram_hashes(self, ngram_size: int) -> np.ndarray:
        """Return a 64-bit hash of the n-gram at each position. Hashes are deterministic across tasks."""
        word_bytes = self.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )[self.codes]
        hashes = np.zeros(max(len(word_hashes) - ngram_size + 1, 0), np.uint64)
        for shift, multiplier in enumerate(generate_odd_multipliers(ngram_size)):
            hashes += word_hashes[shift : shift + len(hashes)] * multiplier
        return mix64(hashes)

    def joined(self, positions: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Join the words at `positions` into space-separated strings, grouped by `offsets`."""
        words = self.distinct.take(self.codes[positions])
        return pc.binary_join(to_list_array(offsets, words), pa.scalar(" ", words.type))


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace without normalizing the words."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    encoded = tokens.values.filter(is_word).dictionary_encode()
    return TokenizedTexts(
        encoded.indices.to_numpy(),
        encoded.dictionary,
        lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )


def normalize_letters(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased code points and text offsets, keeping only runs of letters, each followed by one space."""
    code_points = np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le"), np.uint32)
    counts = np.bincount(code_points)
    translation_table = np.full(len(counts), SPACE, np.uint32)
    for code_point in np.flatnonzero(counts):
        if unicodedata.category(chr(code_point))[0] in "LM":
            translation_table[code_point] = ord(chr(code_point).lower()[0])
    code_points = translation_table[code_points]
    is_letter = code_points != SPACE
    keep_mask = is_letter | np.roll(is_letter, 1)
    starts = lengths_to_offsets([len(text) + 1 for text in texts])[:-1]
    return code_points[keep_mask], lengths_to_offsets(
        np.add.reduceat(keep_mask, starts, dtype=np.int64)
    )
