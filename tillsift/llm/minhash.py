"""Executor-side helpers for MinHash signatures, Bayesian candidate pruning and exact Jaccard similarity."""

import math
from itertools import accumulate

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tillsift.llm.arrays import (
    TokenizedTexts,
    generate_odd_multipliers,
    find_run_offsets,
    mix64,
    split_words,
)

BANDS, BAND_ROWS = 32, 6
NUM_HASHES = BANDS * BAND_ROWS
HASHES_PER_STEP = 32

_CHUNK_SHINGLES = 1 << 15
_CHUNK_COLUMNS = 2048


def compute_signatures(words: TokenizedTexts, shingle_size: int) -> np.ndarray:
    """Compute each text's MinHash signature: its minimum shingle hash under each of `NUM_HASHES` hash functions."""
    starts, counts = words.gram_starts(shingle_size)
    shingle_hashes = words.gram_hashes(shingle_size)[starts].astype(np.uint32) | 1
    text_ids = np.repeat(np.arange(len(counts)), counts)
    signatures = np.full((len(counts), NUM_HASHES), np.iinfo(np.uint32).max, np.uint32)
    multipliers = generate_odd_multipliers(NUM_HASHES).astype(np.uint32)
    for start in range(0, len(shingle_hashes), _CHUNK_SHINGLES):
        chunk = slice(start, start + _CHUNK_SHINGLES)
        run_starts = find_run_offsets(text_ids[chunk])[:-1]
        min_hashes = [
            np.minimum.reduceat(shingle_hashes[chunk] * multiplier, run_starts)
            for multiplier in multipliers
        ]
        rows = text_ids[chunk][run_starts]
        signatures[rows] = np.minimum(signatures[rows], np.transpose(min_hashes))
    return signatures


def compute_band_keys(signatures: np.ndarray) -> np.ndarray:
    """Compute one LSH key per band of each signature. Texts that share a key are candidate pairs."""
    weighted = (signatures * generate_odd_multipliers(NUM_HASHES)).reshape(
        len(signatures), BANDS, BAND_ROWS
    )
    return mix64(weighted.sum(axis=2)).view(np.int64)


def compress_signatures(signatures: np.ndarray) -> np.ndarray:
    """Hash each signature value to one byte. Collisions only make pruning more conservative."""
    return mix64(signatures.astype(np.uint64)).astype(np.uint8)


def compute_min_matches(threshold: float, tolerance: float) -> list[int]:
    """Return the minimum match count after each step for which P(similarity >= threshold) is at least `tolerance`.

    With a uniform prior, m matches in n hashes give a Beta(m + 1, n - m + 1) posterior for the similarity. Its
    mass above t equals the probability of at most m successes in n + 1 trials with success probability t.
    """
    min_matches = []
    for trials in range(HASHES_PER_STEP + 1, NUM_HASHES + 2, HASHES_PER_STEP):
        pmf = (
            math.comb(trials, m) * threshold**m * (1 - threshold) ** (trials - m)
            for m in range(trials - 1)
        )
        min_matches.append(sum(posterior < tolerance for posterior in accumulate(pmf)))
    return min_matches


def prune_candidate_pairs(
    signatures: np.ndarray, pairs: np.ndarray, min_matches: list[int]
) -> np.ndarray:
    """Compare compressed signatures incrementally and keep the pairs that reach `min_matches` at every step."""
    matches = np.zeros(pairs.shape[1], np.int64)
    for chunk, min_count in zip(np.hsplit(signatures, len(min_matches)), min_matches):
        matches += np.bitwise_count(
            (chunk[pairs[0]] == chunk[pairs[1]]).view(np.uint64)
        ).sum(axis=1, dtype=np.int64)
        pairs = pairs[:, matches >= min_count]
        matches = matches[matches >= min_count]
    return pairs


def compute_exact_jaccard(
    texts: pa.Array, pairs: np.ndarray, shingle_size: int
) -> np.ndarray:
    """Compute the exact Jaccard similarity of each pair's shingle sets, comparing words rather than hashes."""
    shingle_ids, text_ids = _build_shingle_sets(texts, shingle_size)
    set_sizes = np.bincount(text_ids, minlength=len(texts))

    # Compute all intersection sizes at once by multiplying the incidence matrix of shared shingles by its transpose.
    is_shared = np.bincount(shingle_ids) > 1
    columns = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
    text_ids = text_ids[is_shared[shingle_ids]]
    intersection_sizes = np.zeros(pairs.shape[1], np.int64)
    for start in range(0, int(is_shared.sum()), _CHUNK_COLUMNS):
        chunk = slice(*np.searchsorted(columns, [start, start + _CHUNK_COLUMNS]))
        incidence = np.zeros((len(texts), _CHUNK_COLUMNS), np.float32)
        incidence[text_ids[chunk], columns[chunk] - start] = 1
        intersection_sizes += (incidence @ incidence.T)[pairs[0], pairs[1]].astype(
            np.int64
        )
    return intersection_sizes / (set_sizes[pairs].sum(axis=0) - intersection_sizes)


def compute_similarity_lower_bounds(
    texts: pa.Array, is_reference: np.ndarray, shingle_size: int
) -> np.ndarray:
    """Compute a bound per text such that any pair's Jaccard similarity is at least the smaller of its two bounds.

    The consensus set is the c shingles found in a majority of the reference texts. Two texts that miss m and m'
    of them and have e and e' extra shingles have a similarity of at least (c - m - m') / (c + e + e'). That value
    lies between their individual bounds, (c - 2m) / (c + 2e).
    """
    shingle_ids, text_ids = _build_shingle_sets(texts, shingle_size)
    is_consensus = (
        2 * np.bincount(shingle_ids, is_reference[text_ids]) > is_reference.sum()
    )
    overlap = np.bincount(text_ids, is_consensus[shingle_ids], len(texts))
    missing = is_consensus.sum() - overlap
    extra = np.bincount(text_ids, minlength=len(texts)) - overlap
    return (is_consensus.sum() - 2 * missing) / (is_consensus.sum() + 2 * extra)


def _build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (shingle id, text index) pairs as parallel arrays, sorted by shingle id."""
    words = split_words(texts)
    starts, counts = words.gram_starts(shingle_size)
    shingles = sliding_window_view(words.codes, shingle_size)[starts]
    packed = pa.Array.from_buffers(
        pa.binary(shingles[0].nbytes), len(shingles), [None, pa.py_buffer(shingles)]
    )
    shingle_ids = packed.dictionary_encode().indices.to_numpy().astype(np.int64)
    pair_keys = np.sort(
        shingle_ids * len(texts) + np.repeat(np.arange(len(texts)), counts)
    )
    return np.divmod(pair_keys[find_run_offsets(pair_keys)[:-1]], len(texts))
