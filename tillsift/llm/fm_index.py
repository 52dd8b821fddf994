"""An FM-index with batched pattern search, built by each task over its shard of passages."""

import numpy as np

from tillsift.llm.arrays import lengths_to_offsets, concat_ranges

NO_OWNER = np.iinfo(np.int64).max


class BitVector:
    """A bit vector packed into 64-bit words, with cumulative popcounts for rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        padded = np.pad(bits, (0, 64 - len(bits) % 64))
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words)).astype(
            np.uint32
        )
        self.zeros = len(bits) - int(self._ones_before[-1])

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_index = positions >> 6
        low_mask = ~(-1 << (positions & 63)).view(np.uint64)
        return (
            self._ones_before[word_index]
            + np.bitwise_count(self._words[word_index] & low_mask)
        ).astype(np.int64)


class WaveletTree:
    """A wavelet tree with one bit vector per symbol bit, storing each level's nodes contiguously."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int) -> None:
        self._levels = []
        for bit in range((alphabet_size - 1).bit_length()):
            is_bit_set = (symbols >> bit & 1).astype(bool)
            self._levels.append(BitVector(is_bit_set))
            symbols = np.concatenate(
                [symbols.compress(~is_bit_set), symbols.compress(is_bit_set)]
            )
        self._leaf_starts = self._descend(
            np.arange(alphabet_size), np.zeros(alphabet_size, np.int64)
        )

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        return self._descend(symbols, positions) - self._leaf_starts[symbols]

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for bit, level in enumerate(self._levels):
            ones = level.rank(positions)
            zeros = positions - ones
            positions = zeros + (symbols >> bit & 1) * (level.zeros + ones - zeros)
        return positions


class FMIndex:
    """An index for patterns of up to `depth` symbols over sequences that each have an owner ID.

    It stores neither the sequences nor their suffix array, only the Burrows-Wheeler transform as a wavelet
    tree and the owner ID of each row where a full-depth pattern starts.
    """

    def __init__(
        self, symbols: np.ndarray, offsets: np.ndarray, owners: np.ndarray, depth: int
    ) -> None:
        self._depth = depth
        text = np.insert(symbols + 1, offsets[1:], 0)
        suffix_array = _build_suffix_array(text, depth)
        self._rows_before = lengths_to_offsets(np.bincount(text, minlength=2))
        self._transform = WaveletTree(
            text[suffix_array - 1], len(self._rows_before) - 1
        )

        sequence_indices = np.repeat(np.arange(len(owners)), np.diff(offsets) + 1)[
            suffix_array
        ]
        is_full_depth = (
            suffix_array - sequence_indices + depth <= offsets[sequence_indices + 1]
        )
        self._deep_rows = BitVector(is_full_depth)
        self._owners = np.append(owners[sequence_indices[is_full_depth]], NO_OWNER)

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, min_occurrences: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a backward search for every window of `depth` symbols in the query sequences.

        The sequences must use the index's alphabet, and `min_occurrences` holds the required match count for each.
        Returns the length of each window's longest matching suffix and, if the whole window matches, the smallest
        owner ID among its occurrences.
        """
        window_counts = np.maximum(np.diff(offsets) - self._depth + 1, 0)
        ends = concat_ranges(offsets[:-1] + self._depth - 1, window_counts)
        min_counts = np.repeat(min_occurrences, window_counts)
        lengths = np.zeros(len(ends), np.int64)
        active_windows = np.arange(len(ends))
        row_ranges = np.repeat([[0], [self._rows_before[-1]]], len(ends), axis=1)
        for step in range(self._depth):
            symbol = symbols[ends[active_windows] - step].astype(np.int64) + 1
            row_ranges = self._rows_before[symbol] + self._transform.rank(
                symbol, row_ranges
            )
            is_match = row_ranges[1] - row_ranges[0] >= min_counts[active_windows]
            active_windows = active_windows[is_match]
            row_ranges = row_ranges.compress(is_match, axis=1)
            lengths[active_windows] += 1

        owners = np.full(len(ends), NO_OWNER)
        owners[active_windows] = self._smallest_owners(row_ranges)
        return lengths, owners

    def _smallest_owners(self, row_ranges: np.ndarray) -> np.ndarray:
        """Return the smallest owner ID in each row range.

        Ranges of full-depth matches are identical or disjoint, so each row is scanned at most once.
        """
        _, unique_indices, inverse_indices = np.unique(
            row_ranges[0], return_index=True, return_inverse=True
        )
        owner_offsets = self._deep_rows.rank(row_ranges[:, unique_indices].T.ravel())
        return np.minimum.reduceat(self._owners, owner_offsets)[::2][inverse_indices]


def _build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by their first `depth` symbols using prefix doubling, which suffices for searches to that depth."""
    ranks, prefix_length = text.astype(np.int64), 1
    while prefix_length < depth:
        rank_pairs = ranks << 32 | np.roll(ranks, -prefix_length)
        ranks = np.unique(rank_pairs, return_inverse=True)[1]
        prefix_length = 2 * prefix_length
    return np.argsort(ranks)
