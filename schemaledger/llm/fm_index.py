"""FM-index (Ferragina and Manzini, 2000), built by each task over one shard of words.

All operations are vectorized, so a whole batch of phrases is searched at once.
"""

import numpy as np

from schemaledger.llm.batches import RaggedArray, sizes_to_offsets, concat_ranges

# Two ranks and a position are packed into a single 63-bit sort key.
_POSITION_BITS = 21
MAX_LENGTH = 2**_POSITION_BITS - 1


class BitVector:
    """Packed bit vector with cumulative popcounts for constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = sizes_to_offsets(np.bitwise_count(self._words))

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).view(np.uint64)
        ) & np.uint64(1) != 0

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - np.uint64(1)
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & mask
        )


class WaveletTree:
    """Wavelet tree in the matrix layout (Claude and Navarro, 2012), least significant bit first.

    Each level stably partitions the symbols by one bit, zeros first, so the leaves are sorted.
    Descending from position i with symbol c therefore yields the number of symbols less than c
    plus the rank of c at i, which is the last-to-first (LF) mapping of an FM-index.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels: list[tuple[BitVector, int]] = []
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & (1 << level) != 0
            zeros = symbols.compress(~bits)
            ones = symbols.compress(bits)
            self._levels.append((BitVector(bits), len(zeros)))
            symbols = np.concatenate([zeros, ones])

    def descend(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Map each position to a leaf using the given symbol, or by default the one stored there."""
        for level, (bits, n_zeros) in enumerate(self._levels):
            is_one = (
                bits.at(positions) if symbols is None else symbols & (1 << level) != 0
            )
            ones_before = bits.rank(positions)
            positions = np.where(is_one, n_zeros + ones_before, positions - ones_before)
        return positions


class FmIndex:
    """FM-index over at most `MAX_LENGTH` symbols, each an integer from 1 to `MAX_LENGTH`."""

    def __init__(self, symbols: np.ndarray, sample_rate: int = 16):
        text = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(text)
        is_sampled = suffix_array % sample_rate == 0
        self._length = len(text)
        self._preceding = WaveletTree(text[suffix_array - 1])
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def occurrences(self, phrases: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase index and text position of every match. Symbol 0 never matches."""
        phrase_ids, lo, hi = self._backward_search(phrases)
        return np.repeat(phrase_ids, hi - lo), self._locate(concat_ranges(lo, hi - lo))

    def _backward_search(
        self, phrases: RaggedArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices and suffix array ranges of the phrases with no unknown (0) symbol."""
        phrase_ids = np.flatnonzero(
            np.minimum.reduceat(phrases.values, phrases.bounds[:-1])
        )
        ranges = np.array([[0], [self._length]]).repeat(len(phrase_ids), axis=1)
        starts = phrases.bounds[phrase_ids]
        cursors = phrases.bounds[phrase_ids + 1]
        active = np.arange(len(phrase_ids))
        while len(active):
            cursors[active] -= 1
            symbols = phrases.values[cursors[active]]
            ranges[:, active] = lo, hi = self._preceding.descend(
                ranges[:, active], symbols
            )
            active = active[(lo < hi) & (cursors[active] > starts[active])]
        return phrase_ids, *ranges

    def _locate(self, sa_indices: np.ndarray) -> np.ndarray:
        """Resolve suffix array indices to text positions by LF-mapping each to a sampled suffix."""
        positions = np.empty_like(sa_indices)
        active = np.arange(len(sa_indices))
        steps = 0
        while len(active):
            is_sampled = self._is_sampled.at(sa_indices)
            positions[active[is_sampled]] = (
                self._samples[self._is_sampled.rank(sa_indices[is_sampled])] + steps
            )
            active = active[~is_sampled]
            sa_indices = self._preceding.descend(sa_indices[~is_sampled])
            steps += 1
        return positions


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. `text` must end with a unique 0 sentinel."""
    ranks = text.astype(np.int64)
    suffix_array = np.empty(len(text), np.int32)
    sa_indices = tied = np.arange(len(text))
    prefix_length = 1
    while len(tied):
        rank_pairs = ranks[tied] << _POSITION_BITS | ranks.take(
            tied + prefix_length, mode="clip"
        )
        sort_keys = np.sort(rank_pairs << _POSITION_BITS | tied)
        rank_pairs = sort_keys >> _POSITION_BITS
        tied = sort_keys & MAX_LENGTH
        is_group_start = np.concatenate(
            [[True], rank_pairs[1:] != rank_pairs[:-1], [True]]
        )
        suffix_array[sa_indices] = tied
        ranks[tied] = np.maximum.accumulate(sa_indices * is_group_start[:-1])
        still_tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        sa_indices = sa_indices[still_tied]
        tied = tied[still_tied]
        prefix_length = 2 * prefix_length
    return suffix_array
