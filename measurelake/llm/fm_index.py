"""An FM-index over the words of one shard.

Based on Ferragina and Manzini, "Indexing compressed text" (2005). Every lookup is vectorized over
an array of queries, so a whole benchmark is searched in one batch.
"""

import numpy as np

from measurelake.llm import arrays
from measurelake.llm.bwt import build_suffix_array

PADDING = -1


class BitVector:
    """A packed bit vector with a precomputed rank (count of preceding ones) per 64-bit word."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = arrays.sizes_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._ones_before[-1]

    def look_up(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bit at each position and its rank (the number of ones before it)."""
        word_indices = positions >> 6
        words = self._words.take(word_indices)
        mask = np.uint64(1) << (positions & 63).view(np.uint64)
        return words & mask != 0, self._ones_before.take(
            word_indices
        ) + np.bitwise_count(words & mask - 1)


class WaveletTree:
    """A wavelet tree stored level by level, which splits on the least significant bit first.

    The leaves are sorted by symbol, so a traversal ends at the number of smaller symbols plus the
    rank among equal ones. This is the LF mapping used by each step of backward search.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max(initial=0)).bit_length()):
            is_set = symbols & (1 << level) != 0
            self._levels.append(BitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def descend(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Map positions to leaves along ``symbols``, by default those stored at the positions."""
        for level, bits in enumerate(self._levels):
            stored_bits, ranks = bits.look_up(positions)
            go_right = stored_bits if symbols is None else symbols & (1 << level)
            positions = np.where(go_right, bits.zeros + ranks, positions - ranks)
        return positions


class FMIndex:
    """A phrase search index over non-negative symbols that doesn't store the original sequence."""

    def __init__(self, symbols: np.ndarray, sample_interval: int = 8):
        text = np.append(symbols + 1, 0).astype(np.int32)
        suffix_array = build_suffix_array(text)
        is_sampled = suffix_array % sample_interval == 0
        self._rows = len(text)
        self._transform = WaveletTree(text[suffix_array - 1])
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase index and start position of every match.

        Each row of ``phrases`` holds symbols from the sequence, right-padded with ``PADDING``.
        """
        candidates = np.arange(len(phrases))
        bounds = np.repeat([[0], [self._rows]], len(phrases), axis=1)
        for column in phrases.T[::-1]:
            symbols = column[candidates]
            if (is_symbol := symbols != PADDING).any():
                bounds[:, is_symbol] = self._transform.descend(
                    bounds[:, is_symbol], symbols[is_symbol] + 1
                )
                has_match = bounds[0] < bounds[1]
                candidates = candidates[has_match]
                bounds = bounds[:, has_match]
        counts = bounds[1] - bounds[0]
        return candidates.repeat(counts), self._locate(
            arrays.concat_ranges(bounds[0], counts)
        )

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve each row's text position by following the LF mapping to a sampled suffix."""
        positions = np.empty_like(rows)
        pending = np.arange(len(rows))
        steps = 0
        while pending.size:
            is_sampled, ranks = self._is_sampled.look_up(rows)
            positions[pending[is_sampled]] = self._samples[ranks[is_sampled]] + steps
            pending = pending[~is_sampled]
            rows = self._transform.descend(rows[~is_sampled])
            steps += 1
        return positions
