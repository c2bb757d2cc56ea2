"""Build and merge Burrows-Wheeler transforms (BWTs) of string collections.

The merge uses the interleave refinement of Holt and McMillan ("Merging of multi-string BWTs with
applications", 2014), limited to a given depth and processing several symbols per pass. As in Egidi
and Manzini ("Lightweight BWT and LCP merging via the Gap algorithm", 2017), each pass skips blocks
it cannot change, and the longest common prefix (LCP) is derived from the pass that splits a block.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np

from measurelake.llm import arrays
from measurelake.llm.texts import Texts

_SYMBOLS_PER_PASS = 5
_ROWS_IN_CACHE = 32 * 1024


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of non-negative symbols. The last must be a unique sentinel."""
    symbols = symbols.astype(np.int64)
    bigrams = symbols * (int(symbols.max(initial=0)) + 1) + np.roll(symbols, -1)
    order = arrays.stable_order(bigrams)
    return _resolve_ties_by_doubling(order, arrays.run_starts(bigrams[order]), 2)


def _resolve_ties_by_doubling(
    order: np.ndarray, is_start: np.ndarray, step: int
) -> np.ndarray:
    """Complete a suffix order by prefix doubling, re-sorting only the suffixes still tied.

    ``order`` must be sorted by the first ``step`` symbols, and ``is_start`` marks the start of each
    run of ties.
    """
    rank = np.empty(len(order), np.min_scalar_type(-len(order)))
    suffixes, tied = order, np.arange(len(order))
    while (still_tied := np.flatnonzero(~(is_start & np.roll(is_start, -1)))).size:
        rank[suffixes] = group_ranks = np.maximum.accumulate(tied * is_start)
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = group_ranks[still_tied] * len(rank) + rank[step:][suffixes]
        key_order = arrays.stable_order(keys)
        suffixes = suffixes[key_order]
        is_start = arrays.run_starts(keys[key_order])
        step = step * 2
        order[tied] = suffixes
    return order


@dataclass(frozen=True)
class Transforms:
    """Concatenated BWTs of several collections of UTF-8 strings.

    ``symbols`` holds one BWT per collection, with bytes incremented by one so that zero can be the
    string terminator. Collection ``i`` has ``counts[i]`` strings, and its first rows correspond to
    their terminators, in string order.
    """

    symbols: Texts
    counts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, strings: Texts, counts: np.ndarray) -> "Transforms":
        symbols = np.insert(strings.data + np.uint8(1), strings.offsets[1:], 0)
        first_string_ids = arrays.sizes_to_offsets(counts)
        offsets = strings.offsets[first_string_ids] + first_string_ids
        # Sort first by collection and a short prefix, zero-padded past the string terminator.
        keys = np.zeros(len(symbols), np.int64)
        shifted = np.ones_like(symbols)
        for shift in range(_SYMBOLS_PER_PASS):
            shifted = np.roll(symbols, -shift) * (shifted != 0)
            keys <<= 8
            keys |= shifted
        order = arrays.stable_order(keys)
        order = order[np.argsort(_collection_ids(offsets)[order], kind="stable")]
        keys = keys[order]
        # Equal suffixes that have reached their terminator stay in string order.
        is_start = arrays.run_starts(keys) | (keys.astype(np.uint8) == 0)
        transformed = symbols[
            _resolve_ties_by_doubling(order, is_start, _SYMBOLS_PER_PASS) - 1
        ]
        return cls(Texts(transformed, offsets), counts, strings.sizes)

    def merged(self, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Merge the suffixes of at least ``depth`` bytes, ordered by their first ``depth`` bytes.

        Returns, in merged order, each suffix's string index, its start offset, and its LCP length
        with the previous suffix, capped at ``depth``.

        The interleave starts as a single block of concatenated BWTs. Each pass stably sorts and
        splits the blocks by the next symbols of their rows, extending the sorted prefix by that
        many bytes. Each row's symbols are read from its own BWT via the last-to-first (LF) mapping.
        """
        sizes = np.diff([*range(0, depth, _SYMBOLS_PER_PASS), depth]).tolist()
        counts = np.maximum(self.lengths - depth + 1, 0)
        suffixes = np.empty(counts.sum(), np.int64)
        offsets = arrays.sizes_to_offsets(counts)
        pass_keys = np.empty((len(sizes), len(suffixes)), np.int64)
        for string_ids, chunk in self._portions():
            span = slice(offsets[string_ids.start], offsets[string_ids.stop])
            suffixes[span] = span.start + chunk._read(
                counts[string_ids], sizes, pass_keys[:, span]
            )

        interleave = np.arange(len(suffixes))
        lcp = np.full(len(suffixes), depth, np.int32)
        lcp[:1] = 0
        for prefix_length, keys in zip(accumulate(sizes), pass_keys):
            keys, is_tied = keys[interleave], lcp == depth
            targets, sources = _block_sort_moves(keys, is_tied)
            interleave[targets], keys[targets] = interleave[sources], keys[sources]
            splits = np.flatnonzero(is_tied & arrays.run_starts(keys))
            differing_bits = np.frexp(keys[splits] ^ keys[splits - 1])[1]
            lcp[splits] = prefix_length - (differing_bits + 7 >> 3)
        suffixes = suffixes[interleave]
        string_ids = arrays.parent_indices(counts)[suffixes]
        return string_ids, suffixes - offsets[string_ids], lcp

    def _portions(self) -> Iterator[tuple[slice, "Transforms"]]:
        """Yield the BWTs in small chunks, so that random row access stays in the CPU cache."""
        offsets = self.symbols.offsets
        first_ids = arrays.sizes_to_offsets(self.counts)
        chunk_starts = np.flatnonzero(arrays.run_starts(offsets[:-1] // _ROWS_IN_CACHE))
        for start, end in pairwise([*chunk_starts, len(self.counts)]):
            string_ids = slice(first_ids[start], first_ids[end])
            bounds = offsets[start : end + 1]
            symbols = Texts(
                self.symbols.data[bounds[0] : bounds[-1]], bounds - bounds[0]
            )
            yield string_ids, Transforms(
                symbols, self.counts[start:end], self.lengths[string_ids]
            )

    def _read(
        self, counts: np.ndarray, sizes: list[int], out: np.ndarray
    ) -> np.ndarray:
        """Fill ``out`` with each pass's sort keys for the first ``counts`` suffixes of each string.

        Returns the suffix id for each column of ``out``. Ids are assigned string by string.
        """
        lf_mapping = self._last_to_first()
        strides = {size: self._stride(size, lf_mapping) for size in set(sizes)}
        rows, suffix_ids = self._last_rows(counts, lf_mapping)
        for size, keys in zip(sizes[::-1], out[::-1]):
            preceding, next_rows = strides[size]
            keys[:], rows = preceding[rows], next_rows[rows]
        return suffix_ids

    def _stride(
        self, size: int, lf_mapping: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's ``size`` preceding symbols, packed, and the row ``size`` LF steps on."""
        if size == 1:
            return self.symbols.data.astype(np.int64), lf_mapping
        preceding, rows = self._stride(size // 2, lf_mapping)
        preceding = preceding[rows] << 8 * (size // 2) | preceding
        rows = rows[rows]
        if size % 2:
            return preceding[lf_mapping] << 8 | self.symbols.data, rows[lf_mapping]
        return preceding, rows

    def _last_to_first(self) -> np.ndarray:
        """Map each row to the row of the same BWT whose suffix is one symbol longer."""
        order = np.lexsort((self.symbols.data, _collection_ids(self.symbols.offsets)))
        lf_mapping = np.empty_like(order)
        lf_mapping[order] = np.arange(len(order))
        return lf_mapping

    def _last_rows(
        self, counts: np.ndarray, lf_mapping: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the BWT rows and ids of the last ``counts`` suffixes of each string."""
        longest_first = np.argsort(-counts)
        rows = arrays.concat_ranges(self.symbols.offsets[:-1], self.counts)[
            longest_first
        ]
        last_ids = np.cumsum(counts)[longest_first] - 1
        suffix_ids = np.full(len(lf_mapping), -1)
        for step, n_active in enumerate(
            len(counts) - np.cumsum(np.bincount(counts))[:-1]
        ):
            rows = rows[:n_active]
            suffix_ids[rows], rows = last_ids[:n_active] - step, lf_mapping[rows]
        rows = np.flatnonzero(suffix_ids >= 0)
        return rows, suffix_ids[rows]


def _collection_ids(offsets: np.ndarray) -> np.ndarray:
    """Return each row's collection id in a narrow dtype; 8- and 16-bit ids sort in linear time."""
    ids = np.arange(len(offsets) - 1, dtype=np.min_scalar_type(len(offsets)))
    return ids.repeat(np.diff(offsets))


def _block_sort_moves(
    keys: np.ndarray, is_tied: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the target and source indices that stably sort each unsorted block by key.

    ``is_tied`` marks rows in the same block as the previous row.
    """
    bounds = np.append(np.flatnonzero(~is_tied), len(is_tied))
    blocks = arrays.parent_indices_at(
        bounds, np.flatnonzero(is_tied[1:] & (keys[1:] < keys[:-1]))
    )
    blocks = blocks[arrays.run_starts(blocks)]
    sizes = bounds[blocks + 1] - bounds[blocks]
    targets = arrays.concat_ranges(bounds[blocks], sizes)
    order = arrays.stable_order(keys[targets])
    if len(blocks) > 1:
        order = order[arrays.stable_order(arrays.parent_indices(sizes)[order])]
    return targets, targets[order]
