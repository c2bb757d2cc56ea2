"""Compute the compact windows of a block of documents and derive candidate passages from them.

This is the per-task logic of :mod:`measurelake.llm.passages`, which describes the algorithm.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from measurelake.llm import arrays
from measurelake.llm.shards import Sharding
from measurelake.llm.texts import Texts, Words

_SCRAMBLE, _LOW_HALF = 0x9E3779B1, 0xFFFFFFFF


@dataclass(frozen=True)
class PassageMatchConfig:
    """Settings for near-duplicate passage matching.

    Two passages of ``words`` words match if the Jaccard similarity of their shingle sets is at
    least ``similarity``. They are compared if they share an anchor or ``votes`` of the ``hashes``
    min-hashes. With the defaults, a pair exactly at the threshold gets too few votes less than once
    in 10,000 times. Longer passages use the same threshold, along the alignments of these pairs.
    """

    words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hashes: int = 12
    votes: int = 4

    def __post_init__(self):
        if not (0 < self.shingle_words <= self.half and 0 < self.votes <= self.hashes):
            raise ValueError(
                "need 0 < shingle_words <= words / 2 and 0 < votes <= hashes"
            )

    @property
    def tokens(self) -> int:
        return self.words - self.shingle_words + 1

    @property
    def half(self) -> int:
        return self.words // 2

    @property
    def anchor_words(self) -> int:
        return max(self.shingle_words, math.ceil(self.words / 4))

    @property
    def anchor_choices(self) -> int:
        """The number of anchor-length phrases in half a passage."""
        return self.half - self.anchor_words + 1


class CartesianTrees:
    """Builds the upper levels of the Cartesian trees of consecutive texts in one batch.

    A node's interval lies between the nearest smaller tokens on either side, which are its
    ancestors. Wide nodes are therefore bounded by wide nodes, and lower levels need not be built.

    Ties are broken by a hash of the position, which keeps the tree of a repetitive text shallow.
    """

    def __init__(self, offsets: np.ndarray):
        self._offsets = offsets

    def compact_windows(self, hashes: np.ndarray, width: int) -> np.ndarray:
        """Return ``(left, centre, right)`` for the nodes that span at least ``width`` tokens."""
        return self.under_each([hashes], width)[1]

    def under_each(
        self, hash_arrays: Iterable[np.ndarray], width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the min-hashes and compact windows for several hashes of the same tokens."""
        minima = []
        for hashes in hash_arrays:
            centre = _window_minima_positions((hashes >> 32).astype(np.uint32), width)
            minima.append(
                (
                    centre,
                    hashes[centre],
                    np.diff(np.searchsorted(centre, self._offsets)),
                )
            )
        centre, min_hashes, counts = map(np.concatenate, zip(*minima))
        start, end = np.tile([self._offsets[:-1], self._offsets[1:]], len(minima))
        tiebreakers = (centre - start.repeat(counts)).view(
            np.uint64
        ) * _SCRAMBLE & _LOW_HALF

        # Pad both ends of each tree with a sentinel of minimum rank.
        bounds = arrays.sizes_to_offsets(counts + 2)
        slots = arrays.concat_ranges(bounds[:-1] + 1, counts)
        ranks = np.zeros(bounds[-1], np.uint64)
        positions = np.empty(bounds[-1], np.int64)
        ranks[slots] = min_hashes & _LOW_HALF << 32 | tiebreakers
        positions[bounds[:-1]], positions[slots], positions[bounds[1:] - 1] = (
            start - 1,
            centre,
            end,
        )
        before, after = (
            positions[_nearest_smaller_indices(ranks, slots, direction)]
            for direction in (-1, 1)
        )
        wide_nodes = np.flatnonzero(after - before > width)
        return min_hashes[wide_nodes], np.array(
            [before[wide_nodes] + 1, centre[wide_nodes], after[wide_nodes]]
        )


def _window_minima_positions(values: np.ndarray, width: int) -> np.ndarray:
    """Return the positions of the minima of all sliding windows of ``width``, including ties."""
    if len(values) < width:
        return np.empty(0, np.int64)
    padding = np.zeros(width - 1, values.dtype)
    minima = np.concatenate(
        [padding, arrays.sliding_extreme(np.minimum, values, width), padding]
    )
    return np.flatnonzero(arrays.sliding_extreme(np.maximum, minima, width) == values)


def _nearest_smaller_indices(
    ranks: np.ndarray, slots: np.ndarray, direction: int
) -> np.ndarray:
    """For each slot, return the nearest index in ``direction`` with a smaller or equal rank.

    Uses pointer jumping: a slot that points to a greater one copies its pointer to skip a subtree.
    """
    nearest = np.arange(direction, len(ranks) + direction)
    pending = slots
    while (pending := pending.compress(ranks[nearest[pending]] > ranks[pending])).size:
        nearest[pending] = nearest[nearest[pending]]
    return nearest[slots]


class CompactWindows:
    """The compact windows of a block of documents across all trees, with anchor windows first.

    A window's minimum token is at position ``place`` in the block and ``centre`` in its document.
    """

    def __init__(self, block: pa.Table, rule: PassageMatchConfig, sharding: Sharding):
        self._rule = rule
        self._doc_ids = block["doc_id"].to_numpy()
        self._tokens, self._offsets = Words.of(Texts.of(block["text"])).shingles(
            rule.shingle_words
        )
        self._sizes = np.diff(self._offsets)
        min_hashes, nodes = zip(*self._trees())
        self._anchors = len(min_hashes[0])
        self._left, self.place, self._right = np.concatenate(nodes, axis=1)
        self.key = sharding.keys(np.concatenate(min_hashes))
        self.row = arrays.parent_indices(self._sizes)[self.place]
        self.centre = self.place - self._offsets[self.row]
        self.doc_id = self._doc_ids[self.row]

    def candidates(
        self, source_id: np.ndarray, shift: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the passages where an anchor or ``votes`` windows match the same earlier document.

        Each window's key first occurs in ``source_id``, at a relative offset of ``shift`` tokens.
        """
        matched = np.flatnonzero(source_id < self.doc_id)
        min_votes = self._rule.votes

        # Give each document pair a disjoint range of one axis so a single sweep covers all pairs.
        pair, _ = arrays.factorize_pairs(self.row[matched], source_id[matched])
        pair_offset = pair * (self._sizes.max() + 1)
        start, end = pair_offset + self._passages(matched)
        vote_indices = arrays.parent_indices(
            np.where(matched < self._anchors, min_votes, 1)
        )
        overlap_starts = np.sort(start[vote_indices])[min_votes - 1 :]
        overlap_ends = np.sort(end[vote_indices])[: len(overlap_starts)]
        overlap_starts, overlap_ends = (
            overlap_starts[overlap_starts < overlap_ends],
            overlap_ends[overlap_starts < overlap_ends],
        )
        first = np.searchsorted(overlap_ends, start, "right")
        last = np.searchsorted(overlap_starts, end) - 1
        has_votes = first <= last
        start = (
            np.maximum(start[has_votes], overlap_starts[first[has_votes]])
            - pair_offset[has_votes]
        )
        end = (
            np.minimum(end[has_votes], overlap_ends[last[has_votes]])
            - pair_offset[has_votes]
        )

        # In repetitive text, the first occurrence may be too close to the source's start to align.
        window = matched[has_votes]
        shift = shift[matched[has_votes]]
        out_of_bounds = np.flatnonzero(start + shift < 0)
        indices = np.append(np.arange(len(window)), out_of_bounds)
        shift = np.append(shift, -start[out_of_bounds])
        alignment, representative = arrays.factorize_pairs(
            pair[has_votes][indices], shift
        )
        alignment, start, end = arrays.merge_spans(
            alignment, start[indices], end[indices]
        )
        window = window[indices[representative[alignment]]]
        shift = shift[representative[alignment]]
        id_columns = {"doc_id": self.doc_id[window], "source_id": source_id[window]}
        return dict(id_columns, shift=shift, start=start, end=end)

    def open_passages(self, source_id: np.ndarray, shift: np.ndarray) -> np.ndarray:
        """Find the passages that anchors cannot classify as either new or copied.

        The others need no digest: duplicates of a new passage match it through its anchor, and a
        copy already has a source. Returns ``doc_id``, ``start``, ``end`` and a hash of each half.
        """
        rule, offsets = self._rule, self._offsets
        is_first = ((source_id == self.doc_id) & (shift == 0))[: self._anchors]
        new_anchors = self._unmistakable(np.flatnonzero(is_first))
        new_ranges = offsets[self.row[new_anchors]] + self._passages(new_anchors)
        copied_ranges = self._copied(np.flatnonzero(~is_first), source_id, shift)

        trailing_ranges = [
            np.maximum(offsets[1:] - rule.tokens + 1, offsets[:-1]),
            offsets[1:],
        ]
        starts, ends = np.hstack([new_ranges, copied_ranges, trailing_ranges])
        _, starts, ends = arrays.merge_spans(np.zeros_like(starts), starts, ends)
        gap_starts = np.append(0, ends[:-1])
        positions = arrays.concat_ranges(gap_starts, starts - gap_starts)
        row = arrays.parent_indices_at(offsets, positions)
        start = positions - offsets[row]
        head_hash = self._phrases(positions, rule.half).view(np.int64)
        tail_hash = self._phrases(positions + rule.half, rule.words - rule.half).view(
            np.int64
        )
        return np.array(
            [self._doc_ids[row], start, start + rule.words, head_hash, tail_hash]
        )

    def shared_passages(
        self, is_shared: np.ndarray, source_id: np.ndarray, shift: np.ndarray
    ) -> dict[str, np.ndarray | pa.Array]:
        """Find the passages where an anchor or ``votes`` windows also occur elsewhere.

        Copies of an earlier document's passage are excluded because the original represents them.
        Returns each ``doc_id`` with the token ranges in which its ``shared`` passages start.
        """
        windows = np.flatnonzero(is_shared)
        min_votes = self._rule.votes
        size = len(self._tokens) + 1
        start, end = self._offsets[self.row[windows]] + self._passages(windows)
        weights = np.where(windows < self._anchors, min_votes, 1)
        vote_deltas = np.bincount(start, weights, size) - np.bincount(
            end, weights, size
        )
        has_votes = np.cumsum(vote_deltas) >= min_votes
        matched_anchors = np.flatnonzero((source_id < self.doc_id)[: self._anchors])
        start, end = self._copied(matched_anchors, source_id, shift)
        has_votes[arrays.concat_ranges(start, end - start)] = False
        start, end = np.flatnonzero(np.diff(has_votes, prepend=False)).reshape(-1, 2).T
        row = arrays.parent_indices_at(self._offsets, start)
        spans = arrays.make_struct_array(
            start=start - self._offsets[row], end=end - self._offsets[row]
        )
        unique_rows, row = np.unique(row, return_inverse=True)
        return {
            "doc_id": self._doc_ids[unique_rows],
            "shared": arrays.group_into_lists(row, len(unique_rows), spans),
        }

    def _copied(
        self, anchors: np.ndarray, source_id: np.ndarray, shift: np.ndarray
    ) -> np.ndarray:
        """Return the start ranges of the passages fully covered by ``anchors`` in one alignment."""
        rule = self._rule
        pair, _ = arrays.factorize_pairs(self.row[anchors], source_id[anchors])
        alignment = arrays.factorize_pairs(pair, shift[anchors])[0]
        position = self.place[anchors]
        _, start, end = arrays.merge_spans(
            alignment, position, position + rule.anchor_words
        )
        return np.array([start, end - rule.words + 1])[:, end - start >= rule.words]

    def _trees(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the min-hashes and nodes of the anchor tree, then those of all other trees."""
        rule, sizes = self._rule, self._sizes
        sizes = np.where(
            sizes < rule.tokens, 0, sizes + rule.shingle_words - rule.anchor_words
        )
        positions = arrays.concat_ranges(self._offsets[:-1], sizes)
        hashes = self._phrases(positions, rule.anchor_words)
        trees = CartesianTrees(arrays.sizes_to_offsets(sizes))
        nodes = trees.compact_windows(hashes, rule.anchor_choices)
        yield hashes[nodes[1]], nodes + (positions[nodes[1]] - nodes[1])
        hash_arrays = (
            self._tokens * multiplier
            for multiplier in arrays.odd_multipliers(rule.hashes)
        )
        yield CartesianTrees(self._offsets).under_each(hash_arrays, rule.tokens)

    def _phrases(self, positions: np.ndarray, n_words: int) -> np.ndarray:
        """Hash the ``n_words`` words at each position by combining the shingles that cover them."""
        last_offset = n_words - self._rule.shingle_words
        offsets = [*range(0, last_offset, self._rule.shingle_words), last_offset]
        multipliers = arrays.odd_multipliers(len(offsets))
        return sum(
            self._tokens[offset:][positions] * multiplier
            for offset, multiplier in zip(offsets, multipliers)
        )

    def _passages(self, windows: np.ndarray) -> np.ndarray:
        """Return the half-open token range in which the passages with each window's key start."""
        rule = self._rule
        row = self.row[windows]
        is_anchor = windows < self._anchors
        position = self.place[windows]
        doc_offset = self._offsets[row]
        width = np.where(is_anchor, rule.anchor_choices, rule.tokens)
        first = np.maximum(self._left[windows], position - width + 1) - doc_offset
        first -= is_anchor * (rule.words - rule.half)
        last = np.minimum(position, self._right[windows] - width) - doc_offset
        return np.array(
            [first.clip(0), np.minimum(last, self._sizes[row] - rule.tokens) + 1]
        )

    def _unmistakable(self, anchors: np.ndarray) -> np.ndarray:
        """Drop anchors with an equal phrase nearby, which a duplicate might select instead."""
        positions = self.place[anchors]
        n_choices = self._rule.anchor_choices
        anchor_tokens = self._tokens[positions]
        offsets = range(1 - n_choices, n_choices)
        match_counts = sum(
            self._tokens.take(positions + offset, mode="clip") == anchor_tokens
            for offset in offsets
        )
        return anchors[match_counts == 1]
