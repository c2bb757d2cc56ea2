"""Find similar passages of at least ``rule.words`` words within segments of aligned tokens."""

import numpy as np

from measurelake.llm import arrays
from measurelake.llm.passage_windows import PassageMatchConfig

_TOKEN_BATCH_SIZE = 1 << 20
# Use integer scores so that rounding does not depend on the other data in a block.
_SCORE_SCALE = 1 << 30


def find_similar_long_passages(
    left_tokens: np.ndarray,
    right_tokens: np.ndarray,
    segment_ids: np.ndarray,
    rule: PassageMatchConfig,
) -> np.ndarray:
    """Return half-open ranges of ``left_tokens`` that meet the similarity threshold.

    Each range starts and ends with a shared token. ``segment_ids`` maps each token to its segment.
    Candidates are the full segments and their longest subranges with enough positional matches.
    Each candidate is verified using exact Jaccard similarity.
    """
    left_keys = _pack_token_keys(segment_ids, left_tokens)
    right_keys = _pack_token_keys(segment_ids, right_tokens)
    full_ranges = [
        _shared_range(left_keys, right_keys),
        _shared_range(right_keys, left_keys),
    ]
    subranges = _longest_similar_ranges(
        left_tokens == right_tokens, segment_ids, rule.similarity
    )
    candidates = np.hstack([np.vstack(full_ranges), np.vstack([subranges, subranges])])
    candidates = np.unique(
        candidates[:, (candidates[1::2] - candidates[::2] >= rule.tokens).all(axis=0)],
        axis=1,
    )
    split_idx = (
        np.flatnonzero(
            np.diff(np.cumsum(candidates[1] - candidates[0]) // _TOKEN_BATCH_SIZE)
        )
        + 1
    )
    similarities = [
        _jaccard_similarities(left_tokens, right_tokens, batch)
        for batch in np.split(candidates, split_idx, axis=1)
    ]
    return candidates[:2, np.concatenate(similarities) >= rule.similarity]


def _pack_token_keys(group_ids: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return group_ids << 32 | tokens.view(np.uint32)


def _shared_range(left_keys: np.ndarray, right_keys: np.ndarray) -> np.ndarray:
    """Return the range from the first to the last shared token of each segment that has one."""
    shared_idx = np.flatnonzero(arrays.index_in(left_keys, right_keys) >= 0)
    is_first = arrays.run_starts(left_keys[shared_idx] >> 32)
    return np.array([shared_idx[is_first], shared_idx[np.roll(is_first, -1)] + 1])


def _longest_similar_ranges(
    is_match: np.ndarray, segment_ids: np.ndarray, threshold: float
) -> np.ndarray:
    """Extend each run of matching tokens to the furthest run that keeps a sufficient match rate."""
    positions = np.flatnonzero(is_match)
    segment_ids, starts, ends = arrays.merge_spans(
        segment_ids[positions], positions, positions + 1
    )
    min_token_score = int(_SCORE_SCALE * 2 * threshold / (1 + threshold))
    cumulative_scores = arrays.sizes_to_offsets(
        is_match * _SCORE_SCALE - min_token_score
    )
    ranks = np.unique(cumulative_scores[np.append(starts, ends)], return_inverse=True)[
        1
    ].reshape(2, -1)
    # Offset each segment's ranks below the previous one's so no range crosses a segment boundary.
    start_ranks, end_ranks = ranks - segment_ids * ranks.size
    suffix_max = np.maximum.accumulate(end_ranks[::-1])
    return np.array([starts, ends[::-1][np.searchsorted(suffix_max, start_ranks)]])


def _jaccard_similarities(
    left_tokens: np.ndarray, right_tokens: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    def pack_range_keys(
        tokens: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> np.ndarray:
        return _pack_token_keys(
            arrays.parent_indices(end - start),
            tokens[arrays.concat_ranges(start, end - start)],
        )

    def count_distinct(keys: np.ndarray) -> np.ndarray:
        keys = np.sort(keys)
        return np.bincount(keys[arrays.run_starts(keys)] >> 32)

    left_keys = pack_range_keys(left_tokens, *bounds[:2])
    right_keys = pack_range_keys(right_tokens, *bounds[2:])
    union = count_distinct(np.append(left_keys, right_keys))
    return (count_distinct(left_keys) + count_distinct(right_keys) - union) / union
