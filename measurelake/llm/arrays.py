"""NumPy and Arrow helpers for ragged arrays, which tasks store as flat values plus offsets."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened value."""
    return np.repeat(np.arange(len(sizes)), sizes)


def parent_indices_at(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the parent list index for each given position in the flattened values."""
    return np.searchsorted(offsets, positions, side="right") - 1


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def sliding_extreme(
    reducer: np.ufunc, values: np.ndarray, window_size: int
) -> np.ndarray:
    """Return the minimum or maximum over each sliding window of ``window_size`` values."""
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = reducer(values[:-step], values[step:])
        covered = covered + step
    return values


def stable_order(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of non-negative integers.

    When a key and its index fit in 64 bits, they are packed and sorted by value, which is much
    faster than argsort.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 64:
        return np.argsort(keys, kind="stable")
    packed = keys.astype(np.uint64)
    packed <<= index_bits
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= (1 << index_bits) - 1
    return packed.view(np.int64)


def index_in(
    values: np.ndarray | pa.Array, value_set: np.ndarray | pa.Array
) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is absent."""
    return (
        pc.index_in(pa.array(values), value_set=pa.array(value_set))
        .fill_null(-1)
        .to_numpy()
    )


def factorize_pairs(
    codes: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a dense id for each (code, value) pair, and the first index of each distinct pair."""
    uniques, value_codes = np.unique(values, return_inverse=True)
    pair_keys = codes * len(uniques) + value_codes
    _, first_indices, pair_ids = np.unique(
        pair_keys, return_index=True, return_inverse=True
    )
    return pair_ids, first_indices


def merge_spans(
    groups: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans per group, sorted by group and start."""
    stride = int(ends.max(initial=0)) + 1
    group_offsets = groups.astype(np.int64) * stride
    starts = np.sort(group_offsets + starts)
    ends = np.sort(group_offsets + ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    return (
        *np.divmod(starts[is_new_span], stride),
        ends[np.roll(is_new_span, -1)] % stride,
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection with full avalanche."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def odd_multipliers(count: int) -> np.ndarray:
    """Return fixed odd multipliers, each giving an unrelated permutation of well-mixed hashes."""
    return splitmix64(np.arange(1, count + 1)) | 1


def lists(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def group_into_lists(
    rows: np.ndarray, n_rows: int, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Group values into ``n_rows`` lists. The values must already be sorted by row index."""
    return lists(np.searchsorted(rows, np.arange(n_rows + 1)), values)


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [pa.array(field) for field in fields.values()], list(fields)
    )


def flatten_lists(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a NumPy array."""
    return np.asarray(pc.list_flatten(column))


def sizes_of(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each list in a column, or 0 for null."""
    return np.asarray(pc.list_value_length(column).fill_null(0))
