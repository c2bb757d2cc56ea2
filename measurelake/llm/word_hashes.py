"""Vectorized 64-bit XXH3 hashing of short strings.

The overhead of an xxhash call far exceeds the cost of hashing a word, so words of up to 32 bytes
are hashed with NumPy, using the algorithm that the XXH3 specification defines for their length.
"""

import numpy as np
import xxhash

# Prefix of the specification's default secret, which is a public constant.
_XXH3_SECRET = np.frombuffer(
    bytes.fromhex(
        "b8fe6c3923a44bbe 7c01812cf721ad1c ded46de9839097db 7240a4a4b7b3671f "
        "cb79e64eccc0e578 825ad07dccff7221 b8084674f743248e"
    ),
    "<u8",
)
_LOW_32_MASK = 0xFFFFFFFF


def hash_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute ``xxhash.xxh3_64_intdigest(data[start:end])`` per range. Ranges must be non-empty."""
    hashes = np.empty(len(starts), np.uint64)
    sizes = ends - starts
    min_size = 1
    for max_size, hash_fn in (
        (3, _hash_len_1_to_3),
        (8, _hash_len_4_to_8),
        (16, _hash_len_9_to_16),
        (32, _hash_len_17_to_32),
    ):
        indices = np.flatnonzero((min_size <= sizes) & (sizes <= max_size))
        hashes[indices] = hash_fn(
            data, starts[indices], ends[indices], sizes[indices].astype(np.uint64)
        )
        min_size = max_size + 1
    indices = np.flatnonzero(sizes >= min_size)
    ranges = zip(starts[indices].tolist(), ends[indices].tolist())
    hashes[indices] = np.fromiter(
        (xxhash.xxh3_64_intdigest(data[a:b]) for a, b in ranges), np.uint64
    )
    return hashes


def _hash_len_1_to_3(
    data: bytes, starts: np.ndarray, ends: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    first, middle, last = (
        _read(data, offset, 1) for offset in (starts, starts + ends >> 1, ends - 1)
    )
    acc = (middle << 24 | first << 16 | sizes << 8 | last) ^ (
        _XXH3_SECRET[0] ^ _XXH3_SECRET[0] >> 32
    ) & _LOW_32_MASK
    acc *= 0xC2B2AE3D27D4EB4F
    acc = (acc ^ acc >> 29) * 0x165667B19E3779F9
    return acc ^ acc >> 32


def _hash_len_4_to_8(
    data: bytes, starts: np.ndarray, ends: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    acc = (_read(data, starts, 4) << 32 | _read(data, ends - 4, 4)) ^ (
        _XXH3_SECRET[1] ^ _XXH3_SECRET[2]
    )
    acc ^= (acc << 49 | acc >> 15) ^ (acc << 24 | acc >> 40)
    acc *= 0x9FB21C651E98DF25
    acc ^= (acc >> 35) + sizes
    acc *= 0x9FB21C651E98DF25
    return acc ^ acc >> 28


def _hash_len_9_to_16(
    data: bytes, starts: np.ndarray, ends: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    head = _read(data, starts, 8) ^ (_XXH3_SECRET[3] ^ _XXH3_SECRET[4])
    tail = _read(data, ends - 8, 8) ^ (_XXH3_SECRET[5] ^ _XXH3_SECRET[6])
    return _avalanche(sizes + head.byteswap() + tail + _mul128_fold64(head, tail))


def _hash_len_17_to_32(
    data: bytes, starts: np.ndarray, ends: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    offsets = starts, starts + 8, ends - 16, ends - 8
    lanes = [_read(data, offset, 8) ^ key for offset, key in zip(offsets, _XXH3_SECRET)]
    folded = _mul128_fold64(*lanes[:2]) + _mul128_fold64(*lanes[2:])
    return _avalanche(sizes * 0x9E3779B185EBCA87 + folded)


def _read(data: bytes, offsets: np.ndarray, size: int) -> np.ndarray:
    """Read a little-endian unsigned integer of ``size`` bytes at each offset."""
    view = np.ndarray(max(len(data) - size + 1, 0), f"<u{size}", data, strides=1)
    return view[offsets].astype(np.uint64, copy=False)


def _mul128_fold64(lhs: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Return the XOR of the upper and lower 64 bits of the 128-bit product."""
    lhs_hi = lhs >> 32
    lhs_lo = lhs & _LOW_32_MASK
    rhs_hi = rhs >> 32
    rhs_lo = rhs & _LOW_32_MASK
    hi_lo = lhs_hi * rhs_lo
    cross = (lhs_lo * rhs_lo >> 32) + (hi_lo & _LOW_32_MASK) + lhs_lo * rhs_hi
    return ((hi_lo >> 32) + (cross >> 32) + lhs_hi * rhs_hi) ^ lhs * rhs


def _avalanche(acc: np.ndarray) -> np.ndarray:
    acc = (acc ^ acc >> 37) * 0x165667919E3779F9
    return acc ^ acc >> 32
