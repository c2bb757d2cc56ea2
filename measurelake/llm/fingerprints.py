"""Additive fingerprints: a homomorphic hash of a text's multiset of paragraphs.

Each paragraph (a non-empty line) is hashed to a vector of 256 lanes, and a fingerprint is the sum
of these vectors modulo 2**16 (Lewi, Kim, Maykov and Weis, "Securing Update Propagation with
Homomorphic Hashing", 2019). It is order-independent, and an update hashes only changed paragraphs.

The first 64 lanes are a uniform hash used to test equality. The rest are a count sketch, so a small
edit changes few of them: each five-word shingle adds a pseudorandom +1 or -1 to one lane. The dot
product of two sketches estimates their shared shingles, including those in changed paragraphs.
"""

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from measurelake.llm import arrays
from measurelake.llm.tasks import make_text_udf
from measurelake.llm.texts import Texts, Words

_LANES, _UNIFORM_LANES = 256, 64
_LANE_DTYPE = np.dtype("<u2")
_UNIFORM_BYTES = _UNIFORM_LANES * _LANE_DTYPE.itemsize
_SIGNED_LANES = _LANES - _UNIFORM_LANES
_SHINGLE_WORDS = 5
_HASH_BATCH_SIZE = 2048

_REVISION_TYPE = pa.struct(
    {
        "fingerprint": pa.binary(),
        "edited_fingerprint": pa.binary(),
        "near_edited": pa.float64(),
        "near_other": pa.float64(),
    }
)


def fingerprint(text: Column | str) -> Column:
    """Compute a 512-byte, order-independent paragraph hash. Null and empty texts give zeros."""
    return make_text_udf(
        lambda texts: _packed(_compute_fingerprints(texts)), pa.binary()
    )(text)


def updated(
    stored: Column | str, deleted: Column | str, inserted: Column | str
) -> Column:
    """Incrementally update a stored fingerprint with deleted and inserted paragraphs.

    The rest of the text isn't needed. A null in any of the three arguments means no paragraphs.
    """

    def apply_delta(fingerprints: Texts, old: Texts, new: Texts) -> pa.Array:
        return _packed(
            _unpack_fingerprints(fingerprints) + _fingerprint_delta(old, new)
        )

    return make_text_udf(apply_delta, pa.binary())(stored, deleted, inserted)


def estimate_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity of two texts' shingles from their fingerprints.

    The result is between 0 and 1, and is 1 for equal fingerprints, including those of empty texts.
    The error is about 0.04, and larger for a text in which one paragraph occurs thousands of times.
    """

    def compare(left_batch: Texts, right_batch: Texts) -> pa.Array:
        return pa.array(
            _tanimoto_similarity(
                _unpack_fingerprints(left_batch), _unpack_fingerprints(right_batch)
            )
        )

    return make_text_udf(compare, pa.float64())(left, right)


def with_revision(df: DataFrame, edited_col: str, other_col: str) -> DataFrame:
    """Add a ``revision`` struct column comparing ``text`` with an edited version and another text.

    ``edited_fingerprint`` is derived from ``fingerprint`` by hashing only the changed paragraphs.
    ``near_edited`` and ``near_other`` are scores as in :func:`estimate_similarity`. Rows are
    processed independently, so duplicates are kept and there is no shuffle. Null texts are treated
    as empty, and an existing ``revision`` column is replaced.
    """

    def compute_revision(
        texts: Texts, edited_texts: Texts, other_texts: Texts
    ) -> pa.Array:
        before = _compute_fingerprints(texts)
        after = before + _fingerprint_delta(texts, edited_texts)
        return arrays.make_struct_array(
            fingerprint=_packed(before),
            edited_fingerprint=_packed(after),
            near_edited=_tanimoto_similarity(before, after),
            near_other=_tanimoto_similarity(before, _compute_fingerprints(other_texts)),
        )

    return df.withColumn(
        "revision",
        make_text_udf(compute_revision, _REVISION_TYPE)("text", edited_col, other_col),
    )


def _count_paragraphs(texts: Texts) -> Iterator[Counter]:
    return (Counter(text.as_py().split(b"\n")) for text in texts.to_arrow())


def _compute_fingerprints(texts: Texts) -> np.ndarray:
    return _sum_vectors(_count_paragraphs(texts), len(texts))


def _fingerprint_delta(old: Texts, new: Texts) -> np.ndarray:
    def subtract_counts(deleted: Counter, inserted: Counter) -> Counter:
        inserted.subtract(deleted)
        return inserted

    return _sum_vectors(
        map(subtract_counts, _count_paragraphs(old), _count_paragraphs(new)), len(old)
    )


def _sum_vectors(multisets: Iterable[Counter], n_rows: int) -> np.ndarray:
    """Sum the paragraph vectors of each multiset. Paragraph counts may be negative."""
    sums = np.zeros((n_rows, _LANES), _LANE_DTYPE)
    entries = (
        (row, paragraph, count)
        for row, multiset in enumerate(multisets)
        for paragraph, count in multiset.items()
        if paragraph and count
    )
    while batch := list(islice(entries, _HASH_BATCH_SIZE)):
        rows, paragraphs, counts = zip(*batch)
        rows = np.array(rows)
        weighted_vectors = (
            _paragraph_vectors(paragraphs)
            * np.array(counts).astype(_LANE_DTYPE)[:, None]
        )
        row_starts = np.flatnonzero(arrays.run_starts(rows))
        sums[rows[row_starts]] += np.add.reduceat(
            weighted_vectors, row_starts, dtype=_LANE_DTYPE
        )
    return sums


def _paragraph_vectors(paragraphs: tuple[bytes, ...]) -> np.ndarray:
    digests = b"".join(
        hashlib.shake_128(paragraph).digest(_UNIFORM_BYTES) for paragraph in paragraphs
    )
    uniform_lanes = np.frombuffer(digests, _LANE_DTYPE).reshape(-1, _UNIFORM_LANES)
    return np.hstack(
        [
            uniform_lanes,
            _count_sketch(Texts.of(pa.array(paragraphs, pa.large_binary()))),
        ]
    )


def _count_sketch(paragraphs: Texts) -> np.ndarray:
    """Build a count sketch of each paragraph's shingles, deduplicated so repeats can't dominate."""
    shingles, offsets = Words.of(paragraphs).shingles(_SHINGLE_WORDS)
    pairs = np.sort(
        arrays.parent_indices(np.diff(offsets)) << 32 | shingles.astype(np.uint32)
    )
    pairs = pairs[arrays.run_starts(pairs)]
    paragraph_ids = pairs >> 32
    shingle_hashes = pairs.astype(np.uint32)
    lanes = np.zeros(len(paragraphs) * _SIGNED_LANES, _LANE_DTYPE)
    signs = 2 * (shingle_hashes >> 31).astype(_LANE_DTYPE) - 1
    np.add.at(
        lanes, paragraph_ids * _SIGNED_LANES + shingle_hashes % _SIGNED_LANES, signs
    )
    return lanes.reshape(-1, _SIGNED_LANES)


def _tanimoto_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the Tanimoto coefficient of the signed lanes."""
    a, b = (
        sums[:, _UNIFORM_LANES:].astype(np.int16).astype(float)
        for sums in (left, right)
    )
    dot_product = (a * b).sum(axis=1)
    estimate = dot_product / np.maximum((a * a + b * b).sum(axis=1) - dot_product, 1)
    return np.where((left == right).all(axis=1), 1.0, estimate.clip(0, 1))


def _packed(sums: np.ndarray) -> pa.Array:
    offsets = np.arange(len(sums) + 1) * _LANES * _LANE_DTYPE.itemsize
    return Texts(sums.reshape(-1).view(np.uint8), offsets).to_arrow()


def _unpack_fingerprints(fingerprints: Texts) -> np.ndarray:
    sums = np.zeros((len(fingerprints), _LANES), _LANE_DTYPE)
    sums[fingerprints.sizes > 0] = np.frombuffer(
        fingerprints.data, _LANE_DTYPE
    ).reshape(-1, _LANES)
    return sums
