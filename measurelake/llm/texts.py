"""In-memory representations of a block of texts within a task: bytes, words and word shingles."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from measurelake.llm import arrays
from measurelake.llm.word_hashes import hash_ranges


def _build_translation_table(is_word_byte) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps word separators to zero."""
    return bytes(
        byte if is_word_byte(bytes([byte])) else 0 for byte in range(256)
    ).lower()


NON_WHITESPACE_TABLE = _build_translation_table(lambda byte: not byte.isspace())
ALPHANUMERIC_TABLE = _build_translation_table(
    lambda byte: byte.isalnum() or not byte.isascii()
)


@dataclass(frozen=True)
class Texts:
    """A block of UTF-8 texts in one contiguous buffer.

    Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``. Nulls are treated as empty.
    """

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self, data_type: pa.DataType = pa.binary()) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(data_type, len(self), buffers)

    def excerpts(self, starts: np.ndarray, sizes: np.ndarray) -> "Texts":
        """Return a new block with one text for each range of ``data``."""
        return Texts(
            self.data[arrays.concat_ranges(starts, sizes)],
            arrays.sizes_to_offsets(sizes),
        )

    def without(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        """Return the texts with the given ranges of ``data`` removed.

        Ranges must be sorted and disjoint, and each must lie within one text.
        """
        bounds = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(self.data)]]
        )
        keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
        removed_before = arrays.sizes_to_offsets(ends - starts)[
            np.searchsorted(starts, self.offsets)
        ]
        return Texts(self.data[keep_mask], self.offsets - removed_before)


@dataclass(frozen=True)
class Words:
    """A tokenized block, with A-Z lowercased. Text ``i`` has words ``offsets[i]:offsets[i + 1]``.

    ``starts`` and ``ends`` are byte positions in the block. ``ids`` index into ``vocabulary``,
    which is built lazily.
    """

    folded: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: Texts, translation_table: bytes = NON_WHITESPACE_TABLE
    ) -> "Words":
        folded = texts.data.tobytes().translate(translation_table)
        is_word_byte = np.frombuffer(folded, np.uint8) != 0
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[texts.offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return cls(folded, starts, ends, np.searchsorted(starts, texts.offsets))

    @cached_property
    def _coded(self) -> pa.DictionaryArray:
        bounds = np.append(0, np.column_stack([self.starts, self.ends]))
        with_separators = Texts(np.frombuffer(self.folded, np.uint8), bounds).to_arrow()
        return with_separators.take(
            np.arange(1, len(with_separators), 2)
        ).dictionary_encode()

    @property
    def ids(self) -> np.ndarray:
        return self._coded.indices.to_numpy()

    @property
    def vocabulary(self) -> pa.BinaryArray:
        return self._coded.dictionary

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def shingles(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return 64-bit hashes of all ``length``-word shingles, and each text's offsets into them.

        A non-empty text with fewer than ``length`` words yields a single shingle.
        """
        hashes = hash_ranges(self.folded, self.starts, self.ends)
        counts = self.counts
        padded_starts = self.offsets[:-1] + length * np.arange(len(counts))
        padded = np.zeros(len(self.starts) + length * (len(counts) + 1), np.uint64)
        padded[arrays.concat_ranges(padded_starts, counts)] = hashes
        total = np.zeros(len(padded) - length, np.uint64)
        for position, multiplier in enumerate(arrays.odd_multipliers(length)):
            total += padded[position : position - length] * multiplier
        sizes = np.maximum(counts - length + 1, counts > 0)
        return arrays.splitmix64(
            total[arrays.concat_ranges(padded_starts, sizes)]
        ), arrays.sizes_to_offsets(sizes)

    def shingles_at(
        self, rows: np.ndarray, starts: np.ndarray, sizes: np.ndarray, length: int
    ) -> np.ndarray:
        """Return the concatenated hashes of the given shingle ranges, hashing only their words."""
        counts = np.where(sizes > 0, sizes + length - 1, 0)
        word_idx = arrays.concat_ranges(self.offsets[rows] + starts, counts)
        selected = Words(
            self.folded,
            self.starts[word_idx],
            self.ends[word_idx],
            arrays.sizes_to_offsets(counts),
        )
        return selected.shingles(length)[0]
