"""SentencePiece encoding and decoding, with one Viterbi pass over a trie of the distinct words.

Pieces never cross word boundaries, so each distinct word in a block is encoded once. Processing the
words in sorted order traverses their trie depth first, so the forward scores of a common prefix are
still on the stack when the next word needs them.

A unigram model scores a path by summing its piece scores. BPE scores are merge ranks, whose sum is
meaningless, so a transition is allowed only if running BPE on the text of the two pieces reproduces
them. Exactly one path remains, and it is the model's own encoding (Berglund and van der Merwe,
"Formalizing BPE Tokenization", 2023).
"""

import math
import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from sentencepiece import SentencePieceProcessor

from measurelake.llm import arrays, tables
from measurelake.llm.tasks import (
    BATCH_BYTES,
    INTS,
    iter_block_slices,
    configure_session,
    make_text_udf,
)
from measurelake.llm.texts import Texts

DEFAULT_MODEL = "piece_bpe_32k.model"

_WORD_BOUNDARY_MARKER = "▁"
_ENCODED_TYPE = pa.struct({"ids": INTS, "round_trips": pa.bool_()})
_PART_BYTES = 1024 * 1024
_UNKNOWN_PENALTY = 10.0
# Protobuf field numbers of the trainer spec and model type, and the supported model type values.
_TRAINER_FIELD = 2
_TYPE_FIELD = 3
_UNIGRAM = 1
_BPE = 2


def default_model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


def encode(docs_df: DataFrame, model_path: str) -> DataFrame:
    """Tokenize ``text`` and add the piece ``ids``, their count ``n_tokens``, and ``round_trips``.

    The ids match the SentencePiece library's, without BOS and EOS tokens. ``round_trips`` is true
    if they decode to the original text. It is false if normalization changes the text or a literal
    "▁" decodes to a space. Null and empty texts have no ids. All rows are kept, no shuffle is
    needed, and existing columns with these three names are replaced.
    """
    model = _broadcast_model(docs_df.sparkSession, model_path)
    encoded = make_text_udf(
        lambda texts: _load_tokenizer(model.value).encode_and_check(texts),
        _ENCODED_TYPE,
        BATCH_BYTES,
    )(make_valid_utf8("text"))
    return docs_df.withColumns(
        {
            "ids": encoded["ids"],
            "n_tokens": F.size(encoded["ids"]).cast("long"),
            "round_trips": encoded["round_trips"],
        }
    )


def decode(ids: Column | str, model_path: str) -> Column:
    """Decode an array of piece ids to text.

    Null arrays, null ids and control ids produce no text. Out-of-vocabulary ids are treated as the
    unknown piece, and invalid UTF-8 bytes become U+FFFD.
    """
    model = _broadcast_model(SparkSession.active(), model_path)

    def decode_to_bytes(column: pa.Array) -> pa.Array:
        return _load_tokenizer(model.value).decode(column)

    return make_valid_utf8(arrow_udf(decode_to_bytes, "binary")(ids).cast("string"))


def encoded_documents(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return the piece ids of every document and whether they decode to its original text."""
    encoded_df = encode(
        tables.load_texts(spark, data_dir), model_path or default_model_path()
    )
    return encoded_df.select("doc_id", "n_tokens", "ids", "round_trips")


def _broadcast_model(spark: SparkSession, path: str):
    """Validate and broadcast the model file, whose size is bounded by its vocabulary."""
    configure_session(spark)
    with open(path, "rb") as file:
        model = file.read()
    _load_tokenizer(model)
    return spark.sparkContext.broadcast(model)


@lru_cache(maxsize=2)
def _load_tokenizer(model: bytes) -> "_Pieces":
    return _Pieces(model)


class _Pieces:
    """A tokenizer that uses SentencePiece to load the model and normalize, but not to segment."""

    def __init__(self, model: bytes):
        self._library = processor = SentencePieceProcessor(model_proto=model)
        self._pieces = [processor.id_to_piece(i) for i in range(processor.vocab_size())]
        self._unknown = processor.unk_id()
        self._byte_ids = [i for i in range(len(self._pieces)) if processor.is_byte(i)]
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        self._ids = {
            p: i
            for i, p in enumerate(self._pieces)
            if not any(f(i) for f in special_checks)
        }
        self._scores = [processor.get_score(i) for i in range(len(self._pieces))]
        self._scores[self._unknown] = min(self._scores) - _UNKNOWN_PENALTY
        self._prefixes = {
            piece[:end] for piece in self._ids for end in range(len(piece) + 1)
        }
        self._may_follow = lru_cache(maxsize=1 << 18)(self._survives_merging)

        trainer_spec = dict(_iter_protobuf_fields(model)).get(_TRAINER_FIELD, b"")
        model_type = dict(_iter_protobuf_fields(trainer_spec)).get(
            _TYPE_FIELD, _UNIGRAM
        )
        self._is_bpe = model_type == _BPE
        if model_type not in (_UNIGRAM, _BPE) or any(
            _WORD_BOUNDARY_MARKER in p.lstrip(_WORD_BOUNDARY_MARKER) for p in self._ids
        ):
            raise ValueError(
                "need a unigram or BPE model whose pieces stay within one word"
            )
        self._splits_lines = bool(self._byte_ids) and not any(
            "\n" in p for p in self._ids
        )
        self._adds_space = processor.normalize("a").startswith(_WORD_BOUNDARY_MARKER)
        self._surfaces = pa.array(
            map(self._surface, range(len(self._pieces))), pa.binary()
        )

    def encode_and_check(self, texts: Texts) -> pa.Array:
        """Encode the texts and check whether each one round-trips.

        All texts share one trie, but they are split into words and reassembled in small chunks.
        """
        text_array = texts.to_arrow()
        chunks = [
            text_array[rows] for rows in iter_block_slices(text_array, _PART_BYTES)
        ]
        words, word_offsets = zip(*map(self._words, chunks))
        distinct_words = pa.concat_arrays(
            [chunk_words.dictionary for chunk_words in words]
        ).dictionary_encode()
        encodings = self._encodings(distinct_words.dictionary)
        word_indices = distinct_words.indices
        results = []
        for chunk, chunk_words, offsets in zip(chunks, words, word_offsets):
            ids_by_word = encodings.take(word_indices.take(chunk_words.indices))
            ids = arrays.lists(ids_by_word.offsets.take(offsets), ids_by_word.values)
            results.append(
                arrays.make_struct_array(
                    ids=ids, round_trips=pc.equal(self.decode(ids), chunk)
                )
            )
            word_indices = word_indices[len(chunk_words.dictionary) :]
        return pa.concat_arrays(results)

    def decode(self, ids: pa.Array) -> pa.Array:
        flat_ids = pc.list_flatten(ids)
        in_vocab = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._pieces))
        )
        unknown_id = pa.scalar(self._unknown, flat_ids.type)
        surfaces = self._surfaces.take(
            pc.if_else(in_vocab, flat_ids, unknown_id)
        ).fill_null(b"")
        texts = pc.binary_join(
            arrays.lists(arrays.sizes_to_offsets(arrays.sizes_of(ids)), surfaces), b""
        )
        if not self._adds_space:
            return texts
        stripped = pc.binary_replace_slice(texts, 0, 1, "")
        return pc.if_else(pc.starts_with(texts, " "), stripped, texts)

    def _surface(self, piece_id: int) -> bytes:
        piece = self._pieces[piece_id]
        if self._library.is_byte(piece_id):
            return bytes([int(piece[1:-1], 16)])
        text = (
            piece.replace(_WORD_BOUNDARY_MARKER, " ")
            if piece in self._ids
            else self._library.decode([piece_id])
        )
        return text.encode()

    def _words(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the normalized words, dictionary-encoded, and the word offsets of each text."""
        normalized = (self._library.normalize(text.as_py()) for text in texts)
        space_delimited = Texts.of(
            pa.array(
                (t.replace(_WORD_BOUNDARY_MARKER.encode(), b" ") for t in normalized),
                pa.binary(),
            )
        )
        starts = self._word_starts(space_delimited)
        words = (
            Texts(space_delimited.data, starts)
            .to_arrow(pa.string())
            .dictionary_encode()
        )
        return words, np.searchsorted(starts, space_delimited.offsets)

    def _encodings(self, words: pa.Array) -> pa.ListArray:
        sort_indices = pc.array_sort_indices(words).to_numpy()
        sorted_words = pc.replace_substring(
            words.take(sort_indices), " ", _WORD_BOUNDARY_MARKER
        )
        ids, offsets = array("i"), array("i", [0])
        for encoding in self._walk_trie(sorted_words.to_numpy(zero_copy_only=False)):
            ids.extend(encoding)
            offsets.append(len(ids))
        return arrays.lists(np.asarray(offsets), np.asarray(ids)).take(
            np.argsort(sort_indices)
        )

    def _word_starts(self, texts: Texts) -> np.ndarray:
        """Return the byte offset of each word, counting leading spaces as part of the word.

        Newlines are separate words if the model has byte fallback and no piece contains one.
        """
        is_space = texts.data == ord(" ")
        is_word_start = np.zeros(len(is_space) + 1, bool)
        is_word_start[1:-1] = is_space[1:] & ~is_space[:-1]
        is_word_start[texts.offsets] = True
        if self._splits_lines:
            newlines = np.flatnonzero(texts.data == ord("\n"))
            is_word_start[newlines] = is_word_start[newlines + 1] = True
        return np.flatnonzero(is_word_start)

    def _walk_trie(self, words: Iterable[str]) -> Iterator[list[int]]:
        """Encode sorted words, reusing the Viterbi state of common prefixes.

        ``stack[n]`` describes the best path through the first n characters: its score, its last
        piece, that piece's start, and the earliest position where an incomplete piece could start.
        """
        ids = self._ids
        prefixes = self._prefixes
        scores = self._scores
        stack = [(0.0, self._unknown, 0, 0)]
        prev_word = ""
        for word in words:
            prefix_len = 0
            for char, prev_char in zip(word, prev_word):
                if char != prev_char:
                    break
                prefix_len += 1
            del stack[prefix_len + 1 :]
            min_start = stack[-1][3]
            for end in range(prefix_len + 1, len(word) + 1):
                while word[min_start:end] not in prefixes:
                    min_start += 1
                best = (-math.inf,)
                if word[end - 1] not in ids:
                    best = (
                        stack[-1][0] + scores[self._unknown],
                        self._unknown,
                        end - 1,
                        min_start,
                    )
                for start in range(min_start, end):
                    if (piece_id := ids.get(word[start:end])) is None:
                        continue
                    if not self._is_bpe:
                        if (score := stack[start][0] + scores[piece_id]) > best[0]:
                            best = (score, piece_id, start, min_start)
                    elif self._may_follow(stack[start][1], piece_id):
                        best = (0.0, piece_id, start, min_start)
                        break
                stack.append(best)
            yield self._trace_back(word, stack)
            prev_word = word

    def _trace_back(self, word: str, stack: list[tuple]) -> list[int]:
        reversed_ids, end = [], len(word)
        while end:
            _, piece_id, start, _ = stack[end]
            if piece_id != self._unknown:
                reversed_ids.append(piece_id)
            elif self._byte_ids:
                reversed_ids.extend(
                    self._byte_ids[byte] for byte in word[start].encode()[::-1]
                )
            elif reversed_ids[-1:] != [piece_id]:
                reversed_ids.append(piece_id)
            end = start
        return reversed_ids[::-1]

    def _survives_merging(self, *piece_ids: int) -> bool:
        """Return whether running BPE on the concatenated text of two pieces reproduces them."""
        expected = [
            self._pieces[piece_id]
            for piece_id in piece_ids
            if piece_id != self._unknown
        ]
        symbols = list("".join(expected))
        while merges := [
            (-self._scores[self._ids[a + b]], pos)
            for pos, (a, b) in enumerate(pairwise(symbols))
            if a + b in self._ids
        ]:
            _, pos = min(merges)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        return symbols == expected


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field of a serialized protobuf message."""
    stream = iter(message)

    def read_varint(byte: int) -> int:
        return byte if byte < 128 else byte - 128 + 128 * read_varint(next(stream))

    for byte in stream:
        field_number, wire_type = divmod(read_varint(byte), 8)
        if wire_type == 0:
            yield field_number, read_varint(next(stream))
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint(next(stream))
            yield field_number, bytes(next(stream) for _ in range(size))
