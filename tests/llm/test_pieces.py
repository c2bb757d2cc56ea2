import random
import struct

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from measurelake.llm.pieces import decode, default_model_path, encode, encoded_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    create_df,
    get_physical_plan,
    generate_text,
    read_stored_texts,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=default_model_path())


def build_unigram_model(scores: dict[str, float]) -> bytes:
    """Serialize a SentencePiece model with the given pieces, ``<unk>`` and default settings."""

    def serialize_piece(text: str, score: float, piece_type: int) -> bytes:
        text_bytes = text.encode()
        body = b"\x0a%c%s\x15%s\x18%c" % (
            len(text_bytes),
            text_bytes,
            struct.pack("<f", score),
            piece_type,
        )
        return b"\x0a%c%s" % (len(body), body)

    return serialize_piece("<unk>", 0, 2) + b"".join(
        serialize_piece(text, score, 1) for text, score in scores.items()
    )


def test_edge_case_texts_match_sentencepiece_and_round_trip(spark, library):
    rng = random.Random(0)
    parts = [
        "the",
        "in",
        "er",
        "ing",
        " ",
        "  ",
        "\n",
        "\t",
        "1",
        ".",
        "==",
        "é",
        "𝔘",
        "<s>",
        "梦",
    ]
    texts = ["".join(rng.choices(parts, k=30)) for _ in range(400)]
    texts += [
        *EDGE_CASE_TEXTS,
        generate_text(0, 50_000),
        "<0x41>",
        *(" " * n + "x" for n in range(40)),
        "one",
    ]
    docs_df = with_clashing_columns(documents(spark, [(None, text) for text in texts]))
    encoded_df = encode(docs_df, default_model_path())
    assert (
        "Exchange" not in get_physical_plan(encoded_df)
        and get_physical_plan(encoded_df).count("by_blocks(") == 1
    )
    results = encoded_df.select(
        "*", decode("ids", default_model_path()).alias("back")
    ).collect()
    assert [row.ids for row in results] == [
        library.encode(text or "") for text in texts
    ]
    assert [row.back for row in results] == [text or "" for text in texts]
    assert all(row.round_trips and row.n_tokens == len(row.ids) for row in results)


def test_literal_word_boundary_marker_is_flagged_as_lossy(spark, library):
    row = encode(documents(spark, {1: "a▁b"}), default_model_path()).first()
    assert row.ids == library.encode("a▁b") and not row.round_trips


def test_unigram_model_selects_highest_scoring_segmentation(spark, tmp_path):
    rng = random.Random(1)
    path = tmp_path / "unigram.model"
    stems = sorted(
        {"".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(60)}
    )
    pieces = ["▁", *stems, *(f"▁{stem}" for stem in stems[::2])]
    path.write_bytes(
        build_unigram_model({piece: -rng.randrange(100, 900) / 64 for piece in pieces})
    )
    texts = ["".join(rng.choices("aabbcc z\n", k=25)) for _ in range(300)]
    results = encode(documents(spark, [*enumerate(texts)]), str(path)).collect()
    assert [row.ids for row in results] == SentencePieceProcessor(
        model_file=str(path)
    ).encode(texts)


def test_decode_handles_null_special_and_invalid_ids(spark, library):
    hello_ids = library.encode("hello")
    inputs = [
        None,
        [],
        [1, *hello_ids, None, 2],
        [*hello_ids, -1, 99_999],
        [library.piece_to_id("<0xC3>")],
    ]
    ids_df = create_df(
        spark, [(token_ids,) for token_ids in inputs], ids=pa.list_(pa.int64())
    )
    decoded = [
        row[0] for row in ids_df.select(decode("ids", default_model_path())).collect()
    ]
    assert decoded == ["", "", "hello", "hello ⁇  ⁇ ", "�"]


def test_handles_empty_input(spark):
    assert encode(documents(spark, []), default_model_path()).collect() == []


def test_query_matches_sentencepiece(spark, tables, library):
    results = collect_by_id(encoded_documents(spark, tables))
    expected = {
        i: library.encode(text or "") for i, text in read_stored_texts(tables).items()
    }
    assert {doc_id: row["ids"] for doc_id, row in results.items()} == expected
    assert all(row["round_trips"] for row in results.values())
