"""End-to-end tests for the corpus pipeline. The insults and the password are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from measurelake.llm.pieces import default_model_path
from tests.llm.corpus import CLASHING_NAMES, generate_text, perturb_text

BENCHMARK_ITEM = generate_text(7000, 40)


def write_corpus(data_dir, rows: list[tuple], labels: list[tuple]) -> str:
    def write_table(name: str, records: list[tuple], **columns: pa.DataType) -> None:
        table = pa.Table.from_pylist(
            [dict(zip(columns, r)) for r in records], pa.schema(columns)
        )
        pq.write_table(table, data_dir / f"{name}.parquet")

    long_type, string_type = pa.int64(), pa.string()
    extra_cols = dict.fromkeys(CLASHING_NAMES, string_type)
    write_table(
        "documents",
        rows,
        doc_id=long_type,
        text=string_type,
        lang=string_type,
        source=string_type,
        n_chars=long_type,
        **extra_cols,
    )
    write_table("labels", labels, doc_id=long_type, toxic=pa.int32())
    write_table("benchmark", [(1, BENCHMARK_ITEM)], item_id=long_type, text=string_type)
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean = {i: generate_text(i, 80) for i in range(100)} | {
        100: None,
        101: generate_text(101, 30_000),
    }
    toxic = {
        200 + i: f"{generate_text(200 + i, 60)} you stupid, vile idiot"
        for i in range(20)
    }
    dropped = {
        300: clean[1],
        301: perturb_text(clean[2], 80),
        302: f"{BENCHMARK_ITEM} {generate_text(302, 50)}",
        303: "",
    }
    rows = [*(clean | toxic | dropped).items(), (3, clean[3]), (None, "no id")]
    rows.append((400, "log in with password: tr0ub4dor today"))
    labels = [(i, int(i in toxic)) for i in [*clean, *toxic][::2]]
    actual = corpus_pipeline.run(spark, write_corpus(tmp_path, rows, labels)).collect()
    tokenizer = SentencePieceProcessor(model_file=default_model_path())
    expected = clean | {
        100: "",
        None: "no id",
        400: "log in with password: [SECRET] today",
    }
    assert len(actual) == len(expected)
    assert {row.doc_id: tokenizer.decode(row.ids) for row in actual} == expected
    assert all((row.n_chars or 0) == len(expected[row.doc_id]) for row in actual)


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).isEmpty()
