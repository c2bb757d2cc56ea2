"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "\x00 nul \x00",
    "é" * 40,
    "﻿🙂 世界 " * 30,
    "a" * 3000,
]

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_NAMES = (
    "shard bucket group part range digest tokens size row overlap spans toxic votes features "
    "text_key set_id original content system start end a.b"
).split()


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    syllables = "ka lo mi ne su ra té vo zü pe".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def perturb_text(text: str, interval: int, seed: int = 0) -> str:
    """Return the text with one in every ``interval`` words replaced."""
    words = text.split(" ")
    return " ".join(
        f"x{seed}" if (i + seed) % interval == 0 else w for i, w in enumerate(words, 1)
    )


def create_df(
    spark: SparkSession, rows: list[tuple], **columns: pa.DataType
) -> DataFrame:
    records = [dict(zip(columns, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(columns))
    ).coalesce(3)


def documents(spark: SparkSession, rows: list[tuple] | dict) -> DataFrame:
    pairs = list(rows.items()) if isinstance(rows, dict) else rows
    return create_df(spark, pairs, doc_id=pa.int64(), text=pa.string())


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CLASHING_NAMES))


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict:
    records = df.toArrow().to_pylist()
    records_by_id = {record[id_col]: record for record in records}
    assert len(records_by_id) == len(records)
    return records_by_id


def read_stored_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def read_stored_texts(data_dir: str) -> dict[int, str | None]:
    return {
        row["doc_id"]: row["text"] for row in read_stored_rows(data_dir, "documents")
    }


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return the final adaptive plan, in which identical exchanges are reused."""
    df.collect()
    return get_physical_plan(df).partition("== Initial Plan ==")[0]


def uses_python_udf(df: DataFrame) -> bool:
    return any(
        keyword in get_physical_plan(df) for keyword in ("Python", "Pandas", "Arrow")
    )
