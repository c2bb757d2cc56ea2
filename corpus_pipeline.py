"""Corpus pipeline from raw documents to token ids.

The stages filter, deduplicate, decontaminate, redact and tokenize. Each takes
``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the corpus tables. All but
the last preserve the document schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from measurelake.llm import (
    decontamination,
    jaccard_join,
    pieces,
    secret_scan,
    tables,
    toxicity,
)
from measurelake.storage.workspace import Workspace


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Documents with null or empty text are kept."""
    model = toxicity.ToxicityModel.fit(docs, toxicity.training_labels(spark, sf_dir))
    return toxicity.drop_toxic(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per group of exact or near duplicates. Blank texts form one group."""
    return jaccard_join.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose overlap with benchmark passages reaches 5% of their words."""
    return decontamination.drop_contaminated(
        docs, tables.load(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars``. Null texts stay null."""
    model = secret_scan.SecretModel.fit(secret_scan.labelled_samples(docs))
    redacted = secret_scan.redact_secrets(docs, model)
    return redacted.withColumn("n_chars", length("text").cast("long"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text with SentencePiece token ids and flag whether they round-trip."""
    return pieces.encode(docs, pieces.default_model_path()).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents.

    Each intermediate result is materialized as Parquet and deleted once the next stage finishes.
    """
    workspace = Workspace(spark, "corpus")
    docs = tables.load(spark, sf_dir, "documents")
    previous_name = None
    for name, stage in STAGES:
        docs = workspace.store(name, stage(spark, docs, sf_dir))
        if previous_name:
            workspace.remove(previous_name)
        previous_name = name
    return docs
