"""Loaders for the corpus tables, each a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from measurelake.operators.sizing import ensure_parallelism
from measurelake.sources.tables import get_table_path


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(get_table_path(data_dir, table))


def load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the documents' ``doc_id`` and ``text``, with enough partitions for CPU-bound work."""
    return ensure_parallelism(
        load(spark, data_dir, "documents").select("doc_id", "text"), "doc_id"
    )
