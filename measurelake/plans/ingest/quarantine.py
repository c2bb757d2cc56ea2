"""Quarantine (dead-letter) storage for messages rejected during cleaning."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, when

from measurelake.model import RAW_FIELDS
from measurelake.operators.cleaning import normalize, rejection_reason
from measurelake.operators.decode import decode
from measurelake.operators.sizing import repartition_for_write
from measurelake.sources.tables import load_messages
from measurelake.storage.workspace import Workspace


def find_rejected_messages(messages: DataFrame) -> DataFrame:
    """Return the messages that fail cleaning, unchanged, with the first applicable ``reason``."""
    all_fields_null = reduce(and_, (col(name).isNull() for name in RAW_FIELDS))
    raw = decode(messages, messages.columns).withColumn("undecodable", all_fields_null)
    readings = normalize(raw, [*messages.columns, "undecodable"])
    reason = when(col("undecodable"), "undecodable").otherwise(rejection_reason())
    return readings.select(*messages.columns, reason.alias("reason")).dropna(
        subset="reason"
    )


def quarantine(messages: DataFrame, path: str) -> DataFrame:
    """Append rejected messages to ``path``, partitioned by reason, and return the full table.

    The rows keep the message schema, so any ingest job can replay them once a rule is fixed.
    """
    rejected = find_rejected_messages(messages)
    repartition_for_write(rejected, "reason").write.parquet(
        path, mode="append", partitionBy="reason"
    )
    return messages.sparkSession.read.schema(rejected.schema).parquet(path)


def quarantine_rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected messages and list each with its rejection reason and payload size."""
    path = Workspace(spark, "quarantine").path("rejected")
    quarantined = quarantine(load_messages(spark, data_dir), path)
    payload_bytes = octet_length("payload").cast("long").alias("payload_bytes")
    return quarantined.select("msg_offset", "broker_ts", "reason", payload_bytes)
