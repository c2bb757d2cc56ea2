"""Detect readings that are duplicated across topic partitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by

from measurelake.model import READING_KEY, PARTITION_COLUMN
from measurelake.operators.arrivals import cross_partition_order
from measurelake.operators.cleaning import clean_messages
from measurelake.operators.dedup import first_per_key
from measurelake.sources.tables import load_messages

_DEDUP_KEY = ["topic_epoch", *READING_KEY]


def find_cross_partition_duplicates(readings: DataFrame) -> DataFrame:
    """Return counts and the first message for each epoch and key found on multiple partitions.

    The first message is the earliest of the lowest-offset messages of each partition, with ties
    broken by lowest partition number. ``conflicting`` flags duplicates whose values differ.
    """
    first_per_partition = readings.groupBy(*_DEDUP_KEY, PARTITION_COLUMN).agg(
        F.min("msg_offset").alias("first_offset"),
        min_by("value", "msg_offset").alias("first_value"),
        min_by("broker_ts", "msg_offset").alias("broker_ts"),
        count("*").alias("copies"),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
    )
    first_messages = first_per_key(
        first_per_partition,
        cross_partition_order(),
        _DEDUP_KEY,
        partitions=count("*"),
        messages=F.sum("copies"),
        conflicting=F.min("least") != F.max("greatest"),
    )
    return first_messages.filter(col("partitions") > 1).select(
        *_DEDUP_KEY,
        "partitions",
        "messages",
        "conflicting",
        col(PARTITION_COLUMN).alias("first_partition"),
        "first_offset",
        "first_value",
    )


def cross_partition_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicates that can't be ordered by offset, and determine which arrived first."""
    messages = load_messages(spark, data_dir, "recreated_topic_messages")
    return find_cross_partition_duplicates(clean_messages(messages))
