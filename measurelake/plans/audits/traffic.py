"""Audit message volume, top senders and the ingestion funnel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    countDistinct,
    count_if,
    explode,
    inline,
    lit,
    median,
    min_by,
    octet_length,
    sequence,
    struct,
    when,
)

from measurelake.functions.times import (
    HOURS_PER_DAY,
    to_epoch_hour,
    epoch_hour_to_timestamp,
    to_utc_date,
)
from measurelake.model import READING_KEY
from measurelake.operators.cleaning import is_complete, is_valid, normalize
from measurelake.operators.decode import decode
from measurelake.sources.tables import load, load_messages
from measurelake.storage.workspace import checkpoint_reliably

LOW_SHARE, BURST_SHARE = 0.5, 1.5

_STAGES = ["messages", "complete_rows", "clean_rows"]


def compute_ingest_funnel(messages: DataFrame) -> DataFrame:
    """Count total, complete, clean and deduplicated messages per delivery and source."""
    envelope_cols = ["msg_offset", "broker_ts"]
    decoded = normalize(decode(messages, envelope_cols), envelope_cols).select(
        struct(to_utc_date("broker_ts").alias("delivery"), "source").alias("origin"),
        *READING_KEY,
        is_complete().alias("complete"),
        when(is_valid(), col("msg_offset")).alias("clean_offset"),
    )
    # Use grouping sets to count by origin and find the origin of each key's first arrival in one pass.
    aggregated = decoded.groupingSets(
        [["origin"], READING_KEY], "origin", *READING_KEY
    ).agg(
        F.count("*").alias("messages"),
        count_if("complete").alias("complete_rows"),
        F.count("clean_offset").alias("clean_rows"),
        min_by("origin", "clean_offset").alias("first_origin"),
    )
    is_origin_total = col("origin").isNotNull()
    return (
        aggregated.filter(is_origin_total | (col("clean_rows") > 0))
        .groupBy(coalesce("origin", "first_origin").alias("credited"))
        .agg(
            *(
                F.sum(when(is_origin_total, col(stage))).alias(stage)
                for stage in _STAGES
            ),
            count_if(~is_origin_total).alias("first_arrivals"),
        )
        .select("credited.*", *_STAGES, "first_arrivals")
    )


def compute_hourly_volume(messages: DataFrame) -> DataFrame:
    """Classify every hour from the first message to the last against the trailing 24-hour median."""
    active_hours = checkpoint_reliably(
        messages.groupBy(to_epoch_hour("broker_ts").alias("hour")).agg(
            F.count("*").alias("messages"),
            F.sum(octet_length("payload")).alias("payload_bytes"),
            countDistinct("msg_key").alias("senders"),
        )
    )
    start_hour, end_hour = (
        active_hours.agg(F.min("hour"), F.max("hour") + 1).fillna(0).first()
    )
    hour_spine = messages.sparkSession.range(start_hour, end_hour).toDF("hour")
    hourly = hour_spine.join(active_hours, "hour", "left").fillna(0)

    following_hours = sequence(col("hour") + 1, col("hour") + HOURS_PER_DAY)
    baseline = (
        hourly.select(explode(following_hours).alias("hour"), "messages")
        .groupBy("hour")
        .agg(median("messages").alias("usual_messages"))
    )
    count = col("messages")
    baseline_count = col("usual_messages")
    status = (
        when(count == 0, "silent")
        .when(count < LOW_SHARE * baseline_count, "low")
        .when(count > BURST_SHARE * baseline_count, "burst")
        .otherwise("normal")
    )
    classified = hourly.join(baseline, "hour", "left").withColumn("status", status)
    return classified.select(
        epoch_hour_to_timestamp(col("hour")).alias("hour_start"), "*"
    ).drop("hour")


def find_heavy_hitters(messages: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return all keys with at least ``min_share`` of keyed messages, and none with under half that.

    Each task keeps a fixed-size frequent-items sketch, so memory use is independent of key cardinality.
    The sketch's error is at most 3.5 divided by its size, here ``min_share / 20``.
    """
    k = round(2 / min_share)
    max_items_tracked = round(70 / min_share)
    top_k = call_function(
        "approx_top_k", col("msg_key"), lit(k), lit(max_items_tracked)
    )
    summary = messages.dropna(subset="msg_key").agg(
        top_k.alias("top"), F.count("*").alias("keyed_messages")
    )
    senders = summary.select(
        inline("top").alias("msg_key", "approx_messages"), "keyed_messages"
    )
    return senders.filter(
        col("approx_messages") >= 0.75 * min_share * col("keyed_messages")
    )


def ingest_funnel_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many messages pass each ingestion stage, per provider and day."""
    return compute_ingest_funnel(load_messages(spark, data_dir))


def poll_volume_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the hours in which polling returned no messages, unusually few, or a burst."""
    return compute_hourly_volume(load(spark, data_dir, "topic_messages"))


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the senders that account for a large share of the topic's messages."""
    return find_heavy_hitters(load(spark, data_dir, "topic_messages"))
