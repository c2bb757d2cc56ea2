"""Batch loads into the bronze and curated tables. No records are dropped as late in batch mode."""

from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from measurelake.functions.times import to_utc_date
from measurelake.functions.values import is_finite
from measurelake.model import CURATED_FIELDS
from measurelake.operators.arrivals import first_arrivals
from measurelake.operators.cleaning import clean_readings, clean_messages
from measurelake.operators.dedup import first_per_key, last_per_key
from measurelake.settings import (
    BRONZE_PARTITIONS,
    BronzeSettings,
    CuratedSettings,
    Settings,
)
from measurelake.sinks.bronze import append_bronze, read_bronze
from measurelake.sinks.curated import CuratedSink, CuratedTable, open_curated
from measurelake.sources.table_topic import stored_messages
from measurelake.sources.tables import load
from measurelake.sources.topics import open_topic
from measurelake.storage.workspace import Workspace


def load_batch(
    readings: DataFrame,
    deduplicate: Callable[[DataFrame], DataFrame],
    bronze_path: str,
    curated: CuratedSink,
    partition_by: Sequence[str] = BRONZE_PARTITIONS,
) -> int:
    """Upsert the first clean reading per key, append all readings to bronze, and return the key count.

    Each sink scans the input separately, which is cheaper than persisting it. Bronze is written
    last, so it contains everything in curated even if the input grows during the load, and a
    failed load is safe to retry.
    """
    readings = readings.withColumn("ingested_at", lit(datetime.now(UTC)))
    key_count = curated.upsert(deduplicate(readings))
    append_bronze(readings, bronze_path, partition_by)
    return key_count


def load_topic(spark: SparkSession, settings: Settings) -> int:
    """Load the topic from ``source.start_at`` to the latest offset and return the upserted key count.

    The streaming job's checkpoints are ignored, so existing keys are overwritten.
    """
    settings.check(streaming=False)
    readings = clean_messages(open_topic(spark, settings.source).read().drop("msg_key"))
    bronze = settings.bronze
    curated = open_curated(spark, settings.curated)
    return load_batch(
        readings, first_arrivals, bronze.path, curated, bronze.partition_by
    )


def topic_backfill(
    spark: SparkSession, data_dir: str, start_at: str = "earliest"
) -> DataFrame:
    """Replay stored messages from ``start_at`` into a copy of the curated table and return it."""
    path = Workspace(spark, "backfill").path
    curated = CuratedTable.import_from(
        load(spark, data_dir, "curated_readings"), path("curated")
    )
    source = stored_messages(data_dir, start_at)
    load_topic(
        spark,
        Settings(
            source, BronzeSettings(path("bronze")), CuratedSettings(path("curated"))
        ),
    )
    return curated.read_with_origin()


def history_batch_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load decoded history into copies of both tables and summarize them by day and pollutant."""
    path = Workspace(spark, "history").path
    append_bronze(load(spark, data_dir, "bronze_readings"), path("bronze"))
    curated = CuratedTable.import_from(
        load(spark, data_dir, "curated_readings"), path("curated")
    )
    history = clean_readings(
        load(spark, data_dir, "raw_measurements"), keep=["record_id"]
    )
    load_batch(
        history, partial(first_per_key, order="record_id"), path("bronze"), curated
    )

    group_cols = [to_utc_date("observed_at").alias("event_date"), "pollutant"]
    bronze = read_bronze(spark, path("bronze"))
    bronze_stats = bronze.groupBy(*group_cols).agg(count("*").alias("bronze_rows"))
    curated_stats = (
        curated.read()
        .groupBy(*group_cols)
        .agg(
            count("*").alias("curated_rows"),
            count_if(col("written") & col("id").isNull()).alias("inserted"),
            count_if(col("written") & col("id").isNotNull()).alias("updated"),
            F.sum(when(is_finite(), col("value"))).alias("value_sum"),
        )
    )
    summary = bronze_stats.join(curated_stats, ["event_date", "pollutant"], "full")
    return summary.fillna(0, ["bronze_rows", "curated_rows", "inserted", "updated"])


def upsert_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest pending update per key into a copy of the curated table and return it."""
    path = Workspace(spark, "upsert").path("curated")
    latest_updates = last_per_key(load(spark, data_dir, "curated_updates"), "update_id")
    curated = CuratedTable.import_from(load(spark, data_dir, "curated_readings"), path)
    curated.upsert(latest_updates)
    return curated.read().select("id", *CURATED_FIELDS)
