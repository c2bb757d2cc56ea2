"""Individual ingestion steps, each run against a stored table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from measurelake.functions.times import parse_timestamp, to_utc_date
from measurelake.model import CLEAN_FIELDS, CURATED_FIELDS
from measurelake.operators.cleaning import (
    clean_readings,
    clean_messages,
    normalize,
    rejection_reason,
)
from measurelake.operators.decode import decode
from measurelake.operators.dedup import first_per_key
from measurelake.sources.tables import load, load_messages


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message into the eleven raw fields; malformed payloads yield nulls, not errors."""
    return decode(load_messages(spark, data_dir), keep=["msg_offset"])


def parse_observed_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw timestamp string into a timestamp and UTC date, or nulls if it is invalid."""
    raw = load(spark, data_dir, "raw_measurements")
    parsed = raw.select("record_id", parse_timestamp("timestamp").alias("observed_at"))
    return parsed.withColumn("event_date", to_utc_date("observed_at"))


def normalize_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize every raw reading and add its rejection reason, if any, as a dry run of cleaning."""
    normalized = normalize(
        load(spark, data_dir, "raw_measurements"), keep=["record_id"]
    )
    return normalized.drop("ingested_at").withColumn("rejected_for", rejection_reason())


def clean_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid raw readings, normalized and stamped with the processing time."""
    return clean_readings(load(spark, data_dir, "raw_measurements"), keep=["record_id"])


def clean_text_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid readings from an export that stores numeric fields as strings."""
    return clean_readings(load(spark, data_dir, "text_measurements"), keep=["line_id"])


def dedup_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first clean reading per station, pollutant and time, with its occurrence count."""
    deduplicated = first_per_key(
        clean_measurements(spark, data_dir), "record_id", copies=count("*")
    )
    return deduplicated.select(*CLEAN_FIELDS, "record_id", "copies")


def curate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert messages to curated rows, keeping the first per key, without writing them."""
    deduplicated = first_per_key(
        clean_messages(load_messages(spark, data_dir)), "msg_offset"
    )
    return deduplicated.select(*CURATED_FIELDS)
