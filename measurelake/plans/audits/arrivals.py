"""Approximate daily ingestion metrics for the bronze table, computed with sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
    zeroifnull,
)

from measurelake.functions.times import SECONDS_PER_HOUR, seconds_between, to_utc_date
from measurelake.model import READING_KEY
from measurelake.sources.tables import load
from measurelake.storage.workspace import Workspace

DELAY_PERCENTILES = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}

# The rank error of a percentile is at most the row count divided by this.
_PERCENTILE_ACCURACY = 5_000

# 2 ** 14 hashes: 128 KB for each sketch and a standard error of 0.8%.
_SKETCH_BITS = 14
_DISTINCT_COUNT_COLUMNS = {"keys": READING_KEY, "stations": ["station_id"]}


def compute_arrival_delays(bronze: DataFrame) -> DataFrame:
    """Compute observation-to-ingestion delay percentiles in seconds, per ingest date and source."""
    delay = seconds_between("observed_at", "ingested_at")
    probabilities = list(DELAY_PERCENTILES.values())
    percentiles = percentile_approx(delay, probabilities, _PERCENTILE_ACCURACY)
    return bronze.groupBy(
        to_utc_date("ingested_at").alias("ingest_date"), "source"
    ).agg(
        count("*").alias("row_count"),
        count_if(delay > 2 * SECONDS_PER_HOUR).alias("over_two_hours"),
        *(
            percentiles[index].alias(name)
            for index, name in enumerate(DELAY_PERCENTILES)
        ),
    )


def build_daily_sketches(bronze: DataFrame) -> DataFrame:
    """Return the row count and sketches of the distinct keys and stations per ingest date.

    A theta sketch keeps the smallest hashes, so neither duplicates nor row order affect it.
    """
    return bronze.groupBy(to_utc_date("ingested_at").alias("ingest_date")).agg(
        count("*").alias("row_count"),
        *(
            theta_sketch_agg(xxhash64(*columns), _SKETCH_BITS).alias(name)
            for name, columns in _DISTINCT_COUNT_COLUMNS.items()
        ),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Return daily estimates from :func:`build_daily_sketches`, plus a total row with a null date."""
    total = sketches.agg(
        lit(None).alias("ingest_date"),
        zeroifnull(F.sum("row_count")).alias("row_count"),
        *(
            theta_union_agg(name, _SKETCH_BITS).alias(name)
            for name in _DISTINCT_COUNT_COLUMNS
        ),
    )
    estimates = [
        theta_sketch_estimate(name).alias(f"approx_{name}")
        for name in _DISTINCT_COUNT_COLUMNS
    ]
    return sketches.unionByName(total).select("ingest_date", "row_count", *estimates)


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each provider's arrival delay, to help tune the watermark."""
    return compute_arrival_delays(load(spark, data_dir, "bronze_readings"))


def approx_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct readings and stations in bronze from compact, persisted daily sketches."""
    sketches = build_daily_sketches(load(spark, data_dir, "bronze_readings"))
    return estimate_distinct_counts(
        Workspace(spark, "sketches").store("daily", sketches)
    )
