"""Time series gap detection and interpolation of short gaps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lead, lit, sequence, when

from measurelake.functions.times import add_minutes, epoch_hour_to_timestamp
from measurelake.model import SERIES_KEY
from measurelake.operators.resampling import hourly_means, hourly_series_window
from measurelake.sources.tables import load


def find_gaps(readings: DataFrame) -> DataFrame:
    """Find gaps of more than an hour between consecutive finite readings in each series."""
    # A gap can't fit within one clock hour, so only each hour's first and last timestamps matter.
    hourly = hourly_means(
        readings, first=F.min("observed_at"), last=F.max("observed_at")
    )
    intervals = hourly.select(
        *SERIES_KEY,
        col("last").alias("gap_start"),
        lead("first").over(hourly_series_window()).alias("gap_end"),
        (lead("hour").over(hourly_series_window()) - col("hour") - 1).alias(
            "missing_hours"
        ),
    )
    return intervals.filter(col("gap_end") > add_minutes("gap_start", 60))


def fill_gaps(readings: DataFrame, max_missing_hours: int = 3) -> DataFrame:
    """Compute hourly means per series, linearly interpolating gaps up to ``max_missing_hours``."""
    hourly = hourly_means(readings).withColumns(
        {
            "span": lead("hour").over(hourly_series_window()) - col("hour"),
            "rise": lead("hourly_mean").over(hourly_series_window())
            - col("hourly_mean"),
        }
    )
    hours_to_fill = when(
        col("span") <= max_missing_hours + 1, col("span") - 1
    ).otherwise(0)
    exploded = hourly.withColumn("step", explode(sequence(lit(0), hours_to_fill)))
    is_interpolated = col("step") > 0
    delta = when(is_interpolated, col("rise") * col("step") / col("span")).otherwise(0)
    return exploded.select(
        *SERIES_KEY,
        epoch_hour_to_timestamp(col("hour") + col("step")).alias("hour_start"),
        (col("hourly_mean") + delta).alias("value"),
        when(is_interpolated, 0).otherwise(col("readings")).alias("readings"),
        is_interpolated.alias("interpolated"),
    )


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gaps in each series to identify outages and plan backfills."""
    return find_gaps(load(spark, data_dir, "curated_readings"))


def hourly_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample every series to hourly means and interpolate gaps of up to three hours."""
    return fill_gaps(load(spark, data_dir, "curated_readings"))
