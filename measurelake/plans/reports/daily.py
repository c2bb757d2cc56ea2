"""Daily statistics for each series."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    row_number,
    struct,
    timestamp_micros,
    unix_micros,
)

from measurelake.functions.times import epoch_hour_to_date
from measurelake.functions.values import is_comparable
from measurelake.model import SERIES_KEY
from measurelake.operators.resampling import (
    MIN_HOURS_PER_DAY,
    compute_daily_means,
    hourly_means,
    hourly_series_window,
)
from measurelake.sources.tables import load


def summarize_days(readings: DataFrame) -> DataFrame:
    """Compute min, max, coverage and mean per series and day, weighting each hour equally."""
    peak_sort_key = struct("value", (-unix_micros("observed_at")).alias("earliness"))
    hourly = hourly_means(readings, low=F.min("value"), peak=F.max(peak_sort_key))
    peak = F.max("peak")
    return hourly.groupBy(
        *SERIES_KEY, epoch_hour_to_date(col("hour")).alias("event_date")
    ).agg(
        F.sum("readings").alias("readings"),
        F.min("low").alias("min_value"),
        peak["value"].alias("max_value"),
        count("*").cast("int").alias("hours_covered"),
        avg("hourly_mean").alias("mean_value"),
        timestamp_micros(-peak["earliness"]).alias("peak_at"),
        (count("*") >= MIN_HOURS_PER_DAY).alias("complete"),
    )


def compute_max_8h_means(readings: DataFrame, min_hours: int = 6) -> DataFrame:
    """Compute the maximum eight-hour rolling mean per series and day.

    A window needs data in at least ``min_hours`` hours and is assigned to the day of its last hour.
    """
    rolling_window = hourly_series_window().rangeBetween(-7, 0)
    rolling_means = hourly_means(readings).select(
        *SERIES_KEY,
        epoch_hour_to_date(col("hour")).alias("event_date"),
        avg("hourly_mean").over(rolling_window).alias("mean"),
        count("*").over(rolling_window).alias("hours"),
    )
    return (
        rolling_means.filter(col("hours") >= min_hours)
        .groupBy(*SERIES_KEY, "event_date")
        .agg(
            F.max("mean").alias("max_8h_mean"),
            count("*").cast("int").alias("valid_windows"),
        )
    )


def get_top_stations(
    readings: DataFrame, top_n: int = 10, min_readings: int = 12
) -> DataFrame:
    """Return the ``top_n`` stations by daily mean for each day, country and pollutant."""
    means = compute_daily_means(
        readings.filter(is_comparable() & (col("country") != "")), ["country"]
    )
    partition_keys = ["event_date", "country", "pollutant"]
    # Round so that floating-point error from the summation order can't break ties.
    rank_window = Window.partitionBy(*partition_keys).orderBy(
        F.round("daily_mean", 6).desc(), "station_id"
    )
    # Spark pushes the rank limit down into each task before the shuffle.
    ranked = means.filter(col("readings") >= min_readings).select(
        *partition_keys,
        row_number().over(rank_window).alias("rank_no"),
        "station_id",
        "readings",
        col("daily_mean").alias("mean_value"),
    )
    return ranked.filter(col("rank_no") <= top_n)


def daily_station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily statistics and data coverage for every series."""
    return summarize_days(load(spark, data_dir, "curated_readings"))


def daily_max_8h_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily maximum 8-hour rolling mean, the metric for ozone and carbon monoxide."""
    return compute_max_8h_means(load(spark, data_dir, "curated_readings"))


def top_polluted_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten most polluted stations for each day, country and pollutant."""
    return get_top_stations(load(spark, data_dir, "curated_readings"))
