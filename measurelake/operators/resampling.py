"""Resample time series to hourly and daily intervals.

However often a station reports, its resampled series has at most one row per hour. Windows over
a whole series are therefore safe only after resampling.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import avg, count

from measurelake.functions.times import to_epoch_hour, to_utc_date
from measurelake.functions.values import is_finite
from measurelake.model import SERIES_KEY

SERIES_DAY_KEY = [*SERIES_KEY, "event_date"]

# A daily mean is only valid with at least 75% hourly coverage.
MIN_HOURS_PER_DAY = 18


def hourly_means(readings: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Compute the count, mean and ``extra_aggs`` of finite readings per series and ``hour``."""
    return (
        readings.filter(is_finite())
        .groupBy(*SERIES_KEY, to_epoch_hour("observed_at").alias("hour"))
        .agg(
            count("*").alias("readings"),
            avg("value").alias("hourly_mean"),
            *(column.alias(name) for name, column in extra_aggs.items()),
        )
    )


def compute_daily_means(
    readings: DataFrame, extra_keys: Sequence[str] = (), **extra_aggs: Column
) -> DataFrame:
    """Compute the count, mean and ``extra_aggs`` of finite readings per series and ``event_date``."""
    return (
        readings.filter(is_finite())
        .groupBy(
            *SERIES_KEY, to_utc_date("observed_at").alias("event_date"), *extra_keys
        )
        .agg(
            count("*").alias("readings"),
            avg("value").alias("daily_mean"),
            *(column.alias(name) for name, column in extra_aggs.items()),
        )
    )


def hourly_series_window() -> WindowSpec:
    """Return a window for :func:`hourly_means` output, partitioned by series and ordered by hour."""
    return Window.partitionBy(*SERIES_KEY).orderBy("hour")
