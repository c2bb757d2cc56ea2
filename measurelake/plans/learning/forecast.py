"""Forecasts of each series' mean for the next hour."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expm1,
    greatest,
    lag,
    least,
    lit,
    log1p,
    pmod,
    when,
    zeroifnull,
)

from measurelake.functions.times import (
    HOURS_PER_DAY,
    parse_timestamp,
    epoch_hour_to_timestamp,
)
from measurelake.functions.values import is_comparable
from measurelake.model import SERIES_KEY
from measurelake.operators.resampling import hourly_means, hourly_series_window
from measurelake.plans.learning.linear import clip, fit_linear_regression
from measurelake.sources.tables import load
from measurelake.storage.workspace import checkpoint_reliably

# A log-scale jump above this (a factor of two) is treated as a sensor fault rather than weather.
_FAULT_JUMP_THRESHOLD = 0.7


def forecast(readings: DataFrame, cutoff: str) -> DataFrame:
    """Train on hours before ``cutoff`` and forecast each later hour whose previous hour has data.

    The baseline is the previous hour, or the recent median if that hour was a spike. A single
    linear model for all series predicts the relative change from the baseline using recent lags,
    the series' long-run level, and its average change at the same hour on earlier days. A stuck
    sensor is assumed to stay stuck. All features use past data only.
    """
    hourly = checkpoint_reliably(
        _with_lag_features(hourly_means(readings.filter(is_comparable())))
    )
    baseline = col("start")
    is_varying = (col("lag_1") != col("lag_2")) | (col("lag_2") != col("lag_3"))
    deviations = [
        clip(col(name) - baseline, _FAULT_JUMP_THRESHOLD)
        for name in ("lag_2", "lag_3", "long_run")
    ]
    features = [*deviations, col("usual_step")]
    is_before_cutoff = col("hour_start") < parse_timestamp(lit(cutoff))
    target = clip(col("level") - baseline, _FAULT_JUMP_THRESHOLD)
    predicted_change = fit_linear_regression(
        hourly.filter(is_before_cutoff & is_varying), features, target
    )
    level = baseline + when(
        is_varying, clip(predicted_change, _FAULT_JUMP_THRESHOLD)
    ).otherwise(0)
    prediction = greatest(expm1(level), lit(0.0)).alias("forecast")
    return hourly.filter(~is_before_cutoff).select(
        *SERIES_KEY, "hour_start", "actual", "previous", prediction
    )


def forecast_next_hour(
    spark: SparkSession, data_dir: str, cutoff: str = "2025-03-29"
) -> DataFrame:
    """Return one-hour-ahead forecasts and actuals for every series from ``cutoff`` onwards."""
    return forecast(load(spark, data_dir, "curated_readings"), cutoff)


def _with_lag_features(hourly: DataFrame) -> DataFrame:
    """Add the log ``level`` and lag features, keeping only hours whose previous hour has data."""
    series_window = hourly_series_window()
    hour_of_day_window = Window.partitionBy(
        *SERIES_KEY, pmod("hour", HOURS_PER_DAY)
    ).orderBy("hour")
    preceding_hours, preceding_days = (
        window.rowsBetween(Window.unboundedPreceding, -1)
        for window in (series_window, hour_of_day_window)
    )

    def get_lagged_level(offset: int) -> Column:
        return coalesce(
            *(lag("level", n).over(series_window) for n in range(offset, 0, -1))
        )

    has_previous_hour = lag("hour").over(series_window) == col("hour") - 1
    with_lags = hourly.withColumn(
        "level", log1p(greatest("hourly_mean", lit(0.0)))
    ).withColumns(
        {
            "previous": when(has_previous_hour, lag("hourly_mean").over(series_window)),
            "long_run": avg("level").over(preceding_hours),
            **{f"lag_{offset}": get_lagged_level(offset) for offset in (1, 2, 3)},
        }
    )
    hourly_change = clip(col("level") - col("lag_1"), _FAULT_JUMP_THRESHOLD)
    # Adding 1 to the denominator shrinks the mean towards zero for series with little history.
    seasonal_change = F.sum(hourly_change).over(preceding_days) / (
        count("*").over(preceding_days) + 1
    )
    previous_level = col("lag_1")
    lag_cols = ["lag_1", "lag_2", "lag_3"]
    median = greatest(least(*lag_cols[:2]), least(greatest(*lag_cols[:2]), "lag_3"))
    return with_lags.dropna(subset="previous").select(
        *SERIES_KEY,
        epoch_hour_to_timestamp(col("hour")).alias("hour_start"),
        col("hourly_mean").alias("actual"),
        "previous",
        "level",
        *lag_cols,
        "long_run",
        when(F.abs(previous_level - median) > _FAULT_JUMP_THRESHOLD, median)
        .otherwise(previous_level)
        .alias("start"),
        zeroifnull(seasonal_change).alias("usual_step"),
    )
