"""Conversion of readings to a common unit. Ingestion never converts units."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, when

from measurelake.functions.times import to_epoch_hour, epoch_hour_to_timestamp
from measurelake.functions.values import is_finite
from measurelake.operators.limits import with_conversion_factor
from measurelake.sources.tables import load

MAIN_POLLUTANTS = ("pm10", "pm25", "no2", "o3", "so2", "co")


def convert_units(readings: DataFrame, factors: DataFrame) -> DataFrame:
    """Add ``value_ugm3`` and a ``status`` explaining any null. Missing units are never inferred."""
    status = (
        when(~is_finite(), "not_finite")
        .when(col("unit").isNull(), "no_unit")
        .when(col("factor").isNull(), "no_factor")
        .otherwise("converted")
    )
    converted_value = when(is_finite(), col("value") * col("factor"))
    return with_conversion_factor(readings, factors).select(
        *readings.columns, status.alias("status"), converted_value.alias("value_ugm3")
    )


def pivot_hourly_means(
    readings: DataFrame, factors: DataFrame, pollutants: Sequence[str] = MAIN_POLLUTANTS
) -> DataFrame:
    """Pivot unit-converted means to one row per station and hour, with a column per pollutant."""
    pollutant = col("pollutant")
    value = col("value_ugm3")
    converted = convert_units(readings.filter(pollutant.isin(*pollutants)), factors)
    return (
        converted.filter(value.isNotNull())
        .groupBy(
            "station_id",
            epoch_hour_to_timestamp(to_epoch_hour("observed_at")).alias("hour_start"),
        )
        .agg(
            *(avg(when(pollutant == name, value)).alias(name) for name in pollutants),
            count("*").alias("readings"),
        )
    )


def harmonize_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert curated readings to micrograms per cubic metre, with a reason for each failure."""
    readings = load(spark, data_dir, "curated_readings").select(
        "id", "pollutant", "unit", "value"
    )
    return convert_units(readings, load(spark, data_dir, "unit_factors"))


def hourly_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot readings to a wide export table of hourly station means, one column per pollutant."""
    curated = load(spark, data_dir, "curated_readings")
    return pivot_hourly_means(curated, load(spark, data_dir, "unit_factors"))
