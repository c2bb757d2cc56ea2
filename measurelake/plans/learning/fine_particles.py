"""PM2.5 imputation where only PM10 was measured."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    log,
    regr_intercept,
    regr_slope,
    when,
    zeroifnull,
)

from measurelake.functions.values import is_comparable
from measurelake.operators.lookups import look_up
from measurelake.sources.tables import load
from measurelake.storage.workspace import checkpoint_reliably


def impute_pm25(readings: DataFrame, min_pairs: int = 30) -> DataFrame:
    """Return ``pm10`` readings that have no matching ``pm25`` reading, with a PM2.5 estimate.

    Fits a log-log least-squares regression per country on paired readings. The estimate is null
    if the country has fewer than ``min_pairs`` pairs or fewer than two distinct ``pm10`` values.
    """
    valid_readings = readings.filter(is_comparable() & (col("value") > 0))
    join_keys = ["station_id", "observed_at"]

    def select_pollutant(pollutant: str, *columns: str) -> DataFrame:
        filtered = valid_readings.filter(col("pollutant") == pollutant)
        return filtered.select(*join_keys, *columns, col("value").alias(pollutant))

    joined = checkpoint_reliably(
        select_pollutant("pm10", "id", "country").join(
            select_pollutant("pm25"), join_keys, "left"
        )
    )
    x, y = log("pm10"), log("pm25")
    can_fit = (count("*") >= min_pairs) & (F.min("pm10") < F.max("pm10"))
    coefficients = (
        joined.filter(col("pm25").isNotNull() & (col("country") != ""))
        .groupBy("country")
        .agg(
            count("*").alias("pairs"),
            when(can_fit, regr_slope(y, x)).alias("slope"),
            regr_intercept(y, x).alias("intercept"),
        )
    )
    unpaired = joined.filter(col("pm25").isNull())
    return look_up(
        unpaired, checkpoint_reliably(coefficients), ["country"], "left"
    ).select(
        "id",
        *join_keys,
        "country",
        "pm10",
        zeroifnull("pairs").alias("training_pairs"),
        exp(col("intercept") + col("slope") * x).alias("pm25_estimate"),
    )


def estimate_pm25_from_pm10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing PM2.5 values from PM10 using a per-country regression."""
    return impute_pm25(load(spark, data_dir, "curated_readings"))
