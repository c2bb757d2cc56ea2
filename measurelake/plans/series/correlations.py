"""Correlations between pollutants measured at the same station."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    signum,
    stddev_pop,
    try_divide,
    when,
)

from measurelake.functions.values import is_finite
from measurelake.model import READING_KEY
from measurelake.sources.tables import load


def correlations(readings: DataFrame, min_pairs: int = 24) -> DataFrame:
    """Compute the Pearson correlation per station and pollutant pair over matching timestamps.

    The result is null if either series is constant. Keys are unique, so the self-join fan-out is
    bounded by the number of pollutants, regardless of how often the station reports.
    """
    finite_readings = readings.filter(is_finite()).select(*READING_KEY, "value")
    left, right = (
        finite_readings.withColumnsRenamed(
            {"pollutant": f"pollutant_{side}", "value": side}
        )
        for side in "ab"
    )
    pairs = left.join(right, ["station_id", "observed_at"])
    has_variance = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    pearson = try_divide(covar_pop("a", "b"), stddev_pop("a") * stddev_pop("b"))
    clamped = when(F.abs(pearson) > 1, signum(pearson)).otherwise(pearson)
    return (
        pairs.filter(col("pollutant_a") < col("pollutant_b"))
        .groupBy("station_id", "pollutant_a", "pollutant_b")
        .agg(
            count("*").alias("paired_readings"),
            when(has_variance, clamped).alias("correlation"),
        )
        .filter(col("paired_readings") >= min_pairs)
    )


def pollutant_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each station's pollutants to help identify shared sources and faulty channels."""
    return correlations(load(spark, data_dir, "curated_readings"))
