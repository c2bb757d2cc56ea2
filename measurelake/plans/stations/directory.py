"""Station metadata and location history derived from readings."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    count_if,
    lag,
    lead,
    max_by,
    min_by,
    sort_array,
    struct,
    when,
)

from measurelake.functions.geo import has_valid_coordinates
from measurelake.functions.times import to_utc_date
from measurelake.model import LOCATION_FIELDS, SERIES_KEY
from measurelake.sources.tables import load
from measurelake.storage.workspace import Workspace


def directory(curated: DataFrame) -> DataFrame:
    """Return one row per station with the latest valid value of each attribute."""
    # Attributes rarely change, so a cheap hash pre-aggregation greatly reduces the row count.
    variants = curated.groupBy(*SERIES_KEY, *LOCATION_FIELDS).agg(
        count("*").alias("readings"),
        F.min("observed_at").alias("first"),
        F.max("observed_at").alias("last"),
        max_by("id", "observed_at").alias("last_id"),
    )

    def get_latest_value(name: str, is_valid: Column) -> Column:
        return max_by(name, when(is_valid, struct("last", "last_id"))).alias(name)

    return variants.groupBy("station_id").agg(
        *(
            get_latest_value(name, col(name) != "")
            for name in ("country", "city", "location_name")
        ),
        *(get_latest_value(name, has_valid_coordinates()) for name in ("lat", "lon")),
        array_join(sort_array(collect_set("pollutant")), ",").alias("pollutants"),
        F.sum("readings").alias("readings"),
        F.min("first").alias("first_observed_at"),
        F.max("last").alias("last_observed_at"),
    )


def build_site_history(curated: DataFrame) -> DataFrame:
    """Build an SCD type 2 location history from each station's most frequent position per day."""
    position = struct("lat", "lon")
    daily_positions = (
        curated.filter(has_valid_coordinates())
        .groupBy("station_id", to_utc_date("observed_at").alias("day"), "lat", "lon")
        .count()
        .groupBy("station_id", "day")
        .agg(min_by(position, struct(-col("count"), "lat", "lon")).alias("position"))
    )
    station_window = Window.partitionBy("station_id").orderBy("day")
    has_moved = ~col("position").eqNullSafe(lag("position").over(station_window))
    periods = (
        daily_positions.withColumn("moved", has_moved)
        .withColumn("period", count_if("moved").over(station_window))
        .groupBy("station_id", "period", "position")
        .agg(F.min("day").alias("day"), count("*").alias("active_days"))
    )
    return periods.select(
        "station_id",
        col("day").alias("valid_from"),
        lead("day").over(station_window).alias("valid_to"),
        "position.*",
        "active_days",
    )


def station_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a current station table from the denormalized attributes on each reading."""
    stations = directory(load(spark, data_dir, "curated_readings"))
    return Workspace(spark, "directory").store("stations", stations)


def station_site_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track station relocations so that series from different sites can be distinguished."""
    return build_site_history(load(spark, data_dir, "curated_readings"))
