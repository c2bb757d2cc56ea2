"""Pollution aggregates by city, country and grid cell. Means weight every station equally."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    floor,
    from_utc_timestamp,
    grouping,
    percentile_approx,
    pmod,
    weekday,
    when,
)

from measurelake.functions.geo import has_valid_coordinates
from measurelake.functions.times import (
    HOURS_PER_DAY,
    epoch_hour_to_date,
    to_epoch_hour,
    to_utc_date,
)
from measurelake.functions.values import is_comparable, is_finite
from measurelake.operators.resampling import compute_daily_means
from measurelake.sources.tables import load

# IANA time zone for each country code.
TIME_ZONES = {"NL": "Europe/Amsterdam", "DE": "Europe/Berlin", "PL": "Europe/Warsaw"}

VALUE_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p98": 0.98}

# The rank error of a percentile is at most the row count divided by this value.
_PERCENTILE_ACCURACY = 10_000

_SATURDAY = 5


def rollup_by_area(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Roll up daily means per pollutant by city, country and overall, using catalog locations."""
    locations = catalog.select("station_id", "country", "city")
    means = compute_daily_means(readings.filter(is_comparable())).join(
        locations, "station_id", "left"
    )
    day_keys = ["event_date", "pollutant"]
    city_keys = [*day_keys, "country", "city"]
    area_level = (
        when(grouping("country") == 1, "all")
        .when(grouping("city") == 1, "country")
        .otherwise("city")
    )
    area_stats = means.groupingSets(
        [city_keys, [*day_keys, "country"], day_keys], *city_keys
    ).agg(
        area_level.alias("area_level"),
        count("*").alias("stations"),
        F.sum("readings").alias("readings"),
        avg("daily_mean").alias("mean_value"),
        F.max("daily_mean").alias("worst_value"),
    )
    metric_columns = ["stations", "readings", "mean_value", "worst_value"]
    return area_stats.select(
        *day_keys, "area_level", "country", "city", *metric_columns
    )


def aggregate_by_local_hour(
    readings: DataFrame, time_zones: Mapping[str, str] = TIME_ZONES
) -> DataFrame:
    """Aggregate readings by country, pollutant and local hour, split by weekday and weekend."""
    country = col("country")
    local_time = coalesce(
        *(
            when(country == country_code, from_utc_timestamp("observed_at", time_zone))
            for country_code, time_zone in time_zones.items()
        )
    )
    local_readings = readings.filter(is_comparable() & country.isin(*time_zones))
    local_readings = local_readings.withColumn(
        "hour", to_epoch_hour(local_time)
    ).withColumns(
        {
            "weekend": weekday(epoch_hour_to_date(col("hour"))) >= _SATURDAY,
            "local_hour": pmod("hour", HOURS_PER_DAY).cast("int"),
        }
    )
    group_keys = ["country", "pollutant", "weekend", "local_hour"]
    return _aggregate_station_means(local_readings, group_keys).drop("max_value")


def aggregate_by_grid_cell(readings: DataFrame, cells_per_degree: int = 4) -> DataFrame:
    """Aggregate readings by day, pollutant and grid cell, using each reading's own coordinates."""

    def to_cell_index(coordinate: str) -> Column:
        return floor(col(coordinate) * cells_per_degree).cast("int")

    gridded = readings.filter(is_comparable() & has_valid_coordinates()).withColumns(
        {
            "event_date": to_utc_date("observed_at"),
            "cell_row": to_cell_index("lat"),
            "cell_col": to_cell_index("lon"),
        }
    )
    return _aggregate_station_means(
        gridded, ["event_date", "pollutant", "cell_row", "cell_col"]
    )


def compute_value_percentiles(readings: DataFrame) -> DataFrame:
    """Compute approximate percentiles of finite values per country, pollutant and unit."""
    probabilities = list(VALUE_PERCENTILES.values())
    percentiles = percentile_approx("value", probabilities, _PERCENTILE_ACCURACY)
    return (
        readings.filter(is_finite())
        .groupBy("country", "pollutant", "unit")
        .agg(
            count("*").alias("readings"),
            F.max("value").alias("max_value"),
            *(
                percentiles[index].alias(name)
                for index, name in enumerate(VALUE_PERCENTILES)
            ),
        )
    )


def area_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily pollution levels by city, by country and overall."""
    curated = load(spark, data_dir, "curated_readings")
    return rollup_by_area(curated, load(spark, data_dir, "station_catalog"))


def local_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the average hourly profile in local time, accounting for daylight saving time."""
    return aggregate_by_local_hour(load(spark, data_dir, "curated_readings"))


def grid_daily_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily pollution levels on a quarter-degree grid."""
    return aggregate_by_grid_cell(load(spark, data_dir, "curated_readings"))


def approx_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate concentration percentiles over the whole curated table."""
    return compute_value_percentiles(load(spark, data_dir, "curated_readings"))


def _aggregate_station_means(readings: DataFrame, group_keys: list[str]) -> DataFrame:
    station_stats = readings.groupBy(*group_keys, "station_id").agg(
        count("*").alias("readings"),
        avg("value").alias("mean"),
        F.max("value").alias("high"),
    )
    return station_stats.groupBy(*group_keys).agg(
        F.sum("readings").alias("readings"),
        count("*").alias("stations"),
        avg("mean").alias("mean_value"),
        F.max("high").alias("max_value"),
    )
