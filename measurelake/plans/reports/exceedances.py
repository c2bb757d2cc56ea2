"""Limit exceedance days, episodes and regional events. Only readings in the limit's unit count."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    countDistinct,
    count_if,
    datediff,
    lead,
    row_number,
    struct,
    when,
)

from measurelake.functions.geo import has_valid_coordinates
from measurelake.functions.times import epoch_hour_to_date, epoch_hour_to_timestamp
from measurelake.functions.values import exceeds
from measurelake.model import SERIES_KEY
from measurelake.operators.components import with_components
from measurelake.operators.limits import with_limit
from measurelake.operators.proximity import ProximityGraph
from measurelake.operators.resampling import (
    MIN_HOURS_PER_DAY,
    compute_daily_means,
    hourly_means,
    hourly_series_window,
)
from measurelake.sources.tables import load
from measurelake.storage.workspace import checkpoint_reliably


def count_exceedance_days(readings: DataFrame, limits: DataFrame) -> DataFrame:
    """Count each series' days with sufficient coverage and how many exceed the daily limit."""
    daily_limit = F.max("daily_limit").alias("daily_limit")
    hourly = hourly_means(
        with_limit(readings, limits, "daily_limit"), daily_limit=daily_limit
    )
    valid_mean = when(count("*") >= MIN_HOURS_PER_DAY, avg("hourly_mean"))
    daily = hourly.groupBy(
        *SERIES_KEY, epoch_hour_to_date(col("hour")).alias("day")
    ).agg(daily_limit, valid_mean.alias("mean"))
    exceeds_limit = exceeds(col("mean"), col("daily_limit"))
    return daily.groupBy(*SERIES_KEY, "daily_limit").agg(
        count("mean").alias("valid_days"),
        count_if(exceeds_limit).alias("days_over"),
        F.max("mean").alias("worst_daily_mean"),
        F.min(when(exceeds_limit, col("day"))).alias("first_day_over"),
    )


def find_exceedance_episodes(
    readings: DataFrame, limits: DataFrame, min_hours: int = 3
) -> DataFrame:
    """Find runs of consecutive clock hours in which a series' mean exceeds the hourly limit."""
    hourly = hourly_means(
        with_limit(readings, limits, "hourly_limit"), limit=F.max("hourly_limit")
    )
    exceedances = hourly.filter(exceeds(col("hourly_mean"), col("limit")))
    # Gaps and islands: hour minus row number is constant within a run of consecutive hours.
    runs = exceedances.withColumn(
        "run", col("hour") - row_number().over(hourly_series_window())
    )
    episodes = runs.groupBy(*SERIES_KEY, "run").agg(
        epoch_hour_to_timestamp(F.min("hour")).alias("episode_start"),
        epoch_hour_to_timestamp(F.max("hour") + 1).alias("episode_end"),
        count("*").alias("duration_hours"),
        F.max("hourly_mean").alias("peak_value"),
        avg("hourly_mean").alias("mean_value"),
    )
    return episodes.filter(col("duration_hours") >= min_hours).drop("run")


def find_smog_events(
    readings: DataFrame,
    catalog: DataFrame,
    limits: DataFrame,
    max_distance_m: int = 5_000,
) -> DataFrame:
    """Cluster daily limit exceedances into spatiotemporal events using connected components.

    Two exceedances of the same pollutant are connected if they occur on consecutive days at one
    station, or on the same day at stations at most ``max_distance_m`` metres apart.
    """
    means = compute_daily_means(
        with_limit(readings, limits, "daily_limit"), limit=F.max("daily_limit")
    )
    positions = catalog.filter(has_valid_coordinates()).select(
        "station_id", "lat", "lon"
    )
    exceedances = means.filter(exceeds(col("daily_mean"), col("limit"))).join(
        positions, "station_id"
    )

    graph = ProximityGraph(max_distance_m, scope=["pollutant", "event_date"])
    station_days = checkpoint_reliably(graph.with_nodes(exceedances))
    next_node = lead("node").over(Window.partitionBy(*SERIES_KEY).orderBy("event_date"))
    temporal_edges = station_days.select(
        col("node").alias("a"), next_node.alias("b")
    ).filter(datediff("b.event_date", "a.event_date") == 1)
    members = with_components(
        station_days, graph.links(station_days).union(temporal_edges)
    )

    first_exceedance = F.min(struct("event_date", "station_id"))
    events = members.groupBy("pollutant", "component").agg(
        first_exceedance["event_date"].alias("first_day"),
        first_exceedance["station_id"].alias("first_station"),
        F.max("event_date").alias("last_day"),
        countDistinct("station_id").alias("stations"),
        count("*").alias("station_days"),
        F.max("daily_mean").alias("peak_mean"),
    )
    return events.drop("component")


def limit_exceedance_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days whose mean exceeded the daily limit, per station and pollutant."""
    curated = load(spark, data_dir, "curated_readings")
    return count_exceedance_days(curated, load(spark, data_dir, "pollutant_limits"))


def exceedance_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a station stayed above the hourly limit for three hours or more."""
    curated = load(spark, data_dir, "curated_readings")
    return find_exceedance_episodes(curated, load(spark, data_dir, "pollutant_limits"))


def regional_smog_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster daily limit exceedances at nearby stations into regional events."""
    tables = ("curated_readings", "station_catalog", "pollutant_limits")
    return find_smog_events(*(load(spark, data_dir, table) for table in tables))
