"""Nearest-neighbour and co-location analysis of stations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, zeroifnull

from measurelake.functions.geo import has_valid_coordinates
from measurelake.functions.values import is_comparable
from measurelake.operators.components import with_components
from measurelake.operators.lookups import look_up
from measurelake.operators.neighbours import nearest_neighbours
from measurelake.operators.proximity import ProximityGraph
from measurelake.operators.resampling import SERIES_DAY_KEY, compute_daily_means
from measurelake.sources.tables import load
from measurelake.storage.workspace import checkpoint_reliably

# Distances are clamped to this minimum so a very close neighbour can't dominate the weighted mean.
_MIN_WEIGHT_DISTANCE_M = 100


def assign_sites(catalog: DataFrame, max_distance_m: int = 200) -> DataFrame:
    """Group stations into sites: connected components with edges of at most ``max_distance_m``."""
    graph = ProximityGraph(max_distance_m)
    station_nodes = graph.with_nodes(catalog.filter(has_valid_coordinates()))
    edges = graph.links(station_nodes)
    members = checkpoint_reliably(
        with_components(station_nodes.select("station_id", "node"), edges)
    )
    sites = members.groupBy("component").agg(
        F.min("station_id").alias("site_id"), count("*").alias("site_stations")
    )
    station_sites = look_up(members, checkpoint_reliably(sites), ["component"])
    without_coordinates = catalog.filter(~has_valid_coordinates()).select(
        "station_id", "station_id", lit(1)
    )
    return station_sites.select("station_id", "site_id", "site_stations").union(
        without_coordinates
    )


def join_neighbour_values(daily: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Join each station to its neighbours' daily rows, keeping its own ``station_id``."""
    return neighbours.join(
        daily.withColumnRenamed("station_id", "neighbour_id"), "neighbour_id"
    )


def compare_with_neighbours(curated: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compare daily means with the five nearest stations, weighted by inverse squared distance."""
    means = checkpoint_reliably(
        compute_daily_means(curated.filter(is_comparable())).drop("readings")
    )
    distance = greatest("distance_m", lit(_MIN_WEIGHT_DISTANCE_M))
    weight = 1 / (distance * distance)
    neighbour_means = (
        join_neighbour_values(means, nearest_neighbours(catalog))
        .groupBy(*SERIES_DAY_KEY)
        .agg(
            count("*").alias("used"),
            (F.sum(weight * col("daily_mean")) / F.sum(weight)).alias("neighbour_mean"),
        )
    )
    return means.join(neighbour_means, SERIES_DAY_KEY, "left").select(
        *SERIES_DAY_KEY,
        col("daily_mean").alias("own_mean"),
        zeroifnull("used").cast("int").alias("neighbours_used"),
        "neighbour_mean",
    )


def nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's five nearest neighbours within 10 km, for cross-checks and fallbacks."""
    return nearest_neighbours(load(spark, data_dir, "station_catalog"))


def colocated_station_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group co-located stations into sites to avoid double counting."""
    return assign_sites(load(spark, data_dir, "station_catalog"))


def neighbour_cross_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stations with their neighbours to detect calibration errors and local sources."""
    curated = load(spark, data_dir, "curated_readings")
    return compare_with_neighbours(curated, load(spark, data_dir, "station_catalog"))
