"""Station characterization by long-term level and daily profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    exp,
    lit,
    log,
    median,
    pmod,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    zip_with,
)

from measurelake.functions.times import HOURS_PER_DAY, to_epoch_hour
from measurelake.functions.values import is_comparable, is_finite
from measurelake.operators.medians import GroupMedians
from measurelake.operators.resampling import compute_daily_means
from measurelake.operators.sizing import MAX_GROUP_ROWS
from measurelake.sources.tables import load
from measurelake.storage.workspace import Workspace, checkpoint_reliably


def level_factors(
    readings: DataFrame, sweeps: int = 10, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Estimate each station's level relative to its country by median polish of log daily means.

    Each sweep sets the day effects to medians over stations, then the station effects to medians
    over days. This avoids underestimating a station that has no data on high-pollution days.
    """
    valid_readings = readings.filter(
        is_comparable() & (col("value") > 0) & (col("country") != "")
    )
    station_key = ["country", "pollutant", "station_id"]
    day_key = ["country", "pollutant", "event_date"]
    daily_means = compute_daily_means(valid_readings, ["country"])
    station_days = checkpoint_reliably(
        daily_means.select(*station_key, "event_date", log("daily_mean").alias("y"))
    )
    day_medians = GroupMedians(station_days, day_key, max_group_rows)
    workspace = (
        Workspace(readings.sparkSession, "polish") if day_medians.any_crowded else None
    )

    y = col("y")
    station_effect = median(y - col("day_effect")).over(
        Window.partitionBy(*station_key)
    )
    station_days = station_days.withColumn("effect", lit(0.0))
    for sweep in range(sweeps):
        with_day_effects = day_medians.attach(
            station_days, day_effect=y - col("effect")
        )
        station_days = with_day_effects.withColumn("effect", station_effect).select(
            *station_days.columns
        )
        if workspace:
            # Oversized day groups are scanned repeatedly, so materialize to avoid recomputing earlier sweeps.
            station_days = workspace.store(f"sweep-{sweep}", station_days)
    return station_days.groupBy(*station_key).agg(
        count("*").alias("active_days"), exp(F.max("effect")).alias("level_factor")
    )


def compute_daily_profiles(readings: DataFrame, pollutant: str = "pm10") -> DataFrame:
    """Compute each station's ``profile``: 24 medians by UTC hour of day, scaled to a mean of 1."""
    is_valid = is_finite() & (col("value") > 0) & (col("pollutant") == pollutant)
    hour = pmod(to_epoch_hour("observed_at"), HOURS_PER_DAY).alias("hour")
    values = readings.filter(is_valid).select("station_id", hour, "value")
    medians = GroupMedians(values, ["station_id", "hour"]).aggregate(
        values, col("value")
    )
    stations = medians.groupBy("station_id").agg(
        F.sum("row_count").alias("readings"),
        sort_array(collect_list(struct("hour", "median"))).alias("hours"),
        avg("median").alias("mean"),
    )
    profile = transform("hours", lambda entry: entry["median"] / col("mean")).alias(
        "profile"
    )
    complete_stations = stations.filter(size("hours") == HOURS_PER_DAY)
    return complete_stations.select("station_id", "readings", profile)


def cluster_daily_profiles(
    readings: DataFrame, num_clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Return each daily profile's k-means cluster and its distance from the cluster centroid."""
    profiles = checkpoint_reliably(compute_daily_profiles(readings))
    if profiles.isEmpty():
        assignments = profiles.withColumn("cluster_no", lit(0))
    else:
        vectors = profiles.withColumn("features", array_to_vector(col("profile")))
        kmeans = KMeans(
            k=num_clusters, seed=seed, maxIter=50, predictionCol="cluster_no"
        )
        assignments = kmeans.fit(vectors).transform(vectors)
    centroid = array(*(avg(col("profile")[hour]) for hour in range(HOURS_PER_DAY)))
    centroids = assignments.groupBy("cluster_no").agg(centroid.alias("centre"))
    squared_diffs = zip_with(
        "profile", "centre", lambda x, mean: (x - mean) * (x - mean)
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    # Safe to broadcast: there is one centroid per cluster, regardless of the number of stations.
    return assignments.join(broadcast(centroids), "cluster_no").select(
        "station_id", "readings", "cluster_no", distance.alias("distance")
    )


def station_level_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's long-term level factor, controlling for daily weather effects."""
    return level_factors(load(spark, data_dir, "curated_readings"))


def station_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations by daily PM10 profile into types such as roadside or heating-dominated."""
    return cluster_daily_profiles(load(spark, data_dir, "curated_readings"))
