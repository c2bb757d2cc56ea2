"""Reconciliation and enrichment of ingested readings using the producer's station catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, countDistinct, lit, struct, when

from measurelake.functions.geo import has_valid_coordinates
from measurelake.functions.times import add_minutes
from measurelake.functions.values import blank_to_null
from measurelake.model import READING_KEY
from measurelake.operators.lookups import look_up
from measurelake.sources.tables import load


def coverage(
    curated: DataFrame, catalog: DataFrame, quiet_hours: int = 24
) -> DataFrame:
    """Classify every listed or reporting station as ``active``, ``quiet`` or ``never_reported``.

    A station is quiet if it has no rows ingested within ``quiet_hours`` of the table's latest row.
    """
    station_stats = curated.groupBy("station_id").agg(
        count("*").alias("readings"),
        countDistinct("pollutant").alias("pollutants"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    catalog_stations = catalog.select("station_id", lit(True).alias("listed"))
    activity_cutoff = curated.agg(
        add_minutes(F.max("ingested_at"), -60 * quiet_hours)
    ).scalar()
    status = (
        when(col("readings") == 0, "never_reported")
        .when(col("last_ingested_at") < activity_cutoff, "quiet")
        .otherwise("active")
    )
    joined = catalog_stations.join(station_stats, "station_id", "full")
    return joined.fillna(dict(listed=False, readings=0, pollutants=0)).withColumn(
        "status", status
    )


def enrich_readings(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Fill in a missing country, city or position from the catalog, where available.

    Adds ``listed`` and ``filled_fields``. Latitude and longitude are always replaced together.
    """
    catalog_entry = struct("country", "city", "lat", "lon").alias("entry")
    joined = look_up(
        readings, catalog.select("station_id", catalog_entry), ["station_id"], "left"
    )
    fill_conditions = {
        (name,): blank_to_null(name).isNull()
        & blank_to_null(f"entry.{name}").isNotNull()
        for name in ("country", "city")
    }
    fill_conditions["lat", "lon"] = ~has_valid_coordinates() & has_valid_coordinates(
        "entry.lat", "entry.lon"
    )
    filled_columns = {
        name: when(condition, col(f"entry.{name}")).otherwise(col(name))
        for names, condition in fill_conditions.items()
        for name in names
    }
    return joined.select(
        *(
            filled_columns[name].alias(name) if name in filled_columns else name
            for name in readings.columns
        ),
        col("entry").isNotNull().alias("listed"),
        sum(condition.cast("int") for condition in fill_conditions.values()).alias(
            "filled_fields"
        ),
    )


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which stations are active, quiet, have never reported or aren't in the catalog."""
    curated = load(spark, data_dir, "curated_readings")
    return coverage(curated, load(spark, data_dir, "station_catalog"))


def enrich_from_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill in missing location fields of curated readings from the station catalog."""
    columns = ["id", *READING_KEY, "value", "country", "city", "lat", "lon"]
    readings = load(spark, data_dir, "curated_readings").select(*columns)
    return enrich_readings(readings, load(spark, data_dir, "station_catalog"))
