"""Detect station id collisions and stations recorded under multiple ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    btrim,
    col,
    count,
    count_if,
    lit,
    lower,
    min_by,
    struct,
)

from measurelake.functions.values import blank_to_null
from measurelake.model import READING_KEY
from measurelake.operators.lookups import look_up
from measurelake.sources.tables import load
from measurelake.storage.workspace import checkpoint_reliably


def find_provider_collisions(bronze: DataFrame) -> DataFrame:
    """Count shared reading keys, and those with conflicting values, per station and provider pair."""
    readings = bronze.select(
        *READING_KEY, "value", blank_to_null("source").alias("provider")
    )
    readings = readings.dropna(subset="provider")
    provider_counts = (
        readings.select("station_id", "provider")
        .distinct()
        .groupBy("station_id")
        .count()
    )
    shared_stations = checkpoint_reliably(provider_counts.filter(col("count") > 1))
    candidates = look_up(
        readings, shared_stations, ["station_id"], "left_semi"
    ).distinct()

    def find_provider_pairs(*join_keys: str) -> DataFrame:
        # Deduplicate first, so the self-join yields each provider pair only once per join key.
        deduped = candidates.select(*join_keys, "provider").distinct()
        a, b = (
            deduped.withColumnRenamed("provider", name)
            for name in ("source_a", "source_b")
        )
        pairs = a.join(b, list(join_keys)).filter(col("source_a") < col("source_b"))
        return pairs.select(
            *READING_KEY,
            "source_a",
            "source_b",
            lit("value" in join_keys).alias("agree")
        )

    shared_keys = (
        find_provider_pairs(*READING_KEY)
        .union(find_provider_pairs(*READING_KEY, "value"))
        .groupBy(*READING_KEY, "source_a", "source_b")
        .agg(bool_or("agree").alias("agree"))
    )
    return shared_keys.groupBy("station_id", "source_a", "source_b").agg(
        count("*").alias("shared_keys"),
        count_if(~col("agree")).alias("conflicting_keys"),
        F.min("observed_at").alias("first_observed_at"),
        F.max("observed_at").alias("last_observed_at"),
    )


def find_id_variants(curated: DataFrame) -> DataFrame:
    """List station id variants with their canonical id and the key collisions a rename would cause."""
    normalized_id = lower(btrim("station_id", lit(" \t")))
    id_counts = curated.groupBy("station_id").agg(count("*").alias("readings"))
    id_counts = id_counts.withColumn("family", normalized_id)
    canonical_ids = id_counts.groupBy("family").agg(
        count("*").alias("spellings"),
        min_by("station_id", struct(-col("readings"), "station_id")).alias("main_id"),
    )
    variants = checkpoint_reliably(
        id_counts.join(canonical_ids.filter(col("spellings") > 1), "family").select(
            "station_id", "main_id", "readings"
        )
    )

    variant_readings = look_up(curated.select(*READING_KEY), variants, ["station_id"])
    is_canonical = col("station_id") == col("main_id")
    canonical_key = ["main_id", *READING_KEY[1:]]
    existing_keys = variant_readings.filter(is_canonical).select(
        *canonical_key, lit(True).alias("taken")
    )
    return (
        variant_readings.join(existing_keys, canonical_key, "left")
        .groupBy("station_id", "main_id", "readings")
        .agg(count_if(col("taken") & ~is_canonical).alias("clashing_readings"))
    )


def provider_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station ids used by multiple providers, whose readings collide on the same key."""
    return find_provider_collisions(load(spark, data_dir, "bronze_readings"))


def station_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations split across ids that differ only in case or surrounding spaces and tabs."""
    return find_id_variants(load(spark, data_dir, "curated_readings"))
