"""Reconcile the curated table against the bronze history and repair it from bronze.

The two tables are written independently. Bronze has the late rows and corrections that curated
drops, and an outage of either sink can leave it without rows that the other has.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    struct,
    unix_date,
    xxhash64,
)

from measurelake.functions.times import to_utc_date
from measurelake.model import CURATED_FIELDS, READING_KEY
from measurelake.operators.dedup import first_per_key, last_per_key
from measurelake.operators.lookups import prefilter_by_keys, prefilter_by_dates
from measurelake.operators.merge import null_safe_join
from measurelake.operators.sizing import broadcast_if_small
from measurelake.sinks.curated import CuratedTable
from measurelake.sinks.keyed_table import KeyedTable
from measurelake.sources.tables import load
from measurelake.storage.workspace import Workspace, checkpoint_reliably


def reconcile(bronze: DataFrame, curated: DataFrame) -> DataFrame:
    """Count bronze-only, curated-only, agreeing and differing keys per station and day."""
    event_date = to_utc_date("observed_at").alias("event_date")
    # Bronze is purged and curated isn't, so most curated dates need a count but no key comparison.
    bronze_dates = broadcast_if_small(
        checkpoint_reliably(bronze.select(event_date).distinct())
    )
    curated_values = curated.select(*READING_KEY, "value", event_date)
    unmatched_counts = (
        curated_values.join(bronze_dates, "event_date", "left_anti")
        .groupBy("station_id", "event_date")
        .agg(count("*").alias("only_curated"))
    )
    key_comparison = _compare_keys(
        bronze, curated_values.join(bronze_dates, "event_date", "left_semi")
    )
    in_bronze = col("bronze_rows") > 0
    in_curated = col("in_curated")
    matched_counts = key_comparison.groupBy("station_id", event_date).agg(
        count_if(~in_curated).alias("only_bronze"),
        count_if(~in_bronze).alias("only_curated"),
        count_if("agrees").alias("agreeing"),
        count_if(in_bronze & in_curated & ~col("agrees")).alias("differing"),
        F.sum("bronze_rows").alias("bronze_rows"),
    )
    return matched_counts.unionByName(
        unmatched_counts, allowMissingColumns=True
    ).fillna(0)


def repair(table: CuratedTable, bronze: DataFrame) -> int:
    """Backfill each missing key with its earliest bronze row and return the number inserted.

    The tables are compared by key only. Full rows are sorted only for the missing keys.
    """
    existing = table.read(
        bronze.agg(collect_set(unix_date(to_utc_date("observed_at")))).first()[0]
    )
    missing_keys = checkpoint_reliably(
        bronze.select(*READING_KEY).distinct().join(existing, READING_KEY, "left_anti")
    )
    key_hash = xxhash64(*READING_KEY).alias("key_digest")
    candidates = prefilter_by_keys(
        bronze.select(*CURATED_FIELDS, key_hash), missing_keys.select(key_hash)
    )
    earliest_rows = first_per_key(candidates.drop("key_digest"), _arrival())
    return table.upsert(
        null_safe_join(earliest_rows, missing_keys, READING_KEY, "left_semi")
    )


def get_latest_versions(bronze: DataFrame) -> DataFrame:
    """Return the latest row per key, its number of ``copies`` and whether it was ``corrected``."""
    is_corrected = F.min("value") != F.max("value")
    readings = bronze.select(*CURATED_FIELDS)
    return last_per_key(readings, _arrival(), copies=count("*"), corrected=is_corrected)


def rebuild(bronze: DataFrame, path: str) -> DataFrame:
    """Publish :func:`get_latest_versions` as a new curated table after verifying key uniqueness."""
    latest_versions = get_latest_versions(bronze)
    table = KeyedTable(
        bronze.sparkSession, path, latest_versions.schema, READING_KEY, "observed_at"
    )
    table.create(latest_versions, verify=True)
    return table.read()


def find_later_corrections(bronze: DataFrame, curated: DataFrame) -> DataFrame:
    """Return curated readings whose latest bronze row was ingested later with a different value."""
    latest_versions = bronze.groupBy(*READING_KEY).agg(
        F.max(_arrival()).alias("newest")
    )
    is_newer = col("newest.ingested_at") > col("ingested_at")
    return (
        prefilter_by_dates(curated, bronze)
        .join(latest_versions, READING_KEY)
        .filter(is_newer & (col("newest.value") != col("value")))
        .select(
            "id",
            *READING_KEY,
            col("value").alias("curated_value"),
            col("newest.value").alias("newest_value"),
            col("newest.ingested_at").alias("corrected_at"),
        )
    )


def reconcile_bronze_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare bronze and curated by key and report the counts per station and day."""
    return reconcile(*_load_bronze_and_curated(spark, data_dir))


def curated_repair_from_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of curated and return the inserted readings. Existing rows are unchanged."""
    bronze, curated = _load_bronze_and_curated(spark, data_dir)
    table = CuratedTable.import_from(
        curated, Workspace(spark, "repair").path("curated")
    )
    repair(table, bronze)
    return table.read().filter("written").select(*CURATED_FIELDS)


def curated_rebuild_from_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a curated table from bronze alone, with corrections applied."""
    path = Workspace(spark, "rebuild").path("curated")
    return rebuild(load(spark, data_dir, "bronze_readings"), path)


def missed_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corrections dropped by the streaming job's deduplication."""
    return find_later_corrections(*_load_bronze_and_curated(spark, data_dir))


def _compare_keys(bronze: DataFrame, curated: DataFrame) -> DataFrame:
    """Return each key's ``bronze_rows``, ``in_curated`` flag and whether any value ``agrees``.

    Aggregating instead of joining allows map-side partial aggregation of hot keys.
    """
    combined = bronze.selectExpr(
        *READING_KEY, "value", "1 AS bronze_rows", "false AS in_curated"
    ).union(curated.selectExpr(*READING_KEY, "value", "0", "true"))
    agg_exprs = F.sum("bronze_rows").alias("bronze_rows"), bool_or("in_curated").alias(
        "in_curated"
    )
    has_match = bool_or((col("bronze_rows") > 0) & col("in_curated")).alias("agrees")
    return (
        combined.groupBy(*READING_KEY, "value")
        .agg(*agg_exprs)
        .groupBy(*READING_KEY)
        .agg(has_match, *agg_exprs)
    )


def _arrival() -> Column:
    """Return the bronze sort key: ingestion time, then value to break ties within a micro-batch."""
    return struct("ingested_at", "value")


def _load_bronze_and_curated(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "bronze_readings"), load(
        spark, data_dir, "curated_readings"
    )
