"""Compaction, retention and partition-pruned reads for the bronze history."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    countDistinct,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from measurelake.functions.values import is_finite
from measurelake.model import CLEAN_FIELDS, READING_KEY
from measurelake.operators.merge import null_safe_join
from measurelake.operators.sizing import broadcast_if_small
from measurelake.settings import BRONZE_PARTITIONS
from measurelake.sinks.bronze import (
    append_bronze,
    set_retention_cutoff,
    list_bronze_folders,
    read_bronze,
)
from measurelake.sources.tables import load
from measurelake.storage import files
from measurelake.storage.workspace import Workspace, checkpoint_reliably

_DAY_PREFIX = "event_date="
_SMALL_FILES_PER_CORE = 4


class CompactionError(RuntimeError):
    """Raised when the compacted output's row counts or checksums don't match the source."""


def compact(
    spark: SparkSession,
    source: str,
    target: str,
    partition_by: Sequence[str] = BRONZE_PARTITIONS,
    file_bytes: int = 128 * 1024 * 1024,
    cutoff: date | str | None = None,
) -> DataFrame:
    """Compact a bronze folder into a new one, targeting one file per ``file_bytes`` of a partition.

    If ``cutoff`` is set, only the days before it are copied, which archives them ahead of a purge.

    The source is never modified, so an interrupted run loses no data. On success, row counts and
    checksums match for every partition, and the source's owner can safely delete it. Returns
    ``files_before`` and ``files_after`` for each partition.
    """
    if files.exists(spark, target):
        raise FileExistsError(target)
    source_rows = _read_with_file_metadata(spark, source, partition_by)
    if cutoff:
        source_rows = source_rows.filter(col("event_date") < lit(cutoff).cast("date"))
    source_stats = checkpoint_reliably(_compute_partition_stats(source_rows))
    repartitioned = _one_task_per_file(source_rows, source_stats, file_bytes)
    repartitioned.select(*CLEAN_FIELDS).write.parquet(
        target, partitionBy=list(partition_by)
    )

    target_stats = _compute_partition_stats(
        _read_with_file_metadata(spark, target, partition_by)
    )
    reconciliation = checkpoint_reliably(
        source_stats.selectExpr(
            "part", "files AS files_before", "content AS expected"
        ).join(
            target_stats.selectExpr("part", "files AS files_after", "content AS found"),
            "part",
            "full",
        )
    )
    if mismatch := reconciliation.filter(
        ~col("found").eqNullSafe(col("expected"))
    ).first():
        raise CompactionError(f"{target} differs from {source} in {mismatch}")
    return reconciliation.select("part.*", "files_before", "files_after")


def expire(spark: SparkSession, path: str, cutoff: date | str) -> list[str]:
    """Hide partitions before ``cutoff`` from readers and return their paths. No data is read."""
    cutoff_date = date.fromisoformat(str(cutoff))
    set_retention_cutoff(spark, path, cutoff_date)
    partition_dates = {
        f"{folder}/{name}": _parse_partition_date(name)
        for folder in list_bronze_folders(spark, path)
        for name in files.list_names(spark, folder, _DAY_PREFIX)
    }
    return [
        folder for folder, day in partition_dates.items() if day and day < cutoff_date
    ]


def purge_expired_days(
    workspace: Workspace, table_name: str, cutoff: date | str
) -> int:
    """Delete a workspace table's expired date partitions and return the number deleted."""
    expired_folders = expire(workspace.spark, workspace.path(table_name), cutoff)
    for folder in expired_folders:
        workspace.remove(folder.removeprefix(workspace.path("")))
    return len(expired_folders)


def build_partition_filter(
    first_day: date | str, last_day: date | str, countries: Sequence[str]
) -> Column:
    """Build a predicate on partition columns only, so that Spark can prune other partitions."""
    start_date, end_date = (lit(day).cast("date") for day in (first_day, last_day))
    return col("event_date").between(start_date, end_date) & col("country").isin(
        *countries
    )


def compact_and_report(workspace: Workspace, table_name: str) -> DataFrame:
    """Compact a workspace table, delete the source files and return per-partition statistics."""
    spark = workspace.spark
    target = workspace.path("compacted")
    file_counts = compact(spark, workspace.path(table_name), target)
    workspace.remove(table_name)
    partition_stats = (
        read_bronze(spark, target)
        .groupBy(*BRONZE_PARTITIONS)
        .agg(
            count("*").alias("row_count"),
            countDistinct(*READING_KEY).alias("distinct_keys"),
            F.sum(when(is_finite(), col("value"))).alias("value_sum"),
        )
    )
    return null_safe_join(partition_stats, file_counts, BRONZE_PARTITIONS, "inner")


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the bronze history into small files to simulate frequent commits, then compact it."""
    workspace = Workspace(spark, "compaction")
    bronze = load(spark, data_dir, "bronze_readings")
    num_small_files = _SMALL_FILES_PER_CORE * spark.sparkContext.defaultParallelism
    rows_per_file = bronze.count() // num_small_files
    writer = bronze.write.option("maxRecordsPerFile", rows_per_file + 1)
    writer.parquet(workspace.path("bronze"), partitionBy=list(BRONZE_PARTITIONS))
    return compact_and_report(workspace, "bronze")


def bronze_retention_purge(
    spark: SparkSession, data_dir: str, cutoff: date | str = "2025-03-31"
) -> DataFrame:
    """Purge days before ``cutoff`` from a bronze copy and report row counts before and after."""
    workspace = Workspace(spark, "retention")
    path = workspace.path("bronze")
    append_bronze(load(spark, data_dir, "bronze_readings"), path)

    def count_partition_rows(alias: str) -> DataFrame:
        return (
            read_bronze(spark, path)
            .groupBy(*BRONZE_PARTITIONS)
            .agg(count("*").alias(alias))
        )

    counts_before = checkpoint_reliably(count_partition_rows("rows_before"))
    purge_expired_days(workspace, "bronze", cutoff)
    joined = null_safe_join(
        counts_before, count_partition_rows("rows_after"), BRONZE_PARTITIONS, "left"
    )
    return joined.fillna(0, ["rows_after"])


def bronze_slice_read(
    spark: SparkSession,
    data_dir: str,
    first_day: date | str = "2025-03-31",
    last_day: date | str = "2025-04-01",
    countries: Sequence[str] = ("NL", "PL"),
) -> DataFrame:
    """Write the bronze history partitioned by day and country, then read selected partitions."""
    path = Workspace(spark, "slice").path("bronze")
    append_bronze(load(spark, data_dir, "bronze_readings"), path)
    return read_bronze(spark, path).filter(
        build_partition_filter(first_day, last_day, countries)
    )


def _read_with_file_metadata(
    spark: SparkSession, path: str, partition_by: Sequence[str]
) -> DataFrame:
    """Read bronze rows with file split metadata and their partition values in a ``part`` struct."""
    rows = read_bronze(spark, path, ["file_path", "file_size", "file_block_start"])
    return rows.withColumn("part", struct(*partition_by))


def _compute_partition_stats(rows: DataFrame) -> DataFrame:
    """Compute ``files``, ``bytes`` and ``content`` (row count and checksum) for each partition."""
    file_stats = rows.groupBy("part", "file_path", "file_size").agg(
        count("*").alias("rows"),
        F.sum(F.hash(*CLEAN_FIELDS)).cast("decimal(28)").alias("hashes"),
    )
    return file_stats.groupBy("part").agg(
        count("*").alias("files"),
        F.sum("file_size").alias("bytes"),
        struct(F.sum("rows").alias("rows"), F.sum("hashes").alias("checksum")).alias(
            "content"
        ),
    )


def _one_task_per_file(
    rows: DataFrame, partition_stats: DataFrame, file_bytes: int
) -> DataFrame:
    """Repartition by hashing file splits into a number of output files based on partition size."""
    target_file_count = least("files", ceil(col("bytes") / file_bytes)).alias("wanted")
    file_counts = partition_stats.select("part", target_file_count)
    file_index = pmod(xxhash64("file_path", "file_block_start"), "wanted")
    num_tasks = file_counts.agg(F.sum("wanted")).first()[0] or 1
    return rows.join(broadcast_if_small(file_counts), "part").repartition(
        num_tasks, "part", file_index
    )


def _parse_partition_date(folder_name: str) -> date | None:
    """Parse a partition folder's date, or return None if invalid. Such folders never expire."""
    try:
        return date.fromisoformat(folder_name.removeprefix(_DAY_PREFIX))
    except ValueError:
        return None
