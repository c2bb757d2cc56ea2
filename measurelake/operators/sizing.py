"""Size-based heuristics for broadcast joins, skew detection and partitioning."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from measurelake.storage.workspace import checkpoint_reliably

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
MAX_GROUP_ROWS = 50_000
MAX_TASK_ROWS = 500_000

_BYTES_PER_FIELD = 8
_SAMPLES_PER_HOT_KEY = 200


def estimate_total_bytes(table: DataFrame) -> Column:
    """Return an aggregate that estimates a table's uncompressed size, using actual string lengths."""
    size_exprs = (_width(f"`{field.name}`", field.dataType) for field in table.schema)
    return expr(f"zeroifnull(sum({' + '.join(size_exprs)}))")


def is_small(table: DataFrame) -> bool:
    """Scan a table and return whether it is small enough to broadcast."""
    return table.agg(estimate_total_bytes(table)).first()[0] <= MAX_BROADCAST_BYTES


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table's measured size is within the broadcast threshold.

    Larger tables are shuffled, and adaptive query execution splits the partitions of hot keys.
    """
    return broadcast(table) if is_small(table) else table


def find_hot_keys(
    df: DataFrame, group: Sequence[str], max_rows: int = MAX_GROUP_ROWS
) -> DataFrame | None:
    """Return the keys with more than about ``max_rows`` rows, ready to join, or ``None`` if none.

    Group sizes are estimated from a sample to avoid a full shuffle. The estimates only decide which
    of two exact algorithms processes a group.
    """
    sample_threshold = min(_SAMPLES_PER_HOT_KEY, max_rows)
    sampled = df.select(*group).sample((sample_threshold + 1) / (max_rows + 1), seed=0)
    key_counts = sampled.groupBy(*group).count()
    hot_keys = checkpoint_reliably(
        key_counts.filter(col("count") > sample_threshold).select(*group)
    )
    return None if hot_keys.isEmpty() else broadcast_if_small(hot_keys)


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the smallest task count that uses all cores evenly and keeps each sort in memory."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(math.ceil(row_count / (cores * MAX_TASK_ROWS)), 1)


def has_low_parallelism(scan: DataFrame) -> bool:
    """Return whether a scan has at most half as many partitions as there are cores."""
    return (
        scan.rdd.getNumPartitions() * 2
        <= scan.sparkSession.sparkContext.defaultParallelism
    )


def repartition_to_cores(df: DataFrame, partition_key: Column | str) -> DataFrame:
    return df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, partition_key
    )


def ensure_parallelism(scan: DataFrame, partition_key: Column | str) -> DataFrame:
    """Repartition a scan that would leave at least half the cores idle. Larger scans aren't shuffled."""
    return (
        repartition_to_cores(scan, partition_key) if has_low_parallelism(scan) else scan
    )


def repartition_for_write(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Rebalance rows by output partition, splitting large partitions across tasks.

    Skipped without adaptive query execution, since a large partition would end up in a single task.
    """
    aqe_enabled = df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
    return df.hint("rebalance", *columns) if aqe_enabled else df


def _width(value: str, kind: DataType) -> str:
    """Return a SQL expression that estimates the size of one value in bytes."""
    if isinstance(kind, StructType):
        return " + ".join(
            _width(f"{value}.`{field.name}`", field.dataType) for field in kind
        )
    if isinstance(kind, ArrayType | MapType):
        return _width(f"to_json({value})", StringType())
    if isinstance(kind, StringType | BinaryType):
        return f"{_BYTES_PER_FIELD}L + zeroifnull(octet_length({value}))"
    return f"{_BYTES_PER_FIELD}L"
