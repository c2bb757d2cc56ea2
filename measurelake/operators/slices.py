"""Range-partition rows into slices of roughly equal size to avoid a single-task sort."""

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

SLICE_COLUMN = "order_slice"

_MIN_SLICES = 128
_SLICES_PER_TASK = 4
_MAX_SLICES = 50_000
_MIN_PROBES, _PROBES_PER_SLICE = 20_000, 40


def with_range_slices(
    df: DataFrame, order: Column, num_slices: int | None = None
) -> DataFrame:
    """Add ``SLICE_COLUMN``, a zero-based index of similarly sized ranges of a numeric sort key.

    Estimating the bounds reads only the sort key. By default each task gets a few slices.
    """
    with_position = df.withColumn("slice_position", order.cast("double"))
    bounds = _estimate_slice_bounds(
        with_position.select("slice_position"), num_slices or _slices_for(df)
    )
    if not bounds:
        return df.withColumn(SLICE_COLUMN, lit(0))
    bucketizer = Bucketizer(
        splits=[-math.inf, *bounds, math.inf],
        inputCol="slice_position",
        outputCol=SLICE_COLUMN,
    )
    sliced = bucketizer.transform(with_position)
    return sliced.withColumn(SLICE_COLUMN, col(SLICE_COLUMN).cast("int")).drop(
        "slice_position"
    )


def _slices_for(df: DataFrame) -> int:
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = max(shuffle_partitions, spark.sparkContext.defaultParallelism)
    return min(max(_SLICES_PER_TASK * num_tasks, _MIN_SLICES), _MAX_SLICES)


def _estimate_slice_bounds(positions: DataFrame, num_slices: int) -> list[float]:
    """Estimate quantiles from a bounded sample, as Spark's own range partitioning does.

    The bounds only affect load balancing: every row gets a slice, and no result depends on them.
    """
    if num_slices == 1:
        return []
    sample_size = max(_PROBES_PER_SLICE * num_slices, _MIN_PROBES)
    sampled = positions.sample(
        sample_size / max(positions.count(), sample_size), seed=0
    )
    probabilities = [i / num_slices for i in range(1, num_slices)]
    return sorted(
        set(
            sampled.approxQuantile(positions.columns[0], probabilities, 1 / sample_size)
        )
    )
