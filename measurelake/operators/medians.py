"""Exact medians of groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get

from measurelake.operators.lookups import look_up
from measurelake.operators.sizing import MAX_GROUP_ROWS, find_hot_keys
from measurelake.operators.slices import SLICE_COLUMN, with_range_slices
from measurelake.storage.workspace import checkpoint_reliably


def sorted_array_median(values: Column) -> Column:
    """Return the median of a sorted array, or null if empty. For groups known to be small."""
    size = F.size(values)
    lower, upper = (
        get(values, (position / 2).cast("int")) for position in (size - 1, size)
    )
    return lower / 2 + upper / 2


class GroupMedians:
    """Compute per-group medians of finite values, measuring group sizes once up front.

    Spark's ``median`` holds a whole group in one task's memory, so it is used only for groups of up
    to about ``max_rows``. Larger (skewed) groups are split into slices by value range, and only the
    slices containing the median are sorted. The grouping columns must not be null.
    """

    def __init__(
        self, df: DataFrame, group: Sequence[str], max_rows: int = MAX_GROUP_ROWS
    ):
        self._group = list(group)
        self._crowded = find_hot_keys(df, group, max_rows)
        self.any_crowded = self._crowded is not None

    def attach(self, df: DataFrame, **values: Column) -> DataFrame:
        """Add the group's ``row_count`` and a median column for each named expression.

        An expression may reference the medians that precede it.
        """
        regular_df, skewed_df = self._split(df)
        group_window = Window.partitionBy(*self._group)
        regular_df = regular_df.withColumn("row_count", count("*").over(group_window))
        for name, value in values.items():
            regular_df = regular_df.withColumn(name, F.median(value).over(group_window))
            if skewed_df is not None:
                medians = self._by_slices(skewed_df, value).withColumnRenamed(
                    "median", name
                )
                skewed_df = skewed_df.drop("row_count", name)
                skewed_df = look_up(
                    skewed_df, checkpoint_reliably(medians), self._group
                )
        return regular_df if skewed_df is None else regular_df.unionByName(skewed_df)

    def aggregate(self, df: DataFrame, value: Column) -> DataFrame:
        """Return one row per group, with its ``row_count`` and ``median``."""
        regular_df, skewed_df = self._split(df)
        medians = regular_df.groupBy(*self._group).agg(
            count("*").alias("row_count"), F.median(value).alias("median")
        )
        return (
            medians
            if skewed_df is None
            else medians.unionByName(self._by_slices(skewed_df, value))
        )

    def _split(self, df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        if not self.any_crowded:
            return df, None
        skewed_df = checkpoint_reliably(
            df.join(self._crowded, self._group, "left_semi")
        )
        return df.join(self._crowded, self._group, "left_anti"), skewed_df

    def _by_slices(self, df: DataFrame, value: Column) -> DataFrame:
        group = self._group
        sliced_values = with_range_slices(
            df.select(*group, (value + 0.0).alias("level")), col("level")
        )

        # Positions are zero-based; each range covers [start, start + count).
        start = col("start")
        end = col("start") + col("count")
        contains_median = (2 * start <= col("row_count")) & (
            2 * end >= col("row_count")
        )

        def count_preceding_rows(order_col: str, *partition_cols: str) -> Column:
            window = Window.partitionBy(*partition_cols).orderBy(order_col)
            return F.sum("count").over(window) - col("count")

        slices = sliced_values.groupBy(*group, SLICE_COLUMN).count()
        slices = slices.withColumns(
            {
                "start": count_preceding_rows(SLICE_COLUMN, *group),
                "row_count": F.sum("count").over(Window.partitionBy(*group)),
            }
        )
        median_slices = checkpoint_reliably(
            slices.filter(contains_median).drop("count")
        )
        middle_values = (
            look_up(sliced_values, median_slices, [*group, SLICE_COLUMN])
            .groupBy(*group, SLICE_COLUMN, "start", "row_count", "level")
            .count()
            .withColumn(
                "start", start + count_preceding_rows("level", *group, SLICE_COLUMN)
            )
            .filter(contains_median)
        )
        median = F.min("level") / 2 + F.max("level") / 2
        return middle_values.groupBy(*group, "row_count").agg(median.alias("median"))
