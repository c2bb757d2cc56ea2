"""Skew-aware window calculations over groups that may be too large for one task.

A standard window sorts each group in a single task, so it is only used for unskewed groups. Skewed
groups are range-partitioned into slices by their ordering column. Windows run within each slice,
and only boundary rows or per-slice totals are combined afterwards to propagate results across slices.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    when,
    zeroifnull,
)

from measurelake.operators.sizing import (
    MAX_GROUP_ROWS,
    find_hot_keys,
    estimate_task_count,
)
from measurelake.operators.slices import SLICE_COLUMN, with_range_slices

_BOUNDARY_PARTITION = -1
_RUN_COLUMNS = ("run_no", "value", "length", "first_stamp", "last_stamp", "next_stamp")


class OrderedGroups:
    """Window operations on groups ordered by a number or timestamp that is unique per group.

    The grouping columns must not be null; without any, all rows form one group. The input is read
    more than once, so pass a scan or a checkpoint.
    """

    def __init__(
        self,
        df: DataFrame,
        group: Sequence[str],
        order: str,
        max_rows: int = MAX_GROUP_ROWS,
    ):
        self._rows = df
        self._group = list(group)
        self._order = order
        self._whole: DataFrame | None = df
        self._sliced: DataFrame | None = None
        if not group:
            self._whole = None
            self._sliced = with_range_slices(df, col(order))
        elif (hot_keys := find_hot_keys(df, group, max_rows)) is not None:
            self._whole = df.join(hot_keys, self._group, "left_anti")
            self._sliced = with_range_slices(
                df.join(hot_keys, self._group, "left_semi"), col(order)
            )

    def with_previous(self, value: Column, name: str) -> DataFrame:
        """Add ``value`` from the previous row in the group, or null for the first row."""

        def lag_sliced(sliced: DataFrame) -> DataFrame:
            slice_window = self._window(SLICE_COLUMN)
            is_first, is_last = (
                shift(SLICE_COLUMN).over(slice_window).isNull() for shift in (lag, lead)
            )
            boundary_cols = {
                "opens": is_first,
                "meeting": _merge_partition_key(is_first | is_last),
            }
            flagged = sliced.withColumns(
                {name: lag(value).over(slice_window), **boundary_cols}
            )
            boundary_lag = lag(value).over(self._window("meeting"))
            previous = when(col("opens"), boundary_lag).otherwise(col(name))
            return flagged.withColumn(name, previous).drop("opens", "meeting")

        group_lag = lag(value).over(self._window())
        return self._combined(
            lambda unsliced: unsliced.withColumn(name, group_lag), lag_sliced
        )

    def with_earlier_max(self, value: Column, name: str) -> DataFrame:
        """Add the running maximum of ``value`` over the group's preceding rows, or null."""
        return self._with_earlier(value, name, F.max, greatest)

    def with_earlier_sum(self, value: Column, name: str) -> DataFrame:
        """Add the running sum of ``value`` over the group's preceding rows, or 0."""
        sums = self._with_earlier(
            value, name, F.sum, lambda a, b: coalesce(a + b, a, b)
        )
        return sums.withColumn(name, zeroifnull(name))

    def equal_value_runs(self, stamp: str, min_length: int = 1) -> DataFrame:
        """Return one row per maximal run of consecutive rows with the same ``value`` in a group.

        The result has the grouping columns, ``run_no`` (from 1, counting runs below ``min_length``
        too), ``value``, ``length``, and the ``stamp`` column of the run's first row, its last row
        and the row after it, as ``first_stamp``, ``last_stamp`` and ``next_stamp``.
        """
        group = self._group
        meets_min_length = col("length") >= min_length
        num_tasks = estimate_task_count(self._rows.sparkSession, self._rows.count())

        def find_unsliced_runs(unsliced: DataFrame) -> DataFrame:
            runs = self._pieces_of_runs(unsliced, stamp, num_tasks).withColumnRenamed(
                "piece_no", "run_no"
            )
            return runs.select(*group, *_RUN_COLUMNS)

        def find_sliced_runs(sliced: DataFrame) -> DataFrame:
            is_boundary = (col("piece_no") == 1) | col("is_last")
            partial_runs = self._pieces_of_runs(
                sliced, stamp, num_tasks, SLICE_COLUMN
            ).filter(is_boundary | meets_min_length)
            runs = _merge_adjacent_runs(
                partial_runs.withColumn("meeting", _merge_partition_key(is_boundary)),
                group,
            )
            # All runs that start in a slice share one offset from local to group-wide run number.
            offset = F.max("number_offset").over(
                Window.partitionBy(*group, SLICE_COLUMN)
            )
            numbered = runs.withColumn("run_no", offset + col("piece_no"))
            return numbered.select(*group, *_RUN_COLUMNS)

        return self._combined(find_unsliced_runs, find_sliced_runs).filter(
            meets_min_length
        )

    def _window(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*self._group, *extra_keys).orderBy(self._order)

    def _combined(
        self,
        transform_unsliced: Callable[[DataFrame], DataFrame],
        transform_sliced: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        if self._sliced is None:
            return transform_unsliced(self._whole)
        skewed = transform_sliced(self._sliced).drop(SLICE_COLUMN)
        return (
            skewed
            if self._whole is None
            else transform_unsliced(self._whole).unionByName(skewed)
        )

    def _with_earlier(
        self,
        value: Column,
        name: str,
        aggregate: Callable[[Column | str], Column],
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        def aggregate_preceding(column: Column | str, window: WindowSpec) -> Column:
            return aggregate(column).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )

        def aggregate_unsliced(unsliced: DataFrame) -> DataFrame:
            return unsliced.withColumn(name, aggregate_preceding(value, self._window()))

        def aggregate_sliced(sliced: DataFrame) -> DataFrame:
            slice_key = [*self._group, SLICE_COLUMN]
            totals_window = Window.partitionBy(*self._group).orderBy(SLICE_COLUMN)
            totals = sliced.groupBy(*slice_key).agg(aggregate(value).alias("total"))
            prior_totals = totals.select(
                *slice_key, aggregate_preceding("total", totals_window).alias("carried")
            )
            partials = sliced.withColumn(
                name, aggregate_preceding(value, self._window(SLICE_COLUMN))
            )
            combined = combine(col("carried"), col(name))
            return (
                partials.join(prior_totals, slice_key)
                .withColumn(name, combined)
                .drop("carried")
            )

        return self._combined(aggregate_unsliced, aggregate_sliced)

    def _pieces_of_runs(
        self, df: DataFrame, stamp: str, num_tasks: int, *extra_keys: str
    ) -> DataFrame:
        """Return the runs within each group or slice, numbered from 1.

        Each run is derived from its first and last row in sorted order. An aggregation would hold
        all of a task's runs in memory, and there may be as many runs as rows.
        """
        window = self._window(*extra_keys)
        value = col("value")
        is_first, is_last = (
            shift(self._order).over(window).isNull() for shift in (lag, lead)
        )
        flagged = df.repartition(num_tasks, *self._group, *extra_keys).withColumns(
            {
                "opens_piece": is_first | ~value.eqNullSafe(lag(value).over(window)),
                "closes_piece": is_last | ~value.eqNullSafe(lead(value).over(window)),
                "is_last": is_last,
                "next_stamp": lead(stamp).over(window),
                "place": row_number().over(window),
            }
        )
        is_run_start = col("opens_piece")
        is_run_end = col("closes_piece") | col(self._order).isNull()

        def get_start_value(name: str) -> Column:
            return when(is_run_start, col(name)).otherwise(lag(name).over(window))

        running_window = window.rowsBetween(Window.unboundedPreceding, 0)
        run_cols = {
            "piece_no": count_if(is_run_start).over(running_window),
            "value": get_start_value("value"),
            "length": (col("place") - get_start_value("place") + 1).cast("long"),
            "first_stamp": get_start_value(stamp),
            "last_stamp": col(stamp),
        }
        runs = (
            flagged.filter(is_run_start | is_run_end)
            .withColumns(run_cols)
            .filter(is_run_end)
        )
        return runs.select(
            *self._group, *extra_keys, *run_cols, "next_stamp", "is_last"
        )


def _merge_partition_key(is_boundary: Column) -> Column:
    """Return the merge step's partition key: a shared key for boundary rows, otherwise the slice."""
    return when(is_boundary, _BOUNDARY_PARTITION).otherwise(col(SLICE_COLUMN))


def _merge_adjacent_runs(partial_runs: DataFrame, group: Sequence[str]) -> DataFrame:
    """Merge each slice's first run into the previous slice's last run if their values match."""
    merge_window = Window.partitionBy(*group, "meeting").orderBy(
        SLICE_COLUMN, "piece_no"
    )
    running_window = merge_window.rowsBetween(Window.unboundedPreceding, 0)
    is_continuation = (
        (col("piece_no") == 1)
        & lag(SLICE_COLUMN).over(merge_window).isNotNull()
        & col("value").eqNullSafe(lag("value").over(merge_window))
    )
    next_slice_stamp = when(col("is_last"), lead("first_stamp").over(merge_window))
    annotated = partial_runs.withColumns(
        {
            # A slice's last run also accounts for the interior runs between it and the first.
            "new_runs": when(is_continuation, 0).otherwise(
                greatest(col("piece_no") - 1, lit(1))
            ),
            "next_stamp": next_slice_stamp.otherwise(col("next_stamp")),
            "turn": row_number().over(merge_window),
        }
    )
    numbered = annotated.withColumn(
        "runs_so_far", F.sum("new_runs").over(running_window)
    )
    runs = numbered.groupBy(*group, "meeting", "runs_so_far").agg(
        F.sum("length").alias("length"),
        *(
            min_by(c, "turn").alias(c)
            for c in ("value", "first_stamp", SLICE_COLUMN, "piece_no")
        ),
        *(max_by(c, "turn").alias(c) for c in ("last_stamp", "next_stamp")),
    )
    offset = when(
        col("meeting") == _BOUNDARY_PARTITION, col("runs_so_far") - col("piece_no")
    )
    return runs.withColumn("number_offset", offset)
