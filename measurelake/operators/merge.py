"""Join-based and sort-based upserts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    first,
    lead,
    lit,
    nvl2,
    struct,
    when,
)

from measurelake.operators.sizing import is_small, estimate_task_count


def null_safe_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Join on ``key`` using null-safe equality. Each key column appears once in the result."""
    right_names = {name: f"other_{name}" for name in key}
    join_condition = expr(
        " AND ".join(f"`{name}` <=> `{right_names[name]}`" for name in key)
    )
    joined = left.join(right.withColumnsRenamed(right_names), join_condition, how)
    if how == "full":
        joined = joined.withColumns(
            {name: coalesce(name, right_names[name]) for name in key}
        )
    return joined.drop(*right_names.values())


def upsert(
    target: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    preserved_cols: Sequence[str] = (),
    few_changes: bool | None = None,
    by_key_ranges: bool = False,
) -> DataFrame:
    """Upsert ``changes`` into ``target``. Keys must be unique in ``changes``.

    A change overwrites the entire target row, nulls included, except for ``preserved_cols`` (such
    as a numeric id), which keep their existing values and are null for new keys.

    If the changed keys are small enough to broadcast, the target is filtered without a shuffle;
    otherwise each side is shuffled once. The size check runs here unless the caller passes its
    result as ``few_changes``.

    With ``by_key_ranges``, the shuffle leaves the result sorted by key in range partitions of
    bounded size, so it can be written partitioned by the first key column without another shuffle.
    """
    changes = changes.select(
        *(name for name in target.columns if name not in preserved_cols)
    )
    if few_changes is None:
        few_changes = is_small(changes.select(*key))
    if few_changes:
        return _upsert_by_anti_join(target, changes, key, preserved_cols)
    if by_key_ranges:
        return _upsert_by_sort(target, changes, key)
    return _upsert_by_shuffle(target, changes, key)


def _upsert_by_anti_join(
    target: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    preserved_cols: Sequence[str],
) -> DataFrame:
    changed_keys = broadcast(changes.select(*key))
    if preserved_cols:
        # Safe to broadcast: at most one target row matches each changed key.
        matched = null_safe_join(
            target.select(*key, *preserved_cols), changed_keys, key, "left_semi"
        )
        changes = null_safe_join(changes, broadcast(matched), key, "left")
    return null_safe_join(target, changed_keys, key, "left_anti").unionByName(changes)


def _upsert_by_shuffle(
    target: DataFrame, changes: DataFrame, key: Sequence[str]
) -> DataFrame:
    update_cols = [name for name in changes.columns if name not in key]
    change_structs = changes.select(*key, struct(*update_cols).alias("change"))
    return _with_change_applied(
        null_safe_join(target, change_structs, key, "full"), update_cols
    )


def _upsert_by_sort(
    target: DataFrame, changes: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Sort each change just before the target row it updates, or insert it if there is no match."""
    update_cols = [name for name in changes.columns if name not in key]
    combined = target.withColumn("is_stored", lit(True)).unionByName(
        changes.withColumn("is_stored", lit(False)), allowMissingColumns=True
    )
    is_stored = col("is_stored")
    key_window = Window.partitionBy(*key).orderBy("is_stored")
    running_window = key_window.rowsBetween(Window.unboundedPreceding, 0)
    matched = combined.repartitionByRange(
        estimate_task_count(combined.sparkSession, combined.count()), *key
    ).select(
        *target.columns,
        first(when(~is_stored, struct(*update_cols)))
        .over(running_window)
        .alias("change"),
        (is_stored | lead(is_stored).over(key_window).isNull()).alias("stays"),
    )
    return _with_change_applied(matched.filter("stays").drop("stays"), update_cols)


def _with_change_applied(df: DataFrame, update_cols: Sequence[str]) -> DataFrame:
    updates = {name: nvl2("change", f"change.{name}", name) for name in update_cols}
    return df.withColumns(updates).drop("change")
