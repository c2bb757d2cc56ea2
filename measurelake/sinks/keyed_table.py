"""A Parquet table with one row per key."""

import json
from collections.abc import Collection, Iterable, Sequence
from functools import cached_property
from itertools import count, filterfalse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, unix_date
from pyspark.sql.types import StructType

from measurelake.functions.times import (
    HOURS_PER_DAY,
    day_number,
    to_epoch_hour,
    in_time_ranges,
)
from measurelake.model import DAY, INTEGER, build_schema
from measurelake.operators import sizing
from measurelake.operators.merge import upsert
from measurelake.storage import files
from measurelake.storage.commits import read_folders
from measurelake.storage.workspace import Workspace

_HOUR_COLUMN = "hour"
_MAX_FOLDERS_FOR_SMALL_UPSERT = 16

Manifest = dict[int, str]


class KeyedTable:
    """A single-writer table with atomic upserts.

    It is partitioned by the UTC hour of ``time_column``, one of the key columns, so a key never
    changes partition. An upsert rewrites the affected partitions, then publishes a JSON manifest
    that maps each hour to its folder. To avoid many small files, hours share a folder after the
    initial load and after a small upsert that spans many hours.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        time_column: str | None = None,
    ):
        self._spark = spark
        self._path = files.qualify_path(spark, path).rstrip("/")
        self._columns = schema.names
        self._with_hour = StructType(
            [*schema, *build_schema(**{_HOUR_COLUMN: INTEGER})]
        )
        self._key = list(key)
        self._hour = _hour_partition_expr(schema, time_column).alias(_HOUR_COLUMN)
        self._writes = count()
        self._superseded: list[str] = []

    def read(self, days: Iterable[object] | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to the given days."""
        _, manifest = self._current()
        if days is not None:
            epoch_days = set(map(day_number, days))
            manifest = _filter_manifest(
                manifest,
                [hour for hour in manifest if hour // HOURS_PER_DAY in epoch_days],
            )
        return self._rows_of(manifest)

    def create(self, df: DataFrame, verify: bool = False) -> None:
        """Populate a new table without a shuffle. Keys must be unique; ``verify`` checks this."""
        if self._current()[1]:
            raise ValueError(f"{self._path} has rows already")
        name = f"first-{next(self._writes)}"
        staged = self._run.store(name, self._placed(df))
        if verify and (
            duplicate := staged.groupBy(*self._key).count().filter("count > 1").first()
        ):
            raise ValueError(f"a key is repeated: {duplicate}")
        hours = staged.agg(collect_set(_HOUR_COLUMN)).first()[0]
        self._publish(dict.fromkeys(hours, self._run.path(name)))

    def upsert(self, changes: DataFrame, retained: Sequence[str] = ()) -> int:
        """Upsert ``changes``, which must have at most one row per key, and return its row count.

        The ``retained`` columns keep their existing values. Empty input is a no-op.
        ``changes`` is recomputed after executor loss and must then produce the same keys.
        """
        changes = changes.select(*self._columns).persist()
        try:
            key_bytes_expr = sizing.estimate_total_bytes(changes.select(*self._key))
            stats = changes.agg(F.count("*"), key_bytes_expr, collect_set(self._hour))
            row_count, key_bytes, hours = stats.first()
            if row_count:
                can_broadcast = key_bytes <= sizing.MAX_BROADCAST_BYTES
                self._publish(
                    self._write(
                        self.merged(changes, hours, retained, can_broadcast),
                        hours,
                        can_broadcast,
                    )
                )
            return row_count
        finally:
            changes.unpersist()

    def merged(
        self,
        changes: DataFrame,
        hours: Collection[int],
        retained: Sequence[str],
        few: bool,
    ) -> DataFrame:
        """Return the rows of ``hours`` with ``changes`` applied, clustered by hour in one shuffle.

        No other partition is read. ``few`` means the changed keys are small enough to broadcast.
        """
        if not (affected_partitions := _filter_manifest(self._current()[1], hours)):
            null_columns = {
                name: lit(None).cast(changes.schema[name].dataType) for name in retained
            }
            return sizing.repartition_for_write(
                self._placed(changes.withColumns(null_columns)), _HOUR_COLUMN
            )
        existing = self._rows_of(affected_partitions)
        if few:
            merged_df = upsert(existing, changes, self._key, retained, few)
            return sizing.repartition_for_write(self._placed(merged_df), _HOUR_COLUMN)
        existing, changes = self._placed(existing), self._placed(changes)
        return upsert(
            existing,
            changes,
            [_HOUR_COLUMN, *self._key],
            retained,
            few,
            by_key_ranges=True,
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        return df.select(*self._columns, self._hour)

    def _rows_of(self, manifest: Manifest) -> DataFrame:
        df = read_folders(
            self._spark, filter(_is_hour_partition, manifest.values()), self._with_hour
        )
        for folder in sorted(set(filterfalse(_is_hour_partition, manifest.values()))):
            is_current = in_time_ranges(
                col(_HOUR_COLUMN), (h for h in manifest if manifest[h] == folder)
            )
            df = (
                read_folders(self._spark, [folder], self._with_hour)
                .filter(is_current)
                .union(df)
            )
        return df.drop(_HOUR_COLUMN)

    def _write(self, df: DataFrame, hours: Collection[int], few: bool) -> Manifest:
        folder = self._run.path(f"upsert-{next(self._writes)}")
        if few and len(hours) > _MAX_FOLDERS_FOR_SMALL_UPSERT:
            df.sortWithinPartitions(_HOUR_COLUMN).write.parquet(folder)
            return dict.fromkeys(hours, folder)
        df.write.parquet(folder, partitionBy=_HOUR_COLUMN)
        return {hour: f"{folder}/{_HOUR_COLUMN}={hour}" for hour in hours}

    def _current(self) -> tuple[str | None, Manifest]:
        """Return the path and contents of the latest manifest."""
        manifest_paths = files.glob_paths(
            self._spark, self._path, "run-*/listing-*.json"
        )
        latest_path = max(manifest_paths, key=_parse_manifest_version, default=None)
        entries = (
            json.loads(files.read_text(self._spark, latest_path)) if latest_path else {}
        )
        return latest_path, {
            int(hour): f"{self._path}/{folder}" for hour, folder in entries.items()
        }

    def _publish(self, updates: Manifest) -> None:
        """Commit a new manifest and delete this run's obsolete files.

        The previous snapshot is retained so that in-flight readers can finish.
        """
        previous_path, manifest = self._current()
        entries = {
            h: folder[len(self._path) + 1 :]
            for h, folder in (manifest | updates).items()
        }
        name = f"listing-{_parse_manifest_version(previous_path) + 1 if previous_path else 0:010d}.json"
        files.write_text_atomic(self._spark, self._run.path(name), json.dumps(entries))
        for path in self._superseded:
            if path.startswith(self._run.path("")):
                self._run.remove(path.removeprefix(self._run.path("")))
        active_folders = set((manifest | updates).values())
        active_write_folders = set(map(_get_write_folder, active_folders))
        self._superseded = [
            (
                folder
                if _get_write_folder(folder) in active_write_folders
                else _get_write_folder(folder)
            )
            for folder in set(manifest.values()) - active_folders
        ]
        self._superseded += [previous_path] if previous_path else []

    @cached_property
    def _run(self) -> Workspace:
        return Workspace(self._spark, "run", self._path)


def _filter_manifest(manifest: Manifest, hours: Iterable[int]) -> Manifest:
    return {hour: manifest[hour] for hour in hours if hour in manifest}


def _is_hour_partition(folder: str) -> bool:
    return folder.rpartition("/")[2].startswith(f"{_HOUR_COLUMN}=")


def _get_write_folder(folder: str) -> str:
    return folder.rpartition("/")[0] if _is_hour_partition(folder) else folder


def _parse_manifest_version(listing_file: str) -> int:
    return int(listing_file.rpartition("-")[2].removesuffix(".json"))


def _hour_partition_expr(schema: StructType, time_column: str | None) -> Column:
    """Return the epoch hour to partition by.

    A date maps to its first hour. A table without a time column has a single partition.
    """
    if time_column is None:
        return lit(0).cast("long")
    if schema[time_column].dataType == DAY:
        return unix_date(time_column).cast("long") * HOURS_PER_DAY
    return to_epoch_hour(time_column)
