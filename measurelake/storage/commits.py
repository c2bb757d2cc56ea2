"""Numbered, write-once Parquet folders that become visible only when committed."""

import math
from collections.abc import Iterable
from functools import cached_property
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from measurelake.storage import files
from measurelake.storage.workspace import Workspace

_COMMIT_MARKER = ".complete"


def read_folders(
    spark: SparkSession, folders: Iterable[str], schema: StructType
) -> DataFrame:
    """Read the given Parquet folders, or return an empty DataFrame if there are none."""
    folders = list(folders)
    if folders:
        return spark.read.schema(schema).parquet(*folders)
    return (
        spark.range(1)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


class Commits:
    """The committed output of a single writer, stored as one folder per step.

    Each attempt writes to its own folder, then writes a commit marker. Failed attempts are never
    read and retrying a committed step is a no-op, so ``foreachBatch`` output is exactly-once.

    With ``snapshots``, each step supersedes the previous one. A run then retains only the last two
    that it wrote: the latest, and the one that a retry of the latest would start from.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        snapshots: bool = False,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._kept = 2 if snapshots else math.inf
        self._attempts = count()
        self._own: dict[int, str] = {}
        self.folders: dict[int, str] = {
            int(marker.split("-")[-2]): marker.removesuffix(_COMMIT_MARKER)
            for marker in files.glob_paths(spark, path, f"run-*/step-*{_COMMIT_MARKER}")
        }

    def write(self, step: int, df: DataFrame) -> None:
        """Write and commit a step's output, unless it is already committed."""
        if step in self.folders:
            return
        name = f"step-{step:010d}-{next(self._attempts)}"
        df.select(*self._schema.names).write.parquet(self._run.path(name))
        files.write_text(self._spark, self._run.path(name + _COMMIT_MARKER), "")
        self.folders[step], self._own[step] = self._run.path(name), name
        if len(self._own) > self._kept:
            oldest_step = min(self._own)
            self._run.remove(self._own[oldest_step] + _COMMIT_MARKER)
            self._run.remove(self._own.pop(oldest_step))
            del self.folders[oldest_step]

    def read_all(self) -> DataFrame:
        return read_folders(self._spark, self.folders.values(), self._schema)

    def read_last(self, before: float = math.inf) -> DataFrame:
        """Read the latest committed step numbered below ``before``.

        A step passes its own number so that retries read the same input.
        """
        prior_steps = sorted(step for step in self.folders if step < before)
        return read_folders(
            self._spark, (self.folders[step] for step in prior_steps[-1:]), self._schema
        )

    @cached_property
    def _run(self) -> Workspace:
        return Workspace(self._spark, "run", self._path)
