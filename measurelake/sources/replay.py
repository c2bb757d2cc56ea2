"""Replay a stored table as a stream with configurable micro-batch order and boundaries."""

import math
from collections import Counter, deque

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, unix_date

from measurelake.functions.times import to_utc_date
from measurelake.operators.ordered import OrderedGroups
from measurelake.operators.slices import SLICE_COLUMN, with_range_slices
from measurelake.sources.segments import SEGMENT, SegmentFolder
from measurelake.storage import files
from measurelake.storage.workspace import Workspace

_SPLIT_COLUMN = "cut"
_MIN_ROWS_PER_FILE = 10_000
_FILES_PER_CORE = 4
_BATCH_ROWS_PER_CORE = 10_000_000


class Replay:
    """Splits a table into segments in one parallel write and publishes them to a segment folder.

    The folder is temporary and deleted on context exit, unless a persistent ``path`` is given.
    Order-independent jobs don't need this and stream the table's files directly.
    """

    def __init__(
        self, segmented_df: DataFrame, row_count: int, path: str | None = None
    ):
        """``segmented_df`` must have an integer ``cut`` column that increases with each segment."""
        self._spark = segmented_df.sparkSession
        self._workspace = Workspace(self._spark, "replay", path and f"{path}-staging")
        # A segment may come from a single input split, and should still keep all cores busy.
        target_file_count = (
            _FILES_PER_CORE * self._spark.sparkContext.defaultParallelism
        )
        rows_per_file = max(row_count // target_file_count, _MIN_ROWS_PER_FILE)
        writer = segmented_df.write.option("maxRecordsPerFile", rows_per_file)
        writer.parquet(self._workspace.path("waiting"), partitionBy=_SPLIT_COLUMN)

        staged_files = files.glob_paths(
            self._spark, self._workspace.path("waiting"), "*/*.parquet"
        )
        self._file_counts = Counter(file.rpartition("/")[0] for file in staged_files)
        self._waiting = deque(
            sorted(self._file_counts, key=lambda folder: int(folder.split("=")[-1]))
        )
        self.rows_per_segment = math.ceil(row_count / max(self.waiting, 1))
        schema = segmented_df.drop(_SPLIT_COLUMN).schema
        self.folder = SegmentFolder(
            self._spark, path or self._workspace.path("topic"), schema
        )
        self._max_files = self.folder.create(
            max(self._file_counts.values(), default=target_file_count)
        )
        self._next = max(self.folder.numbers(), default=-1) + 1

    @classmethod
    def by_delivery(cls, messages: DataFrame, path: str | None = None) -> "Replay":
        """Create one segment per *delivery*: the messages with the same UTC ``broker_ts`` date."""
        segmented_df = messages.withColumn(
            _SPLIT_COLUMN, unix_date(to_utc_date("broker_ts"))
        )
        return cls(segmented_df, messages.count(), path)

    @classmethod
    def in_order(
        cls, df: DataFrame, order: Column, num_segments: int | None = None
    ) -> "Replay":
        """Split by numeric ``order`` ranges into similarly sized segments, at least 2 by default."""
        row_count = df.count()
        if num_segments is None:
            cores = df.sparkSession.sparkContext.defaultParallelism
            num_segments = max(math.ceil(row_count / (cores * _BATCH_ROWS_PER_CORE)), 2)
        return cls(
            with_range_slices(df, order, num_segments).withColumnRenamed(
                SLICE_COLUMN, _SPLIT_COLUMN
            ),
            row_count,
        )

    @classmethod
    def capped(
        cls, messages: DataFrame, max_messages: int, path: str | None = None
    ) -> "Replay":
        """Create segments of exactly ``max_messages`` in offset order; the last may be smaller.

        Only the offsets are sorted, to find each segment's start offset. No payload is shuffled.
        """
        if max_messages < 1:
            raise ValueError("max_messages must be at least 1")
        offsets = OrderedGroups(messages.select("msg_offset"), [], "msg_offset")
        ranked = offsets.with_earlier_sum(lit(1), "earlier")
        start_offsets = (
            ranked.filter(col("earlier") % max_messages == 0)
            .select("msg_offset")
            .collect()
        )
        segment_index = expr(
            _build_offset_bisect_sql(sorted(offset for (offset,) in start_offsets))
        )
        return cls(
            messages.withColumn(_SPLIT_COLUMN, segment_index),
            len(start_offsets) * max_messages,
            path,
        )

    @property
    def waiting(self) -> int:
        return len(self._waiting)

    def stream(self) -> DataFrame:
        """Publish all pending segments and stream them one per micro-batch."""
        self.deliver()
        return self.folder.stream().drop(SEGMENT)

    def deliver(self, max_segments: int | None = None) -> None:
        """Publish the pending segments, up to ``max_segments`` if given."""
        for _ in range(
            self.waiting if max_segments is None else min(max_segments, self.waiting)
        ):
            segment_path = self._waiting[0]
            if self._file_counts[segment_path] > self._max_files:
                df = self._spark.read.parquet(segment_path)
                segment_path = f"{segment_path}-packed"
                df.coalesce(self._max_files).write.parquet(segment_path)
            self.folder.adopt(segment_path, self._next)
            self.pass_over()

    def pass_over(self) -> None:
        """Skip the next segment, as if retention had deleted it before it was read."""
        if self._waiting:
            self._waiting.popleft()
            self._next += 1

    def __enter__(self) -> "Replay":
        return self

    def __exit__(self, *_) -> None:
        self._workspace.remove("waiting")
        self._workspace.remove("topic")


def _build_offset_bisect_sql(offsets: list[int], base_index: int = 0) -> str:
    """Build SQL to binary search sorted offsets for the index of the last one <= ``msg_offset``."""
    if not (mid := len(offsets) // 2):
        return str(base_index)
    lower = _build_offset_bisect_sql(offsets[:mid], base_index)
    upper = _build_offset_bisect_sql(offsets[mid:], base_index + mid)
    return f"if(msg_offset < {offsets[mid]}, {lower}, {upper})"
