"""A folder of Parquet segments that Spark's file source reads one per micro-batch.

The file source ignores folder boundaries and reads a fixed number of files per trigger, oldest
first. Every segment therefore has the same file count, and its files have later modification
times than those of the previous segment.
"""

import time
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from measurelake.model import INTEGER, build_schema
from measurelake.storage import files

SEGMENT = "segment"

_MAX_LISTED_SEGMENTS = 1000


class SegmentFolder:
    """Subfolders ``segment=0``, ``segment=1``, etc. Each is published atomically and may expire."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.path = path
        self._spark = spark
        self._schema = StructType([*schema, *build_schema(**{SEGMENT: INTEGER})])
        self._width_note = f"{path}/_files_per_segment"

    def numbers(self) -> list[int]:
        names = files.list_names(self._spark, self.path, f"{SEGMENT}=")
        return sorted(int(name.partition("=")[2]) for name in names)

    def create(self, files_per_segment: int) -> int:
        """Create the folder if it doesn't exist and return its number of files per segment."""
        if not (files.exists(self._spark, self._width_note) or self.numbers()):
            files.write_text_atomic(
                self._spark, self._width_note, str(files_per_segment)
            )
        return self._width()

    def adopt(self, folder: str, segment_id: int) -> None:
        """Publish a complete Parquet folder as the latest segment, padded with empty files."""
        spark = self._spark
        for file_index in range(
            len(files.glob_paths(spark, folder, "*.parquet")), self._width()
        ):
            files.write_text(spark, f"{folder}/empty-{file_index}.parquet", "")
        previous_paths = (
            f"{self.path}/{SEGMENT}={latest_id}" for latest_id in self.numbers()[-1:]
        )
        mtime = max(
            [
                int(time.time()),
                *(files.get_modified_time(spark, path) + 1 for path in previous_paths),
            ]
        )
        target = f"{self.path}/{SEGMENT}={segment_id}"
        for path in files.glob_paths(spark, folder, "*.parquet"):
            files.set_modified_time(spark, path, mtime)
        files.rename(spark, folder, target)
        files.set_modified_time(spark, target, mtime)

    def stream(self, whole_backlog: bool = False, **options) -> DataFrame:
        """Stream rows with their ``segment``. A micro-batch is one segment or the whole backlog."""
        reader = self._spark.readStream.schema(self._schema).options(**options)
        if not whole_backlog:
            files_per_segment = self._width()
            data_files = files.glob_paths(
                self._spark, self.path, f"{SEGMENT}=*/*.parquet"
            )
            if set(Counter(path.rpartition("/")[0] for path in data_files).values()) - {
                files_per_segment
            }:
                raise ValueError(
                    f"every segment in {self.path} must have {files_per_segment} Parquet files"
                )
            reader.options(
                maxFilesPerTrigger=files_per_segment,
                maxCachedFiles=files_per_segment * _MAX_LISTED_SEGMENTS,
            )
        return reader.parquet(self.path)

    def read(self) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(self.path)

    def _width(self) -> int:
        has_metadata = files.exists(self._spark, self._width_note)
        return (
            int(files.read_text(self._spark, self._width_note)) if has_metadata else 1
        )
