"""The bronze table: all clean readings, including duplicates, as append-only Parquet.

When reading a file sink's folder, Spark sees only the files in that stream's metadata log. The
first writer therefore uses the root folder, other writers use subfolders of ``_parts``, and
:func:`read_bronze` unions them.
"""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from measurelake.model import CLEAN_FIELDS, build_schema
from measurelake.operators.sizing import repartition_for_write
from measurelake.settings import BRONZE_PARTITIONS, BronzeSettings
from measurelake.storage import files

_PARTS, _KEPT_FROM = "_parts", "_kept_from_"


def build_bronze_writer(
    readings: DataFrame, settings: BronzeSettings, epoch: int = 1
) -> DataStreamWriter:
    """Build a stream writer that appends clean readings exactly once, without a shuffle."""
    spark = readings.sparkSession
    epoch_path = f"{settings.path}/{_PARTS}/epoch-{epoch}"
    is_root_empty = not any(
        name[0] not in "._" for name in files.list_names(spark, settings.path)
    )
    is_first_writer = (
        _has_streaming_metadata(spark, settings.path)
        or is_root_empty
        and not files.exists(spark, epoch_path)
    )
    return (
        readings.select(*CLEAN_FIELDS)
        .writeStream.format("parquet")
        .option("path", settings.path if epoch == 1 and is_first_writer else epoch_path)
        .partitionBy(*settings.partition_by)
        .trigger(processingTime=f"{settings.commit_seconds} seconds")
    )


def append_bronze(
    readings: DataFrame, path: str, partition_by: Sequence[str] = BRONZE_PARTITIONS
) -> None:
    """Append a batch of clean readings, repartitioned to control output file size."""
    if _has_streaming_metadata(readings.sparkSession, path):
        path = f"{path}/{_PARTS}/loaded"
    df = repartition_for_write(readings.select(*CLEAN_FIELDS), *partition_by)
    df.write.parquet(path, mode="append", partitionBy=list(partition_by))


def read_bronze(
    spark: SparkSession, path: str, metadata_fields: Sequence[str] = ()
) -> DataFrame:
    """Read the bronze table in schema column order, plus any requested ``_metadata`` fields.

    Empty strings in partition columns are read as null. A missing file is an error unless its date
    has been expired with :func:`set_retention_cutoff`.
    """
    reader = spark.read.schema(build_schema(**CLEAN_FIELDS))
    columns = [*CLEAN_FIELDS, *(f"_metadata.{field}" for field in metadata_fields)]
    folder_dfs = (
        reader.parquet(folder).select(*columns)
        for folder in list_bronze_folders(spark, path)
    )
    df = reduce(DataFrame.union, folder_dfs)
    for marker in files.list_names(spark, path, _KEPT_FROM)[-1:]:
        df = df.filter(
            col("event_date") >= lit(marker.removeprefix(_KEPT_FROM)).cast("date")
        )
    return df


def set_retention_cutoff(spark: SparkSession, path: str, cutoff_date: date) -> None:
    """Permanently hide dates before ``cutoff_date`` from readers so their files can be deleted."""
    files.write_text(spark, f"{path}/{_KEPT_FROM}{cutoff_date}", "", replace=True)


def list_bronze_folders(spark: SparkSession, path: str) -> list[str]:
    parts_dir = f"{path}/{_PARTS}"
    return [
        path,
        *(f"{parts_dir}/{name}" for name in files.list_names(spark, parts_dir)),
    ]


def _has_streaming_metadata(spark: SparkSession, path: str) -> bool:
    return files.exists(spark, f"{path}/_spark_metadata")
