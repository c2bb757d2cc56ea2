"""Listing and small-file I/O on any file system Spark supports: local, HDFS or object store."""

import re
import uuid

from pyspark.sql import SparkSession


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path: absolute, with its scheme and with ``..`` resolved."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """Return the sorted entry names starting with ``prefix``, or ``[]`` for a missing folder."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if name.startswith(prefix))


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under a folder that match a glob pattern."""
    escaped_folder = re.sub(r"[][{}*?\\]", r"\\\g<0>", folder)
    fs, hadoop_path = get_fs_and_path(spark, f"{escaped_folder}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def get_modified_time(spark: SparkSession, path: str) -> int:
    """Return the modification time of a file or folder in epoch seconds."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime() // 1000


def set_modified_time(spark: SparkSession, path: str, epoch_seconds: int) -> None:
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.setTimes(hadoop_path, epoch_seconds * 1000, -1)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, failing if the target already exists."""
    fs, target_path = get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(get_fs_and_path(spark, source)[1], target_path):
        raise OSError(f"could not rename {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_bytes(
    spark: SparkSession, path: str, content: bytes, replace: bool = False
) -> None:
    """Write a small file, failing if it already exists unless ``replace`` is set."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, replace)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(
    spark: SparkSession, path: str, text: str, replace: bool = False
) -> None:
    write_bytes(spark, path, text.encode(), replace)


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Write text to a temporary file and rename it, so readers never see a partial write."""
    temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    write_text(spark, temp_path, text)
    rename(spark, temp_path, path)
