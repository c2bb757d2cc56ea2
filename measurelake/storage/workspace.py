"""Working folders inside the folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from measurelake.storage import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, using it for checkpoints if none is set.

    Only a local-mode session may leave it unconfigured, in which case a temporary folder is used.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="measurelake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def checkpoint_reliably(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


class Workspace:
    """A unique working folder for one run. This library never deletes outside a workspace."""

    def __init__(self, spark: SparkSession, label: str, parent: str | None = None):
        """Create the workspace under ``parent`` (e.g. a sink's folder) or the shared folder."""
        self.spark = spark
        parent = parent or get_shared_folder(spark)
        self._root = files.qualify_path(spark, f"{parent}/{label}-{uuid.uuid4().hex}")
        files.make_folder(spark, self._root)

    def path(self, name: str) -> str:
        return f"{self._root}/{name}"

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Write a DataFrame to the workspace as Parquet and read it back."""
        df.write.parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def remove(self, name: str) -> None:
        """Recursively delete a file or folder, rejecting paths outside the workspace."""
        path = files.qualify_path(self.spark, self.path(name)).rstrip("/")
        if not path.startswith(f"{self._root}/"):
            raise ValueError(f"{name} is not inside the workspace {self._root}")
        fs, hadoop_path = files.get_fs_and_path(self.spark, path)
        fs.delete(hadoop_path, True)
