"""Input tables, each stored as a Parquet file or folder named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from measurelake import model
from measurelake.model import (
    BOOLEAN,
    INTEGER,
    NUMBER,
    SMALL_INTEGER,
    TEXT,
    build_schema,
)
from measurelake.operators.sizing import ensure_parallelism
from measurelake.storage import files

SCHEMAS = {
    "topic_messages": build_schema(**model.MESSAGE_FIELDS),
    "recreated_topic_messages": build_schema(
        **model.TOPIC_FIELDS, topic_epoch=SMALL_INTEGER
    ),
    "raw_measurements": build_schema(record_id=INTEGER, **model.RAW_FIELDS),
    "text_measurements": build_schema(
        line_id=INTEGER, **dict.fromkeys(model.RAW_FIELDS, TEXT)
    ),
    "bronze_readings": build_schema(**model.CLEAN_FIELDS),
    "curated_readings": build_schema(id=INTEGER, **model.CURATED_FIELDS),
    "curated_updates": build_schema(update_id=INTEGER, **model.CURATED_FIELDS),
    "station_catalog": build_schema(
        station_id=TEXT, **model.LOCATION_FIELDS, source=TEXT
    ),
    "reading_reviews": build_schema(reading_id=INTEGER, faulty=BOOLEAN),
    "pollutant_limits": build_schema(
        pollutant=TEXT, unit=TEXT, hourly_limit=NUMBER, daily_limit=NUMBER
    ),
    "unit_factors": build_schema(pollutant=TEXT, unit=TEXT, factor=NUMBER),
}

_BATCH_BYTES_PER_CORE = 1024**3


def get_table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(get_table_path(data_dir, table))


def load_messages(
    spark: SparkSession, data_dir: str, table: str = "topic_messages"
) -> DataFrame:
    """Read messages with enough partitions for decoding, which costs far more than the scan."""
    return ensure_parallelism(load(spark, data_dir, table), "msg_offset")


def stream_files(
    spark: SparkSession, path: str, schema: StructType, max_bytes: int | None = None
) -> DataFrame:
    """Stream a Parquet file or folder. Use only for order-independent jobs.

    Each micro-batch reads about ``max_bytes`` of files, by default 1 GiB per core.
    """
    if not files.is_folder(spark, path):
        # The file source requires a folder or a glob, so convert a single file path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    batch_bytes = (
        max_bytes or _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )
