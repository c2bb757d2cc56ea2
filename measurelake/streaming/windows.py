"""Event-time window aggregations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, window
from pyspark.sql.streaming import StreamingQuery

from measurelake.functions.times import to_epoch_hour, epoch_hour_to_timestamp
from measurelake.functions.values import is_comparable
from measurelake.model import (
    TIMESTAMP,
    INTEGER,
    READING_KEY,
    NUMBER,
    TEXT,
    build_schema,
)
from measurelake.operators.cleaning import clean_messages
from measurelake.operators.dedup import (
    DEFAULT_WATERMARK_MINUTES,
    EVENT_TIME,
    deduplicate_readings,
)
from measurelake.settings import StateSettings
from measurelake.sinks.keyed_table import KeyedTable
from measurelake.sources.replay import Replay
from measurelake.sources.tables import SCHEMAS, load, get_table_path, stream_files
from measurelake.storage.workspace import Workspace
from measurelake.streaming import control

WINDOW_KEY = ["window_start", "country", "pollutant"]

# Approximate number of rows each task shuffles after partial aggregation.
_WINDOWS_PER_TASK = 2_000
_HOT_KEY_SALT_BUCKETS = 1024

_HOURS_SCHEMA = build_schema(
    hour_start=TIMESTAMP, pollutant=TEXT, readings=INTEGER, last_observed_at=TIMESTAMP
)
_MEANS_SCHEMA = build_schema(
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    country=TEXT,
    pollutant=TEXT,
    readings=INTEGER,
    mean_value=NUMBER,
    max_value=NUMBER,
)


def compute_hourly_coverage(
    messages: DataFrame, watermark_minutes: int = DEFAULT_WATERMARK_MINUTES
) -> DataFrame:
    """Count distinct on-time readings per pollutant and hour.

    In append mode, each hourly window is emitted once, after the watermark passes its end.
    """
    reading_keys = clean_messages(messages).select(*READING_KEY, "msg_offset")
    hour_start = epoch_hour_to_timestamp(to_epoch_hour("observed_at")).alias(
        "hour_start"
    )
    return (
        deduplicate_readings(reading_keys, watermark_minutes, _HOT_KEY_SALT_BUCKETS)
        .groupBy(window(EVENT_TIME, "1 hour"), hour_start, "pollutant")
        .agg(
            count("*").alias("readings"), F.max("observed_at").alias("last_observed_at")
        )
        .drop("window")
    )


def compute_sliding_day_means(readings: DataFrame) -> DataFrame:
    """Compute count, mean and max by country and pollutant in 24-hour windows (6-hour slide)."""
    return (
        readings.filter(is_comparable())
        .groupBy(window("observed_at", "24 hours", "6 hours"), "country", "pollutant")
        .agg(
            count("*").alias("readings"),
            avg("value").alias("mean_value"),
            F.max("value").alias("max_value"),
        )
        .select(
            *(
                col(f"window.{bound}").alias(f"window_{bound}")
                for bound in ("start", "end")
            ),
            "*",
        )
        .drop("window")
    )


class HourlyCoverage:
    """Appends each window from :func:`compute_hourly_coverage` to a table once it closes."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._hours = f"{path}/hours"
        self._checkpoint = f"{path}/checkpoint"

    def start(
        self, messages: DataFrame, state: StateSettings = StateSettings()
    ) -> StreamingQuery:
        options = control.state_options(state) | control.CURRENT_WATERMARK_OPTIONS
        hourly_counts = compute_hourly_coverage(messages)
        return control.start_parquet_append(
            hourly_counts, self._hours, self._checkpoint, options
        )

    def read(self) -> DataFrame:
        return self._spark.read.schema(_HOURS_SCHEMA).parquet(self._hours)


class SlidingDayMeans:
    """Upserts each micro-batch's windows from :func:`compute_sliding_day_means` into a table.

    There is no watermark, so late readings are never dropped. State holds one row per window,
    country and pollutant, and doesn't grow with the number of stations.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._checkpoint = f"{path}/checkpoint"
        self._table = KeyedTable(
            spark, f"{path}/table", _MEANS_SCHEMA, WINDOW_KEY, "window_start"
        )
        task_count = spark.sparkContext.defaultParallelism
        self._state = control.choose_state_settings(
            spark, _WINDOWS_PER_TASK * task_count
        )

    def start(self, readings: DataFrame) -> StreamingQuery:
        def upsert_batch(batch_df: DataFrame, _: int) -> None:
            self._table.upsert(batch_df)

        means = compute_sliding_day_means(readings)
        options = control.state_options(self._state)
        return control.start_for_each_batch(
            means, upsert_batch, self._checkpoint, options, "update"
        )

    def read(self) -> DataFrame:
        return self._table.read()


def stream_hourly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly reading counts per pollutant for windows closed by the watermark."""
    coverage = HourlyCoverage(spark, Workspace(spark, "coverage").path("pollutants"))
    with Replay.by_delivery(load(spark, data_dir, "topic_messages")) as replay:
        state = control.choose_state_settings(spark, replay.rows_per_segment)
        control.drain_and_stop(coverage.start(replay.stream(), state))
    return coverage.read()


def stream_sliding_day_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream curated readings into a table of sliding 24-hour means and return it."""
    means = SlidingDayMeans(spark, Workspace(spark, "sliding-means").path("means"))
    table_name = "curated_readings"
    control.drain_and_stop(
        means.start(
            stream_files(
                spark, get_table_path(data_dir, table_name), SCHEMAS[table_name]
            )
        )
    )
    return means.read()
