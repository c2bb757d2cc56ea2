"""A continuously updated table of the latest reading per series."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery

from measurelake.functions.times import is_within_clock_skew
from measurelake.functions.values import is_finite
from measurelake.model import (
    CURATED_FIELDS,
    INTEGER,
    READING_KEY,
    SERIES_KEY,
    build_schema,
)
from measurelake.operators.arrivals import arrival_sequence
from measurelake.operators.cleaning import clean_messages
from measurelake.operators.dedup import last_per_key
from measurelake.settings import StateSettings
from measurelake.sinks.keyed_table import KeyedTable
from measurelake.sources.table_topic import TableTopic, stored_messages
from measurelake.sources.tables import load
from measurelake.storage.workspace import Workspace
from measurelake.streaming import control

MAX_LEAD_MINUTES = 24 * 60

_OUTPUT_COLUMNS = [*READING_KEY, "value", "unit", "location_name", "lat", "lon"]
_SCHEMA = build_schema(
    **{name: CURATED_FIELDS[name] for name in _OUTPUT_COLUMNS}, msg_offset=INTEGER
)


def is_plausible_reading() -> Column:
    """Check that a reading is finite and timestamped at most one day after its arrival."""
    return is_finite() & is_within_clock_skew(MAX_LEAD_MINUTES)


class LatestReadings:
    """Maintains the latest reading per series by event time, breaking ties by latest arrival.

    Spark's state store holds the maximum per series, with partial aggregation before the shuffle.
    Each micro-batch upserts its updated series into a table. The maximum is independent of input
    order, so the resulting table is too.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.checkpoint = f"{path}/checkpoint"
        self._table = KeyedTable(spark, f"{path}/table", _SCHEMA, SERIES_KEY)

    def start(
        self, messages: DataFrame, state: StateSettings = StateSettings()
    ) -> StreamingQuery:
        def upsert_batch(batch_df: DataFrame, _: int) -> None:
            self._table.upsert(batch_df)

        readings = clean_messages(messages).filter(is_plausible_reading())
        readings = readings.select(
            *_SCHEMA.names, arrival_sequence(messages).alias("arrival")
        )
        latest = last_per_key(readings, struct("observed_at", "arrival"), SERIES_KEY)
        options = control.state_options(state)
        return control.start_for_each_batch(
            latest, upsert_batch, self.checkpoint, options, "update"
        )

    def read(self) -> DataFrame:
        return self._table.read()


def stream_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading per series; late and far-future messages never overwrite it."""
    latest = LatestReadings(spark, Workspace(spark, "latest").path("series"))
    topic = TableTopic(spark, stored_messages(data_dir))
    state = control.choose_state_settings(
        spark, load(spark, data_dir, "topic_messages").count()
    )
    control.drain_and_stop(
        latest.start(topic.stream(latest.checkpoint, in_order=False), state)
    )
    return latest.read()
