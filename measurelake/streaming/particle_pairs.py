"""Streaming join of PM2.5 and PM10 readings on station and observation time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_set,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from measurelake.functions.times import MICROS_PER_MINUTE, add_minutes
from measurelake.functions.values import is_comparable
from measurelake.model import (
    CURATED_FIELDS,
    BOOLEAN,
    TIMESTAMP,
    INTEGER,
    READING_KEY,
    NUMBER,
    TEXT,
    build_schema,
)
from measurelake.operators.cleaning import clean_messages
from measurelake.operators.sizing import (
    MAX_GROUP_ROWS,
    broadcast_if_small,
    find_hot_keys,
)
from measurelake.sources.replay import Replay
from measurelake.sources.tables import load
from measurelake.storage.commits import Commits
from measurelake.storage.workspace import Workspace, checkpoint_reliably
from measurelake.streaming.control import drain_and_stop, start_for_each_batch

_PM_POLLUTANTS = ("pm25", "pm10")
_JOIN_KEY = ["station_id", "observed_at"]
_SALT_BUCKETS_PER_CORE = 8

_PENDING_SCHEMA = build_schema(
    msg_offset=INTEGER,
    broker_ts=TIMESTAMP,
    **{name: CURATED_FIELDS[name] for name in [*READING_KEY, "value"]},
)
_PAIR_SCHEMA = build_schema(
    pm25_offset=INTEGER,
    pm10_offset=INTEGER,
    station_id=TEXT,
    observed_at=TIMESTAMP,
    pm25=NUMBER,
    pm10=NUMBER,
    implausible=BOOLEAN,
)


class ParticlePairs:
    """Joins ``pm25`` and ``pm10`` messages that arrive within ``wait_minutes`` of each other.

    PM2.5 is a subset of PM10, so a pair where ``pm25`` exceeds ``pm10`` is flagged as implausible.

    Each micro-batch is joined with a table of buffered messages still within the join window.
    Unlike a stream-stream join, this batch join decodes messages once and can salt the hot keys
    caused by heavily duplicated readings. Messages must arrive in ``broker_ts`` order.
    """

    def __init__(self, spark: SparkSession, path: str, wait_minutes: int = 120):
        self._checkpoint = f"{path}/checkpoint"
        self._pairs = Commits(spark, f"{path}/pairs", _PAIR_SCHEMA)
        self._wait_minutes = wait_minutes
        self.waiting = Commits(
            spark, f"{path}/waiting", _PENDING_SCHEMA, snapshots=True
        )

    def start(self, messages: DataFrame) -> StreamingQuery:
        is_pm_reading = col("pollutant").isin(*_PM_POLLUTANTS) & is_comparable()
        pm_readings = (
            clean_messages(messages)
            .filter(is_pm_reading)
            .select(*_PENDING_SCHEMA.names)
        )
        return start_for_each_batch(pm_readings, self._advance, self._checkpoint)

    def read(self) -> DataFrame:
        return self._pairs.read_all()

    def _advance(self, batch_df: DataFrame, batch_id: int) -> None:
        pending_readings = self.waiting.read_last(before=batch_id).withColumn(
            "new", lit(False)
        )
        readings = checkpoint_reliably(
            pending_readings.unionByName(batch_df.withColumn("new", lit(True)))
        )

        arrival_gap_micros = F.abs(
            unix_micros("pm25_arrival") - unix_micros("pm10_arrival")
        )
        wait_micros = self._wait_minutes * MICROS_PER_MINUTE
        is_new = col("pm25_new") | col("pm10_new")
        pairs = _join_particle_pairs(readings, max(wait_micros, 1)).filter(
            (arrival_gap_micros <= wait_micros) & is_new
        )
        self._pairs.write(
            batch_id, pairs.withColumn("implausible", col("pm25") > col("pm10"))
        )

        retention_cutoff = readings.agg(
            add_minutes(F.max("broker_ts"), -self._wait_minutes)
        ).scalar()
        self.waiting.write(
            batch_id, readings.filter(col("broker_ts") >= retention_cutoff)
        )


def stream_particle_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matched PM2.5 and PM10 messages, flagging pairs where PM2.5 exceeds PM10."""
    pairs = ParticlePairs(spark, Workspace(spark, "pairs").path("particles"))
    messages = load(spark, data_dir, "topic_messages")
    with Replay.in_order(messages, unix_micros("broker_ts")) as replay:
        drain_and_stop(pairs.start(replay.stream()))
    return pairs.read()


def _join_particle_pairs(readings: DataFrame, bucket_micros: int) -> DataFrame:
    """Join PM2.5 to PM10 messages on station, observation time and arrival-time bucket.

    Each PM2.5 message is exploded into its own bucket and the two adjacent ones.
    """
    join_key = [*_JOIN_KEY, "period"]
    if (hot_keys := find_hot_keys(readings, READING_KEY, MAX_GROUP_ROWS)) is not None:
        readings, join_key = _salt_hot_keys(readings, hot_keys), [
            *join_key,
            *(f"{pollutant}_lane" for pollutant in _PM_POLLUTANTS),
        ]
    bucket = expr(f"unix_micros(broker_ts) div {bucket_micros}")
    bucket_radius = (col("pollutant") == _PM_POLLUTANTS[0]).cast("int")
    readings = readings.withColumn(
        "period", explode(sequence(bucket - bucket_radius, bucket + bucket_radius))
    )
    pm25_readings, pm10_readings = (
        _side(readings, pollutant, join_key) for pollutant in _PM_POLLUTANTS
    )
    # Force a sort-merge join: Spark only knows the compressed size and might otherwise broadcast.
    return pm25_readings.join(pm10_readings.hint("merge"), join_key)


def _salt_hot_keys(readings: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Salt the rows of each hot key and replicate the other join side across all salt buckets."""
    max_salt_buckets = (
        _SALT_BUCKETS_PER_CORE * readings.sparkSession.sparkContext.defaultParallelism
    )
    hot_join_keys = hot_keys.groupBy(*_JOIN_KEY).agg(
        collect_set("pollutant").alias("flooded")
    )
    readings = readings.join(broadcast_if_small(hot_join_keys), _JOIN_KEY, "left")
    for pollutant in _PM_POLLUTANTS:
        salt_buckets = when(
            array_contains("flooded", pollutant), max_salt_buckets
        ).otherwise(1)
        row_salt = array(pmod(F.hash("msg_offset"), salt_buckets))
        all_salts = sequence(lit(0), salt_buckets - 1)
        salts = when(col("pollutant") == pollutant, row_salt).otherwise(all_salts)
        readings = readings.withColumn(f"{pollutant}_lane", explode(salts))
    return readings


def _side(readings: DataFrame, pollutant: str, key: list[str]) -> DataFrame:
    return readings.filter(col("pollutant") == pollutant).select(
        *key,
        col("value").alias(pollutant),
        col("msg_offset").alias(f"{pollutant}_offset"),
        col("broker_ts").alias(f"{pollutant}_arrival"),
        col("new").alias(f"{pollutant}_new"),
    )
