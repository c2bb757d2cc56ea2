"""Session windows over each station's message activity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, session_window, unix_micros
from pyspark.sql.streaming import StreamingQuery

from measurelake.functions.times import add_minutes
from measurelake.model import TIMESTAMP, INTEGER, TEXT, build_schema
from measurelake.operators.cleaning import clean_messages
from measurelake.settings import SourceSettings, StateSettings
from measurelake.sources.replay import Replay
from measurelake.sources.tables import load
from measurelake.storage import files
from measurelake.storage.workspace import Workspace
from measurelake.streaming import control

_SCHEMA = build_schema(
    station_id=TEXT, session_start=TIMESTAMP, session_end=TIMESTAMP, messages=INTEGER
)

# Merge sessions within each partition first, to reduce shuffle volume for high-traffic stations.
_LOCAL_SESSION_MERGE_OPTIONS = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


class StationSessions:
    """Sessionizes messages by arrival time; inactivity longer than ``gap_minutes`` ends a session.

    Closed sessions are appended to a table and evicted from the state store.
    """

    def __init__(self, spark: SparkSession, path: str, gap_minutes: int = 150):
        self._spark = spark
        self._closed = f"{path}/closed"
        self._checkpoint = f"{path}/checkpoint"
        self._gap_minutes = gap_minutes

    def start(
        self,
        messages: DataFrame,
        state: StateSettings = StateSettings(),
        watermark_minutes: int = SourceSettings.disorder_minutes,
    ) -> StreamingQuery:
        """Start the query, tolerating messages up to ``watermark_minutes`` behind earlier batches.

        Sessions stay open for that additional time. Messages that arrive after their session has
        closed are dropped, as reported by ``control.report_late_rows``.
        """
        session_counts = (
            clean_messages(messages)
            .select("station_id", "broker_ts")
            .withWatermark("broker_ts", f"{watermark_minutes} minutes")
            .groupBy(
                "station_id",
                session_window("broker_ts", f"{self._gap_minutes} minutes"),
            )
            .count()
        )
        options = (
            control.state_options(state)
            | _LOCAL_SESSION_MERGE_OPTIONS
            | control.NO_IDLE_BATCH_OPTIONS
        )
        sessions = self._as_sessions(session_counts)
        return control.start_parquet_append(
            sessions, self._closed, self._checkpoint, options
        )

    def read(self) -> DataFrame:
        """Return closed sessions plus open ones in the state store, as of the query's last stop."""
        closed_sessions = self._spark.read.schema(_SCHEMA).parquet(self._closed)
        if not files.list_names(self._spark, f"{self._checkpoint}/commits"):
            return closed_sessions
        state_df = self._spark.read.format("statestore").load(self._checkpoint)
        return closed_sessions.union(self._as_sessions(state_df.select("value.*")))

    def _as_sessions(self, session_counts: DataFrame) -> DataFrame:
        return session_counts.select(
            "station_id",
            col("session_window.start").alias("session_start"),
            add_minutes("session_window.end", -self._gap_minutes).alias("session_end"),
            col("count").alias("messages"),
        )


def stream_station_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's open and closed sessions of clean messages to expose reporting gaps."""
    sessions = StationSessions(spark, Workspace(spark, "sessions").path("stations"))
    messages = load(spark, data_dir, "topic_messages")
    with Replay.in_order(messages, unix_micros("broker_ts")) as replay:
        state = control.choose_state_settings(spark, replay.rows_per_segment)
        control.drain_and_stop(sessions.start(replay.stream(), state=state))
    return sessions.read()
