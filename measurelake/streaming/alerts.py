"""Alerts for series that cross their hourly limit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from measurelake.model import (
    BOOLEAN,
    TIMESTAMP,
    INTEGER,
    READING_KEY,
    NUMBER,
    SERIES_KEY,
    TEXT,
    build_schema,
)
from measurelake.operators.arrivals import arrival_sequence
from measurelake.operators.cleaning import clean_messages
from measurelake.operators.limits import with_limit
from measurelake.operators.ordered import OrderedGroups
from measurelake.sources.replay import Replay
from measurelake.sources.tables import load
from measurelake.storage.commits import Commits
from measurelake.storage.workspace import Workspace, checkpoint_reliably
from measurelake.streaming.control import drain_and_stop, start_for_each_batch
from measurelake.streaming.latest import is_plausible_reading

_READING_FIELDS = dict(station_id=TEXT, pollutant=TEXT, observed_at=TIMESTAMP)
_STATE_SCHEMA = build_schema(**_READING_FIELDS, over=BOOLEAN)
_ALERT_SCHEMA = build_schema(
    msg_offset=INTEGER, **_READING_FIELDS, value=NUMBER, hourly_limit=NUMBER, alert=TEXT
)

_MIN_OFFSET_SENTINEL = -(2**63)


class LimitAlerts:
    """Raises an alert when a series exceeds its limit and clears it when it no longer does.

    Only readings newer than all previous ones in their series are evaluated, so duplicates,
    corrections and late readings never change an alert. Micro-batches must be in arrival order.

    State is a snapshot table of the last evaluated reading per series, replaced every micro-batch.
    A per-key state function would have to sort all messages for a hot key in one task.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._checkpoint = f"{path}/checkpoint"
        self._alerts = Commits(spark, f"{path}/alerts", _ALERT_SCHEMA)
        self._states = Commits(spark, f"{path}/states", _STATE_SCHEMA, snapshots=True)

    def start(self, messages: DataFrame, limits: DataFrame) -> StreamingQuery:
        readings = with_limit(
            clean_messages(messages).filter(is_plausible_reading()),
            limits,
            "hourly_limit",
        )
        exceeds_limit = (col("value") > col("hourly_limit")).alias("over")
        arrival = arrival_sequence(messages).alias("arrival")
        flagged_readings = readings.select(
            "msg_offset", *READING_KEY, "value", "hourly_limit", exceeds_limit, arrival
        )
        return start_for_each_batch(flagged_readings, self._advance, self._checkpoint)

    def read(self) -> DataFrame:
        return self._alerts.read_all()

    def _advance(self, batch_df: DataFrame, batch_id: int) -> None:
        # The latest reading determines the state; ties are broken by earliest arrival.
        ranked_state = struct(
            "observed_at", (-1 - col("arrival")).alias("earliness"), "over"
        )
        previous_states = self._states.read_last(before=batch_id)
        previous_states = previous_states.withColumn(
            "arrival", lit(_MIN_OFFSET_SENTINEL)
        )
        new_readings = batch_df.withColumn("new", lit(True))
        readings = checkpoint_reliably(
            previous_states.unionByName(new_readings, allowMissingColumns=True)
        )

        with_previous = OrderedGroups(readings, SERIES_KEY, "arrival").with_earlier_max(
            ranked_state, "before"
        )
        is_newer = col("before").isNull() | (
            col("observed_at") > col("before.observed_at")
        )
        state_changed = col("over") != coalesce("before.over", lit(False))
        alerts = with_previous.filter(col("new") & is_newer & state_changed)
        alert_status = when(col("over"), "raised").otherwise("cleared")
        self._alerts.write(batch_id, alerts.withColumn("alert", alert_status))

        states = readings.groupBy(*SERIES_KEY).agg(F.max(ranked_state).alias("last"))
        self._states.write(batch_id, states.select(*SERIES_KEY, "last.*"))


def stream_limit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every message that raised or cleared the hourly limit alert for its series."""
    alerts = LimitAlerts(spark, Workspace(spark, "alerts").path("limits"))
    with Replay.in_order(
        load(spark, data_dir, "topic_messages"), col("msg_offset")
    ) as replay:
        drain_and_stop(
            alerts.start(replay.stream(), load(spark, data_dir, "pollutant_limits"))
        )
    return alerts.read()
