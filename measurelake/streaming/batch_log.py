"""A log of per-micro-batch metrics for the deduplication stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from measurelake.functions.times import add_minutes, to_utc_date
from measurelake.model import DAY, TIMESTAMP, INTEGER, READING_KEY, build_schema
from measurelake.operators.cleaning import is_valid, normalize
from measurelake.operators.decode import decode
from measurelake.operators.dedup import (
    DEFAULT_WATERMARK_MINUTES,
    deduplicate_stream_keep_first,
)
from measurelake.settings import StateSettings
from measurelake.sources.replay import Replay
from measurelake.sources.tables import load
from measurelake.storage.commits import Commits
from measurelake.storage.workspace import Workspace
from measurelake.streaming import control

_COUNT_COLUMNS = (
    "messages",
    "rejected_rows",
    "late_rows",
    "repeat_rows",
    "written_rows",
)

LOG_SCHEMA = build_schema(
    delivery=DAY,
    watermark=TIMESTAMP,
    **dict.fromkeys(_COUNT_COLUMNS, INTEGER),
    next_watermark=TIMESTAMP,
)


def start_batch_log(
    messages: DataFrame,
    batch_log: Commits,
    checkpoint: str,
    watermark_minutes: int = DEFAULT_WATERMARK_MINUTES,
    state: StateSettings = StateSettings(),
) -> StreamingQuery:
    """Deduplicate a message stream and write one metrics row per micro-batch.

    Counts are computed from the deduplication input and output rows. Spark's progress metrics
    would be cheaper, but they double-count when a stage is retried after executor loss.
    """
    envelope_columns = ["msg_offset", "broker_ts"]
    readings = normalize(decode(messages, envelope_columns), envelope_columns)
    input_rows = readings.select(
        "broker_ts", when(is_valid(), col("observed_at")).alias("clean_time")
    )
    valid_keys = readings.filter(is_valid()).select(
        *READING_KEY, *envelope_columns, "ingested_at"
    )
    deduplicated_rows = deduplicate_stream_keep_first(valid_keys, watermark_minutes)
    tagged_rows = input_rows.withColumn("passed", lit(False)).unionByName(
        deduplicated_rows.select("broker_ts", lit(True).alias("passed")),
        allowMissingColumns=True,
    )

    def write_batch_metrics(batch_df: DataFrame, batch_id: int) -> None:
        previous_entry = (
            batch_log.read_last(before=batch_id)
            .select(unix_micros("next_watermark"))
            .first()
        )
        watermark = timestamp_micros(
            lit(previous_entry[0] if previous_entry else None).cast("long")
        )
        input_count = count_if(~col("passed"))
        written_count = count_if("passed")
        valid_count = F.count("clean_time")
        late_count = count_if(col("clean_time") <= watermark)
        counts = [
            input_count,
            input_count - valid_count,
            late_count,
            valid_count - late_count - written_count,
            written_count,
        ]
        candidate_watermark = add_minutes(
            F.max("clean_time"), -max(watermark_minutes, 1)
        )
        metrics = batch_df.agg(
            to_utc_date(F.max("broker_ts")).alias("delivery"),
            watermark.alias("watermark"),
            *(count.alias(name) for name, count in zip(_COUNT_COLUMNS, counts)),
            greatest(watermark, candidate_watermark).alias("next_watermark"),
        )
        if batch_id in batch_log.folders:
            # A retried batch is already logged, but must still run to update the state store.
            metrics.collect()
        batch_log.write(batch_id, metrics)

    options = (
        control.state_options(state)
        | control.CURRENT_WATERMARK_OPTIONS
        | control.NO_IDLE_BATCH_OPTIONS
    )
    return control.start_for_each_batch(
        tagged_rows, write_batch_metrics, checkpoint, options, "update"
    )


def curated_batch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watermark and the rejected, late, duplicate and new row counts per delivery."""
    workspace_path = Workspace(spark, "batch-log").path
    batch_log = Commits(spark, workspace_path("log"), LOG_SCHEMA)
    with Replay.by_delivery(load(spark, data_dir, "topic_messages")) as replay:
        state = control.choose_state_settings(spark, replay.rows_per_segment)
        query = start_batch_log(
            replay.stream(), batch_log, workspace_path("checkpoint"), state=state
        )
        control.drain_and_stop(query)
    return batch_log.read_all().drop("next_watermark")
