"""Recovery drills that replay stored messages to test restarts, crashes and data loss.

Each drill stops and restarts the actual live job, then reports the final contents of both sinks.
Run them before changing the rules, the watermark or the Spark version.
"""

from dataclasses import replace
from functools import reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, countDistinct

from measurelake.functions.times import to_utc_date
from measurelake.model import READING_KEY, PARTITION_COLUMN
from measurelake.plans.upkeep.bronze_folders import compact
from measurelake.plans.upkeep.reconciliation import repair
from measurelake.settings import Settings
from measurelake.sinks.bronze import read_bronze
from measurelake.sinks.curated import CuratedSink, CuratedTable, open_curated
from measurelake.sources.replay import Replay
from measurelake.sources.tables import load
from measurelake.storage.workspace import Workspace, checkpoint_reliably
from measurelake.streaming import live
from measurelake.streaming.ingest import bronze_batch_table, replay_settings

_DAY_AND_POLLUTANT = ["event_date", "pollutant"]


class CrashAfterWriteSink:
    """A sink that writes a micro-batch and then fails before the checkpoint commit."""

    def __init__(self, sink: CuratedSink):
        self._sink = sink
        self.crashed = False

    def upsert(self, readings: DataFrame) -> int:
        self._sink.upsert(readings)
        self.crashed = True
        raise RuntimeError("crash drill: failing on purpose after the curated write")


def live_ingest_restart(
    spark: SparkSession, data_dir: str, watermark_minutes: int = 180
) -> DataFrame:
    """Restart the live job per delivery, inject one crash, and count rows per key in both sinks."""
    with Replay.by_delivery(load(spark, data_dir, "topic_messages")) as replay:
        settings = replay_settings(spark, replay, watermark_minutes=watermark_minutes)
        crash_index = min(1, replay.waiting - 1)
        for delivery_index in range(replay.waiting):
            replay.deliver(1)
            if delivery_index == crash_index:
                _run_until_crash(spark, settings)
            live.catch_up(spark, settings)
        live.catch_up(spark, settings)
    bronze, curated = _read_sinks(spark, settings)
    curated_counts = curated.groupBy(*READING_KEY).agg(
        count("*").alias("curated_rows"),
        to_utc_date(F.min("broker_ts")).alias("curated_delivery"),
    )
    bronze_counts = bronze.groupBy(*READING_KEY).agg(count("*").alias("bronze_rows"))
    return bronze_counts.join(curated_counts, READING_KEY, "left").fillna(
        0, ["curated_rows"]
    )


def live_ingest_from_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start the live job after the first delivery, stop it after the second, and restart it.

    The initial backlog is skipped, but the restart resumes from the checkpoints without data loss.
    Return row counts for both sinks by day and pollutant.
    """
    with Replay.by_delivery(load(spark, data_dir, "topic_messages")) as replay:
        settings = replay_settings(spark, replay, start_at="latest")
        replay.deliver(1)
        with live.LiveJob(spark, settings) as job:
            replay.deliver(1)
            job.catch_up()
        replay.deliver()
        live.catch_up(spark, settings)
    bronze, curated = _read_sinks(spark, settings)
    return _left_join_counts(
        _count_by_day(bronze, "bronze_rows"), _count_by_day(curated, "curated_rows")
    )


def live_ingest_after_data_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire the second delivery while the live job is down and return counts for the others."""
    with Replay.by_delivery(load(spark, data_dir, "topic_messages")) as replay:
        settings = replay_settings(spark, replay)
        replay.deliver(1)
        batches = live.catch_up(spark, settings)
        replay.pass_over()
        replay.deliver()
        batches |= live.catch_up(spark, settings)
    _, curated = _read_sinks(spark, settings)
    curated_counts = curated.groupBy(to_utc_date("broker_ts").alias("delivery"))
    curated_counts = curated_counts.agg(count("*").alias("curated_rows"))
    processed_batches = bronze_batch_table(spark, batches).drop("batch_no")
    return processed_batches.join(curated_counts, "delivery", "left").fillna(0)


def backfill_between_live_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill between two live runs with the same settings, then compact and repair the sinks.

    The backfill covers all deliveries except the first and last. Return row counts by day and
    pollutant: bronze rows appended by each run and retained after compaction, and curated rows
    present before the repair and added by it.
    """
    cumulative_counts = []
    with Replay.by_delivery(load(spark, data_dir, "topic_messages")) as replay:
        settings = replay_settings(spark, replay)
        runs = [
            (live.catch_up, 1),
            (live.backfill, replay.waiting - 2),
            (live.catch_up, 1),
        ]
        for run_index, (run_job, delivery_count) in enumerate(runs):
            replay.deliver(delivery_count)
            run_job(spark, settings)
            bronze = read_bronze(spark, settings.bronze.path)
            cumulative_counts.append(
                checkpoint_reliably(_count_by_day(bronze, f"total_{run_index}"))
            )
    compacted_path = Workspace(spark, "compaction").path("bronze")
    compact(spark, settings.bronze.path, compacted_path)
    bronze = read_bronze(spark, compacted_path)
    curated = CuratedTable(spark, settings.curated.path)
    pre_repair_counts = checkpoint_reliably(
        _count_by_day(curated.read(), "curated_rows")
    )
    repair(curated, bronze)
    bronze_counts = _count_by_day(bronze, "bronze_rows")
    post_repair_counts = _count_by_day(curated.read(), "keys")
    return _left_join_counts(
        bronze_counts, *cumulative_counts, pre_repair_counts, post_repair_counts
    ).selectExpr(
        *_DAY_AND_POLLUTANT,
        "total_0 AS before_rows",
        "total_1 - total_0 AS backfill_rows",
        "total_2 - total_1 AS after_rows",
        "bronze_rows",
        "curated_rows",
        "keys - curated_rows AS repaired_rows",
    )


def live_ingest_topic_recreated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live job before and after its topic is recreated, which resets the offsets.

    Only ``source.epoch`` changes between runs. The new checkpoints have no deduplication state, so
    readings redelivered by the new topic are upserted again, including corrections, and keys stay
    unique. Return per-epoch counts of partitions, messages, rows appended to bronze, and keys
    ``inserted`` into and ``updated`` in a copy of the curated table.
    """
    messages = load(spark, data_dir, "recreated_topic_messages")
    count_exprs = countDistinct(PARTITION_COLUMN).alias("partitions"), count("*").alias(
        "messages"
    )
    epoch_counts = checkpoint_reliably(
        messages.groupBy("topic_epoch").agg(*count_exprs)
    )
    workspace = Workspace(spark, "recreated")
    existing_readings = load(spark, data_dir, "curated_readings")
    curated = CuratedTable.import_from(existing_readings, workspace.path("curated"))
    report_rows = []
    bronze_count = 0
    key_count = curated.read().count()
    for epoch in sorted(row.topic_epoch for row in epoch_counts.collect()):
        sink = _CountingSink(curated)
        with Replay.by_delivery(messages.filter(col("topic_epoch") == epoch)) as replay:
            replay.deliver()
            settings = replay_settings(spark, replay, workspace=workspace)
            source = replace(settings.source, epoch=epoch)
            live.catch_up(spark, replace(settings, source=source), sink)
        appended_count = read_bronze(spark, settings.bronze.path).count() - bronze_count
        inserted_count = curated.read().count() - key_count
        report_rows.append(
            (epoch, appended_count, inserted_count, sink.written - inserted_count)
        )
        bronze_count = bronze_count + appended_count
        key_count = key_count + inserted_count
    report_schema = "topic_epoch int, bronze_rows long, inserted long, updated long"
    return epoch_counts.join(
        spark.createDataFrame(report_rows, report_schema), "topic_epoch"
    )


class _CountingSink:
    def __init__(self, sink: CuratedSink):
        self._sink = sink
        self.written = 0

    def upsert(self, readings: DataFrame) -> int:
        self.written += (row_count := self._sink.upsert(readings))
        return row_count


def _run_until_crash(spark: SparkSession, settings: Settings) -> None:
    sink = CrashAfterWriteSink(open_curated(spark, settings.curated))
    try:
        live.catch_up(spark, settings, sink)
    except StreamingQueryException:
        if not sink.crashed:
            raise


def _read_sinks(spark: SparkSession, settings: Settings) -> tuple[DataFrame, DataFrame]:
    curated = CuratedTable(spark, settings.curated.path)
    return read_bronze(spark, settings.bronze.path), curated.read()


def _count_by_day(readings: DataFrame, count_column: str) -> DataFrame:
    grouped = readings.groupBy(
        to_utc_date("observed_at").alias("event_date"), "pollutant"
    )
    return grouped.agg(count("*").alias(count_column))


def _left_join_counts(*count_dfs: DataFrame) -> DataFrame:
    """Left join the counts onto the first DataFrame by day and pollutant, filling nulls with 0."""
    return reduce(
        lambda acc, df: acc.join(df, _DAY_AND_POLLUTANT, "left"), count_dfs
    ).fillna(0)
