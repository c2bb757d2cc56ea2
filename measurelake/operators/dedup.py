"""Deduplication by key for batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    current_timestamp,
    greatest,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    timestamp_seconds,
    xxhash64,
)

from measurelake.model import READING_KEY

DEFAULT_WATERMARK_MINUTES = 120
EVENT_TIME = "event_time"


def first_per_key(
    rows: DataFrame,
    order: Column | str,
    key: Sequence[str] = READING_KEY,
    **totals: Column,
) -> DataFrame:
    """Return the row with the lowest ``order`` for each key, plus any aggregates in ``totals``.

    Partial aggregation runs before the shuffle, so a key may have any number of duplicates.
    """
    return _reduce_by_key(rows, key, min_by(_non_key_struct(rows, key), order), totals)


def last_per_key(
    rows: DataFrame,
    order: Column | str,
    key: Sequence[str] = READING_KEY,
    **totals: Column,
) -> DataFrame:
    """Like :func:`first_per_key`, but return the row with the highest ``order``."""
    return _reduce_by_key(rows, key, max_by(_non_key_struct(rows, key), order), totals)


def deduplicate_stream_keep_first(
    readings: DataFrame, watermark_minutes: int = DEFAULT_WATERMARK_MINUTES
) -> DataFrame:
    """Deduplicate a stream of clean messages, keeping the first row of each key's first micro-batch.

    Rows observed at or before the watermark are dropped. The watermark trails the latest
    observation by ``watermark_minutes`` (at least one), and older keys are evicted from state.

    This is an aggregation and must run in update mode. Unlike Spark's built-in deduplication, it
    partially aggregates duplicates before the shuffle, so a producer stuck in a retry loop can't
    stall the stream, and the state still holds only one row per key.
    """
    watermarked = _with_watermark(readings, watermark_minutes)
    first_rows = first_per_key(
        watermarked, struct("ingested_at", "msg_offset"), [*READING_KEY, EVENT_TIME]
    )
    # Both values are micro-batch timestamps, so they differ for a key that was already emitted.
    return first_rows.filter(col("ingested_at") == current_timestamp()).drop(EVENT_TIME)


def deduplicate_readings(
    readings: DataFrame,
    watermark_minutes: int = DEFAULT_WATERMARK_MINUTES,
    salt_buckets: int = 1,
) -> DataFrame:
    """Keep one arbitrary row per key, in a batch or an append-mode stream.

    A stream drops late rows as in :func:`deduplicate_stream_keep_first`, and gains the column
    ``EVENT_TIME``, which propagates the watermark to downstream windows. All duplicates of a key
    are shuffled to one task, unless they are first deduplicated within several ``salt_buckets``,
    which requires a ``msg_offset`` column and doubles the state.
    """
    if not readings.isStreaming:
        return readings.dropDuplicates(READING_KEY)
    readings = _with_watermark(readings, watermark_minutes)
    key = [*READING_KEY, EVENT_TIME]
    if salt_buckets > 1:
        salted = readings.withColumn("lane", pmod(xxhash64("msg_offset"), salt_buckets))
        readings = salted.dropDuplicates([*key, "lane"]).drop("lane")
    return readings.dropDuplicates(key)


def _with_watermark(readings: DataFrame, minutes: int) -> DataFrame:
    # Spark's watermark starts at the epoch, which would drop readings from unset clocks as late.
    event_time = greatest("observed_at", timestamp_seconds(lit(1)))
    with_event_time = readings.withColumn(EVENT_TIME, event_time)
    return with_event_time.withWatermark(EVENT_TIME, f"{max(minutes, 1)} minutes")


def _non_key_struct(rows: DataFrame, key: Sequence[str]) -> Column:
    return struct(*(name for name in rows.columns if name not in key))


def _reduce_by_key(
    rows: DataFrame, key: Sequence[str], row_agg: Column, totals: dict[str, Column]
) -> DataFrame:
    extra_aggs = [agg.alias(name) for name, agg in totals.items()]
    reduced = rows.groupBy(*key).agg(row_agg.alias("winner"), *extra_aggs)
    return reduced.select(*key, "winner.*", *totals).select(*rows.columns, *totals)
