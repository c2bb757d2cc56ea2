"""Audit how the streaming job's watermark affects data loss and state size.

A *delivery* is the messages that arrive on one UTC day, treated as one micro-batch. Its watermark is
the maximum event time of the clean readings in all earlier deliveries, minus the watermark delay.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bool_or,
    coalesce,
    col,
    every,
    explode,
    lit,
    map_from_arrays,
    size,
    timestamp_micros,
    unix_date,
    unix_micros,
    when,
)

from measurelake.functions.times import (
    MICROS_PER_MINUTE,
    add_minutes,
    seconds_between,
    to_utc_date,
)
from measurelake.model import READING_KEY
from measurelake.operators.cleaning import clean_messages
from measurelake.operators.dedup import DEFAULT_WATERMARK_MINUTES
from measurelake.operators.lookups import look_up
from measurelake.operators.ordered import OrderedGroups
from measurelake.sources.tables import load_messages
from measurelake.storage.workspace import checkpoint_reliably

CANDIDATE_DELAYS = (1, 60, 120, 180, 720, 1440)


def find_late_messages(
    messages: DataFrame, watermark_minutes: int = DEFAULT_WATERMARK_MINUTES
) -> DataFrame:
    """Return the clean messages with an event time at or before their delivery's ``watermark``.

    A reading is ``lost`` if no message with its key arrived on time.
    """
    readings = checkpoint_reliably(
        clean_messages(messages).select(
            "msg_offset", *READING_KEY, "value", _delivery_day()
        )
    )
    prior_max_times = _collect_prior_max_event_times(readings)
    prior_max_map = map_from_arrays(
        _array_literal(prior_max_times.keys(), "int"),
        _array_literal(prior_max_times.values(), "long"),
    )
    watermark = prior_max_map[col("delivery")] - watermark_minutes * MICROS_PER_MINUTE
    watermarked = readings.withColumn("watermark", timestamp_micros(watermark))
    is_late = coalesce(col("observed_at") <= col("watermark"), lit(False))
    key_flags = watermarked.groupBy(*READING_KEY).agg(
        bool_or(is_late).alias("any"), every(is_late).alias("lost")
    )
    late_keys = checkpoint_reliably(key_flags.filter(col("any")))
    late_messages = look_up(watermarked.filter(is_late), late_keys, READING_KEY)
    return late_messages.select(
        "msg_offset", *READING_KEY, "value", "watermark", "lost"
    )


def evaluate_watermark_delays(
    messages: DataFrame, delays: Sequence[int] = CANDIDATE_DELAYS
) -> DataFrame:
    """Count late rows, kept and lost keys, and peak keys held in state for each watermark delay."""
    arrivals = checkpoint_reliably(
        clean_messages(messages).groupBy(*READING_KEY, _delivery_day()).count()
    )
    all_deliveries = messages.select(_delivery_day())
    prior_max_times = _collect_prior_max_event_times(
        arrivals.unionByName(all_deliveries, allowMissingColumns=True)
    )
    numbered = arrivals.withColumn(
        "turn",
        array_position(_array_literal(prior_max_times.keys(), "int"), col("delivery")),
    )

    # Keys with the same event time and micro-batch ("turn") have the same outcome for every delay.
    cohort_key = ["observed_at", "turn"]
    first_batches = numbered.groupBy(*READING_KEY).agg(F.min("turn").alias("turn"))
    cohorts = (
        first_batches.select(*cohort_key, lit(1).alias("keys"), lit(0).alias("rows"))
        .union(numbered.select(*cohort_key, lit(0), "count"))
        .groupBy(*cohort_key)
        .agg(F.sum("keys").alias("keys"), F.sum("rows").alias("rows"))
    )

    # The watermark is monotonic, so once an event time is late, it is late in all later batches.
    exploded_delay = explode(_array_literal(sorted(set(delays)), "int")).alias(
        "delay_minutes"
    )
    expiry = unix_micros(add_minutes("observed_at", col("delay_minutes")))
    late_batches = F.filter(
        _array_literal(prior_max_times.values(), "long"),
        lambda prior_max: prior_max >= expiry,
    )
    outcomes = cohorts.select("*", exploded_delay).withColumn(
        "last_turn", len(prior_max_times) - size(late_batches)
    )
    outcomes = outcomes.groupBy("delay_minutes", "turn", "last_turn").agg(
        F.sum("keys").alias("keys"), F.sum("rows").alias("rows")
    )

    is_late = col("turn") > col("last_turn")
    is_in_state = (col("turn") < col("at_turn")) & (col("at_turn") <= col("last_turn"))
    metrics = {
        "late_rows": when(is_late, col("rows")),
        "kept_keys": when(~is_late, col("keys")),
        "lost_keys": when(is_late, col("keys")),
        "peak_carried_keys": when(is_in_state, col("keys")),
    }
    totals = (
        outcomes.withColumn(
            "at_turn",
            explode(_array_literal(range(1, len(prior_max_times) + 1), "int")),
        )
        .groupBy("delay_minutes", "at_turn")
        .agg(*(F.sum(metric).alias(name) for name, metric in metrics.items()))
        .groupBy("delay_minutes")
        .agg(*(F.max(name).alias(name) for name in metrics))
    )
    all_delays = messages.sparkSession.range(1, numPartitions=1).select(exploded_delay)
    return all_delays.join(totals, "delay_minutes", "left").fillna(0)


def find_future_readings(messages: DataFrame) -> DataFrame:
    """Return clean messages dated after their arrival, flagging those that advance the watermark."""
    readings = checkpoint_reliably(
        clean_messages(messages).select("msg_offset", *READING_KEY, "broker_ts")
    )
    observed_at = col("observed_at")
    prior_max = col("previous_high")
    ordered = OrderedGroups(readings, [], "msg_offset")
    with_prior_max = ordered.with_earlier_max(observed_at, "previous_high")
    return with_prior_max.filter(observed_at > col("broker_ts")).select(
        "msg_offset",
        *READING_KEY,
        "broker_ts",
        seconds_between("broker_ts", "observed_at").alias("lead_seconds"),
        prior_max,
        (prior_max.isNull() | (prior_max < observed_at)).alias("raises_high"),
    )


def late_readings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the messages that reach bronze but arrive too late for the curated table."""
    return find_late_messages(load_messages(spark, data_dir))


def watermark_delay_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare lost readings against required state size for each watermark delay."""
    return evaluate_watermark_delays(load_messages(spark, data_dir))


def future_timestamp_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List future-dated readings; a single one can make all normal readings late."""
    return find_future_readings(load_messages(spark, data_dir))


def _delivery_day() -> Column:
    return unix_date(to_utc_date("broker_ts")).alias("delivery")


def _collect_prior_max_event_times(readings: DataFrame) -> dict[int, int | None]:
    """Map each delivery, in order, to the maximum event time of earlier ones, in microseconds.

    This collects one row per calendar day to the driver.
    """
    delivery_max_times = (
        readings.groupBy("delivery").agg(unix_micros(F.max("observed_at"))).collect()
    )
    prior_max_times, running_max = {}, None
    for delivery, delivery_max in sorted(delivery_max_times):
        prior_max_times[delivery] = running_max
        running_max = max(
            (micros for micros in (running_max, delivery_max) if micros is not None),
            default=None,
        )
    return prior_max_times


def _array_literal(values, element_type: str) -> Column:
    return array(*map(lit, values)).cast(f"array<{element_type}>")
