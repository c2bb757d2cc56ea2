"""Helpers for timestamps, UTC dates and epoch hours."""

from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_from_unix_date,
    expr,
    floor,
    instr,
    lit,
    timestamp_micros,
    timestamp_seconds,
    trim,
    unix_micros,
    unix_seconds,
    when,
)

MICROS_PER_MINUTE = 60_000_000
SECONDS_PER_HOUR = 3_600
HOURS_PER_DAY = 24

_ZONE_SUFFIX_PATTERN = r":\d+:[\d.]++\s*\S"
_EXTENDED_YEAR_PATTERN = r"^[+-]?\d{5}"


def parse_timestamp(text: Column | str) -> Column:
    """Parse an ISO-style timestamp, assuming UTC if it has no zone. Return null if unparseable."""
    trimmed = trim(text)
    # Spark only accepts a zone after the seconds, so expand short forms before appending one.
    normalized = coalesce(trimmed.try_cast("timestamp_ntz").cast("string"), trimmed)
    # The first two checks short-circuit the slower regex for nearly all inputs.
    has_zone = (
        trimmed.endswith("Z")
        | (instr(trimmed, "+") > 1)
        | trimmed.rlike(_ZONE_SUFFIX_PATTERN)
    )
    with_zone = when(has_zone, trimmed).when(
        ~trimmed.rlike(_EXTENDED_YEAR_PATTERN), concat(normalized, lit("Z"))
    )
    return with_zone.try_cast("timestamp_ltz")


def to_epoch_hour(timestamp: Column | str) -> Column:
    """Convert a timestamp to whole hours since the Unix epoch, for hour arithmetic."""
    return floor(unix_seconds(timestamp) / SECONDS_PER_HOUR)


def epoch_hour_to_timestamp(epoch_hour: Column) -> Column:
    """Return the start timestamp of an epoch hour."""
    return timestamp_seconds(epoch_hour * SECONDS_PER_HOUR)


def epoch_hour_to_date(epoch_hour: Column) -> Column:
    """Return the UTC date of an epoch hour."""
    return date_from_unix_date(floor(epoch_hour / HOURS_PER_DAY).cast("int"))


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return epoch_hour_to_date(to_epoch_hour(timestamp))


def day_number(day: date | str | int) -> int:
    """Convert a date to days since the Unix epoch. Integers are returned unchanged."""
    return (
        day
        if isinstance(day, int)
        else (date.fromisoformat(str(day)) - date(1970, 1, 1)).days
    )


def in_time_ranges(
    value: Column, periods: Iterable[int], period_start: Callable[[int], Column] = lit
) -> Column:
    """Match the given hours or days with range predicates that allow Parquet data skipping."""
    periods = set(periods)
    starts = sorted(period for period in periods if period - 1 not in periods)
    ends = sorted(period + 1 for period in periods if period + 1 not in periods)
    ranges = zip(map(period_start, starts), map(period_start, ends))
    predicates = [(value >= start) & (value < end) for start, end in ranges]
    # Combine the predicates pairwise to keep the expression tree shallow.
    while len(predicates) > 1:
        predicates = [*predicates[2:], predicates[0] | predicates[1]]
    return predicates[0] if predicates else lit(False)


def to_utc_timestamp_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp to its UTC wall-clock time as a ``TIMESTAMP_NTZ``."""
    since_epoch = unix_micros(timestamp) * expr("INTERVAL '0.000001' SECOND")
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch


def add_minutes(timestamp: Column | str, minutes: Column | int) -> Column:
    """Add elapsed minutes to a timestamp, unaffected by daylight saving transitions."""
    delta_micros = lit(minutes).cast("long") * MICROS_PER_MINUTE
    return timestamp_micros(unix_micros(timestamp) + delta_micros)


def is_within_clock_skew(max_skew_minutes: int) -> Column:
    """Return true if ``observed_at`` is at most ``max_skew_minutes`` after ``broker_ts``."""
    return col("observed_at") <= add_minutes("broker_ts", max_skew_minutes)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start``, rounded down to whole seconds."""
    return unix_seconds(timestamp_micros(unix_micros(end) - unix_micros(start)))
