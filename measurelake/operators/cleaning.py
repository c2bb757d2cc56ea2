"""Normalization and validation rules for raw readings, shared by all batch and streaming jobs."""

from collections.abc import Sequence
from functools import cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    current_timestamp,
    explode,
    initcap,
    lower,
    trim,
    upper,
    when,
)

from measurelake.functions.times import parse_timestamp, to_utc_date
from measurelake.functions.values import blank_to_null
from measurelake.model import CLEAN_FIELDS, READING_KEY
from measurelake.operators.decode import decode


def normalize(
    raw_df: DataFrame, keep: Sequence[str] = (), ingested_at: Column | None = None
) -> DataFrame:
    """Return the ``keep`` columns, then the thirteen clean columns, without dropping invalid rows.

    Numbers may arrive as strings; unparseable values become null. ``ingested_at`` defaults to the
    processing time.
    """
    parsed_time, columns = _normalization_columns()
    normalized = raw_df.withColumn("instant", parsed_time).select(*keep, *columns)
    return (
        normalized
        if ingested_at is None
        else normalized.withColumn("ingested_at", ingested_at)
    )


@cache
def is_complete() -> Column:
    """True if a normalized reading's key columns and value are all non-null."""
    return reduce(and_, (col(name).isNotNull() for name in [*READING_KEY, "value"]))


@cache
def is_valid() -> Column:
    """True if a normalized reading is complete and not negative. Zero, NaN and +Infinity pass."""
    return is_complete() & (col("value") >= 0)


def rejection_reason() -> Column:
    """Return the first validation rule a normalized reading fails; null if and only if valid."""
    return (
        when(col("station_id").isNull(), "no_station")
        .when(col("pollutant").isNull(), "no_pollutant")
        .when(col("observed_at").isNull(), "bad_time")
        .when(col("value").isNull(), "no_value")
        .when(col("value") < 0, "negative_value")
    )


def clean_readings(
    raw_df: DataFrame, keep: Sequence[str] = (), ingested_at: Column | None = None
) -> DataFrame:
    """Normalize raw readings and drop the invalid ones. Does not deduplicate."""
    return normalize(raw_df, keep, ingested_at).filter(is_valid())


def clean_messages(messages: DataFrame) -> DataFrame:
    """Decode and clean messages, preserving all message columns except the payload."""
    metadata_cols = [name for name in messages.columns if name != "payload"]
    return clean_readings(decode(messages, metadata_cols), metadata_cols)


@cache
def _normalization_columns() -> tuple[Column, list[Column]]:
    """Return the ``instant`` column and the clean columns derived from it and the raw fields."""
    station = blank_to_null("station_id")
    city = initcap("city")
    rules = {
        "station_id": station,
        "country": upper(trim("country")),
        "city": city,
        "location_name": coalesce("location_name", city, station),
        "source": lower("source"),
        "observed_at": col("instant"),
        "event_date": to_utc_date("instant"),
        "ingested_at": current_timestamp(),
        **{name: lower(blank_to_null(name)) for name in ("pollutant", "unit")},
        **{name: col(name).try_cast("double") for name in ("value", "lat", "lon")},
    }
    # Use a generator so the timestamp is parsed once, however many columns and filters use it.
    parsed_time = explode(array(parse_timestamp("timestamp")))
    return parsed_time, [rules[name].alias(name) for name in CLEAN_FIELDS]
