"""Recovery of readings from messages that fail strict decoding but are still unambiguous."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    lit,
    lower,
    map_entries,
    posexplode,
    regexp_replace,
    timestamp_seconds,
    trim,
    try_element_at,
    upper,
    when,
)

from measurelake.functions.times import to_utc_timestamp_ntz
from measurelake.model import RAW_FIELDS
from measurelake.operators.cleaning import clean_readings
from measurelake.plans.ingest.quarantine import find_rejected_messages
from measurelake.sources.tables import load_messages

_LINEAGE_COLUMNS = ["msg_offset", "position", "reason"]


def recover_readings(rejected: DataFrame) -> DataFrame:
    """Recover clean readings from quarantined messages using lenient decoding.

    Accepts arrays of readings, case-insensitive field names, quoted numbers, epoch seconds, a
    lowercase ``z`` and zoned timestamps without seconds. Ambiguous formats, such as decimal commas
    and slash-separated dates, are not parsed. The standard cleaning rules then apply.

    Each reading includes its ``msg_offset``, its ``position`` in the message, and the message's
    rejection ``reason``. The result can be passed directly to ``load_batch``.
    """
    payload = col("payload").cast("string")
    map_schema = "map<string, string>"
    records = coalesce(
        from_json(payload, f"array<{map_schema}>"),
        array(from_json(payload, map_schema)),
    )
    exploded = rejected.select("*", posexplode(records).alias("position", "fields"))
    raw = exploded.select(*_LINEAGE_COLUMNS, *map(_get_field_ignore_case, RAW_FIELDS))
    return clean_readings(
        raw.withColumn("timestamp", _to_iso_timestamp(trim("timestamp"))),
        _LINEAGE_COLUMNS,
    )


def rescue_rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover readings from messages that were rejected only because of their formatting."""
    return recover_readings(find_rejected_messages(load_messages(spark, data_dir)))


def _get_field_ignore_case(name: str) -> Column:
    """Return the value of the last field that matches ``name``, ignoring case."""
    matches = F.filter(map_entries("fields"), lambda entry: lower(entry["key"]) == name)
    return try_element_at(matches, lit(-1))["value"].alias(name)


def _to_iso_timestamp(text: Column) -> Column:
    from_epoch = to_utc_timestamp_ntz(timestamp_seconds(text.try_cast("long"))).cast(
        "string"
    )
    with_seconds = regexp_replace(upper(text), r"([T ]\d\d:\d\d)([Z+-])", "$1:00$2")
    return when(text.rlike(r"^\d{10}$"), from_epoch).otherwise(with_seconds)
