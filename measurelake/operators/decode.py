"""Decode JSON message payloads into raw readings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    inline,
    schema_of_variant,
    struct,
    when,
)
from pyspark.sql.types import VariantType

from measurelake.model import NUMBER, RAW_FIELDS, build_schema

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}

_NUMERIC_FIELDS = [
    name for name, data_type in RAW_FIELDS.items() if data_type == NUMBER
]
_CASTS = ("binary", "double")
_NON_FINITE = ("NaN", "Infinity", "-Infinity")


def decode(
    messages: DataFrame, keep: Sequence[str] = (), payload_col: str = "payload"
) -> DataFrame:
    """Parse each message into one row: the ``keep`` columns followed by the raw fields.

    A payload that isn't a JSON object gives nulls in all fields, and a field of the wrong type
    gives null in that field. A duplicate JSON key takes its last value, even if that is invalid.
    Supports batch and streaming DataFrames.
    """
    # Parse numbers as variants: as a double, an invalid duplicate would not override the earlier value.
    schema = build_schema(**RAW_FIELDS | dict.fromkeys(_NUMERIC_FIELDS, VariantType()))
    reading = from_json(col(payload_col).cast("string"), schema, STRICT_JSON_OPTIONS)
    # The generator blocks predicate pushdown, so filters don't each re-parse the payload.
    parsed_df = messages.select(*keep, inline(array(reading)))
    # Variant casts are slow, so use a second generator to evaluate each one only once.
    casts = {
        f"{c}_as_{data_type}": col(c).try_cast(data_type)
        for c in _NUMERIC_FIELDS
        for data_type in _CASTS
    }
    cast_struct = struct(*(cast.alias(name) for name, cast in casts.items()))
    parsed_df = parsed_df.select("*", inline(array(cast_struct)))
    return parsed_df.withColumns(
        {name: _parse_number(name) for name in _NUMERIC_FIELDS}
    ).drop(*casts)


def _parse_number(name: str) -> Column:
    """Parse a JSON number or a quoted non-finite value such as "NaN"; null for anything else."""
    # Only JSON strings cast to binary. Booleans are excluded because they would cast to 0 and 1.
    string_value = col(f"{name}_as_binary").cast("string")
    number = col(f"{name}_as_double")
    is_boolean = number.isin(0, 1) & (schema_of_variant(name) == "BOOLEAN")
    return when(coalesce(string_value.isin(*_NON_FINITE), ~is_boolean), number)
