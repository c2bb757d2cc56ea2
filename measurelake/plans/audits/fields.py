"""Field-level data profiling of message payloads and raw readings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_if,
    explode,
    from_json,
    get,
    inline,
    length,
    lit,
    lower,
    map_keys,
    map_values,
    posexplode,
    replace,
    size,
    struct,
    substr,
    transform,
    trim,
    when,
)

from measurelake.functions.values import is_finite
from measurelake.model import RAW_FIELDS, TEXT
from measurelake.operators.decode import STRICT_JSON_OPTIONS
from measurelake.sources.tables import load, load_messages

# JSON type by a value's first character, after _mark_strings. Any other prefix means a number.
_JSON_TYPE_BY_PREFIX = {
    " ": "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def profile_payload_fields(messages: DataFrame) -> DataFrame:
    """Count top-level payload fields by JSON type, with when each was first and last seen."""
    marked_json = _mark_strings(col("payload").cast("string"))
    fields = from_json(marked_json, "map<string, string>", STRICT_JSON_OPTIONS)
    # Producers use few distinct schemas, so aggregating by schema first leaves few rows to explode.
    schema_counts = (
        messages.select(explode(array(fields)).alias("fields"), "broker_ts")
        .groupBy(
            map_keys("fields").alias("names"),
            transform(map_values("fields"), _json_type).alias("types"),
        )
        .agg(
            count("*").alias("messages"),
            *_first_last_seen_aggs("broker_ts", "broker_ts")
        )
    )
    position = col("position")
    name = substr("marked_name", lit(2))
    later_names = F.slice("names", position + 2, size("names"))
    has_later_duplicate = array_contains(later_names, col("marked_name"))
    return (
        schema_counts.select("*", posexplode("names").alias("position", "marked_name"))
        .filter(~has_later_duplicate)
        .groupBy(
            name.alias("field_name"),
            get("types", position).alias("json_type"),
            name.isin(*RAW_FIELDS).alias("declared"),
        )
        .agg(
            F.sum("messages").alias("messages"),
            *_first_last_seen_aggs("first_seen", "last_seen")
        )
    )


def profile_raw_fields(raw: DataFrame) -> DataFrame:
    """Return null, distinct, blank, padded and non-finite counts and max length per provider and field."""

    def build_field_struct(name: str) -> Column:
        is_text = RAW_FIELDS[name] == TEXT
        text, number = (col(name), lit(None)) if is_text else (lit(None), col(name))
        return struct(
            lit(name).alias("field_name"),
            lit(is_text).alias("is_text"),
            text.cast("string").alias("text"),
            number.cast("double").alias("number"),
        )

    provider = lower(trim("source")).alias("provider")
    unpivoted = raw.select(provider, *RAW_FIELDS).select(
        "provider", inline(array(*map(build_field_struct, RAW_FIELDS)))
    )
    value_counts = unpivoted.groupBy(*unpivoted.columns).count()

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    is_text = col("is_text")
    text = col("text")
    trimmed = trim("text")
    has_value = text.isNotNull() | col("number").isNotNull()
    profile = value_counts.groupBy("provider", "field_name", "is_text").agg(
        F.sum("count").alias("row_count"),
        count_rows_where(~has_value).alias("null_rows"),
        count_if(has_value).alias("distinct_values"),
        when(is_text, count_rows_where(trimmed == "")).alias("blank_rows"),
        when(is_text, count_rows_where((trimmed != "") & (trimmed != text))).alias(
            "padded_rows"
        ),
        F.max(length(text)).cast("long").alias("max_length"),
        when(~is_text, count_rows_where(~is_finite("number"))).alias("non_finite_rows"),
    )
    return profile.drop("is_text")


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect fields and types that producers send but decoding ignores or converts to null."""
    return profile_payload_fields(load_messages(spark, data_dir))


def raw_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each provider's raw fields before backfilling its history."""
    return profile_raw_fields(load(spark, data_dir, "raw_measurements"))


def _mark_strings(json_text: Column) -> Column:
    """Prefix every JSON string with a space, so that "1" and 1 still differ when parsed as strings.

    Escaped backslashes and quotes are first rewritten as Unicode escapes, so every remaining quote
    is a string delimiter. The parser ignores the space added after a closing quote.
    """
    for old, new in (("\\\\", "\\u005c"), ('\\"', "\\u0022"), ('"', '" ')):
        json_text = replace(json_text, lit(old), lit(new))
    return json_text


def _json_type(value: Column) -> Column:
    type_expr = when(value.isNull(), "null")
    for prefix, type_name in _JSON_TYPE_BY_PREFIX.items():
        type_expr = type_expr.when(value.startswith(prefix), type_name)
    return type_expr.otherwise("number")


def _first_last_seen_aggs(first_col: str, last_col: str) -> list[Column]:
    return [F.min(first_col).alias("first_seen"), F.max(last_col).alias("last_seen")]
