import math
from datetime import UTC, datetime

from pyspark.sql.functions import lit

from measurelake.model import CLEAN_FIELDS
from measurelake.operators.cleaning import (
    clean_readings,
    clean_messages,
    normalize,
    rejection_reason,
)
from measurelake.plans.ingest.quarantine import quarantine
from tests.rows import at, message, raw, make_reading, records, table, to_sorted_tuples


def test_cleans_complete_reading(spark):
    unnormalized_fields = dict(
        pollutant=" NO2", unit="UG/M3 ", country=" de", city="oLD town", source="FEED"
    )
    raw_row = raw(" Ab1 ", **unnormalized_fields)
    cleaned_df = clean_readings(
        table(spark, [raw_row], "raw_measurements"), ingested_at=lit(at(0.25))
    )
    assert cleaned_df.columns == list(CLEAN_FIELDS)
    assert records(cleaned_df) == [
        make_reading("Ab1", pollutant="no2", city="Old Town")
    ]


def test_applies_per_column_normalization_rules(spark):
    cases = [
        (dict(station_id="\t"), "station_id", "\t"),
        (dict(station_id="  "), "station_id", None),
        (dict(pollutant=" PM2.5 "), "pollutant", "pm2.5"),
        (dict(unit=" "), "unit", None),
        (dict(unit="µG/M³"), "unit", "µg/m³"),
        (dict(country=" "), "country", ""),
        (dict(city=" KÖLN  süd"), "city", " Köln  Süd"),
        (dict(city="bielsko-biała"), "city", "Bielsko-biała"),
        (dict(source=" Feed "), "source", " feed "),
        (dict(location_name=None, city="den haag"), "location_name", "Den Haag"),
        (dict(location_name=None, city=None, station_id=" S1 "), "location_name", "S1"),
        (dict(location_name=None, city=""), "location_name", ""),
        (dict(location_name=""), "location_name", ""),
        (dict(lat=123.0), "lat", 123.0),
    ]
    raw_df = table(spark, (raw(**fields) for fields, _, _ in cases), "raw_measurements")
    actual = records(normalize(raw_df, ["record_id"]).orderBy("record_id"))
    assert [row[case[1]] for row, case in zip(actual, cases)] == [
        case[2] for case in cases
    ]


def test_keeps_only_rows_without_rejection_reason(spark):
    cases = [
        (raw("", value=-1.0), "no_station"),
        (raw(pollutant=" "), "no_pollutant"),
        (raw(timestamp="n/a", value=None), "bad_time"),
        (raw(value=None), "no_value"),
        (raw(value=-1e-300), "negative_value"),
        (raw(value=-math.inf), "negative_value"),
        *((raw(value=value), None) for value in (0.0, -0.0, math.nan, math.inf)),
    ]
    raw_df = table(spark, (row for row, _ in cases), "raw_measurements")
    reasons = [
        (record_id, reason) for record_id, (_, reason) in enumerate(cases, start=1)
    ]
    assert (
        to_sorted_tuples(
            normalize(raw_df, ["record_id"]).select("record_id", rejection_reason())
        )
        == reasons
    )
    assert to_sorted_tuples(clean_readings(raw_df, ["record_id"]), "record_id") == [
        (n,) for n, r in reasons if not r
    ]


def test_parses_numeric_strings(spark):
    value_strings = [" +1.5e1 ", ".5", "INF", "1,5", "<5", "12 ug", "-", "", "-2"]
    raw_rows = (raw(value=text, lat="n/a", lon="7") for text in value_strings)
    raw_df = table(spark, raw_rows, "text_measurements")
    actual = to_sorted_tuples(clean_readings(raw_df), "value", "lat", "lon")
    assert actual == [(value, None, 7.0) for value in (0.5, 15.0, math.inf)]


def test_ingested_at_defaults_to_processing_time(spark):
    start_time = datetime.now(UTC)
    raw_df = table(spark, [raw(), raw("B")], "raw_measurements")
    first, second = to_sorted_tuples(clean_readings(raw_df), "ingested_at")
    assert start_time <= first[0] == second[0] <= datetime.now(UTC)


def test_quarantine_stores_rejected_messages_unchanged(spark, tmp_path):
    # The corrupt payloads are synthetic.
    payloads = [raw(), b"\xff\x00", None, raw(value=-1.0), raw(None)]
    messages = [message(offset, payload) for offset, payload in enumerate(payloads)]
    messages_df = table(spark, messages, "topic_messages")
    quarantined = records(
        quarantine(messages_df, str(tmp_path / "quarantine")).orderBy("msg_offset")
    )
    reasons = ["undecodable", "undecodable", "negative_value", "no_station"]
    assert quarantined == [
        row | {"reason": reason} for row, reason in zip(messages[1:], reasons)
    ]
    assert to_sorted_tuples(clean_messages(messages_df), "msg_offset") == [(0,)]
