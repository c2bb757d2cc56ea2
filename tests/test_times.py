from datetime import UTC, date, datetime

from pyspark.sql.functions import lit, timestamp_micros

from measurelake.functions import times
from tests.rows import records

VALID_TIMESTAMPS = {
    "2024-03-01T10:00:00Z": "2024-03-01 10:00",
    " 2024-03-01 10:00:00 ": "2024-03-01 10:00",
    "2024-03-01T10:00": "2024-03-01 10:00",
    "2024-03-01T00:30:00+02:00": "2024-02-29 22:30",
    "2024-03-01T10:00:00-0330": "2024-03-01 13:30",
    "2024-03-01T10:00:00.123456789Z": "2024-03-01 10:00:00.123456",
    "2024-03-01T10:00:00.5": "2024-03-01 10:00:00.5",
    "2024-03-01": "2024-03-01",
    "2024-03": "2024-03-01",
    "2024": "2024-01-01",
    "1969-12-31T23:59:59": "1969-12-31 23:59:59",
    # This time falls in a DST gap in the test session's time zone.
    "2025-03-09T02:30:00": "2025-03-09 02:30",
}
INVALID_TIMESTAMPS = [
    None,
    "",
    " ",
    "junk",
    "1709287200",
    "170928",
    "01/03/2024",
    "2024-02-30T00:00:00Z",
    "2024-03-01T24:00:00Z",
    "2024-03-01T10:00:00z",
    "2024-03-01T10:00Z",
    "2024-03-01T10:00+00:00",
    "2024-03-01Z",
    "2024-03-01T10:00:00+99:00",
]


def parse_timestamps(spark, timestamp_strings) -> dict:
    df = spark.createDataFrame([(text,) for text in timestamp_strings], "text string")
    parsed = records(df.select("text", times.parse_timestamp("text").alias("instant")))
    return {row["text"]: row["instant"] for row in parsed}


def test_parses_valid_timestamps(spark):
    expected = {
        text: datetime.fromisoformat(iso).replace(tzinfo=UTC)
        for text, iso in VALID_TIMESTAMPS.items()
    }
    assert parse_timestamps(spark, VALID_TIMESTAMPS) == expected


def test_invalid_timestamps_parse_to_null(spark):
    assert parse_timestamps(spark, INVALID_TIMESTAMPS) == dict.fromkeys(
        INVALID_TIMESTAMPS
    )


def test_days_hours_and_seconds_round_down_before_epoch(spark):
    timestamp = timestamp_micros(lit(-1))
    epoch = timestamp_micros(lit(0))
    seconds = times.seconds_between(epoch, timestamp)
    columns = times.to_utc_date(timestamp), times.to_epoch_hour(timestamp), seconds
    assert tuple(spark.range(1).select(*columns).first()) == (
        date(1969, 12, 31),
        -1,
        -1,
    )
