"""Schemas and keys for readings at each pipeline stage, from message to curated row."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
NUMBER = DoubleType()
INTEGER = LongType()
SMALL_INTEGER = IntegerType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()
DAY = DateType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SERIES_KEY = ["station_id", "pollutant"]
READING_KEY = [*SERIES_KEY, "observed_at"]
PARTITION_COLUMN = "topic_partition"

STANDARD_UNIT = "ug/m3"

LOCATION_FIELDS = dict(
    country=TEXT, city=TEXT, location_name=TEXT, lat=NUMBER, lon=NUMBER
)
_MEASURED_FIELDS = dict(
    station_id=TEXT, pollutant=TEXT, value=NUMBER, unit=TEXT, **LOCATION_FIELDS
)

MESSAGE_FIELDS = dict(
    msg_offset=INTEGER, msg_key=TEXT, payload=BinaryType(), broker_ts=TIMESTAMP
)
TOPIC_FIELDS = {**MESSAGE_FIELDS, PARTITION_COLUMN: SMALL_INTEGER}
RAW_FIELDS = dict(**_MEASURED_FIELDS, timestamp=TEXT, source=TEXT)
CURATED_FIELDS = dict(
    **_MEASURED_FIELDS, observed_at=TIMESTAMP, source=TEXT, ingested_at=TIMESTAMP
)
CLEAN_FIELDS = dict(**CURATED_FIELDS, event_date=DAY)
HEALTH_FIELDS = dict(
    row_count=INTEGER,
    stations=INTEGER,
    newest_observed_at=TIMESTAMP,
    newest_ingested_at=TIMESTAMP,
)
