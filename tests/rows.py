"""Helpers for building small test tables. All stations, locations and values are synthetic."""

import json
import os
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from measurelake.model import TOPIC_FIELDS, build_schema
from measurelake.sources.tables import SCHEMAS

START = datetime(2025, 3, 20, tzinfo=UTC)

_READING_DEFAULTS = dict(
    pollutant="pm10",
    unit="ug/m3",
    country="DE",
    city="Town",
    location_name="Square",
    lat=52.0,
    lon=13.0,
    source="feed",
)


def at(hours: float) -> datetime:
    """Return the timestamp the given number of hours after ``START``."""
    return START + timedelta(hours=hours)


def raw(
    station: str | None = "A", hour: float = 0, value: float | None = 1.0, **overrides
) -> dict:
    return (
        dict(
            _READING_DEFAULTS,
            station_id=station,
            value=value,
            timestamp=at(hour).isoformat(),
        )
        | overrides
    )


def make_reading(
    station: str = "A", hour: float = 0, value: float = 1.0, **overrides
) -> dict:
    time_fields = dict(
        observed_at=at(hour), ingested_at=at(hour + 0.25), event_date=at(hour).date()
    )
    return (
        dict(_READING_DEFAULTS, station_id=station, value=value, **time_fields)
        | overrides
    )


def message(offset: int, content: dict | bytes | None, arrival: float = 24) -> dict:
    payload = json.dumps(content).encode() if isinstance(content, dict) else content
    return dict(msg_offset=offset, msg_key=None, payload=payload, broker_ts=at(arrival))


def make_arrow_table(rows: Iterable[Mapping], schema: StructType | str) -> pa.Table:
    """Build an Arrow table for a schema or input table name. Missing IDs get 1-based row numbers."""
    schema = to_arrow_schema(SCHEMAS[schema] if isinstance(schema, str) else schema)
    first_field = schema.field(0)
    rows_with_ids = (
        {first_field.name: row_number, **row} if first_field.type == pa.int64() else row
        for row_number, row in enumerate(rows, start=1)
    )
    return pa.Table.from_pylist(list(rows_with_ids), schema)


def table(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType | str
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(tables.get(name, ()), name), folder / f"{name}.parquet"
        )
    return str(folder)


def write_segment(topic_dir: Path, segment: int, messages: Iterable[Mapping]) -> None:
    """Atomically write a single-file segment to an archived topic."""
    staging_dir = topic_dir / f"_draft-{segment}"
    staging_dir.mkdir(parents=True)
    pq.write_table(
        make_arrow_table(messages, build_schema(**TOPIC_FIELDS)),
        staging_dir / "messages.parquet",
    )
    os.utime(staging_dir / "messages.parquet", (0, at(segment).timestamp()))
    staging_dir.rename(topic_dir / f"segment={segment}")


def records(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    tuples = [tuple(row.values()) for row in records(df.select(*columns or ["*"]))]
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])
