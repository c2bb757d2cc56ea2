"""Small random input tables that satisfy their data contracts but are otherwise full of edge cases.

All data is synthetic, including the corrupted payloads. It is deliberately skewed: one key holds a
third of the rows that allow duplicates, one station a third of curated rows, and values often tie.
"""

import json
import math
from pathlib import Path
from random import Random

from measurelake.model import READING_KEY, LOCATION_FIELDS
from tests.rows import at, raw, make_reading, write_tables

STATIONS = ["A", "a", "A\t", "B", "C", "D", "Łódź 1", "x/y=z", "😀", "Ａ"]
POLLUTANTS = ["pm10", "pm10", "pm25", "pm25", "no2", "pm2.5"]
COORDINATES = [
    (52.0, 13.0),
    (52.0, 13.002),
    (52.03, 13.0),
    (0.0, 0.0),
    (10.0, 180.0),
    (10.0, -179.999),
]

_EDGE_CASE_VALUES = dict(
    value=[math.nan, math.inf, -math.inf, -1.0, 0.0, 999.9, 1e-7],
    unit=[None, "", "ppb", "µg/m³"],
    country=[None, "", " ", "NL", "PL", "07"],
    city=[None, "", " ", " den haag", "bielsko-biała"],
    location_name=["", "long " * 400],
    lat=[None, math.nan, 91.0, -0.3],
    lon=[None, math.inf, -181.0, -0.1],
    source=[None, "", "Other ", "other"],
)
_RAW_EDGE_CASE_VALUES = dict(
    station_id=[None, "", "  ", " A ", "\t"],
    pollutant=[None, " ", " PM10", "no2\t"],
    value=[None],
    location_name=[None],
    timestamp=[
        None,
        "",
        "junk",
        "2025",
        "2025-03-20",
        "2025-02-30",
        "2025-03-20T01:00Z",
    ],
)
_EDGE_CASE_PAYLOADS = [
    None,
    b"",
    b"{}",
    b"null",
    b"[1]",
    b'{"value": 1',
    b"\xff\xfe",
    b'{"Value": [1]}',
]


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> str:
    generator = _RowGenerator(seed)
    curated = generator.curated()
    return write_tables(
        data_dir,
        topic_messages=generator.messages(900),
        raw_measurements=[
            generator.raw(generator.randrange(200, 300)) for _ in range(400)
        ],
        text_measurements=[
            _stringify_row(generator.raw(generator.randrange(24))) for _ in range(200)
        ],
        bronze_readings=[generator.repeat_of(curated) for _ in range(600)],
        curated_readings=curated,
        curated_updates=[generator.repeat_of(curated) for _ in range(300)],
        station_catalog=[
            generator.station(station_id)
            for station_id in [*STATIONS[:-1], *"EFGHIJKLMNOP"]
        ],
        reading_reviews=[
            dict(faulty=generator.random() < 0.2) for _ in range(len(curated) + 9)
        ],
        pollutant_limits=[
            dict(pollutant="pm10", unit="ug/m3", hourly_limit=20.0, daily_limit=25.0),
            dict(pollutant="pm25", unit="ug/m3", hourly_limit=None, daily_limit=20.0),
            dict(pollutant="no2", unit="ppb", hourly_limit=10.0, daily_limit=None),
        ],
        unit_factors=[
            dict(pollutant="pm10", unit="ug/m3", factor=1.0),
            dict(pollutant="no2", unit="ppb", factor=1.88),
        ],
    )


class _RowGenerator(Random):
    def spoiled(self, row: dict, edge_cases: dict) -> dict:
        return row | {
            name: self.choice(values)
            for name, values in edge_cases.items()
            if self.random() < 0.06
        }

    def level(self) -> float:
        return self.choice(
            [10.0, 20.0, 30.0, 30.0, 30.0, round(self.uniform(1, 60), 1)]
        )

    def station(self, station_id: str) -> dict:
        lat, lon = self.choice(COORDINATES)
        return self.spoiled(
            make_reading(station_id, lat=lat, lon=lon),
            {n: _EDGE_CASE_VALUES[n] for n in LOCATION_FIELDS},
        )

    def raw(self, hour: float) -> dict:
        row = raw(
            self.choice(STATIONS), hour, self.level(), pollutant=self.choice(POLLUTANTS)
        )
        if self.random() < 1 / 3:
            row = raw("A", 23, self.level())
        return self.spoiled(self.spoiled(row, _EDGE_CASE_VALUES), _RAW_EDGE_CASE_VALUES)

    def messages(self, count: int) -> list[dict]:
        """Generate messages over five days (none on day three), arriving slightly out of offset order."""
        rows = []
        for i in range(count):
            arrival_hour = i * 96 // count + self.choice([0, 0, 0, 0.5, 2.5])
            arrival_hour += 24 * (arrival_hour >= 48)
            record = self.raw(
                int(arrival_hour) - self.choice([0, 0, 0, 1, 2, 3, 30, -1])
            )
            if i % 100 == 5:
                record["timestamp"] = self.choice(
                    ["1970-01-01T00:00:00Z", "1960-06-01"]
                )
            message = dict(
                msg_key=record["station_id"], payload=json.dumps(record).encode()
            )
            message = self.spoiled(message, dict(payload=_EDGE_CASE_PAYLOADS))
            rows.append(
                dict(message, msg_offset=7 * i - 50, broker_ts=at(arrival_hour))
            )
        return self.sample(rows, count)

    def curated(self) -> list[dict]:
        """Generate four days of readings ending after the switch to DST, plus a few outlier timestamps."""
        station_hours = [
            (station_id, hour) for station_id in STATIONS for hour in range(192, 288)
        ]
        station_hours += [("A", round(self.uniform(240, 260), 3)) for _ in range(500)]
        station_hours += [("B", 240_000), ("C", -600_000)]
        rows = [
            self.spoiled(
                make_reading(station_id, hour, self.level(), pollutant=pollutant),
                _EDGE_CASE_VALUES,
            )
            for station_id, hour in station_hours
            for pollutant in self.sample(POLLUTANTS, 4)
        ]
        unique_rows = list(
            {tuple(row[name] for name in READING_KEY): row for row in rows}.values()
        )
        return self.sample(unique_rows, len(unique_rows))

    def repeat_of(self, curated: list[dict]) -> dict:
        existing = curated[0 if self.random() < 1 / 3 else self.randrange(150)]
        changes = dict(
            value=self.choice([existing["value"], self.level()]),
            ingested_at=self.choice([existing["ingested_at"], at(0), at(300), at(330)]),
            station_id=self.choice([existing["station_id"]] * 5 + ["new"]),
        )
        return self.spoiled(existing | changes, _EDGE_CASE_VALUES)


def _stringify_row(row: dict) -> dict:
    strings = {
        name: None if value is None else str(value) for name, value in row.items()
    }
    return strings | {
        "value": {"10.0": " +1e1 ", "20.0": "20,0"}.get(
            strings["value"], strings["value"]
        )
    }
