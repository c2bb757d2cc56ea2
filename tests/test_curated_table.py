from pathlib import Path

import pyarrow.parquet as pq
import pytest

from measurelake.model import READING_KEY
from measurelake.plans.upkeep.reconciliation import repair
from measurelake.sinks import keyed_table
from tests.rows import at, make_reading, table, to_sorted_tuples

EXISTING_ROWS = [
    make_reading("A", 0, 1.0),
    make_reading("B", 5, 2.0),
    make_reading("A", 24, 3.0),
]


@pytest.fixture
def path(tmp_path) -> str:
    return str(tmp_path / "curated")


def changes(spark, *rows):
    return table(spark, rows, "bronze_readings")


def count_rows_on_disk(path: str) -> int:
    return sum(
        pq.read_metadata(file).num_rows for file in Path(path).rglob("*.parquet")
    )


def test_large_merge_shuffles_only_affected_hours(spark, path, capsys):
    existing_df = changes(spark, *EXISTING_ROWS)
    hour = int(at(5).timestamp()) // 3600
    target = keyed_table.KeyedTable(
        spark, path, existing_df.schema, READING_KEY, "observed_at"
    )
    target.create(existing_df)
    merged_df = target.merged(
        changes(spark, make_reading("Z", 5)), [hour], retained=(), few=False
    )
    merged_df.explain("formatted")
    assert (
        f"GreaterThanOrEqual(hour,{hour}), LessThan(hour,{hour + 1})"
        in capsys.readouterr().out
    )
    assert to_sorted_tuples(merged_df, "station_id") == [("B",), ("Z",)]


def test_large_merge_upserts_and_sorts_with_single_shuffle(spark, path, capsys):
    existing_df = changes(
        spark,
        *(make_reading(station, hour) for station in "ABCD" for hour in range(48)),
    )
    target = keyed_table.KeyedTable(
        spark, path, existing_df.schema, READING_KEY, "observed_at"
    )
    target.create(existing_df)
    updates_df = changes(
        spark,
        *(make_reading(station, hour, 9.0) for station in "BZ" for hour in range(48)),
    )
    hours = [int(at(hour).timestamp()) // 3600 for hour in range(48)]
    merged_df = target.merged(updates_df, hours, retained=(), few=False)
    merged_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    expected_values = dict(A=1.0, B=9.0, C=1.0, D=1.0, Z=9.0)
    actual = [(row.hour, row.station_id, row.value) for row in merged_df.collect()]
    assert actual == [
        (hour, *entry) for hour in hours for entry in expected_values.items()
    ]


def test_create_rejects_duplicate_keys_before_publishing(spark, path):
    df = changes(spark, make_reading("A"), make_reading("A"))
    target = keyed_table.KeyedTable(spark, path, df.schema, READING_KEY, "observed_at")
    with pytest.raises(ValueError, match="repeated"):
        target.create(df, verify=True)
    assert target.read().isEmpty()
