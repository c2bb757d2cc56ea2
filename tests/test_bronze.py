import math
from pathlib import Path
from urllib.parse import urlsplit

import pytest

from measurelake.plans.upkeep import bronze_folders
from measurelake.sinks.bronze import append_bronze, read_bronze
from measurelake.storage.workspace import Workspace
from tests.comparing import assert_same_rows
from tests.rows import at, raw, make_reading, table, to_sorted_tuples

BRONZE_ROWS = [
    make_reading("A", 0, math.nan, country=None, pollutant="pm2.5"),
    make_reading("B", 24, country="07", pollutant="a/b=c\t%20"),
    make_reading("B", 24, country="07", pollutant="a/b=c\t%20"),
    make_reading("C", 240_000),
]


@pytest.fixture
def history(spark):
    return table(spark, BRONZE_ROWS, "bronze_readings")


@pytest.mark.parametrize(
    "layout", [("event_date", "country"), ("pollutant", "event_date"), ()]
)
def test_rows_round_trip_for_each_partition_layout(spark, history, tmp_path, layout):
    append_bronze(history, str(tmp_path), layout)
    assert_same_rows(read_bronze(spark, str(tmp_path)), history)


def test_compaction_preserves_duplicates(spark, history, tmp_path):
    source = f"{tmp_path}/old"
    target = f"{tmp_path}/new"
    for _ in range(2):
        append_bronze(history, source)
    counts_df = bronze_folders.compact(spark, source, target)
    assert to_sorted_tuples(counts_df, "files_before", "files_after") == [(2, 1)] * 3
    assert_same_rows(read_bronze(spark, target), history.union(history))
    with pytest.raises(FileExistsError):
        bronze_folders.compact(spark, source, target)


@pytest.mark.parametrize("layout", [("country",), ()])
def test_compaction_writes_multiple_files_only_for_large_partitions(
    spark, tmp_path, layout
):
    df = table(
        spark,
        [make_reading("B", country="NL")] * 2 + [make_reading("A")] * 22,
        "bronze_readings",
    )
    df.write.option("maxRecordsPerFile", 1).parquet(
        f"{tmp_path}/old", partitionBy=list(layout)
    )
    target_file_bytes = 6 * max(
        file.stat().st_size for file in tmp_path.rglob("*.parquet")
    )
    counts_df = bronze_folders.compact(
        spark, f"{tmp_path}/old", f"{tmp_path}/new", layout, target_file_bytes
    )
    *small_partition_counts, (_, large_partition_files) = to_sorted_tuples(
        counts_df, "files_before", "files_after"
    )
    assert 1 < large_partition_files <= 4 and small_partition_counts == [(2, 1)] * len(
        layout
    )


def test_compaction_keeps_source_files_when_validation_fails(
    spark, history, monkeypatch
):
    workspace = Workspace(spark, "test")
    append_bronze(history, workspace.path("old"))
    monkeypatch.setattr(
        bronze_folders, "_one_task_per_file", lambda df, *_: df.distinct()
    )
    with pytest.raises(bronze_folders.CompactionError):
        bronze_folders.compact_and_report(workspace, "old")
    assert_same_rows(read_bronze(spark, workspace.path("old")), history)


def test_purge_deletes_only_expired_partitions(spark, history):
    workspace = Workspace(spark, "test")
    append_bronze(history, workspace.path("bronze"))
    files_before = read_bronze(spark, workspace.path("bronze")).inputFiles()
    assert [
        bronze_folders.purge_expired_days(workspace, "bronze", at(24).date())
        for _ in range(2)
    ] == [1, 0]
    files_after = read_bronze(spark, workspace.path("bronze")).inputFiles()
    assert set(files_after) == {
        uri for uri in files_before if f"={at(0).date()}/" not in uri
    }


def test_partition_filter_prunes_other_partitions(spark, history, tmp_path):
    append_bronze(history, str(tmp_path))
    for uri in read_bronze(spark, str(tmp_path)).inputFiles():
        if "country=07" not in uri:
            Path(urlsplit(uri).path).write_text("corrupted for the test")
    partition_filter = bronze_folders.build_partition_filter(
        at(0).date(), at(24).date(), ["07", "DE"]
    )
    assert (
        to_sorted_tuples(
            read_bronze(spark, str(tmp_path)).filter(partition_filter), "station_id"
        )
        == [("B",)] * 2
    )
