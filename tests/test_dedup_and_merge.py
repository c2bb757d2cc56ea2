import pytest
from pyspark.sql.functions import count

from measurelake.model import READING_KEY
from measurelake.operators.dedup import (
    deduplicate_readings,
    first_per_key,
    last_per_key,
)
from measurelake.operators.merge import upsert
from tests.rows import make_reading, table, to_sorted_tuples

ARRIVALS = [
    make_reading("A", value=1.0, city=None),
    make_reading("A", value=2.0, source="other"),
    make_reading("A", value=3.0, unit=None),
    make_reading("a", value=4.0),
    make_reading("A", hour=-9000, value=5.0),
]


def test_first_and_last_per_key_return_entire_rows_including_nulls(spark):
    df = table(spark, ARRIVALS, "curated_updates")
    first_df = first_per_key(df, "update_id", copies=count("*"))
    assert first_df.columns == [*df.columns, "copies"]
    expected = [(1, None, 3), (4, "Town", 1), (5, "Town", 1)]
    assert to_sorted_tuples(first_df, "value", "city", "copies") == expected
    last_rows = to_sorted_tuples(last_per_key(df, "update_id"), "value", "unit")
    assert last_rows == [(3, None), (4, "ug/m3"), (5, "ug/m3")]


def test_batch_deduplication_ignores_watermark(spark):
    df = table(spark, ARRIVALS, "curated_updates")
    assert to_sorted_tuples(
        deduplicate_readings(df.union(df), 1), *READING_KEY
    ) == sorted(set(to_sorted_tuples(df, *READING_KEY)))


@pytest.mark.parametrize("few_changes", [None, True, False])
def test_upsert(spark, few_changes):
    existing_df = spark.createDataFrame(
        [(1, "kept", "old"), (2, "nulled", "old"), (3, None, "old")],
        "id long, k string, v string",
    )
    updates_df = spark.createDataFrame(
        [("nulled", None), (None, "new"), ("", "new")], ["k", "v"]
    )
    merged_df = upsert(existing_df, updates_df, ["k"], ["id"], few_changes)
    expected = [
        (None, "", "new"),
        (1, "kept", "old"),
        (2, "nulled", None),
        (3, None, "new"),
    ]
    assert to_sorted_tuples(merged_df) == expected
    assert (
        to_sorted_tuples(upsert(merged_df, updates_df, ["k"], ["id"], few_changes))
        == expected
    )


def test_key_range_upsert_matches_join_upsert_for_null_and_duplicate_keys(spark):
    keys = ["kept", "kept", "twice", "twice", "nulled", None]
    existing_df = spark.createDataFrame(
        [(*row, "old") for row in enumerate(keys)], ["id", "k", "v"]
    )
    updates = [("twice", "new"), ("nulled", None), (None, "new"), ("", "new")]
    updates_df = spark.createDataFrame(updates, ["k", "v"])
    merged_df = upsert(
        existing_df, updates_df, ["k"], ["id"], few_changes=False, by_key_ranges=True
    )
    assert to_sorted_tuples(merged_df) == to_sorted_tuples(
        upsert(existing_df, updates_df, ["k"], ["id"], few_changes=False)
    )
