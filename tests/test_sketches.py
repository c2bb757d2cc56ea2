"""Check that approximate reports match exact results within their error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from random import Random

import pytest

from measurelake.plans.audits import arrivals, traffic
from measurelake.plans.reports import areas
from tests.rows import (
    at,
    message,
    make_reading,
    records,
    to_sorted_tuples,
    write_tables,
)


def assert_percentile(
    actual, sorted_values: list, quantile: float, rank_error: float
) -> None:
    min_rank = bisect_left(sorted_values, actual) + 1
    max_rank = bisect_right(sorted_values, actual)
    tolerance = rank_error * len(sorted_values) + 1
    assert min_rank <= max_rank
    assert min_rank - tolerance <= quantile * len(sorted_values) <= max_rank + tolerance


def test_value_percentiles(spark, tmp_path):
    rng = Random(1)
    groups = {
        "DE": [rng.lognormvariate(3, 1) for _ in range(70_000)],
        "": [5.0] * 9,
        None: [2.0],
    }
    rows = [
        make_reading(value=value, country=name)
        for name, group in groups.items()
        for value in group
    ]
    rows += [make_reading(value=math.nan), make_reading(value=math.inf, country="PL")]
    data_dir = write_tables(tmp_path, curated_readings=rows)
    actual = records(areas.approx_value_percentiles(spark, data_dir))
    assert len(actual) == len(groups)
    for row in actual:
        values = sorted(groups[row["country"]])
        assert (row["readings"], row["max_value"]) == (len(values), values[-1])
        for name, quantile in dict(p50=0.5, p90=0.9, p98=0.98).items():
            assert_percentile(row[name], values, quantile, 0.001)


def test_arrival_delays(spark, tmp_path):
    rng = Random(2)
    groups = {
        "feed": [rng.randrange(90_000) + 0.5 for _ in range(60_000)],
        None: [-0.5, 7200.9],
    }
    rows = [
        make_reading(hour=-seconds / 3600, ingested_at=at(0), source=source)
        for source, group in groups.items()
        for seconds in group
    ]
    data_dir = write_tables(tmp_path, bronze_readings=rows)
    actual = records(arrivals.approx_arrival_delay(spark, data_dir))
    assert [row["ingest_date"] for row in actual] == [at(0).date()] * len(groups)
    for row in actual:
        delays = sorted(map(math.floor, groups[row["source"]]))
        assert row["row_count"] == len(delays)
        assert row["over_two_hours"] == sum(delay > 7200 for delay in delays)
        for percentile in (50, 95, 99):
            assert_percentile(
                row[f"p{percentile}_seconds"], delays, percentile / 100, 0.002
            )


def test_distinct_counts_ignore_duplicates_within_and_across_days(spark, tmp_path):
    ids_by_ingest_hour = {0: range(40_000), 24: range(30_000, 50_000), 48: range(1)}
    rows = [
        make_reading(f"s{n // 50}", n % 50, ingested_at=at(hour))
        for hour in ids_by_ingest_hour
        for n in ids_by_ingest_hour[hour]
    ]
    baseline, with_duplicates = (
        to_sorted_tuples(
            arrivals.approx_distinct_readings(
                spark, write_tables(folder, bronze_readings=readings)
            )
        )
        for folder, readings in (
            (tmp_path / "once", rows),
            (tmp_path / "twice", rows[::-1] * 2),
        )
    )
    assert [row[0] for row in baseline] == [
        None,
        *(at(hour).date() for hour in ids_by_ingest_hour),
    ]
    assert [row[1] for row in baseline] == [60_001, 40_000, 20_000, 1]
    assert [row[2] for row in baseline] == pytest.approx(
        [50_000, 40_000, 20_000, 1], rel=0.05
    )
    assert [row[3] for row in baseline] == pytest.approx([1_000, 800, 400, 1], rel=0.05)
    assert [row[2:] for row in with_duplicates] == [row[2:] for row in baseline]


def test_finds_heavy_hitters_among_low_volume_senders(spark, tmp_path):
    keys = (
        ["flood"] * 20_000
        + ["Flood "] * 610
        + ["busy"] * 290
        + list(map(str, range(40_000)))
    )
    Random(3).shuffle(keys)
    messages = [
        message(n, None) | {"msg_key": key}
        for n, key in enumerate(keys + [None] * 9_000)
    ]
    actual = to_sorted_tuples(
        traffic.approx_heavy_senders(
            spark, write_tables(tmp_path, topic_messages=messages)
        )
    )
    assert actual == [
        (key, pytest.approx(Counter(keys)[key], abs=0.005 * len(keys)), len(keys))
        for key in ("Flood ", "flood")
    ]


def test_empty_input(spark, empty_tables):
    assert to_sorted_tuples(arrivals.approx_distinct_readings(spark, empty_tables)) == [
        (None, 0, 0, 0)
    ]
    assert to_sorted_tuples(traffic.approx_heavy_senders(spark, empty_tables)) == []
