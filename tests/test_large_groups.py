"""Skew-handling operators match plain Python results computed over each whole group."""

from functools import partial
from itertools import groupby
from random import Random
from statistics import median

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from measurelake.operators import sizing, slices
from measurelake.operators.lookups import look_up, salted_join
from measurelake.operators.medians import GroupMedians
from measurelake.operators.ordered import OrderedGroups
from measurelake.operators.sizing import find_hot_keys
from measurelake.plans.learning.station_kinds import level_factors
from measurelake.plans.series.faults import spikes, stuck_runs
from measurelake.session import session_options
from measurelake.sources.tables import load
from tests.comparing import assert_same_rows
from tests.rows import to_sorted_tuples

_rng = Random(3)
ROWS = [
    *(
        (_rng.choice("aaab"), n, _rng.choice([1.0, 1.0, 1.0, -2.0, 7.5]))
        for n in range(300)
    ),
    *(("constant", step, 4.0) for step in range(0, 300, 7)),
    *(("distinct", step, step * 1.5) for step in range(0, 300, 30)),
    ("single", 5, 0.0),
]
GROUPS = {
    name: [row[1:] for row in rows]
    for name, rows in groupby(sorted(ROWS), lambda r: r[0])
}


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(
        ROWS, "name string, step long, value double"
    ).checkpoint()


@pytest.fixture(params=[(0, 1), (0, 7), (0, 400), (50, 7), (1_000, 7)], ids=str)
def groups(request, rows, monkeypatch) -> OrderedGroups:
    """Build groups where all, some or none of the keys are hot, with varying slice counts."""
    max_rows, slice_count = request.param
    monkeypatch.setattr(slices, "_slices_for", lambda _: slice_count)
    return OrderedGroups(rows, ["name"], "step", max_rows)


def test_find_hot_keys_returns_only_large_groups(spark):
    key_col = when(col("id") < 100_000, -1).otherwise(col("id") % 10).alias("name")
    df = spark.range(300_000).select(key_col)
    assert to_sorted_tuples(find_hot_keys(df, ["name"])) == [(-1,)]
    assert find_hot_keys(df.filter("name >= 0"), ["name"]) is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_matches_join_above_broadcast_limit(spark, rows, monkeypatch, how):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", 40)
    lookup_df = spark.createDataFrame(
        [("a", 1), ("single", 2), ("unused", 3)], ["name", "entry"]
    )
    actual = look_up(rows, lookup_df, ["name"], how, max_group_rows=50)
    assert_same_rows(actual, rows.join(lookup_df, "name", how))


@pytest.mark.parametrize("max_group_rows, is_spread", [(50, True), (1_000, False)])
def test_salted_join_spreads_only_hot_keys(spark, rows, max_group_rows, is_spread):
    lookup_df = spark.createDataFrame(
        [("a", 1), ("single", 2), ("other", 3)], "name string, entry int"
    )
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": False,
    }
    with session_options(spark, shuffle_join_conf):
        actual = salted_join(rows, lookup_df, ["name"], "step", max_group_rows)
        key_partitions = to_sorted_tuples(actual.select("name", spark_partition_id()))
    assert (
        len({partition for name, partition in key_partitions if name == "a"}) > 1
    ) == is_spread
    assert_same_rows(actual, rows.join(lookup_df, "name"))


def test_range_slices_are_balanced_and_ordered(spark):
    sliced = slices.with_range_slices(spark.range(10_000), F.pow("id", 4), 10)
    ranges = to_sorted_tuples(
        sliced.groupBy(slices.SLICE_COLUMN).agg(F.min("id"), F.max("id"), F.count("*"))
    )
    assert all(900 <= count <= 1_100 for *_, count in ranges)
    assert all(
        previous[2] < current[1] for previous, current in zip(ranges, ranges[1:])
    )


@pytest.mark.parametrize(
    "operator, of_earlier",
    [
        (OrderedGroups.with_previous, lambda values: values[-1] if values else None),
        (OrderedGroups.with_earlier_max, lambda values: max(values, default=None)),
        (OrderedGroups.with_earlier_sum, sum),
    ],
)
def test_window_operators_over_preceding_rows(groups, operator, of_earlier):
    expected = [
        (name, step, of_earlier([value for _, value in group[:position]]))
        for name, group in GROUPS.items()
        for position, (step, _) in enumerate(group)
    ]
    actual = operator(groups, col("value"), "result")
    assert to_sorted_tuples(actual, "name", "step", "result") == expected


@pytest.mark.parametrize("min_length", [1, 3])
def test_equal_value_runs(groups, min_length):
    expected = []
    for name, group in GROUPS.items():
        runs = [list(run) for _, run in groupby(group, lambda row: row[1])]
        next_starts = [run[0][0] for run in runs[1:]] + [None]
        expected += [
            (name, run_number, run[0][1], len(run), run[0][0], run[-1][0], next_start)
            for run_number, (run, next_start) in enumerate(
                zip(runs, next_starts), start=1
            )
            if len(run) >= min_length
        ]
    actual = groups.equal_value_runs("step", min_length)
    assert to_sorted_tuples(actual) == expected


def test_equal_value_runs_use_bounded_partitions_without_aggregation(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(sizing, "MAX_TASK_ROWS", 100)
    row_count = 300 * spark.sparkContext.defaultParallelism
    df = spark.range(row_count).selectExpr(
        "id div 10 AS name", "id AS step", "id div 2 AS value"
    )
    runs = OrderedGroups(df, ["name"], "step").equal_value_runs("step")
    runs.explain()
    plan = capsys.readouterr().out
    assert "Aggregate" not in plan and plan.count("Sort ") == 1
    assert runs.rdd.getNumPartitions() == row_count // 100
    assert to_sorted_tuples(runs, "first_stamp", "length") == [
        (step, 2) for step in range(0, row_count, 2)
    ]


@pytest.mark.parametrize("max_rows", [0, 50, 1_000])
def test_group_medians(rows, max_rows):
    expected_medians = {
        name: median(value for _, value in group) for name, group in GROUPS.items()
    }
    expected_mads = {
        n: median(abs(value - expected_medians[n]) for _, value in g)
        for n, g in GROUPS.items()
    }
    medians = GroupMedians(rows, ["name"], max_rows)
    value = col("value")
    assert to_sorted_tuples(medians.aggregate(rows, value)) == [
        (name, len(group), expected_medians[name]) for name, group in GROUPS.items()
    ]
    actual = medians.attach(rows, centre=value, spread=F.abs(value - col("centre")))
    assert to_sorted_tuples(actual, "name", "step", "centre", "spread") == [
        (name, step, expected_medians[name], expected_mads[name])
        for name, step, _ in sorted(ROWS)
    ]


@pytest.mark.parametrize(
    "job, max_group_rows",
    [(stuck_runs, 200), (spikes, 20), (partial(level_factors, sweeps=2), 5)],
)
def test_splitting_groups_preserves_job_results(
    spark, awkward_tables, job, max_group_rows
):
    readings = load(spark, awkward_tables, "curated_readings")
    expected = job(readings).toArrow()
    assert expected.num_rows
    assert_same_rows(job(readings, max_group_rows=max_group_rows), expected)
