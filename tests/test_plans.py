"""Test the physical plan properties that determine how jobs scale to large tables."""

import re

import pytest

from measurelake.jobs import all_jobs
from measurelake.model import READING_KEY
from measurelake.operators import lookups, sizing
from measurelake.operators.cleaning import clean_messages
from measurelake.operators.merge import upsert
from measurelake.plans.learning import fault_scores
from measurelake.plans.upkeep.changes import upsert_change_log
from measurelake.plans.upkeep.summary_refresh import recompute_affected_summaries
from measurelake.sources.tables import load
from tests.comparing import assert_matches_sql


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_ingestion_parses_once_in_jvm_without_shuffle(spark, small_tables, plan_of):
    plan = plan_of(clean_messages(load(spark, small_tables, "topic_messages")))
    assert (plan.count("from_json("), count_shuffles(plan)) == (1, 0)
    assert "Python" not in plan


def test_ingestion_casts_each_numeric_column_once(spark, small_tables, plan_of):
    plan = plan_of(clean_messages(load(spark, small_tables, "topic_messages")))
    assert sorted(re.findall(r"cast\((\w+)#\d+ as double\)", plan)) == [
        "lat",
        "lon",
        "value",
    ]


def test_deduplication_partially_aggregates_before_single_shuffle(
    spark, small_tables, plan_of
):
    plan = plan_of(all_jobs()["dedup_measurements"](spark, small_tables))
    assert "partial_min_by" in plan and count_shuffles(plan) == 1


def test_upsert_with_few_changes_avoids_shuffle(spark, small_tables, plan_of):
    target = load(spark, small_tables, "curated_readings")
    changes = load(spark, small_tables, "curated_updates")
    assert count_shuffles(plan_of(upsert(target, changes, READING_KEY, ["id"]))) == 0
    assert (
        count_shuffles(
            plan_of(upsert(target, changes, READING_KEY, ["id"], few_changes=False))
        )
        == 2
    )


def test_prefilter_reduces_rows_when_keys_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", 0)
    keys = spark.range(0, 100_000, 50).selectExpr("int(id) AS id")
    filtered_ids = [
        row.id
        for row in lookups.prefilter_by_keys(spark.range(100_000), keys).collect()
    ]
    assert set(filtered_ids) >= set(range(0, 100_000, 50))
    assert len(filtered_ids) == len(set(filtered_ids)) < 3_000


def test_change_log_is_exact_when_updates_exceed_broadcast_limit(
    spark, awkward_tables, monkeypatch
):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", 0)
    change_log = upsert_change_log(spark, awkward_tables)
    assert_matches_sql(change_log, "upsert_change_log", awkward_tables)


def test_ranking_uses_partial_limit_pushdown_and_column_pruning(
    spark, small_tables, plan_of
):
    plan = plan_of(all_jobs()["top_polluted_stations"](spark, small_tables))
    assert "row_number(), 10, Partial" in plan
    assert "EqualTo(unit,ug/m3)" in plan
    assert "location_name" not in plan


def test_maintenance_jobs_push_down_date_filters(spark, small_tables, plan_of):
    curated = load(spark, small_tables, "curated_readings")
    updates = load(spark, small_tables, "curated_updates")
    corrections = all_jobs()["missed_corrections"](spark, small_tables)
    for df in (corrections, recompute_affected_summaries(curated, updates)):
        assert re.search(
            r"PushedFilters: .*GreaterThanOrEqual\(observed_at,", plan_of(df)
        )


def test_fault_scores_use_broadcast_join_for_hot_keys(
    spark, awkward_tables, plan_of, monkeypatch
):
    plans = []

    def look_up_with_low_threshold(*args):
        joined = lookups.look_up(*args, max_group_rows=1)
        plans.append(plan_of(joined))
        return joined

    monkeypatch.setattr(lookups, "is_small", lambda _: False)
    monkeypatch.setattr(fault_scores, "look_up", look_up_with_low_threshold)
    fault_scores.faulty_reading_scores(spark, awkward_tables)
    assert "Union" in plans[0] and "BroadcastHashJoin LeftOuter" in plans[0]
