"""Test the monitoring streams, restarting them from their checkpoints after each segment."""

import math
from pathlib import Path

import pytest
from pyspark.sql.functions import col
from measurelake.session import session_options
from measurelake.settings import StateSettings
from measurelake.sources import replay as replay_module
from measurelake.sources.replay import Replay
from measurelake.sources.segments import SEGMENT
from measurelake.streaming import control, particle_pairs, windows
from measurelake.streaming.alerts import LimitAlerts
from measurelake.streaming.latest import LatestReadings
from measurelake.streaming.particle_pairs import ParticlePairs
from measurelake.streaming.sessions import StationSessions
from tests.rows import at, message, raw, make_reading, table, to_sorted_tuples

SMALL_STATE = StateSettings(partitions=1, on_disk=False)


def build_replay(spark, *arrivals_and_payloads) -> Replay:
    messages = (
        message(n, payload, hour)
        for n, (hour, payload) in enumerate(arrivals_and_payloads)
    )
    return Replay.by_delivery(table(spark, messages, "topic_messages"))


def run_with_restarts(replay: Replay, start_query, folder: Path) -> None:
    """Restart per segment, then rerun the last micro-batch to simulate a crash before commit."""
    with replay:
        while replay.waiting:
            replay.deliver(1)
            control.drain_and_stop(start_query(replay.folder.stream().drop(SEGMENT)))
        commits_dir = folder / "checkpoint" / "commits"
        for commit_file in commits_dir.glob(
            f"*{max(commits_dir.glob('[0-9]*')).name}*"
        ):
            commit_file.unlink()
        control.drain_and_stop(start_query(replay.stream()))


def test_alerts_alternate_and_ignore_stale_readings(spark, tmp_path):
    replay = build_replay(
        spark,
        (2, raw("A", 1, 50.0)),
        (3, raw("A", 2, 51.0)),
        (3, raw("A", 2, 1.0)),
        (25, raw("A", 1.5, 1.0)),
        (25, raw("A", 3, 60.0)),
        (25, raw("A", 99, 1.0)),
        (25, raw("A", 4, math.nan)),
        (25, raw("A", 5, 50.0)),
        (25, raw("B", 5, 99.0, unit="ppb")),
    )
    limits = table(spark, [make_reading(hourly_limit=50)], "pollutant_limits")
    path = str(tmp_path)
    run_with_restarts(
        replay, lambda s: LimitAlerts(spark, path).start(s, limits), tmp_path
    )
    alerts = LimitAlerts(spark, str(tmp_path)).read()
    assert to_sorted_tuples(alerts, "msg_offset", "alert") == [
        (1, "raised"),
        (7, "cleared"),
    ]


def test_latest_readings_update_only_on_newer_readings_or_corrections(spark, tmp_path):
    replay = build_replay(
        spark,
        (9, raw("A", 8)),
        (9, raw("B", 8)),
        (30, raw("A", 8, 2.0)),
        (30, raw("A", 7)),
        (30, raw("B", 54.01)),
        (30, raw("B", 9, math.inf)),
    )
    run_with_restarts(
        replay, lambda s: LatestReadings(spark, str(tmp_path)).start(s), tmp_path
    )
    latest = LatestReadings(spark, str(tmp_path)).read()
    assert to_sorted_tuples(latest, "station_id", "msg_offset") == [("A", 2), ("B", 1)]


@pytest.mark.parametrize("flood_above", [0, 1, 1_000])
def test_particle_readings_join_across_batches_within_two_hours(
    spark, tmp_path, monkeypatch, flood_above
):
    monkeypatch.setattr(particle_pairs, "MAX_GROUP_ROWS", flood_above)
    pm10 = raw("A", 0, 5.0)
    pm25 = raw("A", 0, 6.0, pollutant="pm25")
    replay = build_replay(
        spark, (21, pm10), (22.5, pm10), (23, pm25), (24.5, pm25), (40, raw("B"))
    )
    run_with_restarts(
        replay, lambda s: ParticlePairs(spark, str(tmp_path)).start(s), tmp_path
    )
    pairs = ParticlePairs(spark, str(tmp_path))
    actual = to_sorted_tuples(pairs.read(), "pm25_offset", "pm10_offset", "implausible")
    assert actual == [(2, 0, True), (2, 1, True), (3, 1, True)]
    assert to_sorted_tuples(pairs.waiting.read_last(), "msg_offset") == [(4,)]


@pytest.mark.parametrize("on_disk", [False, True])
def test_sessions_close_when_gap_is_exceeded(spark, tmp_path, on_disk):
    arrivals = [
        (1, "B"),
        (22, "A"),
        (24.5, "A"),
        (27.001, "A"),
        (60, "A"),
        (60, "A"),
        (61, ""),
    ]
    replay = build_replay(spark, *((hour, raw(station)) for hour, station in arrivals))
    sessions = StationSessions(spark, str(tmp_path))
    run_with_restarts(
        replay, lambda s: sessions.start(s, state=StateSettings(1, on_disk)), tmp_path
    )
    assert to_sorted_tuples(sessions.read()) == [
        ("A", at(22), at(24.5), 2),
        ("A", at(27.001), at(27.001), 1),
        ("A", at(60), at(60), 2),
        ("B", at(1), at(1), 1),
    ]


@pytest.mark.parametrize("disorder, messages", [(10, 3), (100 * 60, 4)])
def test_late_message_is_counted_or_reported(
    spark, tmp_path, caplog, disorder, messages
):
    input_messages = (message(n, raw(), hour) for n, hour in enumerate([60, 61, 62, 1]))
    sessions = StationSessions(spark, str(tmp_path))
    with Replay.capped(table(spark, input_messages, "topic_messages"), 1) as replay:
        query = sessions.start(replay.stream(), SMALL_STATE, disorder)
        control.drain_and_stop(query)
    control.report_late_rows(query)
    assert (
        sum(count for (count,) in to_sorted_tuples(sessions.read(), "messages"))
        == messages
    )
    assert ("came too late" in caplog.text) == (messages < 4)


def test_hourly_window_is_emitted_once_after_closing(spark, tmp_path):
    events = [
        (23, "A", 22.5),
        (25, "A", 22.5),
        (25, "B", 22),
        (25, "C", 20.5),
        (25, "A", 25),
    ]
    replay = build_replay(
        spark, *((arrival, raw(station, hour)) for arrival, station, hour in events)
    )
    coverage = windows.HourlyCoverage(spark, str(tmp_path))
    run_with_restarts(replay, lambda s: coverage.start(s, SMALL_STATE), tmp_path)
    assert to_sorted_tuples(coverage.read()) == [(at(22), "pm10", 2, at(22.5))]


def test_sliding_means_count_late_readings_once(spark, tmp_path):
    rows = [
        make_reading("A", 6, country=None),
        make_reading("B", 900),
        make_reading("C", 7, 3.0, country=None),
    ]
    replay = Replay.in_order(table(spark, rows, "curated_readings"), col("id"))
    means = windows.SlidingDayMeans(spark, str(tmp_path))
    run_with_restarts(replay, means.start, tmp_path)
    actual = to_sorted_tuples(
        means.read().filter("country IS NULL"), "window_start", "readings", "mean_value"
    )
    assert actual == [(at(start), 2, 2.0) for start in (-12, -6, 0, 6)]


def test_capped_replay_splits_by_message_count_not_offset_range(spark):
    offsets = [2**60 + 1, 5, 2**60, -3, 900]
    messages = table(
        spark, (message(offset, None) for offset in offsets), "topic_messages"
    )
    with Replay.capped(messages, 2) as replay:
        replay.deliver()
        actual = to_sorted_tuples(replay.folder.read(), SEGMENT, "msg_offset")
    assert actual == list(zip([0, 0, 1, 1, 2], sorted(offsets)))


def test_multi_file_segments_are_read_atomically_and_in_order(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(replay_module, "_MIN_ROWS_PER_FILE", 1)
    path, batches = f"{tmp_path}/topic", []
    for hours in ([50, 1, 25, 1, 1, 50], [99] * 7):
        messages = (message(n, None, hour) for n, hour in enumerate(hours))
        with Replay.by_delivery(
            table(spark, messages, "topic_messages"), path
        ) as replay:
            stream = replay.stream()

    def record_batch(batch_df, _) -> None:
        batches.append(
            (to_sorted_tuples(batch_df, "broker_ts"), batch_df.rdd.getNumPartitions())
        )

    control.drain_and_stop(
        control.start_for_each_batch(stream, record_batch, f"{tmp_path}/log")
    )
    sizes = {1: 3, 25: 1, 50: 2, 99: 7}
    assert batches == [
        ([(at(hour),)] * size, min(size, 3)) for hour, size in sizes.items()
    ]


@pytest.mark.parametrize("kind", ["alerts", "latest", "pairs"])
def test_stored_state_stays_bounded_across_batches_and_restart(spark, tmp_path, kind):
    limits = table(spark, [make_reading(hourly_limit=50)], "pollutant_limits")
    path = str(tmp_path)
    monitor_cls, start_args, state_dir = {
        "alerts": (LimitAlerts, [limits], "states"),
        "latest": (LatestReadings, [SMALL_STATE], "table"),
        "pairs": (ParticlePairs, [], "waiting"),
    }[kind]
    events = [
        (24 * day, raw("A", 24 * day, 99.0 * (day % 2), pollutant=pollutant))
        for day in range(20)
        for pollutant in ("pm10", "pm25")
    ]
    with build_replay(spark, *events) as replay:
        for run_count, batch_count in enumerate([3, 17], start=1):
            replay.deliver(batch_count)
            messages = replay.folder.stream().drop(SEGMENT)
            control.drain_and_stop(
                monitor_cls(spark, path).start(messages, *start_args)
            )
            assert len(list(tmp_path.glob(f"{state_dir}/run-*/*/"))) == 2 * run_count
    assert (
        monitor_cls(spark, path).read().count()
        == dict(alerts=19, latest=2, pairs=20)[kind]
    )


def test_alerts_follow_arrival_order_across_topic_partitions(spark, tmp_path):
    events = [(0, 900, 1, 99.0), (1, 5, 2, 1.0), (0, 901, 3, 99.0)]
    messages = [
        dict(message(offset, raw("A", hour, value), hour), topic_partition=partition)
        for partition, offset, hour, value in events
    ]
    alerts = LimitAlerts(spark, str(tmp_path))
    limits = table(spark, [make_reading(hourly_limit=50)], "pollutant_limits")
    with Replay.by_delivery(
        table(spark, messages, "recreated_topic_messages")
    ) as replay:
        control.drain_and_stop(alerts.start(replay.stream(), limits))
    actual = to_sorted_tuples(alerts.read(), "msg_offset", "alert")
    assert actual == [(5, "cleared"), (900, "raised"), (901, "raised")]


def test_large_state_is_stored_on_disk(spark):
    assert control.choose_state_settings(spark, 0) == SMALL_STATE
    assert control.choose_state_settings(spark, 10**12) == StateSettings(
        partitions=8, on_disk=True
    )


@pytest.mark.parametrize(
    "rows_per_core, per_core", [(30_000, 1), (300_000, 1), (1_800_000, 4)]
)
def test_state_partitions_exceed_core_count_only_for_large_tasks(
    spark, rows_per_core, per_core
):
    cores = spark.sparkContext.defaultParallelism
    with session_options(spark, {"spark.sql.shuffle.partitions": str(100 * cores)}):
        assert (
            control.choose_state_settings(spark, rows_per_core * cores).partitions
            == per_core * cores
        )
