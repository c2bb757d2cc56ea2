"""One hand-computed boundary test case for each report, audit and scenario job."""

import math
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import timedelta

import pytest

from measurelake.jobs import all_jobs
from tests.rows import at, message, raw, make_reading, to_sorted_tuples, write_tables

MICROSECOND_IN_HOURS = 1 / 3_600_000_000
DEGREES_PER_METRE = 360 / (2 * math.pi * 6_371_000)
DAY = [at(24 * day).date() for day in range(5)]
LIMITS = [make_reading(hourly_limit=50.0, daily_limit=50.0)]

CASES: dict[str, Callable] = {}


def case(function: Callable) -> Callable:
    """Register a case named after its job. Cases call ``run(columns, **tables)`` to get sorted rows."""
    CASES[function.__name__] = function
    return function


def series(values, station="A", start=0, step=1, **fields) -> list[dict]:
    hour_value_pairs = ((start + step * n, value) for n, value in enumerate(values))
    return [
        make_reading(station, hour, float(v), **fields)
        for hour, v in hour_value_pairs
        if v is not None
    ]


def make_messages(*hour_payload_pairs) -> list[dict]:
    return [
        message(offset, payload, hour)
        for offset, (hour, payload) in enumerate(hour_payload_pairs)
    ]


def make_stations_along_meridian(**distances_m: float) -> list[dict]:
    return [
        make_reading(station, lat=52 + distance * DEGREES_PER_METRE)
        for station, distance in distances_m.items()
    ]


@case
def payload_schema_drift(run):
    payloads = (
        b"{'station_id':'A'}",
        b'{"value": 1, "value": "2", "Lat": NaN} {"x": 1}',
        b'{"y": 1',
    )
    actual = run(
        "field_name json_type declared",
        topic_messages=make_messages(*enumerate(payloads)),
    )
    assert actual == [("Lat", "number", False), ("value", "string", True)]


@case
def future_timestamp_audit(run):
    messages = make_messages(
        (5, raw(hour=5)), (4, raw(hour=5)), (5, raw(hour=5 + MICROSECOND_IN_HOURS))
    )
    actual = run("msg_offset lead_seconds raises_high", topic_messages=messages)
    assert actual == [(1, 3600, False), (2, 0, True)]


@case
def ingest_funnel_by_source(run):
    payloads = raw(value=0.0), raw(), raw(value=-1.0), raw(value=None), b"?"
    columns = "source messages complete_rows clean_rows first_arrivals"
    actual = run(columns, topic_messages=make_messages(*enumerate(payloads)))
    assert actual == [(None, 1, 0, 0, 0), ("feed", 4, 3, 2, 1)]


@case
def late_readings_report(run):
    later_arrivals = (
        (25, raw("A", 8)),
        (25, raw("B", 8)),
        (25, raw("B", 8 + MICROSECOND_IN_HOURS)),
    )
    messages = make_messages((1, raw("A", 8)), (1, raw("A", 10)), *later_arrivals)
    assert run("msg_offset lost", topic_messages=messages) == [(2, False), (3, True)]


@case
def watermark_delay_tradeoff(run):
    messages = make_messages((1, raw("A", 10)), (1, raw("A", 9)), (25, raw("B", 8)))
    actual = run("delay_minutes lost_keys peak_carried_keys", topic_messages=messages)
    assert actual == [
        (1, 1, 1),
        (60, 1, 1),
        (120, 1, 2),
        (180, 0, 2),
        (720, 0, 2),
        (1440, 0, 2),
    ]


@case
def poll_volume_monitor(run):
    arrivals = [
        (hour, None)
        for hour, count in enumerate([4, 2, 5, 0, 1, 3])
        for _ in range(count)
    ]
    actual = run(
        "hour_start usual_messages status", topic_messages=make_messages(*arrivals)
    )
    statuses = ["normal", "normal", "burst", "silent", "low", "normal"]
    assert actual == list(zip(map(at, range(6)), [None, 4, 3, 4, 3, 2], statuses))


@case
def cross_partition_repeats(run):
    positions = [(1, 0, 900, 5), (1, 0, 901, 1), (1, 1, 3, 6), (1, 2, 1, 5)]
    positions += [(2, 0, 0, 0), (2, 0, 1, 0)]
    messages = [
        dict(
            message(offset, raw(value=math.nan), hour),
            topic_epoch=epoch,
            topic_partition=partition,
        )
        for epoch, partition, offset, hour in positions
    ]
    columns = "topic_epoch partitions messages conflicting first_partition first_offset"
    assert run(columns, recreated_topic_messages=messages) == [(1, 3, 4, False, 0, 900)]


@case
def live_ingest_topic_recreated(run):
    message_specs = [
        (1, 0, 7, raw("A")),
        (1, 0, 8, b""),
        (2, 0, 0, raw("A")),
        (2, 1, 0, raw("B")),
    ]
    messages = [
        dict(message(offset, payload), topic_epoch=epoch, topic_partition=partition)
        for epoch, partition, offset, payload in [
            *message_specs,
            (2, 1, 1, raw("C")),
            (2, 2, 0, raw("C")),
        ]
    ]
    columns = "topic_epoch partitions messages bronze_rows inserted updated"
    actual = run(
        columns, recreated_topic_messages=messages, curated_readings=[make_reading("B")]
    )
    assert actual == [(1, 1, 2, 1, 1, 0), (2, 3, 4, 4, 1, 2)]


@case
def backfill_between_live_runs(run):
    backlog = (
        (25, raw("A", 10)),
        (25, raw("B", 20)),
        (25, raw("C", 8)),
        (49, raw("D", 9)),
    )
    messages = make_messages(
        (1, raw("A", 10)), *backlog, (73, raw("B", 20)), (73, raw("E", 18))
    )
    columns = (
        "before_rows backfill_rows after_rows bronze_rows curated_rows repaired_rows"
    )
    assert run(columns, topic_messages=messages) == [(1, 4, 2, 7, 3, 2)]


@case
def curated_database_health(run):
    updates = [make_reading("A", ingested_at=at(99)), make_reading("A")]
    updates.append(make_reading("a", MICROSECOND_IN_HOURS, ingested_at=at(0)))
    actual = run("*", curated_updates=updates)
    assert actual == [
        ("after", 2, 2, at(MICROSECOND_IN_HOURS), at(0.25)),
        ("before", 0, 0, None, None),
    ]


@case
def provider_key_collisions(run):
    rows = series([1, math.nan, 3], source=" a") + series([2, math.nan, 4], source="B")
    rows += series([1], source="B") + series([1], source=" ")
    actual = run("source_a source_b shared_keys conflicting_keys", bronze_readings=rows)
    assert actual == [("B", "a", 3, 1)]


@case
def raw_field_profile(run):
    rows = [raw(city=city) for city in (None, "", "  ", " x", "\t", "Łódź")]
    columns = "field_name null_rows distinct_values blank_rows padded_rows max_length"
    assert run(columns, raw_measurements=rows)[0] == ("city", 1, 5, 2, 1, 4)


@case
def station_id_variants(run):
    rows = series([1, 1], "ä\t") + series([1, 1], "Ä", start=1) + series([1], "B")
    actual = run("station_id main_id clashing_readings", curated_readings=rows)
    assert actual == [("Ä", "Ä", 0), ("ä\t", "Ä", 1)]


@case
def estimate_pm25_from_pm10(run):
    rows = []
    for country, pair_count in (("DE", 30), ("NL", 29)):
        rows += series([*range(1, pair_count + 1), 100], country, country=country)
        rows += series(
            [n / 2 for n in range(1, pair_count + 1)], country, pollutant="pm25"
        )
    actual = run("training_pairs pm25_estimate", curated_readings=rows)
    assert actual == [(29, None), (30, pytest.approx(50))]


@case
def station_level_factors(run):
    rows = series([5, 20], "A", step=24) + series([10, 40], "B", step=24)
    rows += series([30, 120, 0], "C", step=24)
    actual = run("station_id active_days level_factor", curated_readings=rows)
    assert actual == [
        (station, 2, pytest.approx(factor))
        for station, factor in zip("ABC", (0.5, 1, 3))
    ]


@case
def area_daily_rollup(run):
    tables = dict(
        curated_readings=series([1, 3]) + series([8], "B"),
        station_catalog=[make_reading()],
    )
    assert run("area_level country city mean_value", **tables) == [
        ("all", None, None, 5),
        ("city", None, None, 8),
        ("city", "DE", "Town", 2),
        ("country", None, None, 8),
        ("country", "DE", None, 2),
    ]


@case
def daily_max_8h_mean(run):
    rows = series([7, None, None, 1, 1, 1, 1, 1, None, 99], start=17)
    actual = run("event_date max_8h_mean valid_windows", curated_readings=rows)
    assert actual == [(DAY[1], pytest.approx(104 / 6), 2)]


@case
def daily_station_summary(run):
    rows = series([1] * 18) + series([19], start=0.5) + series([2] * 17, start=24)
    actual = run("hours_covered mean_value peak_at complete", curated_readings=rows)
    assert actual == [(17, 2, at(24), False), (18, 1.5, at(0.5), True)]


@case
def exceedance_episodes(run):
    rows = series([51, 51, 50, 51, 52, 53, None, 51, 51], start=19)
    columns = "episode_start episode_end mean_value"
    assert run(columns, curated_readings=rows, pollutant_limits=LIMITS) == [
        (at(22), at(25), 52)
    ]


@case
def grid_daily_map(run):
    rows = series([1, 3], lat=-0.01, lon=0.25) + series([8], "B", lat=-0.25, lon=0.49)
    rows += series([9], "C", lat=90.01)
    assert run("cell_row cell_col readings mean_value", curated_readings=rows) == [
        (-1, 1, 3, 5)
    ]


@case
def limit_exceedance_days(run):
    rows = series([50] * 18) + series([99] * 17, start=24) + series([51] * 18, start=48)
    columns = "valid_days days_over worst_daily_mean first_day_over"
    assert run(columns, curated_readings=rows, pollutant_limits=LIMITS) == [
        (2, 1, 51, DAY[2])
    ]


@case
def local_hour_profile(run):
    # Daylight saving time begins on Sunday, 241 hours after the base timestamp.
    rows = series([1, 2], start=240) + series([3], start=262)
    actual = run("mean_value weekend local_hour", curated_readings=rows)
    assert actual == [(1, True, 1), (2, True, 3), (3, False, 0)]


@case
def regional_smog_events(run):
    rows = series([None, 60], "A", step=24) + series([51, 51, 50, 51], "B", step=24)
    rows += series([70], "C")
    tables = dict(
        station_catalog=make_stations_along_meridian(A=0, B=5000, C=10_001),
        pollutant_limits=LIMITS,
    )
    actual = run(
        "first_day first_station station_days", curated_readings=rows, **tables
    )
    assert actual == [(DAY[0], "B", 3), (DAY[0], "C", 1), (DAY[3], "B", 1)]


@case
def top_polluted_stations(run):
    rows = [
        row
        for n, station in enumerate("ABCDEFGHIJK")
        for row in series([5 + n / 1e8] * 12, station)
    ]
    actual = run("rank_no station_id", curated_readings=rows + series([99] * 11, "Z"))
    assert actual == list(enumerate("ABCDEFGHIJ", start=1))


@case
def harmonize_units(run):
    cases = [(2, "µg"), (2, "μg"), (2, None), (math.inf, None)]
    rows = [
        make_reading("A", hour, value, unit=unit)
        for hour, (value, unit) in enumerate(cases)
    ]
    factors = [make_reading(unit="µg", factor=3.0)]
    actual = run("status value_ugm3", curated_readings=rows, unit_factors=factors)
    assert actual == [
        ("converted", 6),
        ("no_factor", None),
        ("no_unit", None),
        ("not_finite", None),
    ]


@case
def hourly_gap_fill(run):
    actual = run(
        "hour_start value", curated_readings=series([0, *[None] * 3, 8, *[None] * 4, 1])
    )
    assert actual == [*((at(hour), 2 * hour) for hour in range(5)), (at(9), 1)]


@case
def hourly_wide_table(run):
    rows = series([1, 3], step=1 - MICROSECOND_IN_HOURS)
    rows += series([9], pollutant="pm2.5") + series([9], pollutant="o3")
    factors = [make_reading(factor=2.0), make_reading(pollutant="pm2.5", factor=1.0)]
    actual = run("pm10 pm25 o3 readings", curated_readings=rows, unit_factors=factors)
    assert actual == [(4, None, None, 2)]


@case
def pollutant_correlations(run):
    rows = series(range(24)) + series(range(24, 0, -1), pollutant="o3")
    rows += series([0.1] * 24, pollutant="co") + series(range(23), pollutant="no2")
    actual = run("pollutant_a pollutant_b correlation", curated_readings=rows)
    assert actual == [
        ("co", "o3", None),
        ("co", "pm10", None),
        ("o3", "pm10", pytest.approx(-1)),
    ]


@case
def series_gaps(run):
    rows = series([1, 1]) + series([1, math.nan, 1], start=2 + MICROSECOND_IN_HOURS)
    actual = run("gap_start missing_hours", curated_readings=rows)
    assert actual == [(at(1), 0), (at(2 + MICROSECOND_IN_HOURS), 1)]


@case
def spike_readings(run):
    baseline = [9, 11] * 5
    rows = series([*baseline, 4, 16.5]) + series([*baseline, 99], "B")
    assert run("value day_median day_mad", curated_readings=rows) == [(16.5, 10, 1)]


@case
def stuck_sensor_runs(run):
    rows = series([0, 0, None, 0, math.inf, 0, 0, 0, 1, 1, 1, 1, 1])
    assert run("run_start run_end readings", curated_readings=rows) == [
        (at(0), at(7), 6)
    ]


@case
def catalog_coverage(run):
    ingestion_times = dict(A=at(24), B=at(0), C=at(0) - timedelta(microseconds=1))
    rows = [
        make_reading(station, ingested_at=timestamp)
        for station, timestamp in ingestion_times.items()
    ]
    actual = run(
        "station_id status", curated_readings=rows, station_catalog=[make_reading("a")]
    )
    assert actual == [
        ("A", "active"),
        ("B", "active"),
        ("C", "quiet"),
        ("a", "never_reported"),
    ]


@case
def colocated_station_groups(run):
    catalog = [
        *make_stations_along_meridian(A=0, B=200.4, C=400, D=600.6),
        make_reading("E", lat=None),
    ]
    assert run("station_id site_id", station_catalog=catalog) == list(
        zip("ABCDE", "AAADE")
    )


@case
def enrich_from_catalog(run):
    rows = [
        make_reading(country=" ", city="\t", lat=90.01, lon=1.0),
        make_reading("B", country=None),
    ]
    columns = "station_id country city lat lon filled_fields"
    actual = run(columns, curated_readings=rows, station_catalog=[make_reading()])
    assert actual == [("A", "DE", "\t", 52, 13, 2), ("B", None, "Town", 52, 13, 0)]


@case
def nearest_stations(run):
    catalog = make_stations_along_meridian(A=0, B=0, C=10_000.4, D=20_001)
    actual = run("station_id rank_no neighbour_id", station_catalog=catalog)
    assert actual == list(zip("AABBCC", [1, 2] * 3, "BCACAB"))


@case
def neighbour_cross_check(run):
    rows = series([1]) + series([10], "B") + series([20], "C")
    catalog = make_stations_along_meridian(A=0, B=9, C=200, D=1)
    columns = "own_mean neighbours_used neighbour_mean"
    actual = run(columns, curated_readings=rows, station_catalog=catalog)
    assert actual[0] == (1, 2, pytest.approx(12))


@case
def station_directory(run):
    rows = [make_reading(city="Old"), make_reading(city="New", pollutant="co")]
    rows.append(make_reading("A", 1, city="", lat=91.0))
    assert run("city lat pollutants", curated_readings=rows) == [("New", 52, "co,pm10")]


@case
def station_site_history(run):
    hour_lat_pairs = [
        (0, 50.0),
        (1, 51.0),
        (24, None),
        (48, 50.0),
        (72, 51.0),
        (96, 50.0),
    ]
    rows = [make_reading("A", hour, lat=lat) for hour, lat in hour_lat_pairs]
    actual = run("valid_from valid_to lat active_days", curated_readings=rows)
    assert actual == [
        (DAY[0], DAY[3], 50, 2),
        (DAY[3], DAY[4], 51, 1),
        (DAY[4], None, 50, 1),
    ]


@case
def curated_rebuild_from_bronze(run):
    rows = series([9, 5], ingested_at=at(2)) + series([1, 5], ingested_at=at(3))
    rows += series([2], ingested_at=at(3))
    assert run("value copies corrected", bronze_readings=rows) == [
        (2, 3, True),
        (5, 2, False),
    ]


@case
def daily_summary_refresh(run):
    curated = series([9, 3, 4], start=22)
    updates = series([7], start=22) + series([1], start=22)
    actual = run(
        "mean_value max_value refreshed",
        curated_readings=curated,
        curated_updates=updates,
    )
    assert actual == [(2, 3, True), (4, 4, False)]


@case
def missed_corrections(run):
    bronze = series([2], ingested_at=at(5)) + series([None, 2, 2], ingested_at=at(6))
    bronze += series([None, 1], ingested_at=at(7))
    curated = series([1, 1, 1], ingested_at=at(5))
    actual = run(
        "observed_at newest_value", curated_readings=curated, bronze_readings=bronze
    )
    assert actual == [(at(2), 2)]


@case
def reading_revision_history(run):
    messages = make_messages(
        *enumerate(raw(value=value) for value in (1.0, 1.0, 2.0, -1.0, 1.0))
    )
    actual = run("version_no messages valid_from valid_to", topic_messages=messages)
    assert actual == [(1, 2, at(0), at(2)), (2, 1, at(2), at(4)), (3, 1, at(4), None)]


@case
def reconcile_bronze_curated(run):
    bronze = series([1, math.nan, 3, 4]) + series([2])
    curated = series([2, math.nan, 9, None, 5])
    columns = "only_bronze only_curated agreeing differing bronze_rows"
    assert run(columns, bronze_readings=bronze, curated_readings=curated) == [
        (1, 1, 2, 1, 5)
    ]


@case
def upsert_change_log(run):
    updates = [
        make_reading(),
        *[make_reading(value=2.0, city=None)] * 2,
        make_reading("B"),
    ]
    actual = run(
        "update_id changed_columns",
        curated_readings=[make_reading()],
        curated_updates=updates,
    )
    assert actual == [(1, ""), (2, "value,city"), (3, ""), (4, None)]


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """Run the selected cases concurrently, since a single case leaves most cores idle."""
    jobs = all_jobs()

    def run_case(name: str, data_dir) -> None:
        def run(columns: str, **tables) -> list[tuple]:
            result_df = jobs[name](spark.newSession(), write_tables(data_dir, **tables))
            return to_sorted_tuples(result_df, *columns.split())

        CASES[name](run)

    tests = (test for test in request.session.items if "outcomes" in test.fixturenames)
    selected = [test.callspec.params["name"] for test in tests]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        name: pool.submit(run_case, name, tmp_path_factory.mktemp(name))
        for name in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_boundary(outcomes, name):
    outcomes[name].result()
