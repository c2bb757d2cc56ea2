"""Evaluate the models on held-out data and injected faults."""

import math
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, lit, pmod, unix_seconds, when

from measurelake.jobs import all_jobs
from measurelake.plans.learning import (
    drift,
    fault_scores,
    forecast,
    station_kinds,
    surface,
)
from measurelake.sources.tables import load
from tests.comparing import assert_same_rows
from tests.rows import at, make_reading, records, table

CUTOFF = "2025-03-29"
CUTOFF_HOUR = 9 * 24


def to_pandas(df):
    return df.toArrow().to_pandas()


def test_forecast_beats_previous_hour_baseline(spark, tables):
    predictions = to_pandas(forecast.forecast_next_hour(spark, tables))
    assert np.isfinite(predictions.forecast).all() and (predictions.forecast >= 0).all()
    assert predictions.hour_start.min() == at(CUTOFF_HOUR)
    model_mae, baseline_mae = (
        (predictions[name] - predictions.actual).abs().mean()
        for name in ("forecast", "previous")
    )
    assert model_mae <= 0.95 * baseline_mae


def test_forecast_has_no_leakage_from_target_or_later_hours(spark, small_tables):
    readings = load(spark, small_tables, "curated_readings")
    now = at(CUTOFF_HOUR + 30)
    tripled = col("value") * when(col("observed_at") >= now, 3).otherwise(1)
    original, perturbed = (
        forecast.forecast(df, CUTOFF).where(col("hour_start") <= now).drop("actual")
        for df in (readings, readings.withColumn("value", tripled))
    )
    assert_same_rows(original, perturbed)


def test_fault_scores_meet_auc_threshold_on_held_out_labels(spark, tables):
    scored = to_pandas(fault_scores.faulty_reading_scores(spark, tables))
    assert scored.fault_score.between(0, 1).all() and scored.id.is_unique
    test_readings = load(spark, tables, "curated_readings").where(
        col("observed_at") >= at(CUTOFF_HOUR)
    )
    assert len(scored) == test_readings.count()
    positive_scores, negative_scores = (
        scored.fault_score[scored.faulty.eq(v)].to_numpy() for v in (True, False)
    )
    assert (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2 >= 0.85


def test_fault_scores_ignore_labels_after_cutoff(spark, small_tables):
    readings = load(spark, small_tables, "curated_readings")
    labels = load(spark, small_tables, "reading_reviews")
    train_readings = readings.where(col("observed_at") < at(CUTOFF_HOUR))
    train_labels = labels.join(
        train_readings, col("id") == col("reading_id"), "left_semi"
    )
    scores = (
        fault_scores.predict_fault_scores(readings, df, CUTOFF)
        for df in (labels, train_labels)
    )
    assert_same_rows(*(scored.drop("faulty") for scored in scores))


def test_clustering_recovers_synthetic_profiles(spark):
    rng = Random(1)
    peaks = {"morning": 7, "noon": 12, "evening": 19, "night": 1}
    rows = [
        make_reading(
            f"{kind} {n}",
            hour,
            n * rng.uniform(1, 1.1) * (3 if hour % 24 == peak else 1),
        )
        for kind, peak in peaks.items()
        for n in range(1, 5)
        for hour in range(48)
    ]
    edge_cases = [
        make_reading("gappy", 0),
        make_reading("noon 1", 50, math.nan),
        make_reading("noon 1", 51, 0.0),
    ]
    clusters = to_pandas(
        station_kinds.cluster_daily_profiles(
            table(spark, rows + edge_cases, "curated_readings")
        )
    )
    assert len(clusters) == 16 and set(clusters.readings) == {48}
    for _, members in clusters.groupby("cluster_no"):
        assert len({name.split()[0] for name in members.station_id}) == 1
        values = [
            [r["value"] for r in rows if r["station_id"] == s]
            for s in members.station_id
        ]
        medians = np.median(np.reshape(values, (-1, 2, 24)), axis=1)
        profiles = medians / medians.mean(axis=1, keepdims=True)
        distances = np.linalg.norm(profiles - profiles.mean(axis=0), axis=1)
        assert list(members.distance) == pytest.approx(distances)


def test_clusters_meet_explained_variance_threshold(spark, tables):
    readings = load(spark, tables, "curated_readings")
    profiles = np.stack(
        to_pandas(station_kinds.compute_daily_profiles(readings)).profile
    )
    inertia = (
        to_pandas(station_kinds.station_profile_clusters(spark, tables)).distance ** 2
    ).sum()
    assert inertia <= 0.6 * ((profiles - profiles.mean(axis=0)) ** 2).sum()


def test_detects_drift_and_jumps_despite_weather_variation(spark):
    rng = Random(2)
    weather = [rng.uniform(5, 60) for _ in range(16)]
    gains = {f"steady {n}": lambda day: 1 for n in range(6)}
    gains["jumping"] = lambda day: 0.5 if day >= 9 else 1
    gains["drifting"] = lambda day: math.exp(0.08 * max(day - 5, 0))
    rows = [
        make_reading(
            name, hour, weather[hour // 24] * gain(hour // 24) * rng.uniform(0.9, 1.1)
        )
        for name, gain in gains.items()
        for hour in range(0, 16 * 24, 2)
    ]
    rows += [
        make_reading("steady 0", 1, 9999.0),
        make_reading("steady 1", 1, math.nan),
        make_reading("unlisted"),
    ]
    rows += [
        make_reading("brief"),
        *(row | dict(station_id="remote") for row in rows[: 16 * 12]),
    ]
    catalog = [
        make_reading(name, lat=52 + n / 100) for n, name in enumerate([*gains, "brief"])
    ]
    catalog.append(make_reading("remote", lat=40.0))
    actual = drift.detect_calibration_changes(
        table(spark, rows, "curated_readings"), table(spark, catalog, "station_catalog")
    )
    verdicts = {
        r["station_id"]: (r["verdict"], r["since"], r["factor"])
        for r in records(actual)
    }
    reasons = dict(
        brief="too_few_days", remote="too_few_neighbours", unlisted="no_position"
    )
    assert {
        r["station_id"]: r["reason"] for r in records(actual) if r["reason"]
    } == reasons
    assert verdicts == dict.fromkeys(gains, ("stable", None, None)) | {
        **dict.fromkeys(reasons, ("not_comparable", None, None)),
        "jumping": ("jump", at(9 * 24).date(), pytest.approx(0.5, rel=0.1)),
        "drifting": ("drift", at(6 * 24).date(), pytest.approx(math.exp(0.8), rel=0.1)),
    }


def test_surface_predicts_held_out_synthetic_stations(spark):
    rng = Random(3)
    locations = {
        f"s{n}": dict(lat=rng.uniform(49, 54), lon=rng.uniform(5, 15))
        for n in range(240)
    }

    def simulate_concentration(hour: int, lat: float, lon: float) -> float:
        return math.exp(
            3 + math.sin(lon / 2 + hour) + (lat - 52) / 4 + rng.gauss(0, 0.1)
        )

    rows = [
        make_reading(s, hour, simulate_concentration(hour, **coords))
        for s, coords in locations.items()
        for hour in range(8)
    ]
    rows += [
        make_reading("s1", 0.5, math.inf),
        make_reading("s2", 0.5, 0.0),
        make_reading("unlisted"),
    ]
    catalog = table(
        spark,
        (make_reading(s, **coords) for s, coords in locations.items()),
        "station_catalog",
    )
    observed = surface.compute_hourly_station_levels(
        table(spark, rows, "curated_readings"), catalog
    )
    is_held_out = col("station_id").rlike("[05]$")
    predictions = to_pandas(
        surface.ConcentrationSurface(observed.where(~is_held_out)).estimate(
            observed.where(is_held_out)
        )
    )
    model_mae = (np.log(predictions.estimate) - predictions.level).abs().mean()
    baseline_mae = (
        (predictions.level - predictions.groupby("hour")["level"].transform("mean"))
        .abs()
        .mean()
    )
    assert model_mae < 0.35 * baseline_mae
    assert (
        0.8
        <= np.exp(predictions.level).between(predictions.low, predictions.high).mean()
        <= 0.98
    )


def load_readings_and_catalog(spark, data_dir: str) -> list:
    return [
        load(spark, data_dir, name) for name in ("curated_readings", "station_catalog")
    ]


def test_drift_detection_covers_all_series_and_finds_injected_drift(spark, tables):
    curated, catalog = load_readings_and_catalog(spark, tables)
    baseline = to_pandas(drift.sensor_drift_detection(spark, tables))
    assert len(baseline) == curated.select("station_id", "pollutant").distinct().count()
    assert (baseline.reason.notna() == baseline.score.isna()).all()
    stable_series = (
        baseline[baseline.verdict == "stable"]
        .sort_values(["compared_days", "station_id"])
        .iloc[-1]
    )
    is_target = (col("station_id") == stable_series.station_id) & (
        col("pollutant") == stable_series.pollutant
    )
    drift_days = greatest(
        (unix_seconds("observed_at") - at(4 * 24).timestamp()) / 86_400, lit(0)
    )
    gain = when(is_target & (drift_days < 30), exp(0.15 * drift_days)).otherwise(1)
    actual = drift.detect_calibration_changes(
        curated.withColumn("value", col("value") * gain), catalog
    )
    (verdict,) = records(actual.where(is_target))
    assert (
        verdict["verdict"] == "drift"
        and abs((verdict["since"] - at(4 * 24).date()).days) <= 2
    )
    assert verdict["factor"] == pytest.approx(math.exp(0.15 * 8.5), rel=0.25)


def test_surface_grid_has_no_gaps_between_sample_stations(spark, tables):
    noon = at(5 * 24 + 12)
    surface_df = surface.pollution_surface(spark, tables)
    points = to_pandas(
        surface_df.where((col("pollutant") == "pm10") & (col("hour_start") == noon))
    )
    stations = to_pandas(load(spark, tables, "station_catalog")).query(
        "45 < lat < 56 and 2 < lon < 25"
    )
    quarter_degrees = 4 * stations.lat, 4 * stations.lon
    lats, lons = (
        np.arange(np.ceil(axis.min()), axis.max()) / 4 for axis in quarter_degrees
    )
    grid = {(lat, lon) for lat in lats for lon in lons}
    assert len(grid) > 5 * len(stations) and grid <= set(zip(points.lat, points.lon))
    assert not points.duplicated(["lat", "lon"]).any()
    assert points.estimate.between(points.low, points.high).all()


def test_surface_predicts_held_out_sample_stations(spark, data_root):
    inputs = load_readings_and_catalog(spark, str(data_root / "sf0.1"))
    observed = surface.compute_hourly_station_levels(*inputs).where(
        "pollutant = 'pm10'"
    )
    is_held_out = pmod(F.hash("station_id"), lit(5)) == 0
    predictions = to_pandas(
        surface.ConcentrationSurface(observed.where(~is_held_out)).estimate(
            observed.where(is_held_out)
        )
    )
    baseline_mae = (
        (predictions.level - predictions.groupby("hour")["level"].transform("mean"))
        .abs()
        .mean()
    )
    assert (
        np.log(predictions.estimate) - predictions.level
    ).abs().mean() < 0.85 * baseline_mae
    assert (
        0.82
        <= np.exp(predictions.level).between(predictions.low, predictions.high).mean()
        <= 0.97
    )


@pytest.mark.parametrize(
    "name, figure",
    [
        ("forecast_next_hour", "forecast"),
        ("faulty_reading_scores", "fault_score"),
        ("station_profile_clusters", "distance"),
        ("sensor_drift_detection", "compared_days"),
        ("pollution_surface", "estimate"),
    ],
)
def test_jobs_handle_edge_cases_and_empty_tables(
    spark, awkward_tables, empty_tables, name, figure
):
    job = all_jobs()[name]
    values = to_pandas(job(spark, awkward_tables))[figure]
    assert np.isfinite(values).all() and (values >= 0).all()
    assert job(spark, empty_tables).isEmpty()
