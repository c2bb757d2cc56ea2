from pathlib import Path

import pytest

from measurelake import cli
from measurelake.streaming.alerts import LimitAlerts
from measurelake.streaming.latest import LatestReadings
from measurelake.streaming.particle_pairs import ParticlePairs
from measurelake.streaming.sessions import StationSessions
from measurelake.streaming.windows import HourlyCoverage
from tests.rows import (
    at,
    message,
    raw,
    make_reading,
    to_sorted_tuples,
    write_segment,
    write_tables,
)

EXAMPLE_CONFIG_PATH = str(Path(__file__).parents[1] / "config" / "local.toml")


@pytest.fixture
def run(spark, tmp_path, monkeypatch, capsys):
    """Provide a CLI runner that uses the test Spark session and returns (exit code, stdout + stderr)."""
    payloads = [raw("A", 0), raw("A", 0), raw("B", 30), raw("")]
    data_dir = write_tables(
        tmp_path / "data",
        topic_messages=[
            message(offset, payload) for offset, payload in enumerate(payloads)
        ],
        bronze_readings=[make_reading("A", 0), make_reading("B", 30)],
        pollutant_limits=[make_reading(hourly_limit=0.5)],
    )
    monkeypatch.setenv("DATA_DIR", data_dir)
    monkeypatch.setenv("LAKE", str(tmp_path))
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    return lambda *arguments: (cli.main(arguments), "".join(capsys.readouterr()))


def test_lake_lifecycle_end_to_end(run, spark, tmp_path):
    assert run("live", EXAMPLE_CONFIG_PATH, "--until-caught-up")[0] == 0
    assert "|2|2|" in run("health", EXAMPLE_CONFIG_PATH)[1].replace(" ", "")
    cutoff_args = "--before", str(at(24).date())
    assert (
        run("compact", EXAMPLE_CONFIG_PATH, f"{tmp_path}/archive", *cutoff_args)[0] == 0
    )
    assert to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/archive"), "station_id"
    ) == [("A",), ("A",)]
    expired_partition = tmp_path / "bronze" / f"event_date={at(0).date()}"
    assert run("expire", EXAMPLE_CONFIG_PATH, *cutoff_args) == (
        0,
        f"{expired_partition}\n",
    )
    assert expired_partition.exists()
    assert run("repair", EXAMPLE_CONFIG_PATH) == (0, "0 keys inserted\n")


def test_load_writes_to_database(run):
    database_args = (
        "--set",
        'curated.path=""',
        "--set",
        'curated.database_url="sqlite:${LAKE}/db"',
    )
    assert run("create-table", EXAMPLE_CONFIG_PATH, *database_args) == (0, "")
    assert run("load", EXAMPLE_CONFIG_PATH, *database_args) == (0, "2 keys written\n")
    assert "|2|2|" in run("health", EXAMPLE_CONFIG_PATH, *database_args)[1].replace(
        " ", ""
    )


def test_live_runs_and_backfill_share_bronze_history(run, spark, tmp_path):
    config_args = (
        EXAMPLE_CONFIG_PATH,
        "--set",
        'source.table=""',
        "--set",
        'source.folder="${LAKE}/topic"',
    )
    live_command = "live", *config_args, "--until-caught-up"
    for segment, command in enumerate(
        [live_command, ("backfill", *config_args), live_command]
    ):
        payloads = raw("on time", 10 * segment), raw("late", -10 * segment)
        offsets = 2 * segment, 2 * segment + 1
        write_segment(tmp_path / "topic", segment, map(message, offsets, payloads))
        assert run(*command)[0] == 0
    assert run("repair", *config_args) == (0, "2 keys inserted\n")
    assert run("compact", *config_args, f"{tmp_path}/archive")[0] == 0
    assert spark.read.parquet(f"{tmp_path}/archive").count() == 6


@pytest.mark.parametrize(
    "kind, monitor, row_count",
    [
        ("alerts", LimitAlerts, 2),
        ("coverage", HourlyCoverage, 1),
        ("latest", LatestReadings, 2),
        ("pairs", ParticlePairs, 0),
        ("sessions", StationSessions, 2),
    ],
)
def test_monitor_writes_expected_row_count(
    run, spark, tmp_path, kind, monitor, row_count
):
    limit_args = (
        ["--limits", f"{tmp_path}/data/pollutant_limits.parquet"]
        if kind == "alerts"
        else []
    )
    assert (
        run(
            "monitor",
            EXAMPLE_CONFIG_PATH,
            kind,
            f"{tmp_path}/out",
            "--until-caught-up",
            *limit_args,
        )[0]
        == 0
    )
    assert monitor(spark, f"{tmp_path}/out").read().count() == row_count


def test_runs_job_with_parameter_override(run, spark, tmp_path):
    options = "--set", f"cutoff={at(24).date()}", "--output", f"{tmp_path}/out"
    assert run("run", "bronze_retention_purge", f"{tmp_path}/data", *options)[0] == 0
    actual = to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/out"), "event_date", "rows_after"
    )
    assert actual == [(at(0).date(), 0), (at(24).date(), 1)]


def test_lists_every_job_with_description(run):
    lines = run("list")[1].splitlines()
    assert len(lines) == len(cli.all_jobs())
    assert [line for line in lines if not line.endswith(".")] == []


@pytest.mark.parametrize(
    "arguments, complaint",
    [
        (
            ["live", EXAMPLE_CONFIG_PATH, "--set", 'bronze.path=""'],
            "missing bronze.path",
        ),
        (["live", "absent.toml"], "absent.toml"),
        (["create-table", EXAMPLE_CONFIG_PATH], "missing curated.database_url"),
        (["monitor", EXAMPLE_CONFIG_PATH, "alerts", "."], "--limits"),
        (["run", "nothing", "."], "no job nothing"),
        (["run", "series_gaps", ".", "--set", "depth=1"], "depth"),
    ],
)
def test_fails_fast_on_invalid_arguments_or_config(run, arguments, complaint):
    exit_code, output = run(*arguments)
    assert exit_code == 2 and complaint in output
