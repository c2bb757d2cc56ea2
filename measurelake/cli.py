"""Ingest air pollution messages, maintain the bronze and curated tables, and run reports."""

import argparse
import inspect
import logging
import sys
import tomllib
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from measurelake.jobs import all_jobs, get_job_summary
from measurelake.plans.ingest import loads
from measurelake.plans.upkeep import bronze_folders, reconciliation
from measurelake.plans.upkeep.health import health
from measurelake.session import build_session
from measurelake.settings import ANY_SOURCE, Settings, SettingsError
from measurelake.sinks.bronze import read_bronze
from measurelake.sinks.curated import CuratedTable
from measurelake.sinks.database import DatabaseTable
from measurelake.streaming import live
from measurelake.streaming.control import report_late_rows, drain_and_stop
from measurelake.streaming.monitors import MONITOR_TYPES, start_monitor

_REPORT_INTERVAL_SECONDS = 10


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code: 0 on success, 2 for invalid settings."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s %(message)s")
    logging.getLogger("measurelake").setLevel(logging.INFO)
    try:
        options.command(options)
    except SettingsError as error:
        print(f"measurelake: {error}", file=sys.stderr)
        return 2
    return 0


def _run_live(options: argparse.Namespace) -> None:
    """Run the live job until either sink terminates or fails."""
    settings = _load_settings(options)
    settings.check()
    run = live.catch_up if options.until_caught_up else live.run
    run(_create_session("live", settings), settings)


def _run_monitor(options: argparse.Namespace) -> None:
    """Run a monitoring stream on the topic, with its output and checkpoint in one directory."""
    settings = _load_settings(options, ANY_SOURCE)
    if (options.kind == "alerts") != bool(options.limits):
        raise SettingsError("alerts, and only alerts, need --limits")
    spark = _create_session(options.kind, settings)
    query = start_monitor(spark, settings, options.kind, options.folder, options.limits)
    if options.until_caught_up:
        drain_and_stop(query)
    last_reported = -1
    while not query.awaitTermination(_REPORT_INTERVAL_SECONDS):
        last_reported = report_late_rows(query, last_reported)
    report_late_rows(query, last_reported)


def _run_backfill(options: argparse.Namespace) -> None:
    """Process the stopped live job's backlog as one micro-batch, resuming from its checkpoints."""
    settings = _load_settings(options)
    settings.check()
    batches = live.backfill(_create_session("backfill", settings), settings)
    print(f"{sum(batch['messages'] for batch in batches.values())} messages read")


def _run_load(options: argparse.Namespace) -> None:
    """Batch-load the topic from source.start_at to the latest offsets, upserting by key."""
    settings = _load_settings(options)
    settings.check(streaming=False)
    print(
        f"{loads.load_topic(_create_session('load', settings), settings)} keys written"
    )


def _create_table(options: argparse.Namespace) -> None:
    """Create the curated table in the database if it does not exist."""
    settings = _load_settings(options, "curated.database_url")
    DatabaseTable(_create_session("create-table", settings), settings.curated).create()


def _show_health(options: argparse.Namespace) -> None:
    """Show the curated table's row count and freshness."""
    settings = _load_settings(options, "curated.path or curated.database_url")
    spark = _create_session("health", settings)
    curated = settings.curated
    if curated.database_url:
        DatabaseTable(spark, curated).health().show(truncate=False)
    else:
        health(CuratedTable(spark, curated.path).read()).show(truncate=False)


def _repair_curated(options: argparse.Namespace) -> None:
    """Insert bronze readings that are missing from the curated Parquet table."""
    settings = _load_settings(options, "bronze.path", "curated.path")
    spark = _create_session("repair", settings)
    curated = CuratedTable(spark, settings.curated.path)
    inserted_count = reconciliation.repair(
        curated, read_bronze(spark, settings.bronze.path)
    )
    print(f"{inserted_count} keys inserted")


def _compact_bronze(options: argparse.Namespace) -> None:
    """Compact the bronze table into fewer, larger files in a new directory and verify the copy."""
    settings = _load_settings(options, "bronze.path")
    spark = _create_session("compact", settings)
    bronze = settings.bronze
    partition_stats = bronze_folders.compact(
        spark, bronze.path, options.target, bronze.partition_by, cutoff=options.before
    )
    partition_stats.groupBy().sum("files_before", "files_after").show()


def _expire_bronze(options: argparse.Namespace) -> None:
    """Hide bronze partitions before a date from readers and print their paths; delete nothing."""
    settings = _load_settings(options, "bronze.path")
    spark = _create_session("expire", settings)
    for path in bronze_folders.expire(spark, settings.bronze.path, options.before):
        print(path)


def _list_jobs(_: argparse.Namespace) -> None:
    """List the jobs available to 'run'."""
    for name, job in sorted(all_jobs().items()):
        print(f"{name:30}{get_job_summary(job)}")


def _run(options: argparse.Namespace) -> None:
    """Run a job on the tables in a directory."""
    job = all_jobs().get(options.job)
    if job is None:
        raise SettingsError(
            f"there is no job {options.job}; 'measurelake list' shows them all"
        )
    try:
        parameters = tomllib.loads("\n".join(options.set))
        inspect.signature(job).bind(None, options.data_dir, **parameters)
    except (TypeError, tomllib.TOMLDecodeError) as error:
        raise SettingsError(f"{options.job}: {error}") from error
    result = job(build_session(options.job), options.data_dir, **parameters)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _load_settings(options: argparse.Namespace, *required: str) -> Settings:
    try:
        text = options.settings.read_text(encoding="utf-8")
    except OSError as error:
        raise SettingsError(str(error)) from error
    settings = Settings.from_toml(text, *options.set)
    settings.require(*required)
    return settings


def _create_session(name: str, settings: Settings) -> SparkSession:
    return build_session(name, settings.object_store.spark_conf())


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="measurelake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    set_kwargs = dict(action="append", default=[], metavar="NAME=VALUE")

    def add_command(
        name: str, handler, with_settings: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        if with_settings:
            subparser.add_argument("settings", type=Path, help="a TOML file")
            subparser.add_argument(
                "--set", help="override a setting, in TOML syntax", **set_kwargs
            )
        return subparser

    ingest = add_command("live", _run_live)
    monitor = add_command("monitor", _run_monitor)
    monitor.add_argument("kind", choices=MONITOR_TYPES)
    monitor.add_argument("folder")
    monitor.add_argument("--limits", help="a Parquet table of the pollutants' limits")
    for stream_parser in (ingest, monitor):
        stream_parser.add_argument(
            "--until-caught-up",
            action="store_true",
            help="stop once nothing is left to read",
        )
    add_command("backfill", _run_backfill)
    add_command("load", _run_load)
    add_command("create-table", _create_table)
    add_command("health", _show_health)
    add_command("repair", _repair_curated)
    compact = add_command("compact", _compact_bronze)
    compact.add_argument("target", help="a folder that doesn't exist yet")
    date_kwargs = dict(type=date.fromisoformat, metavar="DAY")
    compact.add_argument("--before", help="take earlier days only", **date_kwargs)
    add_command("expire", _expire_bronze).add_argument(
        "--before", required=True, **date_kwargs
    )
    add_command("list", _list_jobs, with_settings=False)
    run = add_command("run", _run, with_settings=False)
    run.add_argument("job")
    run.add_argument(
        "data_dir", help="a folder with <table>.parquet for each input table"
    )
    run.add_argument(
        "--output", help="a new Parquet folder; without it the first rows are shown"
    )
    run.add_argument(
        "--set", help="a parameter of the job, in TOML syntax", **set_kwargs
    )
    return parser
