"""Verify that retrying a task after a partial failure does not lose or duplicate rows."""

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from measurelake.model import CURATED_FIELDS
from measurelake.settings import BronzeSettings
from measurelake.sinks.bronze import build_bronze_writer, read_bronze
from measurelake.sources.tables import SCHEMAS, load, get_table_path, stream_files
from measurelake.streaming import control
from tests.comparing import assert_same_rows
from tests.rows import make_reading, write_tables

TABLE = "bronze_readings"


@pytest.fixture
def data_dir(tmp_path) -> str:
    return write_tables(
        tmp_path / "in", **{TABLE: [make_reading(f"s{n}", n % 48) for n in range(200)]}
    )


@pytest.fixture
def dying_once(tmp_path):
    """Provide a transform that fails each task's first attempt after it has emitted its rows."""
    failure_marker = tmp_path / "died"

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            failure_marker.touch()
            raise RuntimeError("failing on purpose")

    def inject_failure(df: DataFrame) -> DataFrame:
        return df.mapInArrow(fail_first_attempt, df.schema)

    yield inject_failure
    assert failure_marker.exists()


def test_bronze_stream_writes_exactly_once_on_task_retry(
    spark, data_dir, dying_once, tmp_path
):
    stream_df = dying_once(
        stream_files(spark, get_table_path(data_dir, TABLE), SCHEMAS[TABLE])
    )
    settings = BronzeSettings(f"{tmp_path}/bronze", f"{tmp_path}/log", commit_seconds=0)
    control.drain_and_stop(
        control.start(
            spark, build_bronze_writer(stream_df, settings), settings.checkpoint
        )
    )
    assert_same_rows(read_bronze(spark, settings.path), load(spark, data_dir, TABLE))
