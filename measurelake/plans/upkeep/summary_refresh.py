"""A materialized daily summary, refreshed incrementally from upserts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, when

from measurelake.functions.times import to_utc_date
from measurelake.functions.values import is_finite
from measurelake.model import (
    DAY,
    BOOLEAN,
    INTEGER,
    READING_KEY,
    NUMBER,
    TEXT,
    build_schema,
)
from measurelake.operators.dedup import last_per_key
from measurelake.operators.lookups import look_up, prefilter_by_dates
from measurelake.operators.merge import upsert
from measurelake.operators.resampling import SERIES_DAY_KEY
from measurelake.sinks.keyed_table import KeyedTable
from measurelake.sources.tables import load
from measurelake.storage.workspace import Workspace, checkpoint_reliably

_SCHEMA = build_schema(
    station_id=TEXT,
    pollutant=TEXT,
    event_date=DAY,
    readings=INTEGER,
    mean_value=NUMBER,
    max_value=NUMBER,
    refreshed=BOOLEAN,
)


class DailySummary:
    """The reading count and the mean and maximum of finite values, per series and day."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, _SCHEMA, SERIES_DAY_KEY, "event_date")

    def read(self) -> DataFrame:
        return self._table.read()

    def build(self, curated: DataFrame) -> None:
        self._table.create(
            _summarize(_select_values_with_date(curated), refreshed=False)
        )

    def refresh(self, curated: DataFrame, updates: DataFrame) -> int:
        """Recompute the groups affected by the updates and return the group count.

        A corrected maximum can't be derived from the old aggregates, so these groups are reread.
        The result is the same whether or not ``curated`` already contains the updates.
        """
        return self._table.upsert(recompute_affected_summaries(curated, updates))


def recompute_affected_summaries(curated: DataFrame, updates: DataFrame) -> DataFrame:
    """Recompute the aggregates for each updated series and day. The scan skips other dates."""
    latest_updates = last_per_key(
        updates.select(*READING_KEY, "value", "update_id"), "update_id"
    )
    changes = checkpoint_reliably(_select_values_with_date(latest_updates))
    affected_keys = checkpoint_reliably(changes.select(*SERIES_DAY_KEY).distinct())
    existing = look_up(
        _select_values_with_date(prefilter_by_dates(curated, changes)),
        affected_keys,
        SERIES_DAY_KEY,
        "left_semi",
    )
    return _summarize(upsert(existing, changes, READING_KEY), refreshed=True)


def daily_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the daily summary, refresh it with the pending updates and return it."""
    curated = load(spark, data_dir, "curated_readings")
    summary = DailySummary(spark, Workspace(spark, "summary").path("daily"))
    summary.build(curated)
    summary.refresh(curated, load(spark, data_dir, "curated_updates"))
    return summary.read()


def _select_values_with_date(readings: DataFrame) -> DataFrame:
    return readings.select(
        *READING_KEY, "value", to_utc_date("observed_at").alias("event_date")
    )


def _summarize(readings: DataFrame, refreshed: bool) -> DataFrame:
    finite_value = when(is_finite(), col("value"))
    return readings.groupBy(*SERIES_DAY_KEY).agg(
        count("*").alias("readings"),
        avg(finite_value).alias("mean_value"),
        F.max(finite_value).alias("max_value"),
        lit(refreshed).alias("refreshed"),
    )
