"""Detection of sensor faults that validation doesn't catch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from measurelake.functions.times import to_utc_date
from measurelake.functions.values import exceeds, is_finite
from measurelake.model import READING_KEY, SERIES_KEY
from measurelake.operators.medians import GroupMedians
from measurelake.operators.ordered import OrderedGroups
from measurelake.operators.resampling import SERIES_DAY_KEY
from measurelake.operators.sizing import MAX_GROUP_ROWS
from measurelake.sources.tables import load


def stuck_runs(
    readings: DataFrame, min_readings: int = 6, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Find runs of at least ``min_readings`` identical values in each series' finite readings."""
    finite_readings = readings.filter(is_finite()).select(*READING_KEY, "value")
    series = OrderedGroups(finite_readings, SERIES_KEY, "observed_at", max_group_rows)
    return series.equal_value_runs("observed_at", min_readings).select(
        *SERIES_KEY,
        col("first_stamp").alias("run_start"),
        col("last_stamp").alias("run_end"),
        "value",
        col("length").alias("readings"),
    )


def spikes(
    readings: DataFrame,
    deviations: float = 6,
    min_readings: int = 12,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Find outliers more than ``deviations`` MADs from their series' daily median.

    Skips days with fewer than ``min_readings`` readings or a zero MAD (median absolute deviation).
    """
    event_date = to_utc_date("observed_at").alias("event_date")
    finite_readings = readings.filter(is_finite()).select(
        "id", *READING_KEY, "value", event_date
    )
    abs_deviation = F.abs(col("value") - col("day_median"))
    mad = col("day_mad")
    daily_medians = GroupMedians(finite_readings, SERIES_DAY_KEY, max_group_rows)
    with_stats = daily_medians.attach(
        finite_readings, day_median=col("value"), day_mad=abs_deviation
    )
    has_valid_baseline = (col("row_count") >= min_readings) & (mad > 0)
    outliers = with_stats.filter(
        has_valid_baseline & exceeds(abs_deviation, deviations * mad)
    )
    return outliers.select("id", *READING_KEY, "value", "day_median", "day_mad")


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensors stuck at a constant value."""
    return stuck_runs(load(spark, data_dir, "curated_readings"))


def spike_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outliers against each series' daily median, since validation has no upper bound."""
    return spikes(load(spark, data_dir, "curated_readings"))
