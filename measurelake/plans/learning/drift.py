"""Detection of sensor calibration drift and step changes relative to nearby stations.

Weather affects nearby stations alike, so a series' daily level minus that of its neighbours should
be constant. For every candidate change point, a step and a ramp are fitted to that offset by least
squares, and the best fit is scored against its residual noise.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    collect_list,
    count,
    datediff,
    desc,
    exp,
    greatest,
    inline,
    lit,
    log,
    median,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from measurelake.functions.geo import has_valid_coordinates
from measurelake.functions.times import epoch_hour_to_date, to_epoch_hour
from measurelake.functions.values import is_finite
from measurelake.model import SERIES_KEY
from measurelake.operators.dedup import last_per_key
from measurelake.operators.medians import sorted_array_median
from measurelake.operators.neighbours import nearest_neighbours
from measurelake.operators.resampling import SERIES_DAY_KEY
from measurelake.plans.stations.geography import join_neighbour_values
from measurelake.sources.tables import load
from measurelake.storage.workspace import checkpoint_reliably

# Lower bound on a sensor's day-to-day standard deviation, on the log scale.
_NOISE_FLOOR = 0.02


@dataclass(frozen=True)
class DriftLimits:
    """Data requirements and thresholds for drift detection.

    A day is valid with at least ``min_hours`` distinct hourly levels, and is compared if it is also
    valid for ``min_neighbours`` of the ``neighbours`` nearest stations within ``metres``. Classifying
    a series requires ``min_days`` such days, with ``min_days_each_side`` on each side of a jump. A
    change is reported if it reaches both ``min_score`` and ``min_factor``, in either direction.
    """

    neighbours: int = 12
    metres: int = 50_000
    min_hours: int = 8
    min_neighbours: int = 2
    min_days: int = 8
    min_days_each_side: int = 3
    min_score: float = 5.0
    min_factor: float = 1.3


def detect_calibration_changes(
    readings: DataFrame, catalog: DataFrame, limits: DriftLimits = DriftLimits()
) -> DataFrame:
    """Classify calibration changes, returning one row per series.

    ``verdict`` is ``drift``, ``jump``, ``stable`` or ``not_comparable``. The last has a ``reason``:
    ``no_position``, ``too_few_days`` or ``too_few_neighbours``. The others have a ``score``, the
    t-statistic of the best fit. For a change, ``since`` is the first affected day and ``factor`` is
    the sensor's multiplicative bias on its last day.
    """
    daily_offsets = checkpoint_reliably(_offsets(readings, catalog, limits))
    best_fits = last_per_key(
        _fit_change_point_candidates(daily_offsets.dropna(subset="y"), limits),
        _candidate_sort_key(),
        SERIES_KEY,
    )
    day_counts = daily_offsets.groupBy(*SERIES_KEY).agg(
        count("*").alias("days"), count("y").alias("compared")
    )
    geolocated_stations = catalog.filter(has_valid_coordinates()).select(
        "station_id", lit(True).alias("placed")
    )
    series = (
        readings.select(*SERIES_KEY)
        .distinct()
        .join(day_counts, SERIES_KEY, "left")
        .join(best_fits, SERIES_KEY, "left")
        .join(geolocated_stations, "station_id", "left")
    )
    has_changed = (col("score") >= limits.min_score) & (
        exp(F.abs("change")) >= limits.min_factor
    )
    is_unscored = col("score").isNull()
    verdict = (
        when(is_unscored, "not_comparable")
        .when(has_changed, col("shape"))
        .otherwise("stable")
    )
    reason = (
        when(col("placed").isNull(), "no_position")
        .when(zeroifnull("days") < limits.min_days, "too_few_days")
        .otherwise("too_few_neighbours")
    )
    return series.select(
        *SERIES_KEY,
        zeroifnull("compared").alias("compared_days"),
        verdict.alias("verdict"),
        when(is_unscored, reason).alias("reason"),
        when(has_changed, col("event_date")).alias("since"),
        when(has_changed, exp("change")).alias("factor"),
        "score",
    )


def sensor_drift_detection(spark: SparkSession, data_dir: str, **limits) -> DataFrame:
    """Detect drifts and jumps relative to nearby stations, with their start date and magnitude.

    ``limits`` accepts the fields of :class:`DriftLimits`.
    """
    curated, catalog = (
        load(spark, data_dir, table)
        for table in ("curated_readings", "station_catalog")
    )
    return detect_calibration_changes(curated, catalog, DriftLimits(**limits))


def _candidate_sort_key() -> Column:
    return struct("explained", "event_date", "shape")


def _offsets(readings: DataFrame, catalog: DataFrame, limits: DriftLimits) -> DataFrame:
    """Compute ``y`` per series and day: its median-centred log level minus that of its neighbours.

    ``y`` is null with too few neighbours. Medians are robust to spikes and a faulty neighbour, and
    ratios cancel out the unit. Array sizes are bounded by the hours in a day or the neighbour count.
    """
    series_unit_key = [*SERIES_KEY, "unit"]
    hourly_levels = (
        readings.filter(is_finite() & (col("value") > 0))
        .groupBy(*series_unit_key, to_epoch_hour("observed_at").alias("hour"))
        .agg(avg(log("value")).alias("level"))
    )
    daily_levels = hourly_levels.groupBy(
        *series_unit_key, epoch_hour_to_date(col("hour")).alias("event_date")
    ).agg(sort_array(collect_list("level")).alias("levels"))
    # Skip days with few distinct levels: a stuck sensor gives no information about calibration.
    distinct_count = size(array_distinct("levels"))
    is_valid_day = distinct_count >= greatest(size("levels") / 2, lit(limits.min_hours))
    anomaly = col("level") - median("level").over(Window.partitionBy(*series_unit_key))
    anomalies = checkpoint_reliably(
        daily_levels.filter(is_valid_day)
        .withColumn("level", sorted_array_median(col("levels")))
        .withColumn("anomaly", anomaly)
        .groupBy(*SERIES_DAY_KEY)
        .agg(avg("anomaly").alias("anomaly"))
    )
    neighbours = nearest_neighbours(catalog, limits.neighbours, limits.metres)
    neighbour_anomalies = (
        join_neighbour_values(anomalies, neighbours)
        .groupBy(*SERIES_DAY_KEY)
        .agg(sort_array(collect_list("anomaly")).alias("theirs"))
        .filter(size("theirs") >= limits.min_neighbours)
    )
    offset = col("anomaly") - sorted_array_median(col("theirs"))
    return anomalies.join(neighbour_anomalies, SERIES_DAY_KEY, "left").select(
        *SERIES_DAY_KEY, offset.alias("y")
    )


def _fit_change_point_candidates(offsets: DataFrame, limits: DriftLimits) -> DataFrame:
    """Fit a step and a ramp starting on each day, using reverse cumulative sums."""
    series_window = Window.partitionBy(*SERIES_KEY)
    suffix_window = series_window.orderBy(desc("event_date")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    t, y = col("t"), col("y")
    centred = offsets.select(
        *SERIES_DAY_KEY,
        datediff("event_date", F.max("event_date").over(series_window))
        .cast("double")
        .alias("t"),
        (y - avg("y").over(series_window)).alias("y"),
        count("*").over(series_window).alias("n"),
        var_pop("y").over(series_window).alias("variance"),
    )
    terms = dict(m=lit(1), st=t, stt=t * t, sy=y, sty=t * y)
    sums = centred.withColumns(
        {name: F.sum(term).over(suffix_window) for name, term in terms.items()}
    )
    n, m, sum_t, sum_tt, sum_y, sum_ty = map(col, ["n", *terms])

    def fit_shape(
        name: str, sum_x: Column, sum_xx: Column, sum_xy: Column, last_x: Column
    ) -> Column:
        slope = try_divide(sum_xy, sum_xx - sum_x * sum_x / n)
        explained = (slope * sum_xy).alias("explained")
        change = (slope * last_x).alias("change")
        return struct(lit(name).alias("shape"), explained, change)

    # The ramp is 0 through `ramp_origin`, the day before the change point, then rises by 1 per day.
    ramp_origin = t - 1
    ramp_sum_squares = sum_tt - 2 * ramp_origin * sum_t + m * ramp_origin * ramp_origin
    ramp = fit_shape(
        "drift",
        sum_t - m * ramp_origin,
        ramp_sum_squares,
        sum_ty - ramp_origin * sum_y,
        -ramp_origin,
    )
    step = when(
        n - m >= limits.min_days_each_side, fit_shape("jump", m, m, sum_y, lit(1.0))
    )
    fits = sums.filter(
        (n >= limits.min_days) & (m >= limits.min_days_each_side)
    ).select(*SERIES_DAY_KEY, "n", "variance", inline(array(ramp, step)))
    residual_variance = (n * col("variance") - col("explained")) / (n - 2)
    score = sqrt(col("explained") / greatest(residual_variance, lit(_NOISE_FLOOR**2)))
    return fits.dropna(subset="explained").withColumn("score", score)
