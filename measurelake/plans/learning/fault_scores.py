"""Sensor fault scoring, trained on labelled historical readings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    greatest,
    lag,
    lead,
    least,
    lit,
    log,
    max_by,
    min_by,
    sort_array,
    when,
)

from measurelake.functions.times import to_epoch_hour, parse_timestamp
from measurelake.functions.values import is_finite
from measurelake.model import READING_KEY, SERIES_KEY
from measurelake.operators.lookups import look_up
from measurelake.operators.medians import sorted_array_median
from measurelake.operators.resampling import hourly_means, hourly_series_window
from measurelake.plans.learning.linear import clip, fit_logistic_regression
from measurelake.sources.tables import load
from measurelake.storage.workspace import checkpoint_reliably

_CONTEXT_HOURS = 3

# Hinge feature knots: log-scale deviations from the rolling median above which each is non-zero.
_DEVIATION_KNOTS = (0.0, 0.7)
_MAX_DEVIATION = 3.0


def predict_fault_scores(
    readings: DataFrame, labels: DataFrame, cutoff: str
) -> DataFrame:
    """Train on labelled readings before ``cutoff`` and score all later readings from 0 to 1.

    The logistic regression features cover whether the value is non-finite or zero, its deviation
    from the series' rolling median, and how many adjacent readings have exactly the same value.
    """
    with_hour = readings.select(
        "id", *READING_KEY, "value", to_epoch_hour("observed_at").alias("hour")
    )
    labelled = with_hour.join(
        labels.select(col("reading_id").alias("id"), "faulty"), "id", "left"
    )
    is_before_cutoff = col("observed_at") < parse_timestamp(lit(cutoff))
    features = {f"feature_{i}": feature for i, feature in enumerate(_build_features())}
    model_inputs = checkpoint_reliably(
        labelled.filter(~is_before_cutoff | col("faulty").isNotNull())
    )
    with_context = look_up(
        model_inputs,
        checkpoint_reliably(_compute_hourly_context(readings)),
        [*SERIES_KEY, "hour"],
        "left",
    )
    features_df = checkpoint_reliably(
        with_context.withColumns(features).select(
            "id", *READING_KEY, "faulty", *features
        )
    )
    score = fit_logistic_regression(
        features_df.filter(is_before_cutoff), list(map(col, features)), col("faulty")
    )
    return features_df.filter(~is_before_cutoff).select(
        "id", *READING_KEY, score.alias("fault_score"), "faulty"
    )


def faulty_reading_scores(
    spark: SparkSession, data_dir: str, cutoff: str = "2025-03-29"
) -> DataFrame:
    """Score readings from ``cutoff`` onwards for spikes, dropouts, error codes and stuck sensors."""
    curated = load(spark, data_dir, "curated_readings")
    return predict_fault_scores(
        curated, load(spark, data_dir, "reading_reviews"), cutoff
    )


def _level() -> Column:
    return log(greatest("value", lit(0.0)) + 0.01)


def _compute_hourly_context(readings: DataFrame) -> DataFrame:
    """Compute the rolling median level (``usual``) and ``nearby`` values per series and hour."""
    hourly = hourly_means(
        readings,
        level=avg(_level()),
        first=min_by("value", "observed_at"),
        last=max_by("value", "observed_at"),
    )
    series_window = hourly_series_window()
    offsets = range(1, _CONTEXT_HOURS + 1)
    levels = [
        lag("level", offset).over(series_window)
        for offset in range(-offsets[-1], offsets[-1] + 1)
    ]
    nearby_values = [lag("last", offset).over(series_window) for offset in offsets]
    nearby_values += [lead("first", offset).over(series_window) for offset in offsets]
    context = hourly.select(
        *SERIES_KEY,
        "hour",
        array(*nearby_values).alias("nearby"),
        sort_array(array_compact(array(*levels))).alias("levels"),
        *(
            when(col("readings") > 1, col(name)).alias(name)
            for name in ("first", "last")
        ),
    )
    return context.withColumn("usual", sorted_array_median(col("levels"))).drop(
        "levels"
    )


def _build_features() -> list[Column]:
    value = col("value")
    deviation = F.abs(clip(when(is_finite(), _level() - col("usual")), _MAX_DEVIATION))
    repeat_flags = [
        value.eqNullSafe(col("nearby")[i]).cast("int")
        for i in range(2 * _CONTEXT_HOURS)
    ]
    lag_flags = repeat_flags[:_CONTEXT_HOURS]
    lead_flags = repeat_flags[_CONTEXT_HOURS:]
    return [
        ~is_finite(),
        value == 0,
        *(greatest(deviation - knot, lit(0.0)) for knot in _DEVIATION_KNOTS),
        sum(repeat_flags),
        greatest(least(*lag_flags), least(*lead_flags)),
        value.eqNullSafe(col("first")) & value.eqNullSafe(col("last")),
    ]
