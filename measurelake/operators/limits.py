"""Join readings to their pollutant limits and unit conversion factors."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from measurelake.operators.sizing import broadcast_if_small

_JOIN_KEY = ["pollutant", "unit"]


def with_limit(readings: DataFrame, limits: DataFrame, limit_col: str) -> DataFrame:
    """Add ``limit_col`` by pollutant and unit, dropping readings that have no such limit."""
    lookup_df = limits.filter(col(limit_col).isNotNull()).select(*_JOIN_KEY, limit_col)
    return readings.join(broadcast_if_small(lookup_df), _JOIN_KEY)


def with_conversion_factor(readings: DataFrame, factors: DataFrame) -> DataFrame:
    """Add the ``factor`` that converts a reading to the standard unit; null if none is listed."""
    lookup_df = factors.select(*_JOIN_KEY, "factor")
    return readings.join(broadcast_if_small(lookup_df), _JOIN_KEY, "left")
