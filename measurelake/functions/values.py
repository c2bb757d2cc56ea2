"""Predicates and cleaning expressions for scalar values."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, nullif, trim

from measurelake.model import STANDARD_UNIT

# Floating-point sums vary in their last digits depending on row order.
TOLERANCE = 1e-9


def blank_to_null(text: Column | str) -> Column:
    """Trim surrounding spaces and return null if the result is empty. Tabs are not trimmed."""
    return nullif(trim(text), lit(""))


def is_finite(col_name: str = "value") -> Column:
    """Return true for finite values. Spark orders NaN above infinity, so NaN is excluded too."""
    return (col(col_name) > -math.inf) & (col(col_name) < math.inf)


def is_comparable() -> Column:
    """Return true if a reading is comparable across stations: finite and in the standard unit."""
    return is_finite() & (col("unit") == STANDARD_UNIT)


def exceeds(value: Column, limit: Column) -> Column:
    """Return true if ``value`` exceeds ``limit`` by more than the floating-point tolerance."""
    return value - limit > TOLERANCE
