"""Numeric helpers for rounding, missing values and units."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import lit, nanvl, rint, try_divide, when

from kerbline.functions import ColumnOrName, as_column

METRES_PER_MILE = 1609.344

_NON_FINITE_VALUES = (math.inf, -math.inf, math.nan)


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null, since Spark treats NaN as larger than every number."""
    return nanvl(value, lit(None))


def null_if_in(value: ColumnOrName, *sentinels: float | str) -> Column:
    """Replace the given sentinel values with null."""
    value = as_column(value)
    return when(~value.isin(*sentinels), value)


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return null_if_in(value, *_NON_FINITE_VALUES)


def is_finite(value: ColumnOrName) -> Column:
    """Check whether ``value`` is finite; false for null."""
    value = as_column(value)
    return value.isNotNull() & ~value.isin(*_NON_FINITE_VALUES)


def round_scaled(value: ColumnOrName, decimals: int) -> Column:
    """Scale, round half to even and scale back in double precision, matching NumPy and pandas.

    ``round`` and ``bround`` use the decimal representation and differ on values such as 0.575.
    """
    scale = 10.0**decimals
    return rint(as_column(value) * scale) / scale


def average_speed(distance: ColumnOrName, hours: ColumnOrName) -> Column:
    """Return distance per hour to two decimals, or null if it is zero, infinite or undefined."""
    return null_if_in(
        round_scaled(try_divide(distance, hours), 2), 0.0, *_NON_FINITE_VALUES
    )
