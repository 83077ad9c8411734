"""Safe arithmetic on double columns, avoiding exceptions and NaN results."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, rint, try_divide, when


def is_finite(value: Column) -> Column:
    """Check for a finite value. Spark orders NaN above infinity, so one comparison is enough."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def sentinel_to_null(value: Column, sentinel: float) -> Column:
    """Replace the missing-value sentinel with null."""
    return when(value != sentinel, value)


def round_half_even(value: Column, places: int = 1) -> Column:
    """Round half to even by scaling, rounding and scaling back in double precision.

    ``round`` rounds half up, and ``bround`` uses the decimal representation of a double, so both
    give different results near midpoints.
    """
    scale = 10.0**places
    return rint(value * scale) / scale


def bin_lower_bound(value: Column, width: float) -> Column:
    """Return the lower bound of the fixed-width bin containing the value.

    Uses doubles throughout because ``floor`` returns a long and would saturate on extreme values.
    """
    scaled = value / float(width)
    rounded = rint(scaled)
    return (rounded - (rounded > scaled).cast("double")) * float(width)


def percent(part: Column, total: Column) -> Column:
    """Return ``100 * part / total`` without rounding, or null if the total is zero."""
    return try_divide(part * 100.0, total)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def dot(weights: Sequence[float], terms: Sequence[Column]) -> Column:
    """Return the dot product of the weights and terms.

    Weights are passed as a single array so Spark reuses its generated code when only they change.
    """
    weight_array = lit([float(weight) for weight in weights])
    return sum(weight_array[index] * term for index, term in enumerate(terms))
