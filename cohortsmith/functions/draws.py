"""Deterministic pseudorandom numbers derived from row keys.

``rand`` depends on partitioning and row order, so its output can change when a task is retried.
These functions hash the given columns and literals instead.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import cos, lit, log, shiftrightunsigned, sqrt, xxhash64


def uniform_draw(*keys: Column | str | int) -> Column:
    """A number strictly between 0 and 1."""
    bits = shiftrightunsigned(xxhash64(*map(lit, keys)), 12)
    return (bits + 0.5) / float(2**52)


def normal_draw(*keys: Column | str | int) -> Column:
    """Return a standard normal sample using the Box-Muller transform."""
    radius = sqrt(log(uniform_draw(*keys, "radius")) * -2.0)
    return radius * cos(uniform_draw(*keys, "angle") * math.tau)
