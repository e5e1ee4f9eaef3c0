"""Shared rounding logic for all published averages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGRAL_DOUBLE_THRESHOLD = 2.0**52


def rounded_mean(total: Column, count: Column) -> Column:
    """Compute floor(mean * 100 + 0.5) / 100 in double precision: 1.005 gives 1.0 and -0.125 gives -0.12.

    Spark's `round` uses the decimal representation and would give 1.01 and -0.13.
    """
    scaled_mean = total / count * 100.0 + 0.5
    # `floor` returns a 64-bit integer, which would overflow for a very large mean.
    floored = F.when(
        F.abs(scaled_mean) < _INTEGRAL_DOUBLE_THRESHOLD,
        F.floor(scaled_mean).cast("double"),
    )
    return floored.otherwise(scaled_mean) / 100.0
