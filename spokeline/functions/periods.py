"""Date arithmetic on yyyy-MM-dd strings, the format used for result keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MILLIS_PER_DAY = SECONDS_PER_DAY * 1000


def to_epoch_day(date: Column) -> Column:
    """Convert a date to days since 1970-01-01."""
    return F.unix_date(date.cast("date")).cast("long")


def from_epoch_day(epoch_day: Column) -> Column:
    """Convert an epoch day to a date string; the inverse of `to_epoch_day`."""
    return F.date_from_unix_date(epoch_day.cast("int")).cast("string")


def timestamp_to_date(timestamp: Column) -> Column:
    """Convert a timestamp to a date string."""
    return timestamp.cast("date").cast("string")


def day_end_millis(date: Column) -> Column:
    """Return the exclusive end of a date (the next midnight) in epoch milliseconds."""
    return (to_epoch_day(date) + 1) * MILLIS_PER_DAY


def week_start(date: Column) -> Column:
    """Return the Monday of the week containing a date."""
    day = date.cast("date")
    return F.date_sub(day, F.weekday(day)).cast("string")


def explode_periods(date: Column, *grains: str) -> Column:
    """Explode a date into one (`grain`, `period`) row per requested grain: day, week, month or all."""
    period_by_grain = {
        "day": date,
        "week": week_start(date),
        "month": F.substring(date, 1, 7),
        "all": F.lit("all"),
    }
    return F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(grain).alias("grain"), period_by_grain[grain].alias("period")
                )
                for grain in grains
            ]
        )
    )
