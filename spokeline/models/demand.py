"""Forecast each station's daily departures."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Half-life of the exponential decay weights used to estimate a station's level.
HALF_LIFE_DAYS = 56
# Shrinkage priors: the departure counts at which a station's own weekend and weekday patterns get 50% weight.
WEEKEND_PRIOR = 10.0
WEEKDAY_PRIOR = 200.0
# Weather adds noise to individual weekdays, so they need this many weeks of history to reach 50% weight.
WEEKDAY_PRIOR_WEEKS = 40.0

_WEEKDAYS = range(7)


def forecast(
    departures: DataFrame, history_start: date, cutoff: date, days_ahead: int = 14
) -> DataFrame:
    """Return a `forecast` per station and date for `days_ahead` days starting at `cutoff`.

    `departures` is the output of `count_station_departures`. Only dates in [`history_start`, `cutoff`)
    are used, and `baseline` is the station's unweighted daily mean over that range. The expected count
    is a recency-weighted level times the station's weekly seasonality. The forecast is the median of a
    Poisson distribution with that mean, which minimises the absolute error. Fitting is a single
    aggregation that computes nine sums per station.
    """
    history_dates = [
        history_start + timedelta(offset)
        for offset in range((cutoff - history_start).days)
    ]
    if not history_dates or days_ahead < 1:
        raise ValueError(
            "A forecast needs at least one day of history and one day ahead"
        )
    day_counts = [
        sum(day.weekday() == weekday for day in history_dates) for weekday in _WEEKDAYS
    ]
    weight_sums = [
        sum(
            0.5 ** ((cutoff - day).days / HALF_LIFE_DAYS)
            for day in history_dates
            if day.weekday() == weekday
        )
        for weekday in _WEEKDAYS
    ]

    day = F.col("date").cast("date")
    trip_count = F.col("trip_count")
    weight = F.pow(0.5, F.datediff(F.lit(cutoff), day) / HALF_LIFE_DAYS)
    station_stats = (
        departures.filter(
            F.col("date").between(
                history_dates[0].isoformat(), history_dates[-1].isoformat()
            )
        )
        .groupBy("station")
        .agg(
            (F.sum(trip_count) / len(history_dates)).alias("baseline"),
            F.sum(trip_count * weight).alias("weighted_trips"),
            F.array(
                *[
                    F.sum(F.when(F.weekday(day) == w, trip_count).otherwise(0))
                    for w in _WEEKDAYS
                ]
            ).alias("by_weekday"),
        )
        .withColumn(
            "pattern",
            F.array(*[_weekday_factor(weekday, day_counts) for weekday in _WEEKDAYS]),
        )
        .withColumn(
            "level",
            F.col("weighted_trips")
            / sum(F.col("pattern")[w] * weight_sums[w] for w in _WEEKDAYS),
        )
    )
    forecast_dates = F.explode(
        F.sequence(F.lit(cutoff), F.lit(cutoff + timedelta(days_ahead - 1)))
    )
    expected_count = F.col("level") * F.get("pattern", F.weekday("day"))
    return station_stats.withColumn("day", forecast_dates).select(
        "station",
        F.col("day").cast("string").alias("date"),
        "baseline",
        F.floor(expected_count + 1 / 3).cast("double").alias("forecast"),
    )


def backtest(
    departures: DataFrame, history_start: date, cutoff: date, days_ahead: int = 14
) -> DataFrame:
    """Join each `forecast` to the actual `departures` on that date, defaulting to 0 if there were none."""
    in_horizon = F.col("date").between(
        cutoff.isoformat(), (cutoff + timedelta(days_ahead - 1)).isoformat()
    )
    return (
        forecast(departures, history_start, cutoff, days_ahead)
        .join(departures.filter(in_horizon), ["station", "date"], "left")
        .select(
            "station",
            "date",
            F.coalesce("trip_count", F.lit(0)).alias("departures"),
            "baseline",
            "forecast",
        )
    )


def _weekday_factor(weekday: int, day_counts: list[int]) -> Column:
    """Return a weekday's ratio to the station's daily mean, shrunk towards the weekend or workday factor."""
    same_type_days = range(5, 7) if weekday >= 5 else range(5)
    trip_counts = F.col("by_weekday")
    baseline = F.col("baseline")
    day_type_factor = (sum(trip_counts[w] for w in same_type_days) + WEEKEND_PRIOR) / (
        baseline * sum(day_counts[w] for w in same_type_days) + WEEKEND_PRIOR
    )
    prior = WEEKDAY_PRIOR + baseline * WEEKDAY_PRIOR_WEEKS
    return (trip_counts[weekday] + prior * day_type_factor) / (
        baseline * day_counts[weekday] + prior
    )
