"""Predict a trip's duration from its stations, start time and rider type."""

import sys
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeline.analytics.trips import ROUTE_COLUMNS, normalize_rider_type
from spokeline.models.features import STATION_PAIR, time_and_station_features
from spokeline.scratch import checkpoint, broadcast_if_small

# Log values are quantized to 1% steps, which keeps cardinality low for exact medians regardless of trip count.
_LOG_STEP = 0.01

# Factors in fitting order, each with its shrinkage prior: the trip count at which its effect gets 50% weight.
FACTORS = (
    (("rider", "weekend", "hour", "round_trip"), 10.0),
    (("from_station_name",), 10.0),
    (("to_station_name",), 10.0),
    (STATION_PAIR, 0.5),
    (ROUTE_COLUMNS, 20.0),
)


@dataclass(frozen=True)
class DurationModel:
    """Additive model of log(seconds): the global median plus one learned effect per factor.

    Each effect is the median residual after the earlier factors, shrunk towards 0 for small samples.
    An unseen route therefore falls back on its reverse direction and its stations, and an unseen station
    on the time and rider type. Medians are robust to outliers, such as a bike that was lost for days.
    """

    median: float | None
    effects: tuple[DataFrame, ...]

    @classmethod
    def fit(cls, timed_trips: DataFrame) -> "DurationModel":
        """Fit on the output of `parse_timed_trips`, scanned once into counts by factor values and duration."""
        factor_cols = dict.fromkeys(
            name for key_cols, _ in FACTORS for name in key_cols
        )
        log_seconds = _quantize_log(F.log("seconds")).alias("log_seconds")
        histogram = checkpoint(
            timed_trips.withColumns(_feature_columns())
            .groupBy(*factor_cols, log_seconds)
            .agg(F.count("*").alias("trips"))
        )
        median = histogram.agg(_weighted_median(F.col("log_seconds"))).first()[0]
        model = cls(median, ())
        for key_cols, prior_trips in FACTORS:
            median_residual = _weighted_median(
                F.col("log_seconds") - F.col("log_estimate")
            )
            shrunk_effect = (
                median_residual * F.sum("trips") / (F.sum("trips") + prior_trips)
            )
            effect_df = (
                model._estimate(histogram)
                .groupBy(*key_cols)
                .agg(shrunk_effect.alias("effect"))
            )
            model = cls(median, (*model.effects, broadcast_if_small(effect_df)))
        return model

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add `predicted_seconds`, which is null only if the training set was empty."""
        log_estimate = F.col("log_estimate")
        prediction = F.when(
            log_estimate.isNotNull(), _clamp_positive_finite(F.exp(log_estimate))
        ).alias("predicted_seconds")
        return self._estimate(trips.withColumns(_feature_columns())).select(
            *trips.columns, prediction
        )

    def _estimate(self, df: DataFrame) -> DataFrame:
        df = df.withColumn("log_estimate", F.lit(self.median).cast("double"))
        for (key_cols, _), effect_df in zip(FACTORS, self.effects, strict=False):
            adjusted = F.col("log_estimate") + F.coalesce("effect", F.lit(0.0))
            df = (
                df.join(effect_df, list(key_cols), "left")
                .withColumn("log_estimate", adjusted)
                .drop("effect")
            )
        return df


def _feature_columns() -> dict[str, Column]:
    return {
        "rider": normalize_rider_type(otherwise="other"),
        **time_and_station_features(),
    }


def _quantize_log(log_value: Column) -> Column:
    return F.rint(log_value / _LOG_STEP) * _LOG_STEP


def _weighted_median(log_value: Column) -> Column:
    return F.percentile(_quantize_log(log_value), 0.5, F.col("trips"))


def _clamp_positive_finite(seconds: Column) -> Column:
    return F.least(
        F.greatest(seconds, F.lit(sys.float_info.min)), F.lit(sys.float_info.max)
    )
