"""Classify trips as visitor or member trips from their time, duration and stations."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeline.analytics.trips import ROUTE_COLUMNS, normalize_rider_type
from spokeline.models.features import STATION_PAIR, time_and_station_features
from spokeline.scratch import checkpoint, broadcast_if_small, checkpoint_with_size

# Shrinkage prior: the trip count at which a feature value's observed visitor rate gets 50% weight.
PRIOR_TRIPS = 50.0
# Minimum number of timed trips for a route's mean log duration to be used as a baseline.
MIN_ROUTE_TRIPS = 5

_FEATURES = ("time_of_week", "length", "pace", "origin", "destination")
_EVIDENCE_STEP = 0.25


@dataclass(frozen=True)
class RiderTypeModel:
    """Logistic regression on five features with weight of evidence (WoE) encoding.

    A feature value's WoE is its visitor log odds minus the overall log odds; unseen values are encoded
    as 0. The regression then downweights correlated features.
    """

    route_norms: DataFrame
    evidence: Mapping[str, DataFrame]
    intercept: float | None = None
    weights: tuple[float, ...] = (0.0,) * len(_FEATURES)

    @classmethod
    def fit(cls, trips: DataFrame) -> "RiderTypeModel":
        """Fit on the valid trips for which `normalize_rider_type` returns a known type."""
        is_visitor = (
            (normalize_rider_type() == "visitor").cast("double").alias("visitor")
        )
        train_df = checkpoint(
            trips.select(
                is_visitor, "event_time", "tripduration", *ROUTE_COLUMNS
            ).dropna(subset="visitor")
        )
        trip_count, visitor_count = train_df.agg(
            F.count("*"), F.count_if(F.col("visitor") == 1)
        ).first()
        base_rate = (visitor_count + 1) / (trip_count + 2)

        route_baselines = broadcast_if_small(
            train_df.withColumns(time_and_station_features())
            .groupBy(*STATION_PAIR)
            .agg(
                F.avg(F.log("tripduration")).alias("usual"),
                F.count(F.log("tripduration")).alias("timed"),
            )
            .filter(F.col("timed") >= MIN_ROUTE_TRIPS)
            .drop("timed")
        )
        smoothed_rate = (F.sum("visitor") + PRIOR_TRIPS * base_rate) / (
            F.count("*") + PRIOR_TRIPS
        )
        woe = checkpoint_with_size(
            _with_features(train_df, route_baselines)
            .unpivot("visitor", list(_FEATURES), "feature", "value")
            .groupBy("feature", "value")
            .agg(
                (_log_odds(smoothed_rate) - _log_odds(F.lit(base_rate))).alias(
                    "evidence"
                )
            )
        )
        # Size each lookup separately, so high station cardinality cannot force a shuffle join for time of week.
        woe_by_feature = {
            name: woe.part(
                woe.rows.filter(f"feature = '{name}'").selectExpr(
                    f"value AS {name}", "evidence"
                )
            )
            for name in _FEATURES
        }
        model = cls(route_baselines, woe_by_feature)
        if not trip_count:
            return model

        # Bin the WoE values so that the solver iterates over bin counts instead of individual trips.
        binned_woe = F.array(
            *[
                F.rint(F.col(name) / _EVIDENCE_STEP) * _EVIDENCE_STEP
                for name in _FEATURES
            ]
        )
        bin_counts = checkpoint(
            model._with_evidence(train_df)
            .groupBy("visitor", binned_woe.alias("grid"))
            .count()
        )
        estimator = LogisticRegression(
            labelCol="visitor",
            weightCol="count",
            family="binomial",
            regParam=1e-3,
            tol=1e-4,
        )
        lr_model = estimator.fit(
            bin_counts.withColumn("features", array_to_vector("grid"))
        )
        return replace(
            model,
            intercept=float(lr_model.intercept),
            weights=tuple(map(float, lr_model.coefficients)),
        )

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add `visitor_probability`, which is null only if the training set was empty."""
        terms = [
            F.col(name) * weight
            for name, weight in zip(_FEATURES, self.weights, strict=True)
        ]
        log_odds = F.lit(self.intercept).cast("double") + sum(terms)
        probability = 1 / (1 + F.exp(-log_odds))
        return self._with_evidence(trips).select(
            *trips.columns, probability.alias("visitor_probability")
        )

    def _with_evidence(self, trips: DataFrame) -> DataFrame:
        df = _with_features(trips, self.route_norms)
        for name, woe_lookup in self.evidence.items():
            df = df.join(woe_lookup, name, "left")
            df = df.withColumn(name, F.coalesce("evidence", F.lit(0.0))).drop(
                "evidence"
            )
        return df


def _with_features(trips: DataFrame, route_baselines: DataFrame) -> DataFrame:
    """Add the features as non-null string columns, with durations binned on a log scale."""
    log_seconds = F.log("tripduration")
    feature_inputs = {
        "time_of_week": ["weekend", "hour"],
        "length": ["round_trip", F.floor(log_seconds * 3)],
        "pace": ["round_trip", F.floor((log_seconds - F.col("usual")) * 10 + 0.5)],
        "origin": ["from_station_name"],
        "destination": ["to_station_name"],
    }
    enriched_trips = trips.withColumns(time_and_station_features()).join(
        route_baselines, list(STATION_PAIR), "left"
    )
    return enriched_trips.withColumns(
        {name: F.concat_ws(" ", *feature_inputs[name]) for name in _FEATURES}
    )


def _log_odds(probability: Column) -> Column:
    return F.log(probability / (1 - probability))
