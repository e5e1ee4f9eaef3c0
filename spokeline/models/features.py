"""Trip features shared by the models."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokeline.analytics.trips import ROUTE_COLUMNS

# Key columns of an undirected route.
STATION_PAIR = ("one_end", "other_end")


def time_and_station_features() -> dict[str, Column]:
    """Return feature columns derived from a trip's start time, origin and destination."""
    return {
        "weekend": F.weekday("event_time") >= 5,
        "hour": F.hour("event_time"),
        "round_trip": F.col("from_station_name") == F.col("to_station_name"),
        "one_end": F.least(*ROUTE_COLUMNS),
        "other_end": F.greatest(*ROUTE_COLUMNS),
    }
