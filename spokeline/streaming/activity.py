"""Streaming jobs for intraday station activity: top stations per sliding window and departure sessions."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spokeline.analytics import metrics
from spokeline.analytics.events import parse_trips
from spokeline.sources.topics import INPUT_TOPIC, Broker, TopicSource
from spokeline.streaming.runtime import (
    NO_GRACE,
    ResultTopic,
    StreamJob,
    clock_to_event_time,
    with_watermarked_clock,
)

SLIDING_TOP_STATIONS = ResultTopic(
    "trip-top3-stations-by-window",
    "window_start",
    "window_start TIMESTAMP, rank BIGINT, station STRING, trip_count BIGINT",
)
STATION_SESSIONS = ResultTopic(
    "station-busy-spells",
    "station",
    "station STRING, first_departure TIMESTAMP, last_departure TIMESTAMP, trip_count BIGINT",
)

# Merge departures into sessions before the shuffle, so a busy station shuffles a few rows instead of every trip.
_LOCAL_SESSION_MERGE_CONF = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def publish_sliding_top_stations(
    source: TopicSource,
    sink: Broker,
    job: StreamJob,
    length: str = "3 hours",
    slide: str = "1 hour",
    grace: str = NO_GRACE,
    input_topic: str = INPUT_TOPIC,
    output_topic: ResultTopic = SLIDING_TOP_STATIONS,
) -> StreamingQuery:
    """Publish the three most visited stations in each sliding window once it closes."""
    trips_df = with_watermarked_clock(parse_trips(source.stream(input_topic)), grace)
    visits_df = metrics.count_station_visits(trips_df, F.window("clock", length, slide))

    def build_top_station_messages(closed_windows_df: DataFrame) -> DataFrame:
        return output_topic.to_messages(
            metrics.top_stations(closed_windows_df, period="window_start")
        )

    return job.publish(
        visits_df.withColumn("window_start", clock_to_event_time("window.start")).drop(
            "window"
        ),
        sink,
        build_top_station_messages,
    )


def publish_station_sessions(
    source: TopicSource,
    sink: Broker,
    job: StreamJob,
    gap: timedelta = timedelta(minutes=30),
    grace: str = NO_GRACE,
    input_topic: str = INPUT_TOPIC,
    output_topic: ResultTopic = STATION_SESSIONS,
) -> StreamingQuery:
    """Group each station's departures at most `gap` apart into sessions, and publish each session once it closes."""
    trips_df = with_watermarked_clock(parse_trips(source.stream(input_topic)), grace)
    session_window = F.session_window(
        "clock", f"{gap // timedelta(milliseconds=1)} milliseconds"
    )
    sessions_df = trips_df.groupBy(
        F.col("from_station_name").alias("station"), session_window
    ).agg(
        F.min("event_time").alias("first_departure"),
        F.max("event_time").alias("last_departure"),
        F.count("*").alias("trip_count"),
    )
    return job.publish(
        sessions_df.drop("session_window"),
        sink,
        output_topic.to_messages,
        _LOCAL_SESSION_MERGE_CONF,
    )
