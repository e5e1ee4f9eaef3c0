"""Serialize and deserialize daily results as date-keyed JSON messages on four topics."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeline.functions.sql_text import quote_literal

_MESSAGE_FIELDS = (
    "date STRING, trip_count BIGINT, average_trip_duration_seconds DOUBLE, station STRING, "
    "top_3_stations ARRAY<STRUCT<station: STRING, trip_count: BIGINT>>"
)


class ResultTopics(NamedTuple):
    """The topic name for each daily metric."""

    average_duration: str = "trip-avg-duration-by-day"
    trip_count: str = "trip-count-by-day"
    top_start_station: str = "trip-top-start-station-by-day"
    top_stations: str = "trip-top3-stations-by-day"


RESULT_TOPICS = ResultTopics()


def to_messages(results: DataFrame, topics: ResultTopics = RESULT_TOPICS) -> DataFrame:
    """Serialize each row of `metrics.compute_daily_results` into four messages, one per topic."""
    fields_by_topic = ResultTopics(
        average_duration="average_trip_duration_seconds, trip_count",
        trip_count="trip_count",
        top_start_station="top_start_station AS station, top_start_count AS trip_count",
        top_stations="top_3_stations",
    )
    message_exprs = [
        f"struct({quote_literal(topic)} AS topic, date AS key, to_json(struct(date, {fields})) AS value)"
        for topic, fields in zip(topics, fields_by_topic, strict=True)
    ]
    return results.selectExpr(f"inline(array({', '.join(message_exprs)}))")


def decode_result_entries(messages: DataFrame) -> DataFrame:
    """Decode each result message into one row, exploding station lists into one row per `rank`."""
    exploded = _decode(messages).selectExpr(
        "*", "posexplode_outer(top_3_stations) AS (place, entry)"
    )
    return exploded.selectExpr(
        "topic",
        "date",
        "coalesce(place, 0) + 1L AS rank",
        "coalesce(entry.station, station) AS station",
        "coalesce(entry.trip_count, trip_count) AS trip_count",
        "average_trip_duration_seconds",
    )


def assemble_daily_results(
    messages: DataFrame, topics: ResultTopics = RESULT_TOPICS
) -> DataFrame:
    """Merge each date's messages into one result row, using the latest message from each topic."""

    def get_latest_value(topic: str, field: str) -> Column:
        arrival_order = "struct(appended_at, partition_no, log_offset)"
        return F.expr(
            f"max_by({field}, {arrival_order}) FILTER (WHERE topic = {quote_literal(topic)})"
        )

    return (
        _decode(messages)
        .groupBy("date")
        .agg(
            get_latest_value(topics.trip_count, "trip_count").alias("trip_count"),
            get_latest_value(
                topics.average_duration, "average_trip_duration_seconds"
            ).alias("average_trip_duration_seconds"),
            get_latest_value(topics.top_start_station, "station").alias(
                "top_start_station"
            ),
            get_latest_value(topics.top_start_station, "trip_count").alias(
                "top_start_count"
            ),
            get_latest_value(topics.top_stations, "top_3_stations").alias(
                "top_3_stations"
            ),
        )
    )


def _decode(messages: DataFrame) -> DataFrame:
    return messages.withColumn(
        "fields", F.from_json("value", _MESSAGE_FIELDS)
    ).selectExpr("*", "fields.*")
