"""Validate raw trip records and parse them into typed columns.

The input has the string columns `start_time`, `tripduration`, `from_station_name` and
`to_station_name`. A trip is valid if both station names are non-blank and its start time parses.
Names are never trimmed or case-folded, and an unparseable duration defaults to 0. All
transformations also support streaming DataFrames.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeline.functions.cells import is_filled, read_duration, read_time
from spokeline.operators.projection import with_column_computed_once

ROUTE_COLUMNS = ("from_station_name", "to_station_name")
CORE_FIELDS = ("start_time", "tripduration", *ROUTE_COLUMNS)
TRIP_COLUMNS = ("date", "event_time", "tripduration", *ROUTE_COLUMNS)
# Deterministic sort key for archived trips: start time, with file and line as tie-breakers.
TRIP_ORDER = ("event_time", "file_name", "line_no")
TRIP_COLUMNS_DDL = "event_time TIMESTAMP, tripduration DOUBLE, from_station_name STRING, to_station_name STRING, date STRING"

BLANK_FIELD = "blank_field"
BAD_START_TIME = "bad_start_time"


def filter_valid_records(df: DataFrame) -> DataFrame:
    """Return the valid trip records with `event_time` added, leaving the raw fields as strings."""
    return with_column_computed_once(
        df.filter(_has_stations()), "event_time", _start()
    ).filter("event_time IS NOT NULL")


def parse_valid_trips(df: DataFrame, thousands_separator: str = "") -> DataFrame:
    """Return the valid trips with `date` and `event_time` added and `tripduration` parsed as seconds."""
    return filter_valid_records(df).withColumns(
        _parse_date_and_duration(thousands_separator)
    )


def parse_timed_trips(df: DataFrame) -> DataFrame:
    """Return the valid trips with a positive duration, parsed with commas removed and renamed to `seconds`."""
    trips = with_column_computed_once(
        parse_valid_trips(df, thousands_separator=","), "seconds", F.col("tripduration")
    )
    return trips.filter("seconds > 0").drop("tripduration")


def validate_trips(df: DataFrame, thousands_separator: str = "") -> DataFrame:
    """Add `reject_reason` to every row. The typed trip columns are null for rejected rows."""
    return (
        with_column_computed_once(
            with_column_computed_once(df, "event_time", _start()),
            "reject_reason",
            _get_reject_reason(),
        )
        .withColumns(_parse_date_and_duration(thousands_separator))
        .withColumns(
            {
                name: F.expr(f"IF(reject_reason IS NULL, {name}, NULL)")
                for name in TRIP_COLUMNS
            }
        )
    )


def explode_trip_endpoints(trips: DataFrame) -> DataFrame:
    """Explode each trip into two rows, one per endpoint `station`; `departs` is true for the origin."""
    endpoints = trips.selectExpr("*", "explode(array(true, false)) AS departs")
    return endpoints.selectExpr(
        "*", "IF(departs, from_station_name, to_station_name) AS station"
    )


def normalize_rider_type(otherwise: str | None = None) -> Column:
    """Return `usertype` if it is exactly 'member' or 'visitor', falling back to `otherwise`."""
    return F.when(
        F.col("usertype").isin("member", "visitor"), F.col("usertype")
    ).otherwise(otherwise)


# Nearly every job uses the expressions below, so they are cached to avoid rebuilding them.


@cache
def _has_stations() -> Column:
    return is_filled(F.col("from_station_name")) & is_filled(F.col("to_station_name"))


@cache
def _start() -> Column:
    return read_time(F.col("start_time"))


@cache
def _get_reject_reason() -> Column:
    has_required_fields = _has_stations() & is_filled(F.col("start_time"))
    return F.when(~has_required_fields, BLANK_FIELD).when(
        F.col("event_time").isNull(), BAD_START_TIME
    )


@cache
def _parse_date_and_duration(thousands_separator: str) -> dict[str, Column]:
    return {
        "date": F.substring("start_time", 1, 10),
        "tripduration": read_duration(F.col("tripduration"), thousands_separator),
    }
