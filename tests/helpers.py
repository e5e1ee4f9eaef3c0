"""Helpers for building small synthetic inputs and comparing results."""

import io
import json
from collections import Counter
from contextlib import redirect_stdout

import duckdb

from spokeline.analytics.trips import parse_valid_trips
from spokeline.plans.sql import expand_sql_fragments
from spokeline.session import settings
from tests.awkward import SCHEMAS

# Ten synthetic records whose expected results are calculated by hand in the tests.
GOLDEN_CSV = """start_time,tripduration,from_station_name,to_station_name,note
2019-10-01 00:00:00,100.0,A,B,first instant of the day
2019-10-01 08:30:00,200.0,A,C,plain
2019-10-01 12:00:00,"1,234.0",B,A,separator gives zero
2019-10-01 18:00:00,302.0,A,A,round trip counts twice
2019-10-01 20:00:00,500.0,D,,dropped from every metric
2019-10-01 21:00:00,50.0,C,B,plain
2019-10-01 23:59:59,,D,A,empty duration gives zero
2019-10-02 00:00:00,60.0,B,A,midnight starts the new day
2019-10-02T09:15,61.0,A,B,tie and short ISO form
2019-10-03 07:00:00,1.005,C,C,rounding and a single station
"""
GOLDEN_DAYS = [
    ("2019-10-01", 6, 108.67, "A", 3, "A", 6, "B", 3, "C", 2),
    ("2019-10-02", 2, 60.5, "A", 1, "A", 2, "B", 2, None, None),
    ("2019-10-03", 1, 1.0, "C", 1, "C", 2, None, None, None, None),
]


def to_multiset(rows):
    """Convert rows to a multiset of tuples, rounding floats to 12 significant digits."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(
        tuple(
            float(f"{value:.12g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def create_df(spark, rows, schema):
    """Create a small DataFrame inside the JVM to avoid starting a Python worker."""
    columns = spark.createDataFrame([], schema).columns
    rows_json = json.dumps(
        [dict(zip(columns, row, strict=True)) for row in rows], default=str
    )
    return spark.sql(
        "SELECT inline(from_json(:text, :schema))",
        {"text": rows_json, "schema": f"ARRAY<STRUCT<{schema}>>"},
    )


def explain_plan(df):
    buffer = io.StringIO()
    with settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}
    ), redirect_stdout(buffer):
        df.explain()
    return buffer.getvalue()


def write_files(output_dir, contents_by_path):
    """Write text files at the given relative paths and return the directory path."""
    for path, content in contents_by_path.items():
        (output_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / path).write_text(content)
    return str(output_dir)


def run_duckdb(data_dir, sql):
    """Run a DuckDB query against the tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        result = connection.sql(expand_sql_fragments(sql))
        return list(result.columns), result.fetchall()


def event(start, origin="A", destination="B", duration="60.0", event_id=1, **cells):
    """Build a trip event as a JSON string."""
    payload = {
        "start_time": start,
        "tripduration": duration,
        "from_station_name": origin,
    }
    payload |= {"to_station_name": destination, **cells}
    return json.dumps(
        {"event_id": event_id, "timestamp": "2024-01-01T00:00:00Z", "payload": payload}
    )


def publish_messages(broker, *values, topic="Topic1"):
    rows = [(topic, "1", value) for value in values]
    broker.publish(
        create_df(broker.spark, rows, "topic STRING, key STRING, value STRING")
    )


def create_trips_from_routes(spark, routes):
    """Create a DataFrame of parsed trips from (origin, destination) pairs."""
    rows = [
        ("2024-01-01 08:00:00", "60.0", origin, destination)
        for origin, destination in routes
    ]
    schema = "start_time STRING, tripduration STRING, from_station_name STRING, to_station_name STRING"
    return parse_valid_trips(create_df(spark, rows, schema))
