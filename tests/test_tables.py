"""Tests for catalog tables and the jobs that maintain them, using synthetic customer data."""

import os
import subprocess
import sys
import uuid
from dataclasses import replace
from pathlib import Path
from unittest.mock import MagicMock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

import spokeline
from spokeline.jobs.customers import CustomersTable
from spokeline.jobs.daily_table import DailyResultsTable
from spokeline.jobs.trip_tables import TABLE_CSV_FORMAT, CurrentTrips, LoadedTrips
from spokeline.plans.sql import get_query_sql
from spokeline.plans.tables import trips_table_compact
from spokeline.sources.csv_files import CsvFiles
from spokeline.sources.dataset import CUSTOMER_COLUMNS
from spokeline.sources.tables import Namespace, Table
from spokeline.sources.text_lines import LINE_COLUMNS
from tests.helpers import to_multiset, create_df, write_files

PEOPLE = [
    (1, "Ana", "Silva", "ana@example.com"),
    (2, "Sam", "O'Neil", ""),
    (None, "Zoë", None, None),
]
SCHEMA = "id BIGINT, text STRING, date STRING"
HEADER = "trip_id,start_time,tripduration,from_station_name,to_station_name"


def make_csv_files(spark, file_name, *records):
    lines = [
        (file_name, line_no, line) for line_no, line in enumerate([HEADER, *records], 1)
    ]
    return CsvFiles(create_df(spark, lines, LINE_COLUMNS))


def forgotten(table):
    """Return a table with the same storage location but no catalog entry, simulating a new process."""
    return replace(
        table, namespace=replace(table.namespace, name=f"test_{uuid.uuid4().hex}")
    )


def list_partition_files(table, date):
    return {path for path in table.scan().inputFiles() if f"date={date}" in path}


def test_rebuild_overwrites_and_append_adds_rows(spark, namespace):
    Table(namespace, "customers", "other INT").create().append(
        spark.range(2).toDF("other")
    )
    customers = CustomersTable(namespace)
    customers_df = create_df(spark, PEOPLE, CUSTOMER_COLUMNS)
    customers.rebuild(customers_df)
    customers.rebuild(customers_df)
    assert to_multiset(customers.scan()) == to_multiset(PEOPLE)
    customers.append(
        customers_df.select(
            "email", "last_name", F.lit(0).alias("unknown"), "first_name", "customer_id"
        )
    )
    assert to_multiset(customers.scan()) == to_multiset(PEOPLE * 2)


def test_insert_missing_completes_a_partial_write(spark, namespace):
    table = Table(namespace, "t", SCHEMA, partition_by="date").create()
    df = create_df(spark, [(1, "a", "d1"), (2, "b", "d1"), (3, "c", "d2")], SCHEMA)
    table.insert_missing(df.filter("id = 2"), ["id"])
    table.insert_missing(df, ["id"])
    table.insert_missing(df, ["id"])
    assert to_multiset(table.scan()) == to_multiset(df)


def test_upsert_moves_rows_and_rewrites_only_affected_partitions(
    spark, namespace, either_size
):
    table = Table(namespace, "t", SCHEMA, partition_by="date").create()
    rows = [
        (1, "old", "emptied"),
        (2, "old", "shrunk"),
        (3, "old", "shrunk"),
        (4, "old", "kept"),
    ]
    table.append(create_df(spark, rows, SCHEMA))
    untouched_files = list_partition_files(table, "kept")
    changes = [(1, "new", "fresh"), (2, "new", "fresh"), (5, "new", "fresh")]
    for _ in range(2):
        table.upsert(create_df(spark, changes, SCHEMA), ["id"])
        assert to_multiset(table.scan()) == to_multiset(
            [*changes, (3, "old", "shrunk"), (4, "old", "kept")]
        )
    assert untouched_files and list_partition_files(table, "kept") == untouched_files


@pytest.mark.parametrize("partition_by", [None, "date"])
def test_failed_upsert_leaves_table_unchanged(spark, namespace, partition_by):
    table = Table(namespace, "t", "id TINYINT, date STRING", partition_by).create()
    table.append(create_df(spark, [(1, "d")], "id INT, date STRING"))
    with pytest.raises(PySparkException, match="OVERFLOW"):
        table.upsert(create_df(spark, [(1000, "d")], "id INT, date STRING"), ["id"])
    assert to_multiset(table.scan()) == to_multiset([(1, "d")])
    table.upsert(create_df(spark, [(2, "d")], "id INT, date STRING"), ["id"])
    assert to_multiset(table.scan()) == to_multiset([(1, "d"), (2, "d")])


@pytest.mark.parametrize("next_run", [replace, forgotten])
def test_next_run_completes_interrupted_replacement(
    spark, namespace, monkeypatch, next_run
):
    table = Table(namespace, "t", SCHEMA).create()
    table.append(create_df(spark, [(1, "old", "d")], SCHEMA))
    with monkeypatch.context() as patch:
        patch.setattr(Table, "_finish_replacement", lambda self: None)
        table.upsert(create_df(spark, [(1, "merged", "d")], SCHEMA), ["id"])
    assert to_multiset(next_run(table).create().scan()) == to_multiset(
        [(1, "merged", "d")]
    )
    next_run(table).create().upsert(
        create_df(spark, [(2, "later", "d")], SCHEMA), ["id"]
    )
    assert to_multiset(next_run(table).create().scan()) == to_multiset(
        [(1, "merged", "d"), (2, "later", "d")]
    )


def test_separate_process_merges_into_existing_customers_table(
    spark, namespace, tmp_path
):
    customers = CustomersTable(namespace)
    customers.rebuild(create_df(spark, PEOPLE, CUSTOMER_COLUMNS))
    updates_df = create_df(
        spark, [(9, 1, "Ana", "Costa", None)], f"update_id BIGINT, {CUSTOMER_COLUMNS}"
    )
    updates_df.write.parquet(str(tmp_path / "updates"))
    command = [
        "-m",
        "spokeline",
        "customers",
        "merge",
        str(tmp_path / "updates"),
        "--location",
        namespace.location,
    ]
    environment = os.environ | {
        "PYTHONPATH": str(Path(spokeline.__file__).parents[1]),
        "PYSPARK_SUBMIT_ARGS": "--master local[2] --conf spark.ui.enabled=false pyspark-shell",
    }
    subprocess.run(
        [sys.executable, *command],
        env=environment,
        cwd=tmp_path,
        check=True,
        timeout=300,
    )
    assert to_multiset(customers.scan()) == to_multiset(
        [(1, "Ana", "Costa", None), *PEOPLE[1:]]
    )


def test_unregistered_table_partitions_stay_consistent_across_upserts_and_drops(
    spark, namespace
):
    table = Table(namespace, "t", SCHEMA, partition_by="date").create()
    table.append(create_df(spark, [(1, "old", "emptied"), (2, "old", "kept")], SCHEMA))
    forgotten(table).create().upsert(
        create_df(spark, [(1, "new", "fresh")], SCHEMA), ["id"]
    )
    assert to_multiset(forgotten(table).scan()) == to_multiset(
        [(1, "new", "fresh"), (2, "old", "kept")]
    )
    forgotten(table).drop()
    assert not forgotten(table).exists()
    assert forgotten(table).create().scan().isEmpty()
    forgotten(table).create().append(create_df(spark, [(3, "anew", "kept")], SCHEMA))
    assert to_multiset(forgotten(table).scan()) == to_multiset([(3, "anew", "kept")])


def test_unregistered_table_uses_stored_schema(namespace):
    table = Table(namespace, "t", "id TINYINT, extra DATE").create()
    assert replace(forgotten(table), columns="id STRING").scan().dtypes == [
        ("id", "tinyint"),
        ("extra", "date"),
    ]


def test_rebuild_does_not_overwrite_non_table_directory(spark, namespace):
    write_files(Path(namespace.location), {"customers/notes.txt": "keep"})
    with pytest.raises(PySparkException, match="LOCATION_ALREADY_EXISTS"):
        CustomersTable(namespace).rebuild(create_df(spark, PEOPLE, CUSTOMER_COLUMNS))
    assert Path(namespace.location, "customers/notes.txt").read_text() == "keep"


def test_iceberg_table_issues_expected_sql():
    mock_spark = MagicMock(**{"catalog.tableExists.return_value": False})
    table = Table(
        Namespace(mock_spark, "lake.db", "iceberg"), "t", SCHEMA, partition_by="date"
    )
    table.create().drop_partition("d")
    table.drop()
    assert [call.args[0].strip() for call in mock_spark.sql.call_args_list] == [
        "CREATE NAMESPACE IF NOT EXISTS `lake`.`db`",
        f"CREATE TABLE IF NOT EXISTS `lake`.`db`.`t` ({SCHEMA}) USING `iceberg` PARTITIONED BY (`date`)",
        "DELETE FROM `lake`.`db`.`t` WHERE `date` = 'd'",
        "DROP TABLE IF EXISTS `lake`.`db`.`t` PURGE",
    ]


def test_compaction_minimizes_file_count_and_skips_compacted_partitions(
    spark, namespace, either_size
):
    table = Table(namespace, "t", SCHEMA, partition_by="date").create()
    rows = (
        [(row_id, "", "loose") for row_id in range(7)]
        + [(7, "", "compact")]
        + [(8, "", "large")] * 4
    )
    for batch in (rows[:2], rows[2:4], rows[4:6], rows[6:]):
        table.append(create_df(spark, batch, SCHEMA))
    untouched_files = list_partition_files(table, "compact")
    table.compact(max_rows_per_file=3)
    assert to_multiset(table.scan()) == to_multiset(rows)
    assert [len(list_partition_files(table, date)) for date in ("loose", "large")] == [
        3,
        2,
    ]
    assert max(to_multiset(table.scan().select("_metadata.file_path")).values()) == 3
    files = set(table.scan().inputFiles())
    table.compact(max_rows_per_file=3)
    assert untouched_files < files == set(table.scan().inputFiles())


@pytest.mark.parametrize(
    "kind, load, trips",
    [
        (LoadedTrips, "load", "count(*)"),
        (DailyResultsTable, "refresh", "sum(trip_count)"),
    ],
)
def test_loads_files_with_same_name_and_rejects_modified_file(
    spark, namespace, tmp_path, kind, load, trips
):
    table = kind(namespace)

    def load_and_count_trips(folder):
        getattr(table, load)(
            TABLE_CSV_FORMAT.read(spark, str(tmp_path / "in" / folder))
        )
        return table.scan().selectExpr(trips).first()[0]

    south_csv = "to_station_name,from_station_name,start_time\nB,A,2024-01-01 09:00"
    write_files(
        tmp_path / "in",
        {
            "north/trips.csv": f"{HEADER}\n1,2024-01-01 08:00,5,A,B",
            "south/trips.csv": south_csv,
        },
    )
    assert [
        load_and_count_trips("north"),
        load_and_count_trips("south/trips.csv"),
        load_and_count_trips(""),
    ] == [1, 2, 2]
    write_files(
        tmp_path / "in", {"south/trips.csv": f"{south_csv}\nB,A,2024-01-01 10:00"}
    )
    with pytest.raises(ValueError, match="other content: .*south/trips.csv"):
        load_and_count_trips("")


def test_insert_missing_does_not_duplicate_rows_in_unregistered_partitions(
    spark, namespace
):
    table = Table(namespace, "t", SCHEMA, partition_by="date").create()
    df = create_df(spark, [(1, "a", "d")], SCHEMA)
    df.write.mode("append").partitionBy("date").parquet(f"{namespace.location}/t")
    table.create().insert_missing(df, ["id"])
    assert to_multiset(table.scan()) == to_multiset(df)


def test_upsert_updates_external_table_in_place(spark, namespace, tmp_path):
    namespace.create()
    table = Table(namespace, "t", SCHEMA)
    external_path = str(tmp_path / "elsewhere")
    create_df(spark, [(1, "old", "d"), (2, "old", "d")], SCHEMA).write.saveAsTable(
        table.identifier, path=external_path
    )
    table.upsert(create_df(spark, [(2, "new", "d")], SCHEMA), ["id"])
    assert to_multiset(spark.read.parquet(external_path)) == to_multiset(
        [(1, "old", "d"), (2, "new", "d")]
    )


def test_quarantine_preserves_raw_line(spark, namespace):
    trips = LoadedTrips(namespace)
    trips.load(
        make_csv_files(
            spark, "a.csv", "1,2024-01-01 08:00,5,A,B", "2,soon,5,A,B", "3,soon,5,,B"
        )
    )
    assert to_multiset(trips.quarantine.scan()) == to_multiset(
        [
            ("a.csv", 3, "2,soon,5,A,B", "bad_start_time"),
            ("a.csv", 4, "3,soon,5,,B", "blank_field"),
        ]
    )
    assert list_partition_files(trips.trips, "2024-01-01")


def test_merge_csv_moves_corrected_trip_to_new_date(spark, namespace):
    trips = CurrentTrips(namespace)
    trips.merge_csv(
        make_csv_files(
            spark, "a.csv", "1,2024-01-01 08:00,5,A,B", "2,2024-01-02 08:00,5,A,B"
        ),
        "first",
    )
    corrections = make_csv_files(
        spark,
        "b.csv",
        "1,2024-01-09 08:00,6,A,B",
        "1,2024-01-03 08:00,7,A,B",
        "2,invalid,8,A,B",
    )
    for _ in range(2):
        trips.merge_csv(corrections)
        stored_df = trips.scan().select("trip_id", "source", "date", "tripduration")
        assert to_multiset(stored_df) == to_multiset(
            [("1", "new", "2024-01-03", 7.0), ("2", "first", "2024-01-02", 5.0)]
        )


def test_refresh_is_idempotent_and_rewrites_only_affected_partitions(spark, namespace):
    table = DailyResultsTable(namespace)
    table.refresh(
        make_csv_files(
            spark, "a.csv", "1,2024-01-01 08:00,10,A,B", "2,2024-01-02 08:00,10,A,B"
        )
    )
    untouched_files = list_partition_files(table.results, "2024-01-01")
    new_files = make_csv_files(
        spark, "b.csv", "3,2024-01-02 09:00,20,C,B", "4,2024-01-02 09:00,30,C,B"
    )
    for _ in range(2):
        table.refresh(new_files)
        stored_df = table.scan().select(
            "date", "trip_count", "average_trip_duration_seconds", "top_start_station"
        )
        assert to_multiset(stored_df) == to_multiset(
            [("2024-01-01", 1, 10.0, "A"), ("2024-01-02", 3, 20.0, "C")]
        )
    assert (
        untouched_files
        and list_partition_files(table.results, "2024-01-01") == untouched_files
    )
