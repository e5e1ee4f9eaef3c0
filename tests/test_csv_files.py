"""Tests for the CSV reader, using synthetic data."""

import csv
import io
import random

import pytest
from pyspark.errors import PySparkException

from spokeline.plans.ingest import csv_scan_multi_line
from spokeline.session import settings
from spokeline.sources.csv_files import CsvFiles, CsvFormat
from spokeline.sources.dataset import TRIP_CELLS
from spokeline.sources.text_lines import (
    LINE_COLUMNS,
    LINES_PER_BLOCK,
    join_quoted_lines,
    name_of_pieces,
)
from tests.helpers import to_multiset, run_duckdb, create_df, explain_plan, write_files

MULTI_LINE_FORMAT = CsvFormat(multi_line=True)


def make_lines_df(spark, *lines, step=1):
    return create_df(
        spark,
        [("a.csv", 1 + step * index, line) for index, line in enumerate(lines)],
        LINE_COLUMNS,
    )


def collect_payloads(csv_files):
    return [
        row.payload
        for row in csv_files.sequenced_records().orderBy("sequence_no").collect()
    ]


def generate_random_csv(num_rows, alphabet):
    rng, buffer = random.Random(5), io.StringIO()
    rows = [
        ["".join(rng.choices(alphabet, k=rng.randrange(5))) for _ in range(3)]
        for _ in range(num_rows)
    ]
    csv.writer(buffer).writerows([["a", "b", "c"], *rows])
    return buffer.getvalue()


def test_multi_split_file_matches_csv_module(spark, tmp_path, either_size):
    text = generate_random_csv(2000, ['"', ",", "\\", " ", "x", "é", "\U0001f6b2"])
    (tmp_path / "big.csv").write_bytes(text.encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        assert collect_payloads(CsvFormat().read(spark, str(tmp_path))) == list(
            csv.DictReader(io.StringIO(text))
        )


def test_multi_line_option_parses_quoted_line_breaks(spark, tmp_path):
    text = generate_random_csv(300, ['"', ",", "\n", "x"])
    (tmp_path / "notes.csv").write_bytes(text.encode())
    assert collect_payloads(MULTI_LINE_FORMAT.read(spark, str(tmp_path))) == list(
        csv.DictReader(io.StringIO(text))
    )


def test_quote_inside_unquoted_field_is_literal(spark):
    fields = ['26" wheel', "x", "y", '28" wheel', "z"]
    assert collect_payloads(
        CsvFiles(join_quoted_lines(make_lines_df(spark, "a", *fields)))
    ) == [{"a": field} for field in fields]


def test_quoted_field_can_span_many_lines_and_splits(spark, tmp_path):
    text = 'a,b\n1,"' + 'said ""hi"", then\n\n' * 2000 + '"\n2,last\n'
    (tmp_path / "long.csv").write_text(text)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "9000"}):
        assert collect_payloads(MULTI_LINE_FORMAT.read(spark, str(tmp_path))) == list(
            csv.DictReader(io.StringIO(text))
        )


def test_malformed_quoting_across_blocks_matches_csv_module(spark, as_if_large):
    text = (
        "a,b\n"
        + "".join(random.Random(1).choices(['"', '"', ",", "\n", "x"], k=4000))
        + '\n,"never closed\nend'
    )
    expected = [
        dict(zip("ab", [*fields, ""]))
        for fields in csv.reader(io.StringIO(text))
        if fields
    ][1:]
    lines_df = make_lines_df(spark, *text.split("\n"), step=LINES_PER_BLOCK // 3)
    assert collect_payloads(CsvFiles(join_quoted_lines(lines_df))) == expected


def test_multi_line_sample_files_match_csv_module(spark, data_root):
    data_dir, expected = str(data_root / "sf0.01"), []
    csv.field_size_limit(2**30)
    files_sql = "SELECT file_name, string_agg(line, chr(10) ORDER BY line_no) FROM trip_csv_multi_lines GROUP BY 1"
    for file_name, text in run_duckdb(data_dir, files_sql)[1]:
        reader = csv.reader(io.StringIO(text))
        records = []
        line_no = 1
        for fields in reader:
            records += [(line_no, fields)] if fields else []
            line_no = reader.line_num + 1
        for record_no, (line_no, fields) in enumerate(records[1:], 1):
            payload = dict(zip(records[0][1], fields + [""] * len(records[0][1])))
            expected.append(
                (file_name, line_no, record_no, *map(payload.get, TRIP_CELLS))
            )
    assert to_multiset(csv_scan_multi_line(spark, data_dir)) == to_multiset(expected)


def test_fields_map_to_header_columns(spark):
    lines_df = make_lines_df(
        spark, "", "a,b,a", "1,2,3", "", "1", "1,2,3,4", "a,b,a", ",,"
    )
    records_df = (
        CsvFiles(lines_df)
        .numbered_records(["a", "b", "it's absent"])
        .drop("file_name", "line", "payload")
    )
    assert to_multiset(records_df) == to_multiset(
        [
            (3, 1, "3", "2", None, 0),
            (5, 2, "", "", None, -2),
            (6, 3, "3", "2", None, 1),
            (7, 4, "a", "b", None, 0),
            (8, 5, "", "", None, 0),
        ]
    )


def test_malformed_quoting_and_large_fields_yield_one_record_per_line(spark):
    large_field = '"' + 'x""' * 50_000 + '"'
    records = collect_payloads(
        CsvFiles(
            make_lines_df(
                spark,
                "a,b",
                '"open,1',
                'in"side,2',
                '"closed"early,3',
                '"',
                f"{large_field},4",
            )
        )
    )
    assert len(records) == 5
    assert records[-1] == {"a": 'x"' * 50_000, "b": "4"}


def test_special_characters_in_file_names_are_preserved(spark, tmp_path):
    names = {"a b.csv", "a+b.csv", "100%25.csv"}
    for name in names:
        (tmp_path / name).write_text("a\n")
    assert {
        row.file_name
        for row in CsvFormat().read(spark, str(tmp_path)).headers.collect()
    } == names


def test_files_in_subdirectories_keep_their_own_names_and_headers(spark, tmp_path):
    file_contents = {
        "10/a.csv": "from,to\nA,B\n",
        "10/b.csv": "\n\nto,from\nB,A\n\nD,C",
        "11/a.csv": "to\nE",
    }
    csv_files = CsvFormat().read(spark, write_files(tmp_path, file_contents))
    records_df = csv_files.sequenced_records(["from", "to"]).drop(
        "line", "payload", "surplus_cells"
    )
    assert to_multiset(records_df) == to_multiset(
        [
            ("10/a.csv", 2, 1, 1, "A", "B"),
            ("10/b.csv", 4, 1, 2, "A", "B"),
            ("10/b.csv", 6, 2, 3, "C", "D"),
            ("11/a.csv", 2, 1, 4, None, "E"),
        ]
    )


def test_directory_of_part_files_can_be_read_as_one_file(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "large.csv/part-1": "2\n3\n",
            "large.csv/part-0": "a\n",
            "small.csv": "a\n4\n",
        },
    )
    records_df = (
        CsvFormat(naming=name_of_pieces)
        .read(spark, f"{tmp_path.as_uri()}/")
        .records(["a"])
    )
    expected = [("large.csv", 2, "2"), ("large.csv", 3, "3"), ("small.csv", 2, "4")]
    assert to_multiset(records_df.select("file_name", "line_no", "a")) == to_multiset(
        expected
    )


def test_file_contents_are_not_shuffled_or_materialized(spark, tmp_path):
    records_df = (
        CsvFormat()
        .read(spark, write_files(tmp_path, {"a.csv": "a\n1\n"}))
        .sequenced_records()
    )
    plan_above_scan, scan_node, _ = explain_plan(records_df).partition("FileScan text")
    assert (
        scan_node
        and "Exchange" not in plan_above_scan
        and "Sort" not in plan_above_scan
    )


def test_raises_if_input_splits_change_after_counting(spark, tmp_path):
    records_df = (
        CsvFormat()
        .read(spark, write_files(tmp_path, {"a.csv": "a\n" * 100}))
        .numbered_records()
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "50"}):
        with pytest.raises(PySparkException, match="split differently"):
            records_df.collect()
