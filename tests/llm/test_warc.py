"""Test reading and writing WARC files. All pages and records are synthetic; some are deliberately corrupted."""

import gzip
import io
import random

import pytest
from pyspark.sql import datasource as api
from pyspark.sql.types import DataType

from spokeline.llm.warc import archive_pages, read_pages, read_warc, write_warc
from spokeline.llm.warc_records import (
    MalformedWarcError,
    RecordScanner,
    build_gzip_member,
    serialize_record,
)
from spokeline.llm.warc_source import WarcReader, record_schema
from tests.helpers import to_multiset, explain_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    long_text,
    create_arrow_df,
    with_conflicting_columns,
)

EXTERNAL_WARC_BYTES = (
    b"WARC/1.0\r\nwarc-type:  request\r\nX-Note: folded\r\n\tvalue\r\nX-Note: again\r\n"
    b"Content-Length: 3\r\n\r\nGET\r\n\r\n"
    b"WARC/1.0\r\nWARC-Type: response\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: 23\r\n\r\n"
    b"HTTP/1.1 200 OK\r\n\r\n\r\n\r\n\r\n\r\n"
)


def make_warc_record(record_type, block=b"", uri=None):
    return serialize_record(
        {"WARC-Type": record_type} | ({"WARC-Target-URI": uri} if uri else {}), block
    )


def scan_records(content):
    scanner = RecordScanner(io.BytesIO(content), 0, len(content))
    return [(fields["warc-type"], scanner.block()) for fields in scanner.headers()]


def make_reader(path, filters=(), **options):
    reader = WarcReader(
        {"path": path.as_uri(), **options}, DataType.fromDDL(record_schema())
    )
    assert not reader.pushFilters(list(filters))
    return reader


def read_all_rows(reader):
    return [
        row
        for partition in reader.partitions()
        for batch in reader.read(partition)
        for row in batch.to_pylist()
    ]


@pytest.mark.parametrize(
    "compress", [bytes, gzip.compress, lambda data: build_gzip_member(data, 1)]
)
def test_warc_content_inside_blocks_is_not_parsed_as_records(compress):
    blocks = [
        b"",
        EXTERNAL_WARC_BYTES,
        build_gzip_member(EXTERNAL_WARC_BYTES, 1),
        random.Random(1).randbytes(100_000),
        b"x" * 3_000_000,
    ]
    content = b"".join(
        compress(make_warc_record("resource", block)) for block in blocks
    )
    assert scan_records(content) == [("resource", block) for block in blocks]
    assert len(
        list(RecordScanner(io.BytesIO(content), 0, len(content)).headers())
    ) == len(blocks)


@pytest.mark.parametrize(
    "content",
    [
        EXTERNAL_WARC_BYTES[:-9],
        EXTERNAL_WARC_BYTES[:30],
        b"junk\r\n\r\n",
        build_gzip_member(EXTERNAL_WARC_BYTES, 1)[:-20],
    ],
)
def test_malformed_files_raise(content):
    with pytest.raises(MalformedWarcError):
        scan_records(content)


def test_filtered_out_payload_is_not_decompressed(spark, tmp_path):
    corrupt_member = build_gzip_member(
        make_warc_record("request", random.Random(2).randbytes(50_000)), 1
    )[:-100] + bytes(100)
    (tmp_path / "a.warc.gz").write_bytes(
        corrupt_member + build_gzip_member(make_warc_record("response", b"wanted"), 1)
    )
    (row,) = read_all_rows(
        make_reader(tmp_path, [api.EqualTo(("record_type",), "response")])
    )
    assert row["payload"] == b"wanted"
    with pytest.raises(MalformedWarcError, match="a.warc.gz"):
        read_all_rows(make_reader(tmp_path))


@pytest.mark.parametrize(
    "condition, expected",
    [
        (api.Not(api.EqualTo(("target_uri",), "a1")), ["b2"]),
        (api.Not(api.EqualNullSafe(("target_uri",), "a1")), ["b2", None]),
        (api.Not(api.In(("target_uri",), ("a1", None))), []),
        (api.In(("target_uri",), ("a1", None)), ["a1"]),
        (api.IsNull(("target_uri",)), [None]),
        (api.StringEndsWith(("target_uri",), "2"), ["b2"]),
        (api.GreaterThan(("content_length",), 0), ["a1", "b2"]),
        (api.StringContains(("file",), "no such file"), []),
    ],
)
def test_pushed_filters_follow_sql_semantics(spark, tmp_path, condition, expected):
    (tmp_path / "a.warc").write_bytes(
        make_warc_record("x", b"1", "a1")
        + make_warc_record("x", b"2", "b2")
        + make_warc_record("x")
    )
    assert [
        row["target_uri"] for row in read_all_rows(make_reader(tmp_path, [condition]))
    ] == expected


def test_reads_external_files_with_filter_pushdown(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(EXTERNAL_WARC_BYTES)
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(EXTERNAL_WARC_BYTES))
    (tmp_path / "_uncommitted.warc").write_bytes(b"cut off")
    requests_df = read_warc(
        spark,
        str(tmp_path),
        "record_type = 'request' AND x_note LIKE 'folded%'",
        ["X-Note"],
    )
    assert " Filter " not in explain_plan(
        requests_df
    ), "the source should take both conditions"
    assert to_multiset(requests_df.select("x_note", "payload")) == {
        ("folded value, again", b"GET"): 2
    }

    records_df = read_warc(spark, str(tmp_path / "plain.warc")).select(
        "record_type", "http_headers", "payload"
    )
    assert to_multiset(records_df.filter("record_type = 'response'")) == to_multiset(
        [("response", "HTTP/1.1 200 OK", b"\r\n\r\n")]
    )
    assert (
        records_df.count() == 2
    ), "a filter on one use of the records must not reach another"


def test_large_files_are_rolled_and_split_at_record_boundaries(spark, tmp_path):
    payloads = [random.Random(seed).randbytes(1000) for seed in range(200)]
    records_df = create_arrow_df(spark, zip(payloads), "payload BINARY").coalesce(1)
    write_warc(records_df, str(tmp_path), fileBytes=150_000, splitBytes=5000)
    files = list(tmp_path.glob("*.warc.gz"))
    assert len(files) == 2 and gzip.decompress(files[0].read_bytes()).startswith(
        b"WARC/1.1\r\nWARC-Type: resource"
    )
    reader = make_reader(tmp_path, partitionBytes="20000")
    assert len(reader.partitions()) > 10
    assert sorted(row["payload"] for row in read_all_rows(reader)) == sorted(payloads)


def test_pages_round_trip_with_revisits_for_duplicates_of_at_least_100_bytes(
    spark, tmp_path, as_if_large
):
    at_threshold = "é" * 50
    below_threshold = "x" * 99
    responses = [
        *enumerate(
            [*EDGE_CASE_TEXTS, long_text(), below_threshold, below_threshold, None]
        ),
        (-1, at_threshold),
        (-1, at_threshold),
        (None, at_threshold),
    ]
    revisits = [(page_id, at_threshold) for page_id in (70, 71, 71)]
    urls = {70: "http://example.org/\r\nWARC-Type: x"}
    pages = [
        (page_id, urls.get(page_id), html) for page_id, html in revisits + responses
    ]
    output_dir = str(tmp_path / "web 100%")
    archive_pages(
        with_conflicting_columns(
            create_arrow_df(spark, pages, "page_id LONG, url STRING, html STRING")
        ),
        output_dir,
    )

    expected = [
        (page_id, "about:blank", "response", None, (html or "").encode())
        for page_id, html in responses
    ]
    expected += [(71, "about:blank", "revisit", -1, at_threshold.encode())] * 2
    expected += [
        (
            70,
            "http://example.org/%0D%0AWARC-Type: x",
            "revisit",
            -1,
            at_threshold.encode(),
        )
    ]
    assert to_multiset(read_pages(spark, output_dir)) == to_multiset(expected)
