"""Parse CSV files into numbered records of string fields, using each file's own header.

Input comes from files on disk or a table of lines, and is split into blocks of bounded size. Lines
are numbered within each block, then offset by the number of records in the preceding blocks.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.functions.csv_text import split_fields
from spokeline.functions.sql_text import quote_literal, quote_identifier
from spokeline.operators.ordered import sum_before, with_running_aggregates
from spokeline.operators.projection import with_column_computed_once
from spokeline.scratch import SizedCheckpoint, broadcast_if_small, checkpoint_with_size
from spokeline.sources.folders import Folder
from spokeline.sources.text_lines import (
    LINE_COLUMNS,
    LINES_PER_BLOCK,
    TextSplits,
    join_quoted_lines,
    read_text,
    relative_name,
)

_BLOCK_KEYS = ["file_name", "block"]
# SQL templates: the zero-based index of a name's last occurrence in the header (or null), and the field at an index.
_HEADER_INDEX_SQL = (
    "INT(size(header) - nullif(array_position(reverse(header), {0}), 0))"
)
_CELL_AT_INDEX_SQL = "IF({0} IS NULL, NULL, coalesce(get(cells, {0}), ''))"


class CsvFiles:
    """CSV files backed by an unordered DataFrame of lines. Each file's first non-empty line is its header."""

    def __init__(self, lines: DataFrame):
        self._lines = lines.selectExpr(
            "file_name", "line_no", "line", f"line_no div {LINES_PER_BLOCK} AS block"
        )

    @property
    def headers(self) -> DataFrame:
        """One row per file: `header_line_no` and the `header` fields, both null if the file has no header."""
        return self._blocks.rows.filter("is_first").selectExpr(
            "file_name", "first_line_no AS header_line_no", "header"
        )

    def records(self, fields: Sequence[str] = ()) -> DataFrame:
        """Return one row per record, i.e. per non-empty line after the header.

        Each name in `fields` becomes a column: null if the name is not in the header, and '' if the value is
        empty or missing. `payload` maps all header names to their values. Duplicate header names resolve to
        the last occurrence. `surplus_cells` is the record's field count minus the header's.
        """
        return self._split(
            self._lines.filter("line <> ''").select("file_name", "line_no", "line"),
            fields,
        )

    def numbered_records(self, fields: Sequence[str] = ()) -> DataFrame:
        """Return `records` with a one-based `record_no` within each file."""
        return self._split(
            self._numbered(self._blocks.rows, record_no="before"), fields
        )

    def sequenced_records(
        self, fields: Sequence[str] = (), max_records: int = 0
    ) -> DataFrame:
        """Return `numbered_records` with a one-based `sequence_no` assigned across all files in file name order.

        If `max_records` is positive, only records with `sequence_no <= max_records` are returned.
        """
        counts = self._blocks.rows.select(*_BLOCK_KEYS, "is_first", "records", "before")
        blocks = with_running_aggregates(
            counts, [], _BLOCK_KEYS, before_in_all=sum_before("records")
        )
        if max_records > 0:
            blocks = blocks.filter(F.col("before_in_all") < max_records)
        numbered_lines = self._numbered(
            blocks, record_no="before", sequence_no="before_in_all"
        )
        return self._split(
            (
                numbered_lines.filter(F.col("sequence_no") <= max_records)
                if max_records > 0
                else numbered_lines
            ),
            fields,
        )

    @cached_property
    def _blocks(self) -> SizedCheckpoint:
        """Block metadata: record count (`records`), offset in the file (`before`) and, on first blocks, `header`."""
        # Carry line 1 as a grouping key, since aggregating a string column would make Spark sort all lines.
        counts = (
            self._lines.groupBy(
                *_BLOCK_KEYS,
                F.expr("IF(line_no = 1, nullif(line, ''), NULL) AS first_line"),
            )
            .agg(
                F.expr("count_if(line <> '') AS filled"),
                F.expr("min(line_no) FILTER (WHERE line <> '') AS first"),
            )
            .repartition("file_name")
            .groupBy(*_BLOCK_KEYS)
            .agg(F.sum("filled"), F.min("first"), F.max("first_line"))
            .toDF(*_BLOCK_KEYS, "filled", "first_line_no", "first_line")
        )
        blocks = checkpoint_with_size(_with_record_counts(counts))
        unresolved_headers = blocks.rows.filter(
            "is_first AND first_line_no <> 1"
        ).select("file_name", "first_line_no")
        if unresolved_headers.isEmpty():
            return blocks
        lines = self._lines.selectExpr(
            "file_name", "line_no AS first_line_no", "line AS found"
        )
        header_lines = broadcast_if_small(
            lines.join(
                blocks.part(unresolved_headers), unresolved_headers.columns, "left_semi"
            )
        )
        blocks_with_headers = blocks.rows.join(
            header_lines, unresolved_headers.columns, "left"
        )
        return checkpoint_with_size(
            blocks_with_headers.withColumn(
                "header", F.coalesce(split_fields(F.col("found")), "header")
            ).drop("found")
        )

    def _numbered_in_blocks(self, non_empty_lines: DataFrame) -> DataFrame:
        block_window = "PARTITION BY file_name, block ORDER BY line_no"
        return non_empty_lines.selectExpr(
            "*", f"row_number() OVER ({block_window}) AS number_in_block"
        )

    def _numbered(self, blocks: DataFrame, **offset_cols: str) -> DataFrame:
        """Number the non-empty lines in `blocks`. `offset_cols` maps each output column to its block offset column."""
        offsets = blocks.filter("records > 0").selectExpr(
            *_BLOCK_KEYS,
            *[
                f"{offset_col} - INT(is_first) AS {name}"
                for name, offset_col in offset_cols.items()
            ],
        )
        lines = self._numbered_in_blocks(
            self._lines.filter("line <> ''").join(
                self._blocks.part(offsets), _BLOCK_KEYS
            )
        )
        row_number_exprs = [
            f"{name} + number_in_block AS {name}" for name in offset_cols
        ]
        return lines.selectExpr("file_name", "line_no", "line", *row_number_exprs)

    def _split(self, lines: DataFrame, fields: Sequence[str]) -> DataFrame:
        header_layouts = self.headers.selectExpr(
            "file_name",
            "header_line_no",
            "size(header) AS header_size",
            "array_distinct(header) AS names",
            f"transform(array_distinct(header), name -> {_HEADER_INDEX_SQL.format('name')}) AS places",
            *[
                f"{_HEADER_INDEX_SQL.format(quote_literal(name))} AS place_{i}"
                for i, name in enumerate(fields)
            ],
        )
        data_lines = lines.join(self._blocks.part(header_layouts), "file_name").filter(
            "line_no > header_line_no"
        )
        return with_column_computed_once(
            data_lines, "cells", split_fields(F.col("line"))
        ).selectExpr(
            *lines.columns,
            *[
                f"{_CELL_AT_INDEX_SQL.format(f'place_{i}')} AS {quote_identifier(name)}"
                for i, name in enumerate(fields)
            ],
            f"map_from_arrays(names, transform(places, place -> {_CELL_AT_INDEX_SQL.format('place')})) AS payload",
            "size(cells) - header_size AS surplus_cells",
        )


class _CsvFilesInSplits(CsvFiles):
    """CSV files read from disk. Input splits serve as blocks, which avoids shuffling the lines."""

    def __init__(self, text: TextSplits):
        self._text, self._lines = text, text.filled_lines

    @cached_property
    def _blocks(self) -> SizedCheckpoint:
        counts = self._text.splits.rows.select(
            *_BLOCK_KEYS, "filled", "first_line_no", "first_line"
        )
        return checkpoint_with_size(_with_record_counts(counts))

    def _numbered_in_blocks(self, non_empty_lines: DataFrame) -> DataFrame:
        return non_empty_lines


@dataclass(frozen=True)
class CsvFormat:
    """CSV read options. With `multi_line`, quoted fields may contain line breaks, which are normalized to LF.

    `naming` is one of the naming functions in `text_lines`, and determines which paths count as the same file.
    """

    multi_line: bool = False
    naming: Callable[[Folder], Column] = relative_name

    def read(self, spark: SparkSession, path: str) -> CsvFiles:
        """Read a UTF-8 CSV file, all files under a folder, or a `.parquet` table of lines. The path must exist."""
        source = Folder(spark, path).require()
        if not path.rstrip("/").endswith(".parquet"):
            return self.parse(read_text(spark.read, source), source)
        lines = spark.read.schema(LINE_COLUMNS).parquet(path)
        return CsvFiles(join_quoted_lines(lines) if self.multi_line else lines)

    def parse(self, text: DataFrame, source: Folder) -> CsvFiles:
        """Parse CSV files from the unmodified output of `read_text`."""
        splits = TextSplits(text, self.naming(source))
        return (
            CsvFiles(join_quoted_lines(splits.lines))
            if self.multi_line
            else _CsvFilesInSplits(splits)
        )


def _with_record_counts(blocks: DataFrame) -> DataFrame:
    file_window = (
        "OVER (PARTITION BY file_name ORDER BY first_line_no NULLS LAST, block)"
    )
    return (
        blocks.selectExpr("*", f"row_number() {file_window} = 1 AS is_first")
        .selectExpr("*", "greatest(filled - INT(is_first), 0) AS records")
        .selectExpr("*", f"sum(records) {file_window} - records AS before")
        .withColumn(
            "header", F.when(F.col("is_first"), split_fields(F.col("first_line")))
        )
        .drop("filled", "first_line")
    )
