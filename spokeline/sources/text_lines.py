"""Read text files as rows of `file_name`, `line_no` and `line`, without sending a whole file to a single task."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from spokeline.functions.csv_text import ends_in_quotes
from spokeline.scratch import (
    SizedCheckpoint,
    checkpoint,
    broadcast_if_small,
    checkpoint_with_size,
)
from spokeline.session import get_unset_defaults
from spokeline.sources.folders import Folder

LINE_COLUMNS = "file_name STRING, line_no BIGINT, line STRING"
LINES_PER_BLOCK = 65_536

_SPLIT_KEYS = ["path", "split", "split_bytes", "task"]
# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33


def read_text(reader: DataFrameReader | DataStreamReader, source: Folder) -> DataFrame:
    """Read each `line` of a file or directory tree with its input split metadata, as a batch or a stream."""
    return reader.text(source.path, recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS split",
        "_metadata.file_block_length AS split_bytes",
        "value AS line",
    )


def relative_name(source: Folder) -> Column:
    """Return each file's path relative to `source`."""
    base_depth = source.depth - source.is_file()
    return _decode_uri(
        F.regexp_replace("path", f"^[^/]*/(?:/[^/]*/)?(?:[^/]*/){{{base_depth}}}", "")
    )


def name_of_pieces(source: Folder) -> Column:
    """Name each subdirectory of `source` as one logical file, for exports where only the first part has a header."""
    return F.substring_index(relative_name(source), "/", 1)


def absolute_name(source: Folder) -> Column:
    """Return each file's URI, which identifies it regardless of which parent directory is read."""
    return _decode_uri(F.regexp_replace("path", "^([^/]*)///", "$1/"))


class TextSplits:
    """Assigns line numbers to the output of `read_text` without shuffling or persisting the text.

    Each input split is read in order, so the first pass only counts lines per split, and later passes use
    the cumulative counts as offsets. Paths with the same `file_name` are numbered consecutively in path order.
    """

    def __init__(self, text: DataFrame, file_name: Column):
        _pin_split_size(text.sparkSession)
        self._text = text.selectExpr(
            "*",
            "monotonically_increasing_id() AS place",
            "spark_partition_id() AS task",
        )
        self._file_name = file_name

    @cached_property
    def splits(self) -> SizedCheckpoint:
        """Per-split statistics of non-empty lines: their count (`filled`), `first_line_no` and `first_line`."""
        over_file = "OVER (PARTITION BY file_name ORDER BY path, split)"
        return checkpoint_with_size(
            self._text.groupBy(*_SPLIT_KEYS[:-1])
            .agg(
                # Including a collect function makes Spark use hash aggregation instead of sorting the text.
                F.expr("collect_set(task)[0] AS task"),
                F.expr("count(*) AS lines"),
                F.expr("max(place) AS last_place"),
                F.expr("count_if(line <> '') AS filled"),
                F.expr("min(place) FILTER (WHERE line <> '') AS first_place"),
                F.expr("min_by(line, place) FILTER (WHERE line <> '') AS first_line"),
            )
            .withColumn("file_name", self._file_name)
            .selectExpr(
                "*",
                f"sum(lines) {over_file} - last_place AS line_shift",
                "sum(filled) OVER (PARTITION BY task ORDER BY last_place) - filled AS filled_earlier_in_task",
                f"BIGINT(row_number() {over_file}) AS block",
            )
            .withColumn("first_line_no", F.expr("first_place + line_shift"))
        )

    @property
    def lines(self) -> DataFrame:
        return self._with_splits(self._text).select("file_name", "line_no", "line")

    @property
    def filled_lines(self) -> DataFrame:
        """The non-empty lines, with their split number as `block` and a 1-based `number_in_block`."""
        non_empty_df = self._text.filter("line <> ''").selectExpr(
            "*", "monotonically_increasing_id() AS filled_place"
        )
        row_number_expr = f"filled_place - shiftleft(BIGINT(task), {_ROW_BITS}) - filled_earlier_in_task + 1 AS number_in_block"
        return self._with_splits(non_empty_df).selectExpr(
            "file_name", "line_no", "line", "block", row_number_expr
        )

    def _with_splits(self, text: DataFrame) -> DataFrame:
        offsets_df = self.splits.rows.select(
            *_SPLIT_KEYS, "file_name", "block", "line_shift", "filled_earlier_in_task"
        )
        mismatch_error = F.raise_error(
            F.concat(
                "path",
                F.lit(" has changed, or is split differently, since it was counted"),
            )
        )
        validated_columns = {
            name: F.coalesce(name, mismatch_error)
            for name in offsets_df.drop(*_SPLIT_KEYS).columns
        }
        joined_df = text.join(
            self.splits.part(offsets_df), _SPLIT_KEYS, "left"
        ).withColumns(validated_columns)
        return joined_df.withColumn("line_no", F.expr("place + line_shift"))


def join_quoted_lines(lines_df: DataFrame) -> DataFrame:
    """Merge the lines of each CSV record with line breaks in quoted fields, keeping its first line number.

    Whether a line starts inside quotes depends on all preceding lines. Each block of lines is therefore
    evaluated for both initial quote states, and a pass over one row per block resolves the actual state.
    """
    line = F.col("line")
    block_window = "PARTITION BY file_name, block ORDER BY line_no"
    transitions_df = lines_df.select(
        "file_name",
        "line_no",
        "line",
        F.expr(f"line_no div {LINES_PER_BLOCK} AS block"),
        ends_in_quotes(line, starts_in_quotes=False).alias("from_outside"),
        ends_in_quotes(line, starts_in_quotes=True).alias("from_inside"),
    )
    quote_states = ("outside", "inside")
    line_states_df = checkpoint(
        _accumulate_quote_state(transitions_df, block_window)
        .selectExpr(
            "*",
            *[
                f"lag(from_{state}, 1, {state == 'inside'}) OVER ({block_window}) AS goes_on_{state}"
                for state in quote_states
            ],
        )
        .selectExpr(
            "*",
            *[
                f"max(IF(goes_on_{state}, NULL, line_no)) OVER ({block_window}) AS opened_{state}"
                for state in quote_states
            ],
        )
    )
    block_ends_df = line_states_df.groupBy("file_name", "block").agg(
        *[
            F.expr(f"max_by(from_{state}, line_no) AS from_{state}")
            for state in quote_states
        ],
        *[F.expr(f"max(opened_{state}) AS opened_{state}") for state in quote_states],
    )
    file_window = "PARTITION BY file_name ORDER BY block"
    record_start_expr = "IF(is_inside, opened_inside, opened_outside)"
    preceding_window = f"{file_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    block_starts_df = (
        _accumulate_quote_state(block_ends_df, file_window)
        .selectExpr(
            "*", f"lag(from_outside, 1, false) OVER ({file_window}) AS is_inside"
        )
        .selectExpr(
            "file_name",
            "block",
            "is_inside",
            f"max({record_start_expr}) OVER ({preceding_window}) AS opened_earlier",
        )
    )
    resolved_df = line_states_df.join(
        broadcast_if_small(block_starts_df), ["file_name", "block"]
    ).selectExpr(
        "file_name",
        "line_no",
        "line",
        f"coalesce({record_start_expr}, opened_earlier) AS opened",
        "opened = line_no AND NOT IF(is_inside, from_inside, from_outside) AS is_whole",
    )
    multiline_df = (
        resolved_df.filter("NOT is_whole")
        .groupBy("file_name", "opened")
        .agg(
            F.array_join(
                F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"], "\n"
            )
        )
    )
    return checkpoint(
        resolved_df.filter("is_whole")
        .select("file_name", "line_no", "line")
        .union(multiline_df)
    )


def _accumulate_quote_state(transitions_df: DataFrame, window: str) -> DataFrame:
    """Compose the per-row quote state transitions, `from_outside` and `from_inside`, cumulatively over `window`.

    A transition preserves, toggles or sets the state. The result is the last state set, or the initial
    state if there is none, with all subsequent toggles applied.
    """
    last_set_expr = f"last(IF(from_outside = from_inside, from_outside != flipped, NULL), true) OVER ({window})"
    return (
        transitions_df.withColumn(
            "flipped",
            F.expr(
                f"sum(INT(from_outside AND NOT from_inside)) OVER ({window}) % 2 = 1"
            ),
        )
        .withColumn("last_set", F.expr(last_set_expr))
        .selectExpr(
            "* EXCEPT (from_outside, from_inside, flipped, last_set)",
            "coalesce(last_set, false) != flipped AS from_outside",
            "coalesce(last_set, true) != flipped AS from_inside",
        )
    )


def _pin_split_size(spark: SparkSession) -> None:
    """Pin the input split size, which Spark otherwise derives from a core count that varies as executors scale."""
    split_conf = {
        "spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism)
    }
    for name, value in get_unset_defaults(spark, split_conf).items():
        spark.conf.set(name, value)


def _decode_uri(encoded_uri: Column) -> Column:
    return F.url_decode(F.replace(encoded_uri, F.lit("+"), F.lit("%2B")))
