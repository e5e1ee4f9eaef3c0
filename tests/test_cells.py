"""Test blank detection, timestamp and duration parsing, and rounding of averages."""

import re
import sys
import unicodedata
from datetime import datetime

from pyspark.sql import functions as F

from spokeline.functions.averages import rounded_mean
from spokeline.functions.cells import is_filled, normal_name, read_duration, read_time
from spokeline.functions.periods import week_start
from tests.helpers import create_df


def read(spark, column_fn, values):
    df = create_df(spark, [(value,) for value in values], "cell STRING")
    return dict(df.select("cell", column_fn(F.col("cell"))).collect())


def test_whitespace_is_blank_except_non_breaking_spaces(spark):
    characters = [
        c
        for c in map(chr, range(sys.maxunicode))
        if unicodedata.category(c) in ("Zs", "Zl", "Zp", "Cc")
    ]
    separators = {c for c in characters if unicodedata.category(c) != "Cc"} - set(
        "\u00a0\u2007\u202f"
    )
    whitespace = separators | set("\t\n\v\f\r\x1c\x1d\x1e\x1f")
    expected = {c: c not in whitespace for c in characters}
    expected |= {
        None: False,
        "": False,
        "".join(whitespace): False,
        " x": True,
        "\u2003x": True,
        "\u200b": True,
    }
    assert read(spark, is_filled, expected) == expected


def test_name_normalization_matches_python_reference(spark):
    names = [
        "\tCAFE\u0301 \u00a0 Nord ",
        "\u202f",
        "a\x85b",
        "İSTANBUL I",
        "ΟΔΟΣ ΣΟΦΟΣ",
        "Straße ẞ",
        "ﬁ \u212b",
    ]
    normalized = {
        name: re.sub(r"[^\S\x85]+", " ", unicodedata.normalize("NFC", name))
        for name in names
    }
    assert read(spark, normal_name, names) == {
        name: text.strip(" ").lower() for name, text in normalized.items()
    }


def test_valid_timestamps_are_truncated_to_milliseconds(spark):
    expected = {
        "2019-10-01 08:00:05": datetime(2019, 10, 1, 8, 0, 5),
        "2019-10-01T00:01": datetime(2019, 10, 1, 0, 1),
        "2019-10-01t00:01:02.": datetime(2019, 10, 1, 0, 1, 2),
        "2019-10-01 23:59:59.999999999": datetime(2019, 10, 1, 23, 59, 59, 999000),
        "1969-12-31 23:59:59.9996": datetime(1969, 12, 31, 23, 59, 59, 999000),
        "2024-02-29 00:00:00.5": datetime(2024, 2, 29, 0, 0, 0, 500000),
    }
    assert read(spark, read_time, expected) == expected


def test_invalid_timestamps_parse_to_null(spark):
    values = [
        None,
        "",
        "now",
        "2019-10-01",
        "2019-10-01 08",
        "2019-10-01 0:01:39",
        "2019-10-01 08:00.5",
    ]
    values += [
        "2019-10-01T00:01:39Z",
        "2019-10-01 00:01:39+02:00",
        " 2019-10-01 00:01",
        "2019-10-01 00:01\n",
    ]
    values += [
        "2019-02-30 00:00:00",
        "2023-02-29 00:00",
        "2019-13-01 00:00",
        "2019-10-01 00:00:00.1234567890",
    ]
    values += [
        "2019-10-01 24:00:00",
        "2019-10-01 23:60:00",
        "2019-10-01 23:59:60",
        "\uff12019-10-01 00:00",
    ]
    assert read(spark, read_time, values) == dict.fromkeys(values)


def test_durations_parse_as_finite_decimals_or_default_to_zero(spark):
    expected = {
        "696.0": 696.0,
        " 12\t": 12.0,
        "1e3": 1000.0,
        "-5": -5.0,
        "+.5": 0.5,
        "5.": 5.0,
        "1E-1": 0.1,
    }
    invalid_values = [
        None,
        "",
        ".",
        "abc",
        "1,234.0",
        "NaN",
        "Infinity",
        "1e999",
        "-1e999",
        "9" * 400 + ".0",
    ]
    expected |= dict.fromkeys(
        [*invalid_values, "1d", "0x1p3", "1_0", "1e", "\u00a05", "true"], 0.0
    )
    assert read(spark, read_duration, expected) == expected


def test_thousands_separator_is_opt_in(spark):
    expected = {"1,234.0": 1234.0, "-1,000": -1000.0, ",": 0.0}
    assert read(spark, lambda col: read_duration(col, ","), expected) == expected


def test_averages_round_half_up_in_double_precision(spark):
    expected = {
        "1.005": 1.0,
        "-0.125": -0.12,
        "0.125": 0.13,
        "108.666": 108.67,
        "1e300": 1e300,
    }
    assert (
        read(spark, lambda col: rounded_mean(col.cast("double"), F.lit(1)), expected)
        == expected
    )


def test_weeks_start_on_monday(spark):
    expected = {
        "2025-06-29": "2025-06-23",
        "2025-06-30": "2025-06-30",
        "1970-01-01": "1969-12-29",
    }
    assert read(spark, week_start, expected) == expected
