"""Blank checks, name normalization, and timestamp and duration parsing for raw string fields."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO timestamp without a time zone, with optional seconds and up to nine fractional digits.
LOCAL_TIME_PATTERN = r"^\d\d\d\d-\d\d-\d\d[ Tt]\d\d:\d\d(?::\d\d(?:\.\d{0,9})?)?\z"
# A decimal number with optional sign, fraction, exponent and surrounding ASCII whitespace.
DECIMAL_PATTERN = r"^\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
# Fast path for the common duration format, which is too short to overflow.
PLAIN_DECIMAL_PATTERN = r"^\d{1,15}+\.\d\z"


def is_filled(cell: Column) -> Column:
    """Return false for null, empty and whitespace-only strings. Non-breaking spaces count as content."""
    # This character range contains no whitespace, so most values skip the regex.
    starts_with_content = (cell >= "!") & (cell < "\N{OGHAM SPACE MARK}")
    return cell.isNotNull() & (starts_with_content | cell.rlike(r"\P{javaWhitespace}"))


def normal_name(name: Column) -> Column:
    """Normalize a name to Unicode NFC, trim and collapse whitespace, and apply locale-independent lowercasing."""
    # Spark has no function for NFC, but it ships the ICU library for its collations.
    nfc_name = F.reflect(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), name, F.lit(False)
    )
    trimmed_name = F.trim(
        F.regexp_replace(nfc_name, r"[\p{javaWhitespace}\p{Z}]+", " ")
    )
    return F.collate(F.lower(F.collate(trimmed_name, "UNICODE")), "UTF8_BINARY").cast(
        "string"
    )


def read_time(cell: Column) -> Column:
    """Parse an unpadded timestamp without a time zone, truncating to milliseconds; return null if invalid."""
    truncated = F.substring(cell, 1, 23)
    timestamp = F.coalesce(
        truncated.try_cast("timestamp"), F.upper(truncated).try_cast("timestamp")
    )
    return F.when(cell.rlike(LOCAL_TIME_PATTERN), timestamp)


def parse_number(cell: Column) -> Column:
    """Parse a finite decimal number, or return null. A plain cast would also accept '1d' and '0x1p3'."""
    number = cell.try_cast("double")
    return F.when(
        cell.rlike(PLAIN_DECIMAL_PATTERN)
        | (cell.rlike(DECIMAL_PATTERN) & (F.abs(number) < math.inf)),
        number,
    )


def read_duration(cell: Column, thousands_separator: str = "") -> Column:
    """Parse a duration in seconds, defaulting to 0 if invalid. `1,234.0` requires `thousands_separator`."""
    if thousands_separator:
        cell = F.replace(cell, F.lit(thousands_separator), F.lit(""))
    return F.coalesce(parse_number(cell), F.lit(0.0))
