"""Strict JSON parsing on top of `from_json`, which is too permissive and loses the original value types."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
# Patterns for the body of a JSON string and for a JSON number in value position.
_STRING_BODY_PATTERN = (
    r'[^"\\\x00-\x1f]*+(?:\\(?:["\\/bfnrt]|u\p{XDigit}{4})[^"\\\x00-\x1f]*+)*+'
)
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?(?=\s*+[,\]}])"


def parse_strict_json(text: Column, fields_ddl: str) -> Column:
    """Parse the leading JSON object in a string using the given fields; see `get_valid_object`.

    Any text after the object's closing brace is ignored.
    """
    return F.from_json(
        text, f"STRUCT<{fields_ddl}, corrupt: STRING>", _STRICT_JSON_OPTIONS
    )


def get_valid_object(parsed: Column) -> Column:
    """Return the struct from `parse_strict_json`, or null for malformed JSON or mismatched field types."""
    return F.when(parsed["corrupt"].isNull(), parsed)


def tag_scalars(text: Column) -> Column:
    """Rewrite the string "a" as ":a" and the number 1.50 as "1.50:"; field names are also prefixed.

    The tags preserve JSON types and the original number formatting when values are parsed as strings.
    """
    return F.regexp_replace(
        text, f'"({_STRING_BODY_PATTERN})"|({_NUMBER_PATTERN})', '"$2:$1"'
    )


def decode_tagged_text(tagged: Column) -> Column:
    """Decode a tagged string, number or boolean as a string; return null for nulls, objects and arrays."""
    return (
        F.when(tagged.startswith(":"), F.substr(tagged, F.lit(2)))
        .when(tagged.endswith(":"), F.substring_index(tagged, ":", 1))
        .when(tagged.isin("true", "false"), tagged)
    )


def decode_tagged_integer(tagged: Column) -> Column:
    """Decode a tagged JSON integer as a long; return null on overflow or for any other value."""
    return F.regexp_extract(tagged, r"^(-?\d+):\z", 1).try_cast("long")


def shape(text: Column) -> Column:
    """Reduce JSON to its structure by emptying string values and shortening numbers.

    Field names, value types and syntax errors are preserved, so messages that differ only in their
    values map to a small set of shapes.
    """
    member_pattern = rf'("{_STRING_BODY_PATTERN}")(?:\s*+(:)\s*+(?:("){_STRING_BODY_PATTERN}"|(-?[1-9])\d*+))?'
    return F.regexp_replace(text, member_pattern, "$1$2$3$3$4")


def get_json_type(value: Column) -> Column:
    """Return the JSON type of a value parsed as a string from the output of `shape`."""
    return (
        F.when(value.isNull(), "null")
        .when(value == "", "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )
