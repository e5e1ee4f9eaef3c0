"""Parse CSV records into arrays of fields. `from_csv` needs a fixed schema, but each file has its own.

A double quote opens a quoted field only as the field's first character. Inside a quoted field, a
doubled quote is an escaped quote. Text after the closing quote is appended to the field, and an
unterminated field consumes the remaining input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_QUOTED_FIELD_TAIL_PATTERN = rf'{_QUOTED_CONTENT_PATTERN}"[^,]*+'
_COMPLETE_FIELD_PATTERN = rf'(?:"{_QUOTED_FIELD_TAIL_PATTERN}|(?!")[^,]*+)'


def split_fields(record: Column) -> Column:
    """Split a record into untrimmed fields. Backslashes are not escape characters."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record),
        F.lit(rf',((?:"{_QUOTED_CONTENT_PATTERN})?+[^,]*+)'),
        1,
    )
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def ends_in_quotes(line: Column, starts_in_quotes: bool) -> Column:
    """Check whether a line ends inside a quoted field."""
    first_field_pattern = (
        _QUOTED_FIELD_TAIL_PATTERN if starts_in_quotes else _COMPLETE_FIELD_PATTERN
    )
    is_closed = line.rlike(rf"^{first_field_pattern}(?:,{_COMPLETE_FIELD_PATTERN})*+\z")
    return F.when(line.contains('"'), ~is_closed).otherwise(starts_in_quotes)


def _unquote(cell: Column) -> Column:
    quoted_content = F.regexp_extract(cell, f'^"({_QUOTED_CONTENT_PATTERN})', 1)
    return (
        F.when(~cell.startswith('"'), cell)
        .when(F.locate('"', cell, 2) == F.length(cell), F.btrim(cell, F.lit('"')))
        .otherwise(
            F.concat(
                F.replace(quoted_content, F.lit('""'), F.lit('"')),
                F.substr(cell, F.length(quoted_content) + 3),
            )
        )
    )
