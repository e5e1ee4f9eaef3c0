"""Trip events: `{"event_id": 7, "timestamp": "...", "payload": {field name: text}}`, keyed by event id."""

from collections.abc import Sequence
from datetime import datetime, timezone
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeline.analytics.trips import CORE_FIELDS, validate_trips, parse_valid_trips
from spokeline.functions.json_text import (
    parse_strict_json,
    get_valid_object,
    tag_scalars,
    decode_tagged_integer,
    decode_tagged_text,
)
from spokeline.operators.projection import with_column_computed_once

BAD_MESSAGE = "bad_message"

# Matches the normalized strings that `from_json` produces for JSON numbers.
_NORMALIZED_NUMBER_PATTERN = r'^(?:0|-?\d+\.\d+(?:E-?\d+)?|"-?Infinity")\z'


def build_event_columns(
    event_id: Column, payload: Column, send_time: datetime | None = None
) -> list[Column]:
    """Build the `key` and `value` columns for events sent at `send_time` (default: now; UTC if naive)."""
    send_time = send_time or datetime.now(timezone.utc)
    sent_at = (
        send_time.astimezone(timezone.utc) if send_time.tzinfo else send_time
    ).strftime("%Y-%m-%dT%H:%M:%SZ")
    envelope = F.struct(
        event_id.alias("event_id"),
        F.lit(sent_at).alias("timestamp"),
        payload.alias("payload"),
    )
    return [
        event_id.cast("string").alias("key"),
        F.to_json(envelope, {"ignoreNullFields": "false"}).alias("value"),
    ]


def decode_events(messages: DataFrame, cells: Sequence[str] = CORE_FIELDS) -> DataFrame:
    """Decode events without validation, adding `event_id`, `sent_at`, `payload_fields` and the raw `cells`."""
    envelope = F.from_json(
        "value", "event_id BIGINT, timestamp STRING, payload MAP<STRING, STRING>"
    )
    return with_column_computed_once(messages, "envelope", envelope).select(
        *messages.columns,
        "envelope.event_id",
        F.col("envelope.timestamp").alias("sent_at"),
        F.size("envelope.payload").cast("long").alias("payload_fields"),
        *[F.col("envelope.payload")[field].alias(field) for field in cells],
    )


def parse_trips(
    messages: DataFrame, extra_cells: Sequence[str] = (), thousands_separator: str = ""
) -> DataFrame:
    """Return messages containing a valid trip, with `event_id`, typed trip columns and any `extra_cells`."""
    raw_trips = _extract_payload_fields(messages, (*CORE_FIELDS, *extra_cells))
    return parse_valid_trips(raw_trips, thousands_separator).drop(
        "has_payload", "start_time"
    )


def validate_messages(messages: DataFrame, thousands_separator: str = "") -> DataFrame:
    """Return every message with either its `event_id` and typed trip columns or a `reject_reason`."""
    validated = validate_trips(
        _extract_payload_fields(messages, CORE_FIELDS), thousands_separator
    )
    return validated.withColumns(
        {
            "event_id": F.when(F.col("reject_reason").isNull(), F.col("event_id")),
            "reject_reason": F.when(
                F.col("has_payload"), F.col("reject_reason")
            ).otherwise(BAD_MESSAGE),
        }
    ).drop("has_payload", "start_time")


def _extract_payload_fields(messages: DataFrame, cells: tuple[str, ...]) -> DataFrame:
    """Add `has_payload`, `event_id` and payload fields as strings (null for missing, object or array values)."""
    for name, expr in _build_parsing_steps(cells):
        messages = messages.withColumn(name, expr)
    return messages.selectExpr(
        "* EXCEPT (plain, tagged, fields)", "inline(array(fields))"
    )


@cache
def _build_parsing_steps(cells: tuple[str, ...]) -> tuple[tuple[str, Column], ...]:
    """Build the ordered (column name, expression) pairs that parse a message.

    A fast path with a narrow schema handles nearly all messages, but it cannot distinguish the string
    "{x}" from an object and fails on an `event_id` of the wrong type. Only ambiguous or failed messages
    fall back to a second parse with type tags.
    """
    plain_fields = ", ".join(f"`{field}`: STRING" for field in cells)
    tagged_fields = ", ".join(f"`:{field}`: STRING" for field in cells)
    fast_parse = parse_strict_json(
        F.col("value"), f"event_id: BIGINT, payload: STRUCT<{plain_fields}>"
    )
    fallback_parse = parse_strict_json(
        tag_scalars(F.col("value")),
        f"`:event_id`: STRING, `:payload`: STRUCT<{tagged_fields}>",
    )

    plain, tagged = F.col("plain"), F.col("tagged")
    needs_fallback = reduce(
        or_,
        [_may_be_non_string(field, plain["payload"][field]) for field in cells],
        plain.isNull(),
    )
    from_plain = F.struct(
        plain["payload"].isNotNull().alias("has_payload"),
        plain["event_id"].alias("event_id"),
        *[plain["payload"][field].alias(field) for field in cells],
    )
    from_tagged = F.struct(
        tagged[":payload"].isNotNull().alias("has_payload"),
        decode_tagged_integer(tagged[":event_id"]).alias("event_id"),
        *[
            decode_tagged_text(tagged[":payload"][f":{field}"]).alias(field)
            for field in cells
        ],
    )
    return (
        ("plain", fast_parse),
        ("plain", get_valid_object(plain)),
        ("tagged", F.when(needs_fallback, fallback_parse)),
        ("tagged", get_valid_object(tagged)),
        ("fields", F.when(tagged.isNull(), from_plain).otherwise(from_tagged)),
    )


def _may_be_non_string(field: str, text: Column) -> Column:
    may_be_nested = text.startswith("{") | text.startswith("[")
    if field in ("tripduration", "start_time"):
        # Number normalization is harmless here: durations are parsed as numbers and start times are never numeric.
        return may_be_nested
    # Numbers sort before letters, so the comparison skips the regex for most names.
    return may_be_nested | ((text < "A") & text.rlike(_NORMALIZED_NUMBER_PATTERN))
