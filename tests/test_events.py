"""Tests for trip event parsing. All messages are synthetic, and most are deliberately malformed."""

import json
import random
from spokeline.analytics.events import validate_messages, parse_trips
from tests.helpers import event, create_df

START_TIME = "2019-10-01 08:00:00"
VALID_EVENT = event(START_TIME)


def make_messages_df(spark, values):
    return create_df(
        spark,
        [(value, "2024-01-01") for value in values],
        "value STRING, appended_at TIMESTAMP",
    )


def collect_validation_results(spark, values, column):
    return dict(
        validate_messages(make_messages_df(spark, values))
        .select("value", column)
        .collect()
    )


def make_event_with_origin(origin_json):
    return VALID_EVENT.replace('"A"', origin_json)


def test_malformed_messages_are_rejected(spark):
    values = [
        None,
        "",
        " ",
        "ping",
        "7",
        "null",
        VALID_EVENT[:-1],
        VALID_EVENT.replace('"', "'"),
        f"[{VALID_EVENT}]",
        "{}",
    ]
    values += [
        "x" + VALID_EVENT,
        '],"objects":[' + VALID_EVENT,
        "\ufeff" + VALID_EVENT,
        "{}" + VALID_EVENT,
        VALID_EVENT[:-1] + ",}",
    ]
    values += [
        make_event_with_origin(text)
        for text in ("NaN", "01", "+1", '"\\q"', '"a\tb"', "{1: 2}")
    ]
    values += [
        json.dumps({"payload": payload})
        for payload in (None, "", VALID_EVENT, [], [{}], 1)
    ]
    assert collect_validation_results(spark, values, "reject_reason") == dict.fromkeys(
        values, "bad_message"
    )


def test_trailing_content_after_json_object_is_ignored(spark):
    suffixes = [
        "x",
        "]}",
        '"',
        event(START_TIME, "Z"),
        '],"x":[1',
        '],"complete":true} junk',
    ]
    expected = {
        event(START_TIME, origin) + suffix: origin
        for suffix in suffixes
        for origin in ("A", "{x}")
    }
    assert collect_validation_results(spark, expected, "from_station_name") == expected


def test_first_matching_reject_reason_is_reported(spark):
    blank_field_events = [
        event(START_TIME, origin)
        for origin in (None, "", "\t", "\u2003", {}, {"a": "B"}, ["A"])
    ]
    blank_field_events += [
        event(None),
        event("nonsense", ""),
        '{"payload": {}}',
        VALID_EVENT.replace("start_time", "START_TIME"),
    ]
    expected = dict.fromkeys(blank_field_events, "blank_field") | {
        VALID_EVENT: None,
        f" \n{VALID_EVENT}\n": None,
    }
    expected |= {
        event(start): "bad_start_time"
        for start in ("2019-10-01", "2019-02-30 00:00:00", 20191001, True)
    }
    assert collect_validation_results(spark, expected, "reject_reason") == expected


def test_json_scalars_keep_their_original_text(spark):
    names = {
        '" A "': " A ",
        '"{x}"': "{x}",
        '"[1]"': "[1]",
        '"\\u00c9\\"\\\\"': 'É"\\',
        '"{:a:"': "{:a:",
    }
    names |= {
        text: text for text in ("12", "12.50", "1e3", "-0", "1E999", "true", "false")
    }
    expected = {make_event_with_origin(text): name for text, name in names.items()}
    expected[
        make_event_with_origin('{"b": 1, "b": 2}, "from_station_name": "last"')
    ] = "last"
    assert collect_validation_results(spark, expected, "from_station_name") == expected


def test_invalid_duration_defaults_to_zero(spark):
    cases = [
        (90, 90.0),
        (1.5, 1.5),
        ("1,234.0", 0.0),
        (None, 0.0),
        (True, 0.0),
        ([5], 0.0),
    ]
    expected = {event(START_TIME, duration=raw): parsed for raw, parsed in cases}
    assert collect_validation_results(spark, expected, "tripduration") == expected


def test_event_id_is_a_64_bit_integer_or_null(spark):
    cases = [
        (7, 7),
        (-(2**63), -(2**63)),
        (2**63, None),
        ("7", None),
        (7.0, None),
        ([7], None),
        (None, None),
        ("", None),
    ]
    expected = {
        event(START_TIME, origin, event_id=raw): parsed
        for raw, parsed in cases
        for origin in ("A", "{x}")
    }
    assert (
        dict(
            parse_trips(make_messages_df(spark, expected))
            .select("value", "event_id")
            .collect()
        )
        == expected
    )


def generate_mutated_messages(count):
    """Yield messages with up to two characters randomly inserted, replaced or deleted."""
    rng = random.Random(3)
    original = event(
        START_TIME,
        "A\\é",
        "{B}",
        12.5,
        tags=["x", ":", {"k": "v"}, 10],
        flag=True,
        nothing=None,
    )
    for _ in range(count):
        text = original
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice(["", *'"\\{}[]:,01e.- x\n'])
                + text[position + rng.randint(0, 1) :]
            )
        yield text


def parse_payload_in_python(text):
    try:
        payload = (
            json.JSONDecoder().raw_decode(text.lstrip(" \t\r\n"))[0].get("payload")
        )
    except (ValueError, AttributeError):
        return None
    return payload if isinstance(payload, dict) else None


def test_json_validation_matches_python_parser(spark):
    values = set(generate_mutated_messages(3000))
    rejected = {
        value
        for value, reason in collect_validation_results(
            spark, values, "reject_reason"
        ).items()
        if reason == "bad_message"
    }
    assert rejected == {
        value for value in values if parse_payload_in_python(value) is None
    }
