"""Generate a small synthetic test dataset with ties, boundary values and malformed records."""

import csv
import io
import json
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from spokeline.sources.dataset import TRIP_CELLS
from spokeline.sources.text_lines import LINES_PER_BLOCK

_TEXT, _NUMBER = pa.string(), pa.int64()
_CUSTOMER_SCHEMA = {
    "customer_id": _NUMBER,
    "first_name": _TEXT,
    "last_name": _TEXT,
    "email": _TEXT,
}
_LINE_SCHEMA = {"file_name": _TEXT, "line_no": _NUMBER, "line": _TEXT}
_MESSAGE_SCHEMA = {
    "topic": _TEXT,
    "partition_no": _NUMBER,
    "log_offset": _NUMBER,
    "appended_at": pa.timestamp("us"),
    "key": _TEXT,
    "value": _TEXT,
}
SCHEMAS = {
    "trip_rows": {
        "file_name": _TEXT,
        "line_no": _NUMBER,
        **dict.fromkeys(TRIP_CELLS, _TEXT),
    },
    "trip_csv_lines": _LINE_SCHEMA,
    "trip_csv_multi_lines": _LINE_SCHEMA,
    "trip_messages": _MESSAGE_SCHEMA,
    "trip_clock_messages": _MESSAGE_SCHEMA,
    "customer_rows": _CUSTOMER_SCHEMA,
    "customer_updates": {"update_id": _NUMBER, **_CUSTOMER_SCHEMA},
}

# The last two names sort in opposite orders by code point and by UTF-16 code unit.
STATIONS = (
    ["Hub"] * 8
    + ["Pier"] * 4
    + [" hub ", "HUB\u00a0", 'Gate, "North"', "Café", "Cafe\u0301", "\u00a0"]
)
STATIONS += ["NULL", "{x}", "[1]", "12.50", "a\\b", "\U0001f6b2", "\uff21"]
BLANKS = [None, "", " ", "\t", "\u2003"]
DURATIONS = [
    "1,234.0",
    "",
    None,
    "NaN",
    "Infinity",
    "1e3",
    "1e999",
    " 12 ",
    "-5",
    "0",
    "7d",
    ".5",
    "9000.0",
    "0.125",
]
INVALID_TIMESTAMPS = [
    "2025-02-30 08:00:00",
    "2025-11-03",
    "2025-11-03 24:00:00",
    "2025-11-03T08:00:00Z",
    " 2025-11-03 08:00",
]


def write_tables(output_dir, **rows):
    """Write all input tables as Parquet and return the directory path. Omitted tables are written empty."""
    for table_name, schema in SCHEMAS.items():
        records = [
            dict(zip(schema, row, strict=True)) for row in rows.get(table_name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(schema)),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)


def generate_tables(seed=7):
    rng = random.Random(seed)
    return {
        "trip_rows": _generate_archive(rng),
        "trip_csv_lines": _generate_csv_lines(rng),
        "trip_messages": _messages(rng),
        "customer_rows": [_generate_customer(rng) for _ in range(40)],
        "customer_updates": [
            (update_id, *_generate_customer(rng))
            for update_id in rng.sample(range(100), 12)
        ],
    }


def _generate_trip(rng, start):
    """Generate a trip's fields. Start and end times fall on half-hour boundaries to produce many ties."""

    def maybe_replace(value, alternatives):
        return rng.choice(alternatives) if rng.random() < 0.08 else value

    def format_timestamp(timestamp):
        variants = [
            f"{timestamp:%Y-%m-%dT%H:%M}",
            f"{timestamp:%Y-%m-%dt%H:%M:%S}.",
            f"{timestamp:%Y-%m-%d} 23:59:59.999999999",
        ]
        return maybe_replace(
            maybe_replace(str(timestamp), variants), INVALID_TIMESTAMPS + BLANKS
        )

    end = start + timedelta(minutes=30 * rng.choice([-1, 0, 1, 1, 1, 2, 3, 48, 200]))
    values = [
        maybe_replace(str(rng.randrange(150)), BLANKS),
        format_timestamp(start),
        format_timestamp(end),
        maybe_replace(rng.choice("1112345"), BLANKS),
        (
            rng.choice(DURATIONS)
            if rng.random() < 0.3
            else f"{rng.randrange(1, 12) * 50}.0"
        ),
        maybe_replace(rng.choice("123"), BLANKS),
        maybe_replace(rng.choice(STATIONS), BLANKS),
        maybe_replace(rng.choice("123"), BLANKS),
        maybe_replace(rng.choice(STATIONS), BLANKS),
        maybe_replace(rng.choice(["member", "visitor"]), ["Member", *BLANKS]),
        "1990",
        maybe_replace(None, ['say "hi", then\\']),
    ]
    return dict(zip(TRIP_CELLS, values, strict=True))


def _start(rng, first_day, day_offsets):
    return first_day + timedelta(
        days=rng.choice(day_offsets),
        minutes=30 * rng.choice([0, 0, 1, 2, 4, 16, 17, 46, 47]),
    )


def _generate_archive(rng):
    start_times = [
        _start(rng, datetime(2025, 8, 29), [0, 1, 2, 3, 7, 8, 17, 18, 19, 20, 26])
        for _ in range(600)
    ]
    start_times += [
        datetime(1969, 12, 31, 23, 59, 59),
        datetime(1582, 10, 10),
        datetime(2099, 1, 1),
    ] * 2
    return [
        (rng.choice("abB") + ".csv", 3 * i, *_generate_trip(rng, start).values())
        for i, start in enumerate(start_times)
    ]


def _generate_csv_lines(rng):
    def to_csv_line(values, quoting=csv.QUOTE_MINIMAL):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(values)
        return buffer.getvalue()

    def generate_file(columns, num_records, quoting=csv.QUOTE_MINIMAL):
        lines = [to_csv_line(columns, quoting)]
        for _ in range(num_records):
            trip = _generate_trip(
                rng, _start(rng, datetime(2025, 9, 16), [0, 1, 20, 21, 22])
            )
            values = [trip.get(name, "other") for name in columns]
            edge_case_lines = [
                "",
                " ",
                lines[0],
                lines[-1],
                to_csv_line(values[:3]),
                to_csv_line([*values, "surplus", ""]),
            ]
            lines.append(
                rng.choice(edge_case_lines)
                if rng.random() < 0.15
                else to_csv_line(values, quoting)
            )
        return lines

    reordered_columns = [
        "to_station_name",
        "note",
        "start_time",
        "",
        "from_station_name",
        "note",
        "trip_id",
    ]
    files = {
        "plain.csv": generate_file(TRIP_CELLS, 180),
        "Quoted 100%.csv": ["", "", *generate_file(TRIP_CELLS, 40, csv.QUOTE_ALL)],
        "\U0001f6b2.csv": generate_file(reordered_columns, 40),
        "\uff21.csv": generate_file(["start_time", "START_TIME"], 5),
        "header_only.csv": generate_file(TRIP_CELLS, 0),
        "_empty.csv": ["", ""],
    }
    # Large gaps between line numbers spread even a small file over many blocks.
    step = LINES_PER_BLOCK // 3 + 1
    rows = [
        (name, 1 + step * (i + 1), line)
        for name, lines in files.items()
        for i, line in enumerate(lines)
    ]
    return rng.sample(rows, len(rows))


def _messages(rng):
    def generate_value(event_id, trip):
        envelope = {
            "event_id": event_id,
            "timestamp": "2025-11-01T00:00:00Z",
            "payload": trip,
        }
        event_json = json.dumps(envelope)
        if rng.random() > 0.2:
            return event_json
        overrides = [{"event_id": variant} for variant in (None, "7", 7.5, 2**70)]
        overrides += [{"payload": variant} for variant in (None, [], "x", {})]
        overrides += [
            {"payload": trip | {"to_station_name": variant}}
            for variant in (12, False, {"a": 1}, ["Hub"])
        ]
        overrides += [
            {"payload": trip | {"tripduration": variant, "Extra é": variant}}
            for variant in (300, 2.5, True, [1])
        ]
        malformed_values = [
            None,
            "",
            event_json[:-1],
            event_json + "}",
            event_json.replace('"', "'"),
            f"[{event_json}]",
        ]
        return rng.choice(
            malformed_values
            + [json.dumps(envelope | override) for override in overrides]
        )

    messages = []
    for event_id in range(500):
        start = _start(
            rng, datetime(2025, 11, 7), [0, 1, 2, 3, 4, 5, 11, 12, 13, 14, 15, 18]
        )
        arrival_time = start + timedelta(
            hours=rng.choice([0] * 12 + [-1, 1, 6, 12, 30, 60, 200])
        )
        trip = _generate_trip(
            rng, datetime(1969, 12, 31, 23, 30) if event_id % 60 == 0 else start
        )
        key, value = rng.choice(
            [str(event_id)] * 20 + [None, "", "x", "007", "9" * 18]
        ), generate_value(event_id, trip)
        for attempt in range(rng.choice([0, 1, 1, 1, 1, 1, 2, 5])):
            messages.append(
                ("Topic1", arrival_time + timedelta(seconds=45 * attempt), key, value)
            )
        for _ in range(rng.choice([0, 1, 1, 1, 1, 2])):
            delay = timedelta(
                seconds=rng.choice([0, 0, 1, 60, -60, 60.000001, -60.000001, 500])
            )
            messages.append(
                (
                    "Topic2",
                    arrival_time + delay,
                    key,
                    value if rng.random() < 0.95 else generate_value(event_id, trip),
                )
            )
    rng.shuffle(messages)
    return [
        (topic, i % 3, i // 3, appended_at, key, value)
        for i, (topic, appended_at, key, value) in enumerate(messages)
    ]


def _generate_customer(rng):
    names = [None, "", " Zoë ", "O'Neil", "two\nlines"]
    return (
        rng.choice([None, *range(20)]),
        rng.choice(names),
        rng.choice(names),
        rng.choice([None, "a@example.com"]),
    )
