"""Small synthetic test tables covering ties, nulls, boundary timestamps and skewed keys."""

import csv
import io
import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from staylens import schema

START = datetime(2025, 6, 12, 22, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)

UNICODE_CITIES = ["\u00c9vry", "E\u0301vry", "Ｚ", "🌊"]
CITIES = [
    "Rome",
    "Rome",
    "Rome",
    "rome",
    " Rome ",
    "Oslo",
    "Oslo",
    "",
    " ",
    'A "B", C',
    *UNICODE_CITIES,
    None,
]
TYPES = [
    *schema.EVENT_TYPES,
    *[schema.SEARCH, schema.HOTEL_VIEW, schema.BOOKING] * 3,
    "Search",
    "booking ",
    "",
    None,
]
DATES = [
    *(f"2025-07-{day:02}" for day in (1, 1, 2, 3, 4, 4, 9, 20)),
    "2025-06-13",
    "2028-02-29",
    "2025-07-01T12:00:00",
    "2025-07-03 23:30:00.5-02:00",
    "2025-07-02T00:30:00+05:30",
    "2025-02-30",
    "2025-07",
    " 2025-07-01",
    "",
    None,
]
NUMBERS = [
    "1",
    "2",
    "80",
    "80",
    "99.5",
    "100.25",
    "0",
    "-3",
    "1234567890",
    "1e3",
    "12,50",
    " 4",
    "two",
    "",
    None,
]
EDGE_CASE_TIMES = [
    datetime(2025, 6, 13, tzinfo=UTC),
    datetime(2025, 6, 13, 23, 59, 59, tzinfo=UTC),
    datetime(2025, 6, 13, 23, 59, 59, 500_000, tzinfo=UTC),
    datetime(2025, 3, 9, 2, 30, tzinfo=UTC),
    datetime(1970, 1, 1, tzinfo=UTC),
    datetime(1969, 12, 31, 23, 40, tzinfo=UTC),
    datetime(1955, 11, 5, 6, tzinfo=UTC),
    None,
    None,
]


def write(folder: Path, rows: int, seed: int = 0) -> str:
    """Write all five tables with about ``rows`` rows each, and return the folder."""
    rng = random.Random(seed)
    record_ids = rng.sample(range(-rows, 9 * rows), rows)
    tables = {
        "raw_events": (
            schema.RAW_EVENTS_SCHEMA,
            [
                {**event, "record_id": record_id, "batch_id": rng.randrange(-2, 9)}
                for record_id, event in zip(record_ids, _generate_events(rng, rows))
            ],
        ),
        "topic_messages": (schema.MESSAGES_SCHEMA, _generate_messages(rng, rows)),
        "csv_lines": (
            schema.LINES_SCHEMA,
            _make_line_records(
                [
                    _generate_csv_line(rng, event)
                    for event in _generate_events(rng, rows)
                ]
            ),
        ),
        "jsonl_lines": (
            schema.LINES_SCHEMA,
            _make_line_records(
                [
                    _generate_json_line(rng, event)
                    for event in _generate_events(rng, rows)
                ]
            ),
        ),
        "city_stats_log": (
            schema.CITY_STATS_VERSIONS_SCHEMA,
            _generate_stats_log(rng, rows),
        ),
    }
    for name, (table_schema, records) in tables.items():
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(table_schema)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def _generate_events(rng: random.Random, count: int) -> list[dict]:
    def generate_skewed_key(prefix: str, max_id: int) -> str | None:
        """Return a random key, choosing the same hot key about a third of the time."""
        return rng.choices(
            [f"{prefix}0", f"{prefix}{rng.randrange(max_id + 1)}", "", None],
            [33, 60, 2, 5],
        )[0]

    events = []
    while len(events) < count:
        event_time = START + timedelta(
            days=rng.choice([0, 0, 0, 1, 4, 5]), minutes=10 * rng.randrange(24)
        )
        event_time += rng.choice([0, 0, 0, 1, -1]) * MICROSECOND
        event = {
            "user_id": generate_skewed_key("user", count // 30),
            "session_id": generate_skewed_key("session", count // 12),
            "timestamp": (
                rng.choice(EDGE_CASE_TIMES) if rng.random() < 0.1 else event_time
            ),
            "event_type": rng.choice(TYPES),
            "booking_id": generate_skewed_key("booking", count // 2),
            "check_in_date": rng.choice(DATES),
            "check_out_date": rng.choice(DATES),
            "hotel_id": generate_skewed_key("hotel", 25),
            "item_id": generate_skewed_key("item", 4),
            "location": rng.choice(CITIES),
            "num_guests": rng.choice(NUMBERS),
            "page_url": rng.choice(
                ["/", "/a?x=1?y", "/a", "?q", "", ' /b, "c"\\ ', "#top", None]
            ),
            "payment_method": rng.choice(["card", "cash", "", None]),
            "price": rng.choice(NUMBERS),
            "room_type": rng.choice(["Twin", 'Loft "Sky"', "", None]),
            "total_price": rng.choice([100.0, 0.125, -20.5, 0.0, 12345678.9, None]),
        }
        events += [event] * rng.choice([1] * 9 + [3])
    return events[:count]


def _to_producer_format(rng: random.Random, event: dict) -> dict:
    """Format an event as a producer would, with long event type names and mixed timestamp and price formats."""
    producer_event = dict(event)
    if rng.random() < 0.8:
        long_names = {short: long for long, short in schema.SHORT_EVENT_TYPES.items()}
        producer_event["event_type"] = long_names.get(
            event["event_type"], event["event_type"]
        )
    if event_time := event["timestamp"]:
        naive_time = event_time.replace(tzinfo=None)
        variants = [
            naive_time.isoformat(),
            str(naive_time),
            f"{naive_time.isoformat()}Z",
            f"{naive_time + timedelta(hours=2)}+02:00",
            "soon",
        ]
        producer_event["timestamp"] = rng.choices(variants, [10, 2, 2, 2, 1])[0]
    if rng.random() < 0.5:
        producer_event["total_price"] = rng.choice(NUMBERS)
    return producer_event


def _generate_messages(rng: random.Random, count: int) -> list[dict]:
    messages = []
    for offset, event in enumerate(_generate_events(rng, count)):
        unknown_keys = {"Location": "x", "app": {"a": [1]}, "tags": [], "member": True}
        extra_fields = rng.choice([{}, {}, {"num_guests": 2}, unknown_keys])
        valid_payload = json.dumps(
            _to_producer_format(rng, event) | extra_fields,
            ensure_ascii=rng.random() < 0.5,
        ).encode()
        malformed_payloads = [
            None,
            b"",
            b" ",
            b"17",
            b"null",
            b"ping",
            b"\xff\xfe",
            valid_payload[:40],
            b"[" + valid_payload + b"]",
            valid_payload + b" x",
        ]
        delay = timedelta(minutes=rng.choice([-10, 0, 0, 30, 31, 3000, 9000]))
        arrival_time = max(event["timestamp"] or START, START) + delay
        payload = (
            rng.choice(malformed_payloads) if rng.random() < 0.1 else valid_payload
        )
        messages.append(
            dict(
                zip(
                    schema.MESSAGES_SCHEMA.names,
                    (offset % 3, offset, arrival_time, payload),
                )
            )
        )
    return messages


def _generate_csv_line(rng: random.Random, event: dict) -> str:
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    csv.writer(buffer, lineterminator="", quoting=quoting).writerow(
        _to_producer_format(rng, event).values()
    )
    valid_line = buffer.getvalue()
    header = ",".join(schema.EVENT_FIELDS)
    malformed_lines = [
        "",
        "log rotated",
        valid_line[:25],
        valid_line + ",extra",
        "," * 15 + '"open',
        "," * 15,
        header,
    ]
    return rng.choice(malformed_lines) if rng.random() < 0.1 else valid_line


def _generate_json_line(rng: random.Random, event: dict) -> str:
    producer_event = _to_producer_format(rng, event)
    details = {
        name: producer_event[name]
        for name in schema.DETAIL_FIELDS
        if rng.random() < 0.5
    }
    conflicting_keys = {"Price": "x", "user_id": "inner", 'odd, "`key`"': "a\r\nb\rc"}
    details |= rng.choice([{}, {}, {"a.b": None, "é": 4}, conflicting_keys])
    record = {name: producer_event[name] for name in schema.BASE_FIELDS}
    variants = [{"event_details": value} for value in (details, None, "{}", [1], {})]
    record |= rng.choices([*variants, {}], [20] + [1] * 5)[0]
    valid_line = json.dumps(record, ensure_ascii=rng.random() < 0.5)
    return (
        rng.choice(["", "log rotated", valid_line[:25], "[]", "{}", valid_line * 2])
        if rng.random() < 0.1
        else valid_line
    )


def _make_line_records(lines: list[str]) -> list[dict]:
    return [
        dict(zip(schema.LINES_SCHEMA.names, (7 * index, f"file{index % 2}", line)))
        for index, line in enumerate(lines)
    ]


def _generate_stats_log(rng: random.Random, count: int) -> list[dict]:
    first_window = datetime(2025, 6, 12, 21, 50, tzinfo=UTC)
    keys = [
        (
            first_window + timedelta(minutes=50 * rng.randrange(12)),
            rng.choice(CITIES) or "",
            rng.randrange(9),
        )
        for _ in range(count // 4)
    ]
    volumes = {
        key: (rng.randrange(4), rng.randrange(3), rng.choice([0.0, 10.5, -3.25]))
        for key in keys
    }
    return [
        dict(
            zip(
                schema.CITY_STATS_VERSIONS_SCHEMA.names,
                (*key[:2], *volumes[key], key[2]),
            )
        )
        for key in keys
    ]
