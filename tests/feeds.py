"""Test data builders. All RSVPs, names and malformed messages are synthetic."""

import json
import random
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
START_MS = 1_704_067_200_000
START_BUCKET = START_MS // HOUR_MS

_INT, _TEXT = pa.int64(), pa.string()

SCHEMAS = {
    "rsvps": pa.schema(
        {
            **dict.fromkeys(
                ["delivery_id", "arrival_ms", "rsvp_id", "mtime", "guests"], _INT
            ),
            **dict.fromkeys(["member_id", "event_time", "group_id"], _INT),
            **dict.fromkeys(
                ["response", "event_id", "event_name", "group_city", "group_country"],
                _TEXT,
            ),
            **dict.fromkeys(["group_lat", "group_lon"], pa.float64()),
            "group_topics": pa.list_(pa.struct({"urlkey": _TEXT, "topic_name": _TEXT})),
        }
    ),
    "rsvp_messages": pa.schema(
        {
            "channel": _TEXT,
            **dict.fromkeys(["shard", "msg_offset", "arrival_ms"], _INT),
            **dict.fromkeys(["msg_key", "msg_value"], pa.binary()),
        }
    ),
    "feed_lines": pa.schema(
        {
            "line_id": _INT,
            "file_name": _TEXT,
            "relay": _TEXT,
            "arrival_ms": _INT,
            "line_text": _TEXT,
        }
    ),
    "saved_states": pa.schema(
        {
            "topic": _TEXT,
            **dict.fromkeys(["run_id", "last_seen_ms"], _INT),
            "counts": pa.list_(pa.struct({"bucket": _INT, "attendance": _INT})),
        }
    ),
    "job_arguments": pa.schema(
        {
            "request_id": _INT,
            **dict.fromkeys(["channels", "top_n", "last_days", "decay"], _TEXT),
        }
    ),
}

_id_counter = count(1)


def at(minutes: float) -> int:
    return START_MS + int(minutes * MINUTE_MS)


def make_delivery(rsvp_id, minute, topics=(), event="event", **overrides) -> dict:
    """Build a delivery that defaults to a "yes" response with no guests and no arrival lag."""
    return {
        "delivery_id": next(_id_counter),
        "arrival_ms": at(minute),
        "rsvp_id": rsvp_id,
        "mtime": at(minute),
        "response": "yes",
        "guests": 0,
        "event_name": event,
        "group_topics": [{"urlkey": None, "topic_name": name} for name in topics],
        **overrides,
    }


SAMPLE_DELIVERIES = [
    make_delivery(1, 0, ["A", "B"], "E1", guests=2),
    make_delivery(1, 3, ["A", "B"], "E1", guests=2, mtime=at(0)),
    make_delivery(2, 5, ["A"], "E1", guests=9, response="no"),
    make_delivery(3, 65, [" A ", "C"], "E2", guests=1, response=" YES "),
    make_delivery(4, 125, ["B", "A"], "E2"),
    make_delivery(5, 128, [], "E3", guests=3),
]


def message(row: dict) -> str:
    fields = {name: row[name] for name in ("response", "rsvp_id", "mtime", "guests")}
    group = {"group_topics": row["group_topics"], "group_city": row.get("group_city")}
    member = {"member_id": row.get("member_id")}
    return json.dumps(
        {
            **fields,
            "member": member,
            "group": group,
            "event": {"event_name": row["event_name"]},
        }
    )


def make_record(
    arrival_ms: int, value: str | bytes | None, channel: str = "live", **overrides
) -> dict:
    payload = value.encode() if isinstance(value, str) else value
    position = {
        "channel": channel,
        "shard": 0,
        "msg_offset": next(_id_counter),
        "arrival_ms": arrival_ms,
    }
    return {**position, "msg_key": None, "msg_value": payload, **overrides}


def make_line(arrival_ms: int, text: str) -> dict:
    return {
        "line_id": next(_id_counter),
        "file_name": "a.jsonl",
        "relay": "a",
        "arrival_ms": arrival_ms,
        "line_text": text,
    }


def deliveries_to_records(deliveries: list[dict]) -> list[dict]:
    return [make_record(row["arrival_ms"], message(row)) for row in deliveries]


def to_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, SCHEMAS[name])


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every table to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(data_dir: str, name: str = "rsvps") -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


_EDGE_CASE_NAMES = [
    "",
    " ",
    "Chess",
    " Chess\t",
    "chess",
    "Chess\xa0",
    "Café",
    "Café",
    'say "hi"\n\\',
    "🎲",
    "ｚ",
]
_ARRIVAL_GAPS_MS = [
    0,
    0,
    0,
    1,
    MINUTE_MS - 1,
    MINUTE_MS,
    MINUTE_MS,
    5 * MINUTE_MS,
    10 * MINUTE_MS,
    10 * MINUTE_MS + 1,
]
_LONG_ARRIVAL_GAPS_MS = [HOUR_MS, 70 * MINUTE_MS, 70 * MINUTE_MS + 1]
_LAGS_MS = [0] * 8 + [
    HOUR_MS,
    23 * HOUR_MS,
    24 * HOUR_MS,
    25 * HOUR_MS,
    200 * HOUR_MS,
    -2 * HOUR_MS,
]
_COORDINATES = [
    (47.2, 8.4),
    (47.0, 9.0),
    (-16.5, 179.7),
    (-16.5, -180.0),
    (89.6, 10.0),
    (91.0, 0.0),
    (None, 3.0),
]


def make_edge_case_deliveries(rng: random.Random, size: int = 600) -> list[dict]:
    """Generate deliveries covering edge cases: ties, boundary values, nulls, duplicates and unusual names."""

    def maybe_null(value):
        return None if rng.random() < 0.06 else value

    def make_name():
        return (
            rng.choice(_EDGE_CASE_NAMES)
            if rng.random() < 0.3
            else f"topic {int(rng.paretovariate(0.6)) % 40}"
        )

    def make_topic():
        urlkey = rng.choice([None, "", f" key-{rng.randrange(9000)}"])
        return maybe_null({"urlkey": urlkey, "topic_name": maybe_null(make_name())})

    rows, now = [], START_MS
    for index, delivery_id in enumerate(rng.sample(range(-size, size), size)):
        now += rng.choice(
            _LONG_ARRIVAL_GAPS_MS
            if rng.random() < 0.04 and index < size - 60
            else _ARRIVAL_GAPS_MS
        )
        lat, lon = rng.choice(_COORDINATES)
        row = {
            "rsvp_id": rng.choice([index, index, index, index - 1, 0, 7]),
            "mtime": rng.choice(
                [now - rng.choice(_LAGS_MS)] * 8
                + [0, -HOUR_MS - 1, START_MS + 2 * HOUR_MS]
            ),
            "guests": rng.choice([0, 0, 0, 1, 2, 48, -1, -4]),
            "member_id": rng.randrange(30),
            "event_time": now + rng.randrange(-5, 200) * HOUR_MS,
            "group_id": rng.randrange(150),
            "response": rng.choice(["yes"] * 8 + [" YeS\n", "no", "yes\xa0", ""]),
            "event_id": f"e{rng.randrange(40)}",
            "event_name": make_name(),
            "group_city": rng.choice(["Oldham", " Oldham", "oldham", "Newham"]),
            "group_country": rng.choice(["xa", "xb"]),
            "group_topics": [make_topic() for _ in range(rng.randrange(5))],
        }
        row = {field: maybe_null(value) for field, value in row.items()}
        if rows and rng.random() < 0.2:
            row = {
                **rng.choice(rows[-4:]),
                **rng.choice([{}, {}, {"guests": 5}, {"response": "no", "mtime": now}]),
            }
        rows.append(
            {
                **row,
                "delivery_id": delivery_id,
                "arrival_ms": now,
                "group_lat": lat,
                "group_lon": lon,
            }
        )
    rng.shuffle(rows)
    return rows


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def make_payload(row):
        valid_json = message(row)
        # Intentionally malformed payloads.
        malformed = [
            valid_json[:40],
            f"[{valid_json}]",
            "",
            "{}",
            message({**row, "guests": "many"}),
        ]
        coerced = [message({**row, "guests": "2"}), message({**row, "guests": 1.5})]
        return rng.choice(malformed + coerced) if rng.random() < 0.1 else valid_json

    def make_hourly_count():
        entry = {
            "bucket": START_BUCKET - rng.choice([-2, 0, 1, 2, 24, 25, 48, 400]),
            "attendance": rng.randint(-3, 60),
        }
        return rng.choice(
            [entry] * 9
            + [None, {**entry, "bucket": None}, {**entry, "attendance": None}]
        )

    records = [
        make_record(
            row["arrival_ms"],
            rng.choice(
                [make_payload(row)] * 50 + [None, '{"response":"é'.encode()[:-1]]
            ),
            rng.choice(["live", "live", "live", "mirror", "staging", "Live"]),
            shard=rng.randrange(2),
            msg_offset=3 * offset + rng.randrange(3),
        )
        for offset, row in enumerate(make_edge_case_deliveries(rng), -100)
    ]
    lines = [
        {
            "line_id": line_id,
            "relay": (relay := rng.choice("aab")),
            "file_name": f"{relay}-{row['arrival_ms'] // (24 * HOUR_MS)}.jsonl",
            "arrival_ms": row["arrival_ms"],
            "line_text": make_payload(row),
        }
        for line_id, row in enumerate(make_edge_case_deliveries(rng))
    ]
    states = [
        {
            "topic": topic,
            "run_id": run_id,
            "last_seen_ms": (
                rng.choice([None, at(0), at(-70), at(-70) - 1]) if run_id < 3 else None
            ),
            "counts": rng.choice(
                [None] + 9 * [[make_hourly_count() for _ in range(rng.randrange(9))]]
            ),
        }
        for run_id in (1, 2, 3)
        for topic in [
            *_EDGE_CASE_NAMES,
            *(f"topic {i}" for i in range(30 // run_id**2)),
        ]
    ]
    raw_arguments = [
        ("live,mirror", "20", "1", "1"),
        ("mirror,live,live,gone", "+3", "07", ".5"),
        ("live, mirror", " 5", "1.5", "fast"),
        ("staging,Live", "5000", "0", "-1"),
        ("live", "2147483648", "2147483647", "1e999"),
        ("live", "4\n", None, "NaN"),
        ("live", "0", "1", "1"),
        ("live", "-1", "1", "1"),
        ("live", "1", "-1", "1"),
        ("", "1", "1", "1"),
        (None, "1", "1", "1"),
    ]
    requests = [
        dict(zip(SCHEMAS["job_arguments"].names, (request_id, *row)))
        for request_id, row in enumerate(raw_arguments)
    ]
    return {
        "rsvps": make_edge_case_deliveries(rng),
        "rsvp_messages": records,
        "feed_lines": lines,
        "saved_states": states,
        "job_arguments": requests,
    }
