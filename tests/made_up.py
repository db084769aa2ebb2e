"""Small synthetic test tables with ties, duplicates, gaps and malformed values."""

import json
import math
import random
import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from roadstead.sources.dataset import TABLES

_ARROW_TYPES = {
    "STRING": pa.string(),
    "DOUBLE": pa.float64(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}

PORTS = [
    ("PORT_A", 51.5, -0.1, 50.0, 53.0, 1),
    ("PORT_B", 40.7, -74.0, 39.0, 42.0, 2),
    ("PORT_C", 34.0, -118.2, 33.0, 35.0, 3),
    ("OVERLAPPING", 42.5, 179.9, 41.0, 43.0, 3),
    ("EQUAL_RANK", 42.5, 179.9, 42.5, 44.0, 3),
    ("HIDDEN", 51.6, -0.1, 51.0, 52.0, 9),
    ("NO_BAND", 10.0, 10.0, None, 11.0, 1),
    ("TROMSØ", 89.9, 0.0, 89.0, 91.0, 4),
]
NETWORK = (
    [port[0] for port in PORTS[:5]]
    + [f"T{number}" for number in range(14)]
    + ["port_a", ""]
)

# Latitude and longitude: in ports, on band boundaries, at sea, across the date line and out of range.
_POSITIONS = [
    *[(51.5, -0.1), (51.51, -0.11), (51.52, -0.12), (40.7, -74.0), (34.0, -118.2)] * 3,
    *[
        (50.0, 3.0),
        (53.0, 3.0),
        (42.0, 0.0),
        (42.3, -179.9),
        (42.5, 180.0),
        (42.5, -180.0),
    ],
    *[(10.0, 10.0), (0.0, 0.0), (89.9, 170.0), (91.0, 181.0)],
]
_INVALID_TIMESTAMPS = [
    None,
    "",
    "pending",
    "2024-13-04 08:00:00",
    "0000-00-00 00:00:00",
    "12:00:00",
]


def write_rows(path: Path, schema: str, rows: Sequence[Sequence]) -> None:
    """Write `rows` to a single Parquet file."""
    fields = [column.split() for column in schema.split(", ")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[sql_type]) for name, sql_type in fields]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        ),
        path,
    )


def land_file(directory: Path, table: str, rows: Sequence[Sequence]) -> None:
    """Atomically write `rows` to a new file in `directory`, using the schema of `table`."""
    filename = f"{uuid.uuid4().hex}.parquet"
    write_rows(directory / f".{filename}", TABLES[table], rows)
    (directory / f".{filename}").rename(directory / filename)


def write_dataset(directory: Path, tables: Mapping[str, Sequence[Sequence]]) -> str:
    """Write a dataset; tables missing from `tables` are written empty."""
    for name, schema in TABLES.items():
        write_rows(directory / f"{name}.parquet", schema, tables.get(name, []))
    return str(directory)


def _format_timestamp_randomly(rng: random.Random, timestamp: datetime) -> str | None:
    if rng.random() < 0.04:
        return rng.choice(_INVALID_TIMESTAMPS)
    with_offset = f"{(timestamp + timedelta(hours=2)).isoformat()}+02:00"
    return rng.choice(
        [
            *[str(timestamp)] * 4,
            f"{timestamp.isoformat()}Z",
            f" {timestamp} ",
            with_offset,
        ]
    )


def _maybe_null_or_nan(rng: random.Random, value: float) -> float | None:
    return rng.choice([None, math.nan]) if rng.random() < 0.03 else value


def _generate_pings(rng: random.Random) -> list[tuple]:
    gap_seconds = [
        0,
        0,
        0.25,
        0.5,
        1,
        600,
        600,
        1800,
        3600,
        6 * 3600,
        6 * 3600 + 0.5,
        50 * 3600,
    ]
    rows = []
    for vessel in [*["000000000"] * 4, "007", "7", " 7", "", "211", "212", "213", None]:
        event_time, position = datetime(2024, 3, 5, 22), rng.choice(_POSITIONS)
        for _ in range(50):
            event_time += timedelta(seconds=rng.choice(gap_seconds))
            position = rng.choice(_POSITIONS) if rng.random() < 0.25 else position
            speed = rng.choice([0.0, 0.0, 0.0, 0.0, 0.4, 0.99, 1.0, 12.0, 102.3, -0.1])
            measurements = [
                _maybe_null_or_nan(rng, value)
                for value in (position[1], position[0], speed)
            ]
            ingested_at = event_time + timedelta(hours=rng.choice([0, 0, 1, 200]))
            ping = (
                vessel,
                _format_timestamp_randomly(rng, event_time),
                *measurements,
                ingested_at,
            )
            rows += [ping] * rng.choice([1, 1, 2])
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    duplicate_ping = ("211", str(dst_gap_time), -0.1, 51.5, 0.0, dst_gap_time)
    return rows + [duplicate_ping] * 300


def _generate_weather_payloads(
    rng: random.Random, pings: Sequence[tuple]
) -> list[tuple]:
    edge_cases = [
        None,
        "",
        "[]",
        "<html>resting</html>",
        '{"wind":{"speed":3}',
        '{"wind":{"speed":3}} trailing',
        '{"wind":{}}',
        '{"wind":null,"message":""}',
        '{"Wind":{"speed":3},"message":"closed"}',
        '{"wind":7.5,"message":404}',
        '{"wind":{"speed":"7"}}',
        '{"wind":{"speed":null},"rain":null}',
        '{"wind":{"speed":-4},"rain":{"1h":null}}',
        '{"wind":{"speed":4},"rain":[1]}',
        '{\n "wind": {"speed": 3e1}\n}',
    ]
    rows = []
    for *_, ingested_at in rng.sample(pings, 300):
        wind = rng.randrange(15)
        rain = round(rng.random(), 2)
        valid_payload = json.dumps({"wind": {"speed": wind}, "rain": {"1h": rain}})
        payload = rng.choice(edge_cases) if rng.random() < 0.3 else valid_payload
        rows.append(
            (rng.choice([*NETWORK[:4], "PORT_A", "port_a"]), ingested_at, payload)
        )
    return rows + rows[:20]


def _generate_port_hours(rng: random.Random) -> list[tuple]:
    rows = []
    for port in NETWORK:
        hour = datetime(2023, 10, 18) + timedelta(hours=rng.randrange(400))
        num_rows = 300 if port == "PORT_A" else rng.choice([1, 2, 30, 60])
        for index in range(num_rows):
            hour += timedelta(hours=rng.choice([*[1] * 30, 2, 3, 24, 168, 169]))
            dwell = rng.choice([0.0, 0.5, *[round(rng.expovariate(1), 3)] * 4])
            is_missing = (
                100 < index < 250
                or (port, index) == ("T1", num_rows - 1)
                or index % 17 == 5
            )
            weather = (
                0.0 if port == "T2" else rng.choice([0.0, 1.0, round(rng.random(), 2)])
            )
            dwell = None if is_missing else 0.1 if port == "T3" else dwell
            rows.append((port, hour, dwell, rng.randint(1, 9), weather))
    return rows


def _routes(rng: random.Random) -> list[tuple]:
    random_routes = [
        (rng.choice(NETWORK[:6]), rng.choice(NETWORK[:8])) for _ in range(14)
    ]
    chain = list(zip(NETWORK[8:18], NETWORK[9:19]))
    edge_cases = [
        ("PORT_A", "PORT_A"),
        ("T1", "T2"),
        ("T4", "NOWHERE"),
        ("NOWHERE", "PORT_B"),
        ("", "T2"),
    ]
    return random_routes + random_routes[:3] + chain + edge_cases


def _generate_incidents(rng: random.Random, port_hours: Sequence[tuple]) -> list[tuple]:
    rows = []
    for port, hour, *_ in rng.sample(port_hours, 30):
        start = hour + timedelta(seconds=rng.choice([0, 0.5, -1800]))
        duration = rng.choice([None, -5, 0, 1, 3.5, 8, 8, 40])
        rows.append(
            (
                port,
                start,
                None if duration is None else start + timedelta(hours=duration),
            )
        )
    rows += [rows[0], ("NOWHERE", datetime(2023, 11, 1), None)]
    return [(incident_id, *row, "storm") for incident_id, row in enumerate(rows)]


def _generate_report_feed(rng: random.Random) -> list[tuple]:
    statuses = [
        *["STABLE", "ELEVATED", "CRITICAL"] * 4,
        None,
        "",
        "stable",
        "CRITICAL ",
        'a,"b"',
    ]
    rows = []
    for index in range(400):
        port = rng.choice([*NETWORK[:7], *["PORT_A"] * 4, None, ""])
        hour = datetime(2024, 1, 1) + timedelta(hours=19 * rng.randrange(25))
        max_risk = {"T0": 0.3, "PORT_C": 0.5}.get(port, 1.0)
        risk = (
            None
            if port == "T1"
            else _maybe_null_or_nan(rng, min(round(rng.random(), 2), max_risk))
        )
        delta = _maybe_null_or_nan(rng, rng.choice([0.0, 0.2, 0.25]))
        values = (
            risk,
            delta,
            rng.choice(statuses),
            _maybe_null_or_nan(rng, rng.random()),
        )
        row = (
            rows[-1][2:]
            if index % 9 == 8
            else (port, _format_timestamp_randomly(rng, hour), *values)
        )
        rows.append((index * 7, datetime(2024, 2, 1) + timedelta(hours=index), *row))
    return rows


def _csv_line(values: Sequence) -> str:
    fields = [
        "" if value is None else str(value).replace("nan", "NaN") for value in values
    ]
    return ",".join(
        '"' + field.replace('"', '""') + '"' if "," in field else field
        for field in fields
    )


def _to_line_rows(files: Mapping[str, Sequence[str]]) -> list[tuple]:
    return [
        (name, 3 * n + 2, line) for name in files for n, line in enumerate(files[name])
    ]


def _generate_ais_lines(pings: Sequence[tuple]) -> list[tuple]:
    header = "mmsi,base_date_time,longitude,latitude,sog"
    malformed_lines = [
        "",
        "   ",
        header,
        ",,,,",
        "5,2024-03-01",
        '" 05","2024-03-01 10:00:00", 1e1 ,+.5,5.,188,"SKAKËS, II"',
        '5,2024-03-01 10:00:00,east,"7,5",1d',
        "5,2024-03-01 10:00:00,Infinity,0x1p3,12.4.1",
        "#5,2024-03,1,2,3" + ",x" * 25_000,
    ]
    ping_lines = [_csv_line(ping[:5]) for ping in pings[:80]]
    return _to_line_rows(
        {
            "a.csv": [header, *ping_lines, *malformed_lines],
            "b.csv": ["ID", *ping_lines],
            "c.csv": [header],
        }
    )


def _generate_report_lines(feed: Sequence[tuple]) -> list[tuple]:
    full_header = "port_id,time,total_system_risk,risk_delta,final_status,temporal_risk"
    return _to_line_rows(
        {
            "full.csv": [
                full_header,
                *[_csv_line(row[2:]) for row in feed[:60]],
                full_header,
                "",
                "T0,2023-04",
            ],
            "may 50%+é.csv": [
                "note,risk_delta,time",
                *[_csv_line(["calm, mostly", row[5], row[3]]) for row in feed[60:90]],
                "x,high,2023-05-01",
            ],
            "only_time.csv": ["time", "2023-04-01 10:00:00", "2023-04-01 10:00:00"],
            "header_only.csv": [full_header],
        }
    )


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for every input table, in random order."""
    rng = random.Random(seed)
    pings = _generate_pings(rng)
    port_hours = _generate_port_hours(rng)
    feed = _generate_report_feed(rng)
    tables = {
        "ais_pings": pings,
        "ais_lines": _generate_ais_lines(pings),
        "weather_payloads": _generate_weather_payloads(rng, pings),
        "ports": PORTS,
        "routes": _routes(rng),
        "port_hours": port_hours,
        "incidents": _generate_incidents(rng, port_hours),
        "report_feed": feed,
        "report_lines": _generate_report_lines(feed),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
