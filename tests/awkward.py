"""Synthetic test tables with deliberately corrupted values and many edge cases.

Timestamps cross midnight and time block boundaries, gaps equal the jobs' thresholds or exceed them
by a microsecond, readings take boundary values, and positions lie on the date line and at a pole.
"""

from __future__ import annotations

import json
import math
from datetime import datetime, timezone
from random import Random

from foilwake.functions.sailing import LEGS
from foilwake.plans.dashboards.points import DUEL_FIELDS, NAVIGATION_FIELDS
from foilwake.plans.monitoring import metrics
from foilwake.schema import FIELDS, NUMERIC, NUMERIC_COLUMNS
from foilwake.sources.captures import CAPTURE_END
from tests.builders import at, format_iso_timestamp

BOATS = ["AUK", "TERN", "auk", "ØRN", "\U0001f6a4", "ＡUK"]
VENUES = [(-24.4, 180.0), (89.9998, 0.0), (0.0, 0.0), (-0.001, -48.1)]
GAP_SECONDS = [1, 1.000001, 2, 2.000001, 5, 5.000001, 9, 10, 299, 700]
EDGE_CASE_NUMBERS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    60.0,
    60.01,
    -0.01,
    180.0,
    360.0,
    361.0,
]
EDGE_CASE_NUMBER_STRINGS = [
    "",
    " 7 ",
    "7.",
    "-.5",
    "+1.25e1",
    "1e999",
    "NaN",
    "Infinity",
    "1d",
    "0x10",
    "7\t",
    "٣",
    "1,5",
    ".",
]
EDGE_CASE_TIMESTAMP_STRINGS = [
    "",
    "2026",
    "2026-05-16",
    "2026-02-30T15:00:00Z",
    "2026-05-16T24:00:00Z",
    "2026-05-16T15:00:60Z",
    "2026-05-16t15:00:00z",
    " 2026-05-16T15:00:00Z",
    "2026-05-16T15:00:00.1234567Z",
    "2026-05-16 15:00:00.5",
    "2026-05-16 15:58:00Z",
    "2026-05-16T17:58:00.25+02:00",
    "2026-05-16T15:00:00-00:30",
    "2026-03-08T02:30:00",
    "1969-12-31T23:59:59.5Z",
]
MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "17",
    '""',
    "[{}]",
    "{",
    '{"boat": "AUK"} x',
    "{}{}",
    "{},{}",
    "{}]",
    "{'boat': 1}",
]


def generate_tables(seed: int) -> dict[str, list[dict]]:
    random = Random(seed)
    telemetry = _generate_telemetry(random)
    tables = {
        "boat_telemetry": telemetry,
        "boat_messages": _generate_boat_messages(random),
        "boat_log_lines": _generate_log_lines(random, telemetry),
        "result_messages": _generate_result_messages(random),
        "series_points": _generate_series_points(random),
        "metric_samples": _generate_metric_samples(random),
    }
    return {name: random.sample(rows, len(rows)) for name, rows in tables.items()}


def _maybe_edge_case(random: Random, default, edge_cases: list, rate: float = 0.08):
    return random.choice(edge_cases) if random.random() < rate else default


def _generate_race(
    random: Random,
    race: str | None,
    boats: list,
    start: datetime,
    num_points: int,
    gaps: list,
) -> list[dict]:
    latitude, longitude = random.choice(VENUES)
    offsets = [0.0]
    while len(offsets) < num_points:
        offsets.append(
            offsets[-1]
            + _maybe_edge_case(random, random.choice([0.25, 0.5, 0.75]), gaps, 0.07)
        )
    rows = []
    for boat_index, boat in enumerate(boats):
        maneuver = "0"
        foiling = "Foiling"
        pace = random.uniform(10.5, 13)
        for index, seconds in enumerate(offsets):
            maneuver = _maybe_edge_case(
                random, maneuver, ["0", "0", "tack", "gybe", "rounding", None], 0.25
            )
            foiling = _maybe_edge_case(
                random,
                foiling,
                ["foiling", "FOILING", " foiling", "Displacement", "", None],
                0.2,
            )
            timestamp = at(seconds, start)
            numeric_values = {
                name: round(random.uniform(0, 45), 2) for name in NUMERIC_COLUMNS
            } | {
                "heading_value": random.choice([359.0, 1.0, 179.0, 181.0, 90.5]),
                "twa": round(random.uniform(-180, 180)),
                "x": 3.0 * index + random.uniform(-4, 4),
                "gnss_position_latitude": latitude + random.uniform(-2e-4, 2e-4),
                "gnss_position_longitude": (
                    longitude + random.uniform(-3e-4, 3e-4) + 180
                )
                % 360
                - 180,
            }
            if latitude > 89:
                numeric_values["gnss_position_longitude"] = random.uniform(-180, 180)
            nanos = round(timestamp.timestamp() * 1e6) * 1000 + random.choice(
                [0, 999, 999_999, 1_000_000]
            )
            string_values = {
                "boat": _maybe_edge_case(random, boat, [None, "", f"{boat} "], 0.03),
                "race_number": _maybe_edge_case(random, race, [None, ""], 0.03),
                "opponent": _maybe_edge_case(
                    random, boats[boat_index - 1], [None, "", boat], 0.04
                ),
                "leg": _maybe_edge_case(
                    random,
                    LEGS[min(10, int(pace * index / num_points))],
                    [None, "", "UP1", "up1 ", "postrace"],
                ),
                "timestamp_text": _maybe_edge_case(
                    random,
                    format_iso_timestamp(timestamp),
                    [None, *EDGE_CASE_TIMESTAMP_STRINGS],
                ),
                "tstamp": _maybe_edge_case(
                    random,
                    str(nanos),
                    [None, "", "+1", "1.7e18", str(2**63), str(2**63 - 1), "007"],
                ),
                "status": _maybe_edge_case(
                    random,
                    "racing",
                    [None, "", 'fault, "dump": 風', '"Yrolling": 9.90'],
                ),
                "turn": _maybe_edge_case(random, "False", [None, "TRUE", "true"], 0.3),
                "source": _maybe_edge_case(random, "mast", [None, "stern"], 0.2),
                "asset_id": f"unit-{boat_index}",
                "bord": random.choice(["port", "starboard", "", None]),
                "maneuver": maneuver,
                "foiling": foiling,
            }
            invalid_times = [
                None,
                datetime(1980, 1, 6, tzinfo=timezone.utc),
                datetime(1969, 12, 31, 23, 59, 59, 500, timezone.utc),
            ]
            corrupted_values = {
                name: _maybe_edge_case(random, value, EDGE_CASE_NUMBERS, 0.04)
                for name, value in numeric_values.items()
            }
            rows.append(
                corrupted_values
                | string_values
                | {
                    "event_time": _maybe_edge_case(
                        random, timestamp, invalid_times, 0.02
                    ),
                    "ingest_time": timestamp,
                }
            )
    return rows


def _assign_arrival_ids(random: Random, rows: list[dict], id_column: str) -> list[dict]:
    delays = [-0.1, 0.999, 1, 1.25, 2, 2.001, 40]
    delayed = [
        row
        | {
            "ingest_time": at(
                _maybe_edge_case(random, 0, delays, 0.2), row["ingest_time"]
            )
        }
        for row in rows
    ]
    delayed.sort(key=lambda row: row["ingest_time"])
    return [row | {id_column: index**4 - 1000} for index, row in enumerate(delayed)]


def _generate_telemetry(random: Random) -> list[dict]:
    starts = [
        datetime(2026, 5, day, 23, 59, 40, tzinfo=timezone.utc)
        for day in (9, 11, 11, 12)
    ]
    rows = _generate_race(random, "RR1_Match_1", BOATS[:2], starts[0], 120, GAP_SECONDS)
    for race, start in zip(["R2", "Final/1 ../風", "R4", None], starts):
        rows += _generate_race(
            random,
            race,
            random.sample(BOATS, random.choice([2, 2, 3])),
            start,
            120,
            GAP_SECONDS,
        )
    corrected = [
        row | {"speed_over_ground_value": random.choice([12.5, None]), "leg": "up2"}
        for row in rows[::17]
    ]
    rows_with_ids = _assign_arrival_ids(random, rows + corrected, "sample_id")
    return rows_with_ids + rows_with_ids[::13]


def _generate_wire_value(
    random: Random, value, kind: str, quoted: bool, corruption_rate: float = 0.03
):
    if isinstance(value, datetime):
        return _maybe_edge_case(
            random,
            format_iso_timestamp(value),
            EDGE_CASE_TIMESTAMP_STRINGS,
            corruption_rate,
        )
    if kind == NUMERIC and value is not None:
        return _maybe_edge_case(
            random,
            value if math.isfinite(value) and not quoted else json.dumps(value),
            EDGE_CASE_NUMBER_STRINGS,
            corruption_rate,
        )
    return "" if value is None and quoted else value


def _generate_boat_messages(random: Random) -> list[dict]:
    samples = []
    for race, seconds_to_end in [("R1", 3630), ("R2", 200), ("R3", 30)]:
        samples += _generate_race(
            random,
            race,
            random.sample(BOATS, 2),
            at(-seconds_to_end, CAPTURE_END),
            90,
            [5, 60, 60.001],
        )
    messages = []
    for sample in samples:
        quoted = random.random() < 0.5
        payload_fields = {
            field.wire_name: _generate_wire_value(
                random, sample.get(field.column), field.kind, quoted
            )
            for field in FIELDS
        }
        payload_fields |= _maybe_edge_case(
            random,
            {},
            [
                {"VMC": True},
                {"VMG": [1]},
                {"boat": 7},
                {"vmc": 1},
                {"to": {"boat": "X"}},
            ],
            0.2,
        )
        payload_fields.pop(random.choice(list(payload_fields)))
        payload = json.dumps(payload_fields, ensure_ascii=quoted)
        payload = _maybe_edge_case(
            random, payload, [*MALFORMED_PAYLOADS, "{}", f" {payload}\n"]
        )
        messages.append({"ingest_time": sample["ingest_time"], "payload": payload})
    return _assign_arrival_ids(random, messages + messages[::11], "message_id")


def _generate_log_lines(random: Random, telemetry: list[dict]) -> list[dict]:
    fields_by_name = {field.wire_name: field for field in FIELDS}
    names = list(fields_by_name)
    headers = {
        "a/AUK.csv": names,
        "a/TERN.csv": random.sample(names, len(names)),
        "b c+%/AUK.csv": [*names, "boat", "in_bounds", "", "odd.name`"],
        "b c+%/TERN.csv": [name.replace("race_number", "race") for name in names],
        "a/ØRN.csv": [name for name in names if name not in ("leg", "timestamp")],
        "a/auk.csv": [
            "leg",
            "boat",
            "leg",
            "VMG",
            "turn",
            "time",
            "opponent",
            "race_number",
        ],
    }
    files = {
        "a/HEADER.csv": ["", ",".join(names)],
        "a/BLANK.csv": ["", ""],
        "a/IDLE.csv": ["leg,X", "prestart,1"],
    }
    files["a/KINDS.csv"] = [
        "leg,big,huge,same,nan,flag",
        f"up1,{2**63 - 1},{2**63},0.1,NaN, true",
    ]
    files["a/KINDS.csv"] += ["up1, +1 ,1,0.1,,"] * 2
    for path, header in headers.items():
        corruption_rate = 0.004 if "AUK" in path else 0
        lines = [_format_csv_line(header)]
        for sample in [row for row in telemetry if f"/{row['boat']}.csv" in path][
            :: random.choice([2, 3])
        ]:
            sample = {
                name: None if value in (math.inf, -math.inf) else value
                for name, value in sample.items()
            }
            cells = [
                (
                    _generate_wire_value(
                        random,
                        sample.get(fields_by_name[name].column),
                        fields_by_name[name].kind,
                        True,
                        corruption_rate,
                    )
                    if name in fields_by_name
                    else random.choice(["true", "FALSE", ""])
                )
                for name in header
            ]
            lines.append(
                _format_csv_line(
                    _maybe_edge_case(
                        random, cells, [cells[:5], [*cells, "surplus"], [], ["", ""]]
                    )
                )
            )
        files[path] = lines + lines[1:4]
    return [
        {"file_path": path, "line_no": line_no, "line_text": line}
        for path, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def _format_csv_line(cells: list[str]) -> str:
    quoted = (
        (
            '"{}"'.format(cell.replace('"', '""'))
            if cell == "up2" or set(cell) & set(',"')
            else cell
        )
        for cell in cells
    )
    return ",".join(quoted)


def _generate_tags(random: Random) -> dict:
    return {
        "boat": _maybe_edge_case(
            random, random.choice(BOATS[:2]), [None, "", *BOATS], 0.2
        ),
        "race_number": _maybe_edge_case(random, "R1", [None, "", "R2"], 0.2),
        "opponent": _maybe_edge_case(
            random, random.choice(BOATS[:2]), [None, "", "GULL"], 0.2
        ),
    }


def _generate_time_near_lookback(random: Random) -> datetime:
    seconds = random.choice([0, 180, 300, 600, 3600, 10800, 57600]) + random.choice(
        [0, 1e-6, -1e-6, 0.5, -0.5, -1]
    )
    return at(-seconds, CAPTURE_END)


def _generate_gauge_value(random: Random) -> float:
    return random.choice(
        [-1, 0, 1, 2.5, 8, 9, 10, 16.79, 16.8, 20, 20.4, 30, 50, 80, 1e15]
    )


def _generate_result_messages(random: Random) -> list[dict]:
    messages = []
    for _ in range(250):
        timestamp = _generate_time_near_lookback(random)
        payload_fields = _generate_tags(random) | {
            "timestamp": _maybe_edge_case(
                random,
                format_iso_timestamp(timestamp),
                [None, 5, *EDGE_CASE_TIMESTAMP_STRINGS],
                0.15,
            )
        }
        payload_fields["window_end"] = [
            format_iso_timestamp(at(-5, timestamp)),
            format_iso_timestamp(at(-5.000001, timestamp)),
            "soon",
            None,
        ][len(messages) % 4]
        for name in random.sample(DUEL_FIELDS, 5):
            payload_fields[name] = _maybe_edge_case(
                random,
                _generate_gauge_value(random),
                [None, "12.5", True, {"a": 1}, [2], 1e-7, 10**25],
                0.3,
            )
        payload_fields |= _maybe_edge_case(
            random,
            {},
            [{"boat": 7}, {"race_number": 3}, {"": 1}, {"new.field": 2}],
            0.2,
        )
        topic = random.choice(
            ["boat_data_navigation", "boat_race_data", "boat_race_data", "test"]
        )
        messages.append(
            {
                "topic": topic,
                "ingest_time": timestamp,
                "payload": _maybe_edge_case(
                    random, json.dumps(payload_fields), MALFORMED_PAYLOADS
                ),
            }
        )
    for size in (1_000_000, 1_000_001):
        prefix = f'{{"boat": "BIG{size}", "timestamp": "{format_iso_timestamp(CAPTURE_END)}", "leg": 1, "note": "é'
        payload = prefix + "x" * (size - len(prefix.encode()) - 2) + '"}'
        messages.append(
            {
                "topic": "boat_data_navigation",
                "ingest_time": CAPTURE_END,
                "payload": payload,
            }
        )
    return _assign_arrival_ids(random, messages, "message_id")


def _generate_series_points(random: Random) -> list[dict]:
    writes = []
    for write_id in range(2500):
        measurement, fields = random.choice(
            [("navigazione", NAVIGATION_FIELDS), ("BoatvsBoat", DUEL_FIELDS)]
        )
        null_tags = (
            {"race_number": None, "opponent": None}
            if measurement == "navigazione"
            else {}
        )
        point = {
            "write_id": write_id,
            "measurement": _maybe_edge_case(
                random,
                measurement,
                ["other", "007", "a/b=c", "", "__HIVE_DEFAULT_PARTITION__"],
                0.01,
            ),
            "point_time": _generate_time_near_lookback(random),
            "field": _maybe_edge_case(
                random, random.choice(fields), ["AVG_SPEED", "volts"]
            ),
            "value": float(
                _maybe_edge_case(
                    random, _generate_gauge_value(random), [math.nan, math.inf]
                )
            ),
        }
        writes.append(
            point | _generate_tags(random) | _maybe_edge_case(random, null_tags, [{}])
        )
    undeclared_field_point = {
        "measurement": "navigazione",
        "boat": "VOLT",
        "field": "volts",
        "value": 12.0,
    }
    return [
        *writes,
        undeclared_field_point | {"write_id": -1, "point_time": at(-5, CAPTURE_END)},
    ]


def _generate_metric_samples(random: Random) -> list[dict]:
    gauges = {
        metrics.BROKER_IDLE: [3, 9.99, 10, 20],
        metrics.WORKER_LOAD: [0.7, 0.8, 0.9, 1.2],
        metrics.CPU_IDLE: [2, 10, 10.01, 20],
        metrics.CPU_SYSTEM: [79.9, 80],
        metrics.MESSAGES_IN: [100, 250.5],
        metrics.QUEUE_TIME: [1, 2],
        metrics.PRODUCE_LATENCY: [4, 5.25],
        metrics.STORED_SERIES: [900],
    }
    samples = []
    for job, instance, num_scrapes in [
        ("kafka", "a", 60),
        ("kafka", "b", 2),
        ("prometheus", "a", 40),
        ("steady", "c", 9),
    ]:
        offsets = [random.choice([-15, 0, 22.5, 45, 300])]
        while len(offsets) < num_scrapes:
            offsets.append(
                offsets[-1]
                + _maybe_edge_case(
                    random,
                    15,
                    [22.5, 22.500001, 45, 45.000001, 60, 300, 300.000001, 2000],
                    0.3,
                )
            )
        for metric in [
            *gauges,
            metrics.RECORDS_IN,
            metrics.POINTS_WRITTEN,
            metrics.WRITE_NANOS,
        ]:
            for labels in [
                {},
                {
                    "cpu": "cpu-total",
                    "output": "influxdb_v2",
                    "topic": "",
                    "operator_name": "map",
                },
            ]:
                value = gauges.get(metric, [0])[0]
                for seconds in reversed(offsets):
                    if metric not in gauges:
                        value = _maybe_edge_case(
                            random, value + random.randrange(500), [0, 3]
                        )
                    elif job != "steady" or metric == metrics.MESSAGES_IN:
                        value = _maybe_edge_case(random, value, gauges[metric], 0.25)
                    sample = labels | {
                        "metric": metric,
                        "job": job,
                        "instance": instance,
                        "ts": at(-seconds, CAPTURE_END),
                    }
                    sample_values = _maybe_edge_case(
                        random,
                        [value],
                        [
                            [value, value],
                            [value, math.inf],
                            [math.nan],
                            [value - 1, value],
                        ],
                    )
                    samples += [
                        sample | {"value": float(sample_value)}
                        for sample_value in sample_values
                    ]
    return samples
