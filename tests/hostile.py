"""A small edge-case dataset with many ties, nulls, duplicates and boundary values.

All data, including the corrupted text, is synthetic. Values come from low-cardinality domains
to maximize key collisions, and the data is skewed so that one train has a third of the rows.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq

from railtally.schemas import MOVEMENT_FIELDS, TIME_FIELDS
from railtally.sources.dataset import TABLE_SCHEMAS
from tests.support import arrow_table, utc_time, truncate_to_hour, minutes

TRAINS = (
    [f"T{n:02d}" for n in range(40)]
    + ["0000000000"] * 22
    + ["", None, "é", "\U0001f682", "\uffee"]
)
LOCATIONS = ["00001", "00002", "00003", "00004", "00005", "1", "", None]
STATUSES = ["LATE", "ON TIME", "EARLY"] * 4 + ["OFF ROUTE", "late", "LATE ", "", None]
FLAGS = ["false"] * 6 + ["true", "true", "TRUE", "", None]

# Around the start of the recent-days window, the model cutoff, the DST change and the restart drill.
BUSY_TIMES = [
    utc_time("2025-10-21 23:00"),
    utc_time("2025-10-22 23:00"),
    utc_time("2025-10-26 00:00"),
    utc_time("2025-10-26 08:00"),
]
JITTERS = [timedelta(0)] * 6 + [timedelta(milliseconds=n) for n in (-1, 1, 500, 59_999)]
DELAYS = [
    timedelta(seconds=n)
    for n in (-61, -60, -59, 0, 0, 59, 60, 299, 300, 599.5, 600, 900)
]

COMPANIES = [
    ("06", "Alpha"),
    ("07", "Alpha"),
    ("08", "alpha "),
    ("23", None),
    ("88", "Gamma"),
    ("88", "Delta"),
    ("88", "Delta"),
    ("50", "Unused"),
    (None, "No id"),
]
CSV_LINES = [
    "toc_id,company_name",
    "06,Alpha",
    '"07","Alpha, ""North"""',
    "",
    "   ",
    "08, alpha ,ignored",
    '23,""',
    "88,Gamma",
    "88,Gamma",
    "#9,Back\\slash",
    '"10","Ends with \\"',
    "99",
    ",No id",
    "toc_id,company_name",
]
NON_OBJECT_PAYLOADS = [
    "",
    " \t",
    "null",
    "17",
    '"ping"',
    "[]",
    '[{"train_id": "T01"}]',
    "heartbeat",
]
MALFORMED_JSON = [
    '{"train_id": "T0',
    "{'train_id': 'T01'}",
    '{"train_id": "T01"} more',
    "{}{}",
    "[] []",
]
INVALID_ISO_TIMES = [
    "None",
    "",
    None,
    "soon",
    "12:30",
    "2025-02-30 10:00:00+00:00",
    1761436800000,
]
INVALID_EPOCHS = ["", None, "unknown", "-5", " 1761436800000", "1" * 14]


def write_dataset(output_dir: Path, seed: int, size: int = 900) -> str:
    """Write all tables, with `size` movements. A size of 0 leaves every table empty."""
    generator = _DatasetGenerator(random.Random(seed))
    tables = {
        "movements": generator.movements(size),
        "operating_companies": COMPANIES,
        "company_csv_lines": list(enumerate(CSV_LINES, start=3))[::-1],
        "feed_frames": generator.frames(size // 6),
        "topic_messages": generator.messages(size // 2),
        "raw_lines": generator.raw_lines(size // 3),
        "processed_movements": generator.processed(size // 4),
        "refresh_runs": generator.runs(),
    }
    for name, rows in tables.items():
        pq.write_table(
            arrow_table(rows if size else [], TABLE_SCHEMAS[name]),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


class _DatasetGenerator:
    def __init__(self, chance: random.Random) -> None:
        self.chance = chance
        self.pick = chance.choice
        self.made: list[dict] = []

    def sometimes(self, probability: float) -> bool:
        return self.chance.random() < probability

    def time(self) -> datetime:
        return (
            self.pick(BUSY_TIMES)
            + minutes(5 * self.chance.randrange(24))
            + self.pick(JITTERS)
        )

    def movement(self) -> dict:
        if self.made and self.sometimes(0.15):
            return self.pick(self.made)
        if self.made and self.sometimes(0.15):
            correction = {
                "actual_timestamp": self.time(),
                "correction_ind": self.pick(FLAGS),
            }
            return self.pick(self.made) | self.pick(
                [correction, {"variation_status": self.pick(STATUSES)}]
            )
        actual_time = self.time()
        row = dict.fromkeys(MOVEMENT_FIELDS) | {
            "actual_timestamp": None if self.sometimes(0.04) else actual_time,
            "planned_timestamp": (
                None if self.sometimes(0.06) else actual_time - self.pick(DELAYS)
            ),
            "train_id": self.pick(TRAINS),
            "current_train_id": self.pick(TRAINS) if self.sometimes(0.06) else "",
            "event_type": self.pick(["ARRIVAL", "DEPARTURE"] * 6 + ["PASS", "", None]),
            "event_source": self.pick(["AUTOMATIC", "AUTOMATIC", "MANUAL", "", None]),
            "variation_status": self.pick(STATUSES),
            "toc_id": self.pick(
                ["06", "07", "08", "23", "88", "88", "6", "99", "", None]
            ),
            "loc_stanox": self.pick(LOCATIONS),
            "next_report_stanox": self.pick(LOCATIONS),
            "next_report_run_time": self.pick(
                ["0", "5", "05", "20", "9999", "10000", "-2", "", None]
            ),
            "train_service_code": self.pick(["S1", "S2", "", None]),
            "platform": self.pick([" 1", "two\nlines \U0001f682", None]),
            **{
                flag: self.pick(FLAGS)
                for flag in ("correction_ind", "offroute_ind", "train_terminated")
            },
        }
        self.made.append(row)
        return row

    def movements(self, count: int) -> list[dict]:
        return [self.movement() for _ in range(count)] + [{}]

    def iso_text(self, timestamp: datetime | None) -> object:
        if timestamp is None or self.sometimes(0.06):
            return self.pick(INVALID_ISO_TIMES)
        return self.pick(
            [str(timestamp.astimezone(ZoneInfo("Europe/London")))] * 4
            + [
                timestamp.isoformat().replace("+00:00", "Z"),
                str(timestamp.replace(tzinfo=None)),
                timestamp.astimezone(timezone(minutes(-210))).isoformat(),
            ]
        )

    def record_text(self, row: dict) -> str:
        if self.sometimes(0.08):
            return self.pick([*NON_OBJECT_PAYLOADS, *MALFORMED_JSON, "{}"])
        record = {
            key: value for key, value in row.items() if value or self.sometimes(0.7)
        }
        record |= {name: self.iso_text(row[name]) for name in TIME_FIELDS}
        schema_mismatches = [
            {"toc_id": 6},
            {"train_id": True},
            {"Train_Id": "x"},
            {"unit": {"toc_id": "XX"}},
        ]
        return json.dumps(
            record | (self.pick(schema_mismatches) if self.sometimes(0.1) else {})
        )

    def messages(self, count: int) -> list[tuple]:
        rows = []
        for offset in range(count):
            row = self.movement()
            payload = (
                self.record_text(row).replace(", ", self.pick([", ", ",\r\n"])).encode()
            )
            if self.sometimes(0.03):
                payload = self.pick([None, b"\xff\xfe{}", b'{"note": "caf\xe9"}'])
            lag = minutes(self.pick([-1, 0, 1, 60, 120, 121])) + self.pick(JITTERS)
            rows.append(
                (3 * offset, (row["actual_timestamp"] or self.time()) + lag, payload)
            )
        return rows

    def epoch(self, timestamp: datetime | None) -> object:
        if timestamp is None or self.sometimes(0.06):
            return self.pick(INVALID_EPOCHS)
        millis = (timestamp - utc_time("1970-01-01")) // timedelta(milliseconds=1)
        return self.pick([str(millis), millis])

    def element(self) -> object:
        row = self.movement()
        body = {key: value for key, value in row.items() if key != "line_ind"}
        body |= {name: self.epoch(row[name]) for name in TIME_FIELDS}
        body |= self.pick(
            [{}, {}, {"Platform": "9"}, {"unit": [1]}, {"auto_expected": False}]
        )
        header = {"msg_type": "0003", "msg_queue_timestamp": self.epoch(self.time())}
        message = {"header": header, "body": body}
        if self.sometimes(0.75):
            return message
        return self.pick(
            [
                None,
                5,
                [message],
                json.dumps(message),
                {},
                {"body": body},
                {"header": header},
            ]
            + [
                message | {"header": bad_header}
                for bad_header in ("0003", {"msg_type": 3}, {"msg_type": "0001"})
            ]
            + [
                message | {"body": bad_body}
                for bad_body in ({}, "", [], None, json.dumps(body))
            ]
        )

    def frames(self, count: int) -> list[tuple]:
        def generate_body() -> str | None:
            if self.sometimes(0.15):
                return self.pick([None, "{}", *NON_OBJECT_PAYLOADS, *MALFORMED_JSON])
            return json.dumps([self.element() for _ in range(self.chance.randrange(6))])

        ids = [f"m{n}" for n in range(count // 2)] + ["busy"] * (count // 4)
        return [(n, self.pick(ids), self.time(), generate_body()) for n in range(count)]

    def folder_time(self, row: dict) -> datetime:
        return (
            self.time()
            if self.sometimes(0.01)
            else row["actual_timestamp"] or self.time()
        )

    def raw_lines(self, count: int) -> list[tuple]:
        rows = []
        for row in self.movements(count)[:-1]:
            hour = truncate_to_hour(self.folder_time(row))
            delay_minutes = self.pick([30, 61, 62, 300])
            filename = self.pick(
                [f"batch-{delay_minutes}.json"] * 12
                + ["batch.json.tmp", "deeper/batch.json"]
            )
            path = f"raw/dt={hour:%Y-%m-%d}/hour={hour:%H}/{filename}"
            rows.append((path, hour + minutes(delay_minutes), self.record_text(row)))
        return rows

    def processed(self, count: int) -> list[dict]:
        def build_file_path(row: dict) -> str:
            filename = self.pick(["a.parquet", "b.parquet"] * 6 + ["_SUCCESS"])
            return f"processed/{self.folder_time(row):dt=%Y-%m-%d/hour=%H}/{filename}"

        return [
            row | {"file_path": build_file_path(row)}
            for row in self.movements(count)[:-1]
        ]

    def runs(self) -> list[tuple]:
        hours = [start + minutes(60 * n) for start in BUSY_TIMES for n in range(3)]
        requests = [
            (self.pick(hours), minutes(self.pick([10, 61, 61, 400]))) for _ in range(20)
        ]
        return [
            (n, f"{hour:%Y-%m-%d}", f"{hour:%H}", hour + delay, "manual")
            for n, (hour, delay) in enumerate(requests)
        ]
