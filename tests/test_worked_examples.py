"""Check queries on small synthetic inputs against hand-computed results: ties, nulls, boundaries and DST overlap."""

from __future__ import annotations

import json
from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest

from railtally.plans.catalog import all_queries
from railtally.sources.dataset import TABLE_SCHEMAS
from tests.support import arrow_table, utc_time, row_multiset, payload

JULY_1, JULY_2, JULY_4, JULY_5 = (date(2025, 7, day) for day in (1, 2, 4, 5))

# ID 88 is a duplicate join key, so each of its movements fans out to two fact rows.
COMPANIES = [("06", "Alpha"), ("20", "Beta"), ("88", "Twin 1"), ("88", "Twin 2")]


@pytest.fixture
def answer(spark, tmp_path):
    """Run a query on the given tables and return the selected columns, rounding floats to six decimal places."""

    def run_query(query_name: str, columns: str, movements=(), **tables) -> Counter:
        tables = {"movements": movements, "operating_companies": COMPANIES} | tables
        for table, schema in TABLE_SCHEMAS.items():
            pq.write_table(
                arrow_table(tables.get(table, ()), schema),
                tmp_path / f"{table}.parquet",
            )
        result_rows = row_multiset(
            all_queries()[query_name](spark, str(tmp_path)), *columns.split()
        ).elements()
        return Counter(
            tuple(round(v, 6) if isinstance(v, float) else v for v in row)
            for row in result_rows
        )

    return run_query


def rows(*expected: tuple) -> Counter:
    return Counter(expected)


def seen(
    train_id, clock, status=None, planned=None, where=None, toc=None, **fields
) -> dict:
    timestamps = {
        "actual_timestamp": clock and utc_time(clock),
        "planned_timestamp": planned and utc_time(planned),
    }
    return {
        "train_id": train_id,
        "variation_status": status,
        "loc_stanox": where,
        "toc_id": toc,
        **timestamps,
        **fields,
    }


def make_feed_frame(clock: str, *messages: object) -> tuple:
    return 1, "m", utc_time(clock), json.dumps(messages)


def test_train_journeys(answer):
    late_movement = seen("A", "08:30:00.900", "LATE", planned="08:28:59.100", where="5")
    movements = [
        *(seen("A", "08:00", where=code) for code in ("", "9", "10")),
        *(
            late_movement,
            late_movement,
            seen("A", "09:00", "OFF ROUTE", train_terminated="true"),
        ),
        *(
            seen("B", "10:00", "late", where="7", train_terminated="TRUE"),
            seen("B", None),
            seen(None, "10:00"),
        ),
    ]
    columns = "train_id started_at ended_at origin_stanox final_stanox report_count late_count off_route_count"

    assert answer(
        "train_journeys", f"{columns} max_delay_seconds finished", movements
    ) == rows(
        ("A", utc_time("08:00"), utc_time("09:00"), "10", None, 5, 1, 1, 61, True),
        ("B", utc_time("10:00"), utc_time("10:00"), "7", "7", 1, 0, 0, None, False),
    )


def test_network_snapshots(answer):
    movements = [
        *(seen("A", "08:00", "LATE"), seen("A", "08:00", "OFF ROUTE")),
        *(
            seen("B", "08:00:01", "LATE"),
            seen("B", "08:20"),
            seen("B", "08:45", train_terminated="true"),
        ),
    ]

    assert answer(
        "network_snapshots",
        "snapshot_at running_trains late_trains off_route_trains",
        movements,
    ) == rows(
        (utc_time("08:00"), 1, 1, 1),
        (utc_time("08:15"), 2, 2, 1),
        (utc_time("08:30"), 1, 0, 0),
    )


def test_location_delay_hotspots(answer):
    movements = [
        seen("A", "08:00", "LATE", where=code) for code in [*"abcdefghijkk", ""]
    ]
    movements += [
        seen("B", "09:00", "LATE", where="k"),
        seen("C", "09:00", where="k"),
        seen("C", "09:00", where="0"),
    ]

    assert answer(
        "location_delay_hotspots",
        "day_rank loc_stanox late_trains train_count",
        movements,
    ) == rows(
        (1, "k", 2, 3),
        *((rank, code, 1, 1) for rank, code in enumerate("abcdefghi", 2)),
    )


def test_wire_time_audit(answer):
    raw_values = [
        "2025-10-26 01:30:00+01:00",
        "2025-10-26T01:30:00Z",
        "2025-10-26 00:30:00Z",
        "2025-10-26 03:00:00",
    ]
    raw_values += ["None", "", None, "2025-02-30 08:00:00", 1761442200000]
    messages = [
        (n, utc_time("08:00"), payload(actual_timestamp=value))
        for n, value in enumerate(raw_values)
    ]
    bst_time, gmt_time, no_offset_time = (
        utc_time(f"2025-10-26 {clock}") for clock in ("00:30", "01:30", "03:00")
    )

    assert answer(
        "wire_time_audit",
        "field_name form value_count earliest latest",
        topic_messages=messages,
    ) == rows(
        ("actual_timestamp", "london", 2, bst_time, gmt_time),
        ("actual_timestamp", "other_offset", 1, bst_time, bst_time),
        ("actual_timestamp", "no_offset", 1, no_offset_time, no_offset_time),
        ("actual_timestamp", "missing", 3, None, None),
        ("actual_timestamp", "invalid", 2, None, None),
        *(
            (f"{name}_timestamp", "missing", 9, None, None)
            for name in ("planned", "gbtt", "original_loc")
        ),
    )


def test_feed_schema_drift(answer):
    def make_message(msg_type: str, body: object) -> dict:
        return {"header": {"msg_type": msg_type}, "body": body}

    frames = [
        make_feed_frame(
            "08:00",
            make_message("0003", {"platform": ""}),
            make_message("0001", {"other": 1}),
            make_message("0003", "x"),
        ),
        make_feed_frame(
            "09:00",
            make_message("0003", {"platform": 2, "Route": None}),
            make_message("0003", {}),
        ),
    ]
    columns = "key_name known present_count absent_count empty_count non_text_count first_seen"

    actual = answer("feed_schema_drift", columns, feed_frames=frames)

    assert actual.total() == 30
    assert actual >= rows(
        ("platform", True, 2, 1, 1, 1, utc_time("08:00")),
        ("Route", False, 1, 2, 1, 0, utc_time("09:00")),
        ("route", True, 0, 3, 0, 0, None),
    )


def test_feed_outages(answer):
    frames = [
        make_feed_frame(clock)
        for clock in ("08:00", "08:15", "08:15", "08:30:01", "08:31", "11:00")
    ]

    assert answer(
        "feed_outages", "silent_from silent_until silent_seconds", feed_frames=frames
    ) == rows(
        (utc_time("08:15"), utc_time("08:30:01"), 901),
        (utc_time("08:31"), utc_time("11:00"), 8940),
    )


def test_reconcile_raw_with_table(answer):
    raw_records = [
        '{"train_id": "A", "actual_timestamp": "2025-07-01 09:10:00+01:00"}'
    ] * 3
    raw_records += [
        '{"actual_timestamp": "2025-07-01T09:00:00"}',
        '{"actual_timestamp": "None"}',
        "broken",
    ]
    lines = [
        ("raw/dt=2025-07-01/hour=08/a.json", utc_time("12:00"), record)
        for record in raw_records
    ]
    movements = [
        seen("A", "08:10"),
        seen("B", "08:10"),
        seen(None, "09:00"),
        seen("C", None),
    ]
    columns = "hour_start matched_rows raw_only_rows table_only_rows in_sync"

    assert answer(
        "reconcile_raw_with_table", columns, movements, raw_lines=lines
    ) == rows((utc_time("08:00"), 1, 2, 1, False), (utc_time("09:00"), 1, 0, 0, True))


def test_missing_table_hours(answer):
    event_times = [
        "20:59:59.999",
        "21:00",
        "21:00",
        "2025-07-02 01:30",
        "2025-07-02 03:00",
        None,
    ]
    columns = "gap_start gap_end missing_hours rows_before rows_after"

    assert answer(
        "missing_table_hours", columns, [seen("A", clock) for clock in event_times]
    ) == rows(
        (utc_time("22:00"), utc_time("2025-07-02 01:00"), 3, 2, 1),
        (utc_time("2025-07-02 02:00"), utc_time("2025-07-02 03:00"), 1, 1, 1),
    )


def test_company_join_audit(answer):
    movements = [
        seen("A", "08:00", toc=toc) for toc in ("06", "6", "88", "88", "88", None)
    ]
    companies = [*COMPANIES, (None, "Nobody"), (None, "Nobody")]
    columns = "toc_id movement_rows company_rows fact_rows finding"

    assert answer(
        "company_join_audit", columns, movements, operating_companies=companies
    ) == rows(
        ("06", 1, 1, 1, "ok"),
        ("6", 1, 0, 1, "unlisted"),
        ("20", 0, 1, 0, "unused"),
        ("88", 3, 2, 6, "repeated"),
        (None, 1, 2, 1, "null_id"),
    )


def test_company_list_changes(answer):
    lines = enumerate(
        [
            "toc_id,company_name",
            "06,Alpha",
            '"06","Alpha"',
            "",
            "20,",
            '7,"A, ""B"""',
            "88,Twin 2",
        ]
    )
    columns = "toc_id old_names new_names change_kind movement_rows"

    assert answer(
        "company_list_changes",
        columns,
        [seen("A", None, toc="88")] * 2,
        company_csv_lines=lines,
    ) == rows(
        ("20", ("Beta",), (), "removed", 0),
        ("7", (), ('A, "B"',), "added", 0),
        ("88", ("Twin 1", "Twin 2"), ("Twin 2",), "changed", 2),
    )


def test_status_consistency_audit(answer):
    movements = [
        seen("A", "08:01:00", "LATE", planned="08:00:00.999"),
        seen("A", "08:00:59.999", "LATE", planned="08:00"),
        *[seen("A", "07:59:00.999", None, planned="08:00")] * 2,
        *(seen("A", None, "ON TIME", offroute_ind=flag) for flag in ("true", "TRUE")),
    ]

    assert answer(
        "status_consistency_audit",
        "variation_status implied_status record_count agrees",
        movements,
    ) == rows(
        ("LATE", "LATE", 1, True),
        ("LATE", "ON TIME", 1, False),
        (None, "EARLY", 2, None),
        ("ON TIME", "OFF ROUTE", 1, False),
        ("ON TIME", None, 1, None),
    )


def test_movement_column_profile(answer):
    movements = [
        seen("a", "08:00"),
        seen("A", "08:00"),
        seen("", None),
        seen("🚂 ", None),
        seen(None, None),
    ]
    columns = "column_name row_count null_count distinct_count empty_count max_length"

    actual = answer("movement_column_profile", columns, movements)

    assert actual.total() == 29
    assert actual >= rows(
        ("train_id", 5, 1, 4, 1, 2),
        ("actual_timestamp", 5, 3, 1, 0, None),
        ("route", 5, 5, 0, 0, None),
    )


TIMED_STATUSES = [
    *(
        seen("A", "08:00", "LATE", toc="88"),
        seen("A", "08:59:59.999", "LATE"),
        seen("A", "08:30", "LATE "),
    ),
    *(seen("A", "09:00", None), seen("A", None, "LATE")),
]


def test_terminus_punctuality(answer):
    arrivals = [
        ("A", "07:50"),
        ("B", "08:01"),
        ("C", "08:05"),
        ("D", "08:00"),
        ("D", "08:10"),
        ("D", "08:10"),
    ]
    movements = [
        seen(*arrival, planned="08:00", toc="06", train_terminated="true")
        for arrival in arrivals
    ]
    movements += [
        seen("D", "08:10", planned="08:00", train_terminated="true"),
        seen("A", "09:00", planned="08:00"),
    ]
    columns = "company_name train_count within_1 within_5 within_10 pct_within_5"

    actual = answer(
        "terminus_punctuality", columns, movements, operating_companies=COMPANIES * 2
    )

    assert actual == rows(("Alpha", 4, 1, 2, 3, 50.0))


def test_late_rate_anomalies(answer):
    movements = [seen(str(n), "08:10", planned="08:00", toc="06") for n in range(4)]
    event_times = ["08:10", "08:09:59.999", "08:00", "08:00"]
    movements += [
        seen(str(n), f"2025-07-02 {t}", planned="2025-07-02 08:00", toc="06")
        for n, t in enumerate(event_times)
    ]
    movements += [seen("0", "08:00", toc="20")] * 2
    columns = "toc_id hour_start train_count late_trains usual_share z_score is_anomaly"

    assert answer("late_rate_anomalies", columns, movements) == rows(
        ("06", utc_time("08:00"), 4, 4, 0.25, 3.464102, True),
        ("06", utc_time("2025-07-02 08:00"), 4, 1, 1.0, None, False),
        ("20", utc_time("08:00"), 1, 0, None, None, False),
    )


def test_correction_impact(answer):
    def make_arrival(train_id, clock, status, **fields) -> dict:
        return seen(
            train_id,
            clock,
            status,
            planned="08:00",
            where="1",
            event_type="ARRIVAL",
            **fields,
        )

    movements = [make_arrival("A", "08:05", "LATE")] * 2 + [
        make_arrival("A", "08:00", "ON TIME", correction_ind="true")
    ]
    movements += [
        make_arrival("B", "08:09", "LATE"),
        make_arrival(None, "08:00", "ON TIME"),
    ]
    columns = (
        "planned_date report_count event_count pct_reports_on_time pct_events_on_time"
    )

    assert answer("correction_impact", columns, movements) == rows(
        (JULY_1, 4, 2, 25.0, 50.0)
    )


def test_missed_reporting_points(answer):
    def make_movement(train_id: str, run_minutes: str, **fields) -> dict:
        return seen(
            train_id,
            "08:50",
            where="1",
            next_report_stanox="2",
            next_report_run_time=run_minutes,
            **fields,
        )

    movements = [
        *(
            make_movement("renamed", "5", current_train_id="new"),
            seen("new", "08:55", where="2"),
        ),
        *(
            make_movement("silent", "9"),
            make_movement("in the gap", "10"),
            make_movement("ahead", "71"),
            seen("last", "10:00"),
        ),
    ]
    columns = "stanox announced_trains missed_trains unloaded_trains not_due_trains pct_missed"

    assert answer("missed_reporting_points", columns, movements) == rows(
        ("2", 4, 1, 1, 1, 50.0)
    )


def test_missed_connections(answer):
    def make_movement(
        train_id: str, event_type: str, scheduled_time: str, clock: str
    ) -> dict:
        return seen(
            train_id,
            clock,
            where="1",
            event_type=event_type,
            gbtt_timestamp=utc_time(scheduled_time),
        )

    movements = [
        *(
            make_movement("A", "ARRIVAL", "23:40", clock)
            for clock in ("23:40", "23:42")
        ),
        make_movement("A", "DEPARTURE", "23:45", "23:45"),
        make_movement("too soon", "DEPARTURE", "23:44:59", "23:59"),
        make_movement("just caught", "DEPARTURE", "23:45", "23:47"),
        make_movement("just missed", "DEPARTURE", "23:45", "23:46:59"),
        make_movement("last", "DEPARTURE", "2025-07-02 00:10", "2025-07-02 00:10"),
        make_movement("too late", "DEPARTURE", "2025-07-02 00:10:01", "23:00"),
    ]
    columns = "timetable_date loc_stanox connection_count missed_count pct_missed"

    assert answer("missed_connections", columns, movements) == rows(
        (JULY_1, "1", 3, 1, 33.333333)
    )


def test_train_lifecycle(answer):
    def make_message(msg_type: str, train_id: object, clock: str, **body) -> dict:
        header = {
            "msg_type": msg_type,
            "msg_queue_timestamp": int(utc_time(clock).timestamp()) * 1000,
        }
        return {"header": header, "body": {"train_id": train_id, **body}}

    frame = make_feed_frame(
        "12:00",
        *(
            make_message("0001", "A", "08:00"),
            make_message("0001", "A", "07:00"),
            make_message("0001", 7, "07:00"),
            7,
        ),
        *(
            make_message("0002", "B", "08:00"),
            make_message("0005", "B", "08:00"),
            make_message("0003", "B", "09:00"),
        ),
        *(
            make_message("0002", "C", "08:00"),
            make_message("0003", "C", "09:00", train_terminated="true"),
        ),
        make_message("0003", "D", "09:00", train_terminated=True),
    )

    assert answer(
        "train_lifecycle",
        "train_id state activated_at cancelled_at",
        feed_frames=[frame],
    ) == rows(
        ("A", "waiting", utc_time("07:00"), None),
        ("B", "started", None, utc_time("08:00")),
        ("C", "cancelled", None, utc_time("08:00")),
        ("D", "finished", None, None),
    )


def test_model_catalog(answer):
    columns = "model column_name column_no data_type depends_on dashboard null_count"

    actual = answer(
        "model_catalog",
        f"{columns} model_description column_description",
        TIMED_STATUSES,
    )

    assert actual.total() == 29 and all(row[-1] and row[-2] for row in actual)
    assert {row[:-2] for row in actual} >= {
        (
            "stg_movements",
            "actual_timestamp_utc",
            2,
            "timestamp",
            ("movements",),
            None,
            1,
        ),
        (
            "fct_movements",
            "company_name",
            7,
            "string",
            ("stg_movements", "stg_operating_companies"),
            "overview",
            4,
        ),
        (
            "peak_late_hour_per_day",
            "actual_date",
            1,
            "date",
            ("fct_movements",),
            "questions",
            1,
        ),
        (
            "top_off_route_train",
            "record_count",
            2,
            "bigint",
            ("fct_movements",),
            "questions",
            0,
        ),
    }
