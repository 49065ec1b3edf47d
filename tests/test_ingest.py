"""Test ingestion from raw frames to typed rows. All frames and payloads, including malformed ones, are synthetic."""

from __future__ import annotations

import json

from railtally import schemas
from railtally.ingest import feed, messages
from railtally.ingest.records import parse_movement_lines
from tests.support import utc_time, row_multiset, create_df, payload, records

ARRIVAL_TIME = utc_time("23:10")


def topic(spark, *payloads):
    return create_df(
        spark,
        [
            (offset, ARRIVAL_TIME, raw_payload)
            for offset, raw_payload in enumerate(payloads)
        ],
        schemas.MESSAGE_SCHEMA,
    )


def test_published_message_has_all_keys_and_london_timestamps(spark):
    body = {
        "actual_timestamp": "1751371200000",
        "gbtt_timestamp": "soon",
        "unknown": "dropped",
    }
    body |= {"route": "2", "direction_ind": "UP"}
    elements = [
        {"header": {"msg_type": msg_type}, "body": body}
        for msg_type in ("0003", "0001", "3")
    ]
    frames_df = create_df(
        spark, [(1, "m", ARRIVAL_TIME, json.dumps(elements))], schemas.FRAME_SCHEMA
    )

    [message] = records(
        feed.encode_messages(feed.extract_localized_movements(frames_df))
    )

    assert message["broker_time"] == ARRIVAL_TIME
    assert json.loads(message["payload"]) == {
        **dict.fromkeys(schemas.MOVEMENT_FIELDS),
        **dict.fromkeys(schemas.TIME_FIELDS, "None"),
        "actual_timestamp": "2025-07-01 13:00:00+01:00",
        "route": "2",
        "direction_ind": "UP",
    }


def test_partitioning_falls_back_to_planned_time_then_broker_time(spark):
    planned = {"planned_timestamp": "2025-07-01 09:00:00+01:00"}
    partitioned_df = messages.assign_event_hour_partitions(
        topic(
            spark,
            payload(actual_timestamp="2025-07-01 00:30:00+01:00", **planned),
            payload(**planned),
            payload(actual_timestamp="", **planned),
            payload(actual_timestamp="None", **planned),
            payload(),
        )
    )
    assert sorted(row_multiset(partitioned_df, "message_offset", "dt", "hour")) == [
        (0, "2025-06-30", "23"),
        (1, "2025-07-01", "08"),
        (2, "2025-07-01", "08"),
        (3, "2025-07-01", "23"),
        (4, "2025-07-01", "23"),
    ]


def test_record_is_serialized_as_single_line_with_all_keys(spark):
    record = {"train_id": None, "note": "two\nlines é", "unit": {"cars": [1, 2]}}
    [line] = records(
        messages.assign_event_hour_partitions(
            topic(spark, json.dumps(record, indent=2).encode())
        )
    )

    assert "\n" not in line["line_text"]
    assert json.loads(line["line_text"]) == record


def test_every_message_is_decoded_or_rejected_with_reason(spark):
    messages_df = topic(
        spark, b"{}", None, b" \r\n", b'{"a": "\xe9"}', b'{"a": 1} x', b"null", b"[{}]"
    )

    assert list(
        row_multiset(messages.decode_messages(messages_df), "message_offset")
    ) == [(0,)]
    assert sorted(
        row_multiset(
            messages.get_malformed_messages(messages_df), "message_offset", "reason"
        )
    ) == [
        (1, "empty"),
        (2, "empty"),
        (3, "invalid_utf8"),
        (4, "invalid_json"),
        (5, "not_object"),
        (6, "not_object"),
    ]


def test_invalid_timestamp_becomes_null_without_affecting_other_fields(spark):
    valid_json = '{"train_id": "A", "actual_timestamp": 17, "planned_timestamp": "2025-07-01T09:00:00Z"}'
    lines_df = create_df(spark, [(valid_json,), (valid_json[:-1],)], "line_text string")
    columns = ("train_id", "actual_timestamp", "planned_timestamp")

    assert row_multiset(
        parse_movement_lines(lines_df, keep_broken=False), *columns
    ) == {("A", None, utc_time("09:00")): 1}
    assert (
        row_multiset(parse_movement_lines(lines_df, keep_broken=True), *columns)[
            None, None, None
        ]
        == 1
    )
