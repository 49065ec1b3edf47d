"""Test that packing string columns into one is lossless and reduces shuffle size when loading events."""

from __future__ import annotations

import random
from itertools import product

from pyspark.sql import functions as F

from railtally.jobs.events import EventTable
from railtally.operators.joined_texts import join_texts, split_texts
from railtally.schemas import MOVEMENT_FIELDS, TIME_FIELDS
from tests.support import utc_time, row_multiset, create_df, minutes, movements
from tests.task_metrics import measured


def test_join_and_split_round_trip_is_lossless(spark):
    # Include synthetic corrupt values: the reserved marker bytes and both halves of a UTF-8 character.
    texts = [
        None,
        b"",
        b" ",
        b"a",
        "é\n".encode(),
        b"\x00",
        b"\x1e",
        b"\x1f",
        b"a\x1fb",
        b"\xc3",
        b"\xa9",
    ]
    binary_df = create_df(spark, product(texts, texts), "a binary, b binary")
    strings_df = binary_df.select([F.col(name).cast("string") for name in "ab"])

    result_df = split_texts(
        join_texts(strings_df, ["a", "b"]).repartition(2), ["a", "b"]
    )

    assert row_multiset(
        result_df.select([F.col(name).cast("binary") for name in result_df.columns])
    ) == row_multiset(binary_df)


def test_event_merge_shuffles_fewer_bytes_than_plain_repartition(spark, lake):
    rng = random.Random(5)
    rows = [
        {name: rng.choice(["", "1", "true"]) for name in MOVEMENT_FIELDS}
        for _ in range(4_000)
    ]
    movements_df = movements(
        spark,
        [
            row | dict.fromkeys(TIME_FIELDS, utc_time("00:00") + minutes(n))
            for n, row in enumerate(rows)
        ],
    )
    table = EventTable(lake)

    with measured(spark) as baseline_metrics:
        movements_df.repartition(2, "train_id").write.format("noop").mode(
            "overwrite"
        ).save()
    with measured(spark) as merge_metrics:
        table.merge(movements_df, "first")

    assert row_multiset(table.read(), *MOVEMENT_FIELDS) == row_multiset(movements_df)
    assert merge_metrics.shuffled_bytes < 0.75 * baseline_metrics.shuffled_bytes
