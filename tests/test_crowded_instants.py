"""Test that rows with identical timestamps keep their order and are still distributed across tasks."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise

from pyspark.sql import functions as F

from railtally import schemas
from railtally.operators.sequences import SkewSplitConfig, runs, with_next_values
from railtally.sources.topics import FlushPolicy, FolderTopic
from railtally.streaming import landing
from tests.support import (
    add_parquet_file,
    arrow_table,
    utc_time,
    row_multiset,
    create_df,
    payload,
)

REPORTS_SCHEMA = "train string, time timestamp, place long"


def test_hot_key_with_identical_timestamps_is_split_into_blocks(spark):
    reports_df = create_df(
        spark,
        [("hot", utc_time("08:00"), n % 900) for n in range(1200)],
        REPORTS_SCHEMA,
    )

    blocks_df = SkewSplitConfig().blocks(reports_df, "time")

    block_sizes = [row["count"] for row in blocks_df.groupBy("block").count().collect()]
    assert sum(block_sizes) == 900 and max(block_sizes) < 300


def test_identical_timestamps_keep_order_across_block_boundaries(spark):
    reports_df = create_df(
        spark, [("hot", utc_time("08:00"), n % 200) for n in range(300)], REPORTS_SCHEMA
    )
    expected = Counter(pairwise([*range(200), None]))
    split_config = SkewSplitConfig(max_rows=10)

    result_df = with_next_values(reports_df, "train", ["time", "place"], split_config)

    assert (
        row_multiset(result_df.select("place", F.col("next.place").alias("next_place")))
        == expected
    )
    assert (
        row_multiset(
            runs(reports_df, "train", "time", "place", split_config),
            "place",
            "next_value",
        )
        == expected
    )


def test_messages_with_identical_timestamps_are_flushed_in_partition_and_offset_order(
    spark, lake
):
    topic = FolderTopic(spark, lake.path("topic"), FlushPolicy(records=3))
    messages = [
        (
            offset,
            utc_time("08:00"),
            payload(train_id=f"{partition}/{offset}"),
            partition,
        )
        for offset in (1, 0)
        for partition in (2, 0, 1)
    ]
    add_parquet_file(
        topic.path.removeprefix("file:"),
        arrow_table(messages, schemas.PARTITIONED_MESSAGE_SCHEMA),
    )

    job = landing.land_in_strict_flushes(
        topic.messages(), lake.raw, lake.checkpoint("land"), topic.flush
    )

    train_ids = F.sort_array(
        F.collect_list(F.get_json_object("line_text", "$.train_id"))
    )
    flushes_df = (
        job.drain()
        .read()
        .groupBy("file_path")
        .agg(F.array_join(train_ids, " ").alias("trains"))
    )
    assert sorted(row_multiset(flushes_df, "trains")) == [
        ("0/0 0/1 1/0",),
        ("1/1 2/0 2/1",),
    ]
