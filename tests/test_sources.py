from __future__ import annotations

import random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from railtally import schemas, scratch, storage
from railtally.sources import topics
from railtally.sources.company_csv import parse_company_lines, read_company_file
from railtally.sources.hours import HourPartition
from railtally.sources.keyed_table import TOMBSTONE_COLUMN, KeyedTable
from railtally.sources.lake import Lake
from tests.hostile import CSV_LINES
from tests.support import utc_time, row_multiset, create_df

PAIR_SCHEMA = schemas.string_schema(["k", "v"])
DATED_PAIR_SCHEMA = schemas.build_schema(
    k=schemas.STRING, v=schemas.STRING, day=schemas.TIMESTAMP
)
LINES_SCHEMA = "line_text string, dt string, hour string"


def test_hour_partition_is_zero_padded_and_validated():
    assert HourPartition.parse("2025-7-1", 7).folder == "dt=2025-07-01/hour=07"
    for date, hour in [("2025-02-30", "07"), ("2025-07-01", "24"), ("*", "07")]:
        with pytest.raises(ValueError):
            HourPartition.parse(date, hour)


def test_read_company_file_matches_parsed_lines(spark, tmp_path):
    csv_path = tmp_path / "companies.csv"
    csv_path.write_text("\n".join(CSV_LINES[:-1]), encoding="utf-8")
    lines_df = create_df(spark, enumerate(CSV_LINES[:-1]), schemas.CSV_LINE_SCHEMA)

    file_rows = row_multiset(read_company_file(spark, str(csv_path)))

    assert file_rows == row_multiset(parse_company_lines(lines_df))
    assert {
        ("07", 'Alpha, "North"'),
        ("08", " alpha "),
        ("23", None),
        ("99", None),
    } <= set(file_rows)


def dated(df):
    """Add a `day` column that maps each key to one of three dates, or to null for a null key."""
    return df.withColumn("day", F.timestamp_seconds(F.ascii("k") % 3 * 86_400))


@pytest.fixture
def table(spark, tmp_path) -> KeyedTable:
    return KeyedTable(spark, str(tmp_path), DATED_PAIR_SCHEMA, ("k",), "day")


def test_keyed_table_upserts_and_deletes_match_dict_model(spark, table):
    rng, snapshots = random.Random(6), [{}]
    assert table.read().isEmpty()

    for version in range(8):
        changes = [
            (k, str(version), rng.random() < 0.3)
            for k in rng.sample([*"abcde", None], 3)
        ]
        table.commit(
            version,
            dated(
                create_df(
                    spark, changes, f"k string, v string, {TOMBSTONE_COLUMN} boolean"
                )
            ),
        )
        merged = snapshots[-1] | {
            k: None if is_deleted else v for k, v, is_deleted in changes
        }
        snapshots.append({k: v for k, v in merged.items() if v})
        assert row_multiset(table.read(), "k", "v") == dict.fromkeys(
            snapshots[-1].items(), 1
        )

    assert row_multiset(table.read(4), "k", "v") == dict.fromkeys(
        snapshots[5].items(), 1
    )


def test_keyed_table_writes_only_changed_partitions_and_ignores_failed_commits(
    spark, table, tmp_path
):
    table.commit(
        0,
        dated(
            create_df(
                spark,
                [("same", None), ("changed", "1"), (None, "dropped")],
                PAIR_SCHEMA,
            )
        ),
    )
    updated_df = dated(
        create_df(spark, [("same", None), ("changed", "2"), ("new", "3")], PAIR_SCHEMA)
    )
    failing_df = table.read(0).withColumn(
        "v", F.raise_error("made-up failure").cast("string")
    )

    with pytest.raises(Exception, match="made-up failure"):
        table.commit(1, failing_df)
    assert table.latest_version() == 0

    table.replace(1, table.read(0), updated_df)
    assert row_multiset(table.read()) == row_multiset(updated_df)
    assert row_multiset(table.read(dates={"1970-01-02"}), "k") == {("same",): 1}
    written_paths = map(str, tmp_path.glob("*/version-*1/*/*/*.parquet"))
    assert set(row_multiset(spark.read.parquet(*written_paths), "k")) == {
        ("changed",),
        ("new",),
    }


def test_keyed_table_rejects_version_gap(spark, table):
    with pytest.raises(FileNotFoundError):
        table.commit(1, dated(create_df(spark, [("a", "1")], PAIR_SCHEMA)))


def test_partition_overwrite_preserves_other_partitions_and_session_config(spark, lake):
    lake.companies.read()
    spark.sql(
        f"CREATE TABLE {lake.database}.older (k string, v string) USING parquet PARTITIONED BY (v)"
    )

    for table_name in ("older", "newer"):
        pair_table = lake.table(table_name, PAIR_SCHEMA, "v")
        pair_table.replace(create_df(spark, [("a", "1"), ("b", "2")], PAIR_SCHEMA))
        pair_table.replace(create_df(spark, [("c", "2")], PAIR_SCHEMA))
        assert row_multiset(pair_table.read()) == {("a", "1"): 1, ("c", "2"): 1}
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == "STATIC"


def test_partially_published_append_resumes_without_duplicates(
    spark, lake, monkeypatch
):
    lines_df = create_df(
        spark, [("{}", "2025-07-01", hour) for hour in ("07", "08", "09")], LINES_SCHEMA
    )
    publish_files = storage.publish_files

    def publish_one_then_fail(session, targets):
        publish_files(session, dict([targets.popitem()]))
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(storage, "publish_files", publish_one_then_fail)
        lake.raw.append(lines_df, "first")
    assert lake.raw.lines().count() == 1

    lake.raw.append(lines_df, "first")
    assert row_multiset(lake.raw.lines(), *lines_df.columns) == row_multiset(lines_df)


def test_new_catalog_discovers_existing_partitions(spark, lake):
    movements_df = create_df(
        spark, [{"dt": "2025-07-01", "hour": "07"}, {}], schemas.HOURLY_MOVEMENT_SCHEMA
    )
    lake.movements.replace(movements_df)

    reopened_lake = Lake(spark, lake.root, f"{lake.database}_again")
    assert row_multiset(reopened_lake.movements.read()) == row_multiset(movements_df)


def test_scratch_tables_are_written_under_scratch_root(spark):
    [file_path] = scratch.materialize(spark.range(1, numPartitions=1)).inputFiles()
    root = storage.qualify_path(spark, scratch.get_scratch_root(spark))
    assert storage.qualify_path(spark, file_path).startswith(root)


def test_scratch_tables_are_deleted_when_superseded_and_on_exit(spark):
    with scratch.ScratchSpace() as scratch_space:
        [first_path] = scratch_space.table(spark.range(1, numPartitions=1)).inputFiles()
        [second_path] = scratch_space.supersede(
            spark.range(1, numPartitions=1)
        ).inputFiles()
        assert (
            storage.is_file(spark, first_path),
            storage.is_file(spark, second_path),
        ) == (False, True)
    assert not storage.is_file(spark, second_path)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_root_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_kafka_url_and_flush_policy_map_to_source_options(spark):
    topic = topics.open_topic(
        spark, "kafka://one:9092,two:9092/movements", topics.FlushPolicy(500, 30)
    )

    assert topic.source_options == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "movements",
        "startingOffsets": "earliest",
        "minOffsetsPerTrigger": "500",
        "maxOffsetsPerTrigger": str(1_000_000 * spark.sparkContext.defaultParallelism),
        "maxTriggerDelay": "30s",
    }
    assert topics.open_topic(spark, "hdfs://namenode/topic").poll_seconds == 60


def test_kafka_records_convert_to_folder_topic_schemas(spark):
    kafka_df = create_df(
        spark,
        [(None, b"[]", partition, 40, utc_time("08:00")) for partition in (0, 2)],
        "key binary, value binary, partition int, offset long, timestamp timestamp",
    )
    messages_df = topics.messages_from_kafka(kafka_df)
    frames_df = topics.frames_from_kafka(kafka_df)

    assert (
        messages_df.drop("topic_partition").schema.toNullable()
        == schemas.MESSAGE_SCHEMA
    )
    assert frames_df.schema.toNullable() == schemas.FRAME_SCHEMA
    assert row_multiset(messages_df, "topic_partition", "message_offset") == {
        (0, 40): 1,
        (2, 40): 1,
    }
    assert row_multiset(frames_df) == {
        (40, "0:40", utc_time("08:00"), "[]"): 1,
        (2 * 2**48 + 40, "2:40", utc_time("08:00"), "[]"): 1,
    }
