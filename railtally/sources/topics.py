"""Kafka and file-backed topics for consuming feed frames and for publishing and consuming movement messages."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from railtally import schemas, storage
from railtally.sources.files import parquet_sink, read_parquet_sink, stream_parquet

# Per-core record limit for each micro-batch when processing a Kafka backlog. No records are skipped.
BATCH_RECORDS_PER_CORE = 1_000_000

# Offsets are per partition, so a frame ID packs the offset into these low bits and the partition above them.
_OFFSET_BITS = 48


@dataclass(frozen=True)
class FlushPolicy:
    """Flush when the pending count reaches `records` or after `seconds`, whichever comes first."""

    records: int = 1_000
    seconds: int = 60


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files, for replays and for running without a broker.

    `topic_partition` is set in files exported from multiple partitions and is null otherwise.
    """

    spark: SparkSession
    path: str
    flush: FlushPolicy = FlushPolicy()

    @property
    def poll_seconds(self) -> int:
        """The default poll interval. A file source cannot defer a batch, so this is the flush interval."""
        return self.flush.seconds

    def is_flush_due(self, last_flush_time: datetime) -> bool:
        """Return whether the flush interval has elapsed or enough records have arrived since the last flush."""
        if datetime.now(timezone.utc) - last_flush_time >= timedelta(
            seconds=self.flush.seconds
        ):
            return True
        if not storage.glob(self.spark, self.path):
            return False
        cutoff = last_flush_time.astimezone(timezone.utc).strftime(
            "%Y-%m-%dT%H:%M:%S.%f"
        )
        pending_df = self.spark.read.schema(schemas.MESSAGE_SCHEMA).parquet(
            self.path, modifiedAfter=cutoff
        )
        return pending_df.count() >= self.flush.records

    def frames(self) -> DataFrame:
        """Stream the topic's feed frames."""
        return stream_parquet(self.spark, self.path, schemas.FRAME_SCHEMA)

    def messages(self) -> DataFrame:
        """Stream the topic's messages, starting from the earliest on the first run."""
        return stream_parquet(self.spark, self.path, schemas.PARTITIONED_MESSAGE_SCHEMA)

    def writer(self, messages_df: DataFrame, checkpoint_dir: str) -> DataStreamWriter:
        """Return a writer that publishes `broker_time` and `payload` rows. No offsets are assigned."""
        return parquet_sink(
            messages_df.select("broker_time", "payload"), self.path, checkpoint_dir
        )

    def contents(self) -> DataFrame:
        """Read all messages published so far."""
        return read_parquet_sink(self.spark, self.path, schemas.MESSAGE_SCHEMA)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the spark-sql-kafka connector; `options` are passed through to it."""

    spark: SparkSession
    servers: str
    name: str
    flush: FlushPolicy = FlushPolicy()
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def poll_seconds(self) -> int:
        """The poll interval, kept short because the source defers each batch until the flush policy is met."""
        return 1

    @property
    def source_options(self) -> dict[str, str]:
        """The connector options for consuming the topic."""
        max_batch_records = (
            BATCH_RECORDS_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "minOffsetsPerTrigger": str(self.flush.records),
            "maxOffsetsPerTrigger": str(max(max_batch_records, self.flush.records)),
            "maxTriggerDelay": f"{self.flush.seconds}s",
            **self.options,
        }

    def frames(self) -> DataFrame:
        """Stream the topic's feed frames."""
        return frames_from_kafka(self._records())

    def messages(self) -> DataFrame:
        """Stream the topic's messages, starting from the earliest offset on the first run."""
        return messages_from_kafka(self._records())

    def writer(self, messages_df: DataFrame, checkpoint_dir: str) -> DataStreamWriter:
        """Return an at-least-once writer for unkeyed `payload` values. A batch interrupted by a crash is resent."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        values_df = messages_df.select(F.col("payload").alias("value"))
        return values_df.writeStream.format("kafka").options(
            checkpointLocation=checkpoint_dir, **options
        )

    def contents(self) -> DataFrame:
        """Read all messages still retained by the broker."""
        return messages_from_kafka(
            self.spark.read.load(format="kafka", **self.source_options)
        )

    def _records(self) -> DataFrame:
        return self.spark.readStream.load(format="kafka", **self.source_options)


Topic = FolderTopic | KafkaTopic


def open_topic(
    spark: SparkSession,
    uri: str,
    flush_policy: FlushPolicy = FlushPolicy(),
    kafka_options: Mapping[str, str] | None = None,
) -> Topic:
    """Return a `KafkaTopic` for a `kafka://host:port/name` URI, or a `FolderTopic` for any other path."""
    parsed_uri = urlsplit(uri)
    if parsed_uri.scheme == "kafka":
        return KafkaTopic(
            spark,
            parsed_uri.netloc,
            parsed_uri.path.strip("/"),
            flush_policy,
            kafka_options or {},
        )
    return FolderTopic(spark, uri, flush_policy)


def messages_from_kafka(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to topic messages, uniquely identified by `topic_partition` and `message_offset`."""
    return records_df.select(
        F.col("offset").alias("message_offset"),
        F.col("timestamp").alias("broker_time"),
        F.col("value").alias("payload"),
        F.col("partition").cast("long").alias("topic_partition"),
    )


def frames_from_kafka(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to feed frames. `message_id` is the key, or the unique `partition:offset` if null."""
    message_id = F.coalesce(
        F.col("key").cast("string"), F.concat_ws(":", "partition", "offset")
    )
    return records_df.select(
        (
            F.shiftleft(F.col("partition").cast("long"), _OFFSET_BITS) + F.col("offset")
        ).alias("frame_id"),
        message_id.alias("message_id"),
        F.col("timestamp").alias("received_at"),
        F.col("value").cast("string").alias("frame_body"),
    )
