"""A common interface for message topics backed by Kafka or a directory of Parquet files."""

import json
import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    current_timestamp,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    substring_index,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamReader

from orderlake.functions.times import micros_to_timestamp
from orderlake.schemas import ENVELOPE, ORDERS_TOPIC
from orderlake.sources import files
from orderlake.sources.arrivals import create_file_stream_reader
from orderlake.sources.scratch import temporary_folder
from orderlake.sources.versioned import Progress

STARTING_OFFSETS = ("earliest", "latest")
SEND_HEADER = "send"

# Maps each envelope column to its name in Spark's Kafka connector.
_KAFKA_COLUMN_NAMES = {
    "topic": "topic",
    "partition_no": "partition",
    "msg_offset": "offset",
    "msg_time": "timestamp",
    "timestamp_type": "timestampType",
    "msg_key": "key",
    "msg_value": "value",
}


class UnconfirmedSendError(RuntimeError):
    """Raised when some published messages cannot be found in the topic."""


@dataclass(frozen=True)
class Topic(ABC):
    """A named topic at `address` whose messages follow the `ENVELOPE` schema.

    `start` sets a new subscriber's starting offsets: `earliest` for all messages, or `latest`
    for only those published after it subscribes. `options` are passed to Spark's connector.
    """

    spark: SparkSession
    address: str
    name: str = ORDERS_TOPIC
    start: str = "earliest"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    may_repeat_offsets: ClassVar[bool]

    def __post_init__(self) -> None:
        if self.start not in STARTING_OFFSETS:
            raise ValueError(
                f"start must be one of {STARTING_OFFSETS}, not {self.start!r}"
            )

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the topic's current messages as a batch DataFrame."""

    @abstractmethod
    def subscribe(self, checkpoint_dir: str) -> DataFrame:
        """Stream raw messages for the job that checkpoints to `checkpoint_dir`."""

    @abstractmethod
    def next_offsets(self, known_offsets: Mapping[int, int]) -> dict[int, int]:
        """Return each partition's exclusive end offset, given previously fetched offsets."""

    def publish(
        self, values_df: DataFrame, progress: Progress | None = None
    ) -> DataFrame:
        """Publish each `msg_value` without a key and confirm delivery by reading it back.

        Returns each `send_no` with its destination `topic`, `partition_no` and `msg_offset`.
        `send_no` is generated if absent and must be unique if provided. Raises if a send fails
        or cannot be confirmed.
        """
        if "send_no" not in values_df.columns:
            values_df = values_df.withColumn("send_no", monotonically_increasing_id())
        return self._send(
            values_df.select("send_no", col("msg_value").cast("binary")), progress
        )

    @abstractmethod
    def _send(self, values_df: DataFrame, progress: Progress | None) -> DataFrame: ...


class KafkaTopic(Topic):
    """A Kafka topic with its bootstrap servers in `address`; requires Spark's Kafka connector.

    Each offset is read once. Delivery is at-least-once, since a retried task resends its rows.
    A header tags each message, so an identical one from another producer cannot confirm delivery.
    """

    may_repeat_offsets = False

    def read(self) -> DataFrame:
        return _rename_kafka_columns(self._load(self.spark.read))

    def subscribe(self, checkpoint_dir: str) -> DataFrame:
        return _rename_kafka_columns(
            self._load(self.spark.readStream, startingOffsets=self.start)
        )

    def next_offsets(self, known_offsets: Mapping[int, int]) -> dict[int, int]:
        # A stream starting at "latest" reads no messages but still reports the end offsets.
        probe_df = self._load(self.spark.readStream, startingOffsets="latest")
        with temporary_folder(self.spark) as checkpoint_dir:
            writer = probe_df.writeStream.trigger(availableNow=True)
            query = writer.start(format="noop", checkpointLocation=checkpoint_dir)
            query.awaitTermination()
        (source_progress,) = json.loads(query.lastProgress.json)["sources"]
        end_offsets = (
            source_progress.get("latestOffset") or source_progress["endOffset"]
        ).get(self.name, {})
        return {int(partition): offset for partition, offset in end_offsets.items()}

    def _send(self, values_df: DataFrame, progress: Progress | None) -> DataFrame:
        pre_send_offsets = self.next_offsets({})
        tag_prefix = f"{uuid.uuid4().hex}:"
        tag = concat(lit(tag_prefix), col("send_no").cast("string")).cast("binary")
        headers = array(struct(lit(SEND_HEADER).alias("key"), tag.alias("value")))
        messages_df = values_df.select(
            col("msg_value").alias("value"), headers.alias("headers")
        )
        messages_df.write.format("kafka").options(
            **self._settings(topic=self.name)
        ).save()

        starting_offsets = (
            json.dumps({self.name: pre_send_offsets})
            if pre_send_offsets
            else "earliest"
        )
        recent_df = self._load(
            self.spark.read, startingOffsets=starting_offsets, includeHeaders="true"
        )
        position = struct("topic", "partition", "offset").alias("at")
        headers_df = recent_df.select(position, inline("headers"))
        header_value = col("value").cast("string")
        matched_df = headers_df.filter(
            (col("key") == SEND_HEADER) & header_value.startswith(tag_prefix)
        )
        send_no = substring_index(header_value, ":", -1).cast("bigint").alias("send_no")
        confirmed_df = (
            matched_df.groupBy(send_no)
            .agg(F.min("at").alias("at"))
            .select("send_no", "at.*")
        )
        if (missing_count := values_df.count() - confirmed_df.count()) > 0:
            raise UnconfirmedSendError(
                f"{missing_count} messages were not found in {self.name}"
            )
        return confirmed_df.toDF("send_no", "topic", "partition_no", "msg_offset")

    def _settings(self, **overrides: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.address, **self.options, **overrides}

    def _load(
        self, reader: DataFrameReader | DataStreamReader, **overrides: str
    ) -> DataFrame:
        reader_options = self._settings(subscribe=self.name, **overrides)
        return reader.format("kafka").options(**reader_options).load()


class FolderTopic(Topic):
    """A topic backed by Parquet files in the `address` directory and its subdirectories.

    Reads archived message logs and acts as a file sink for jobs that run without a broker.
    Published messages have a null partition and offset. Multiple topics may share a directory.
    """

    may_repeat_offsets = True

    def read(self) -> DataFrame:
        return self._load(
            self.spark.read.schema(ENVELOPE).option("recursiveFileLookup", True)
        )

    def subscribe(self, checkpoint_dir: str) -> DataFrame:
        messages_df = self._load(create_file_stream_reader(self.spark, ENVELOPE))
        if self.start == "earliest":
            return messages_df

        def get_end_position() -> list:
            published_df = self.read().filter(isnull("msg_offset"))
            latest_micros = published_df.select(unix_micros(F.max("msg_time"))).first()[
                0
            ]
            return [list(self.next_offsets({}).items()), latest_micros or 0]

        start_offsets, start_micros = files.get_or_create_json(
            self.spark, f"{checkpoint_dir}/start", get_end_position
        )
        is_newly_published = isnull("msg_offset") & (
            col("msg_time") > micros_to_timestamp(start_micros)
        )
        return messages_df.filter(
            _start_offset_filter(dict(start_offsets)) | is_newly_published
        )

    def next_offsets(self, known_offsets: Mapping[int, int]) -> dict[int, int]:
        max_offsets_df = (
            self.read()
            .filter(_start_offset_filter(known_offsets))
            .groupBy("partition_no")
            .max("msg_offset")
        )
        return {
            **known_offsets,
            **{partition: offset + 1 for partition, offset in max_offsets_df.collect()},
        }

    def _send(self, values_df: DataFrame, progress: Progress | None) -> DataFrame:
        """Write a batch of messages to its own directory; idempotent for a given `progress`."""
        batch_id = (
            f"{progress.writer}-{progress.position}" if progress else uuid.uuid4().hex
        )
        batch_dir = f"{self.address}/{self.name}-{batch_id}"
        envelope_values = {
            "topic": self.name,
            "msg_time": current_timestamp(),
            "timestamp_type": 0,
            "msg_value": col("msg_value"),
        }
        envelope_cols = [
            lit(envelope_values.get(column.name))
            .cast(column.dataType)
            .alias(column.name)
            for column in ENVELOPE
        ]
        messages_df = values_df.select(*envelope_cols, "send_no")
        if not files.exists(self.spark, batch_dir):
            with files.staging_folder(self.spark, self.address) as staging_dir:
                messages_df.write.parquet(staging_dir)
                files.move_into_place(self.spark, staging_dir, batch_dir)
        stored_df = self.spark.read.schema(messages_df.schema).parquet(batch_dir)
        return stored_df.select("send_no", "topic", "partition_no", "msg_offset")

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        messages_df = reader.options(**self.options).parquet(self.address)
        return messages_df.filter(col("topic") == self.name)


def _rename_kafka_columns(messages_df: DataFrame) -> DataFrame:
    return messages_df.select(
        *[col(old).alias(new) for new, old in _KAFKA_COLUMN_NAMES.items()]
    )


def _start_offset_filter(offsets: Mapping[int, int]) -> Column:
    """Match messages at or after `offsets`, or in unlisted partitions. Older files are skipped."""
    predicates = [
        f"partition_no = {partition} AND msg_offset >= {offset}"
        for partition, offset in offsets.items()
    ]
    is_unlisted_partition = isnotnull("partition_no") & ~col("partition_no").isin(
        *offsets
    )
    return is_unlisted_partition | expr(" OR ".join(predicates) or "false")


def open_topic(
    spark: SparkSession,
    address: str,
    name: str = ORDERS_TOPIC,
    start: str = "earliest",
    options: Mapping[str, str] | None = None,
) -> Topic:
    """Return a `KafkaTopic` for `kafka://host:port[,host:port]`, otherwise a `FolderTopic`."""
    topic_cls = KafkaTopic if address.startswith("kafka://") else FolderTopic
    return topic_cls(
        spark, address.removeprefix("kafka://"), name, start, options or {}
    )
