"""Sources and sinks for message topics, backed by Kafka or by Parquet files with the same columns.

A location is either ``kafka://host:port[,host:port]`` or a path. Kafka requires Spark's
``spark-sql-kafka-0-10`` connector on the classpath. A record's timestamp is used as its arrival
time, so topics should be configured with ``message.timestamp.type=LogAppendTime``.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    create_map,
    current_timestamp,
    desc,
    lit,
    map_entries,
    monotonically_increasing_id,
    shiftleft,
    spark_partition_id,
    struct,
    to_json,
)

from tradeloom.schemas import TABLE_SCHEMAS
from tradeloom.sources import folders
from tradeloom.sources.admission import kafka_rate_limit_options
from tradeloom.sources.tables import (
    read_parquet,
    repartition_if_unsplittable,
    stream_parquet,
)
from tradeloom.sources.versions import VersionedTable

KAFKA_SCHEME = "kafka://"
PARTITION_BITS = 16
PUBLISHED_SCHEMA = f"{TABLE_SCHEMAS['messages']}, headers map<string, string>"
# The lower bits of monotonically_increasing_id(), which hold the row index within a partition.
ROW_INDEX_MASK = (1 << 33) - 1


def parse_topic_names(topics: str | None) -> list[str]:
    """Split a comma-separated list into trimmed topic names. An empty result means all topics."""
    return [name.strip() for name in (topics or "").split(",") if name.strip()]


def _filter_topics(messages: DataFrame, topics: str | None) -> DataFrame:
    names = parse_topic_names(topics)
    return messages.filter(col("topic").isin(names)) if names else messages


def kafka_options(source: str, topics: str | None) -> dict[str, str]:
    """Build reader options that subscribe to ``topics`` from the earliest offset."""
    names = parse_topic_names(topics)
    subscription = (
        {"subscribe": ",".join(names)} if names else {"subscribePattern": ".*"}
    )
    servers = source.removeprefix(KAFKA_SCHEME)
    return {
        "kafka.bootstrap.servers": servers,
        "startingOffsets": "earliest",
        **subscription,
    }


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema.

    ``message_id`` packs the offset and partition, so it is unique within a topic.
    """
    return records.select(
        (shiftleft("offset", PARTITION_BITS) + col("partition")).alias("message_id"),
        "topic",
        col("partition").alias("partition_no"),
        col("offset").alias("offset_no"),
        col("timestamp").alias("arrival_time"),
        col("key").cast("string").alias("message_key"),
        col("value").cast("string").alias("value"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert outgoing messages to the schema that Spark's Kafka writer expects."""
    headers = map_entries("headers").cast("array<struct<key: string, value: binary>>")
    return messages.select(
        col("message_key").alias("key"), "value", headers.alias("headers")
    )


def read_topics(
    spark: SparkSession, log_path: str, topics: str | None = None
) -> DataFrame:
    """Batch-read the messages of ``topics`` from a Parquet message log."""
    messages = read_parquet(spark, log_path, "messages")
    return repartition_if_unsplittable(_filter_topics(messages, topics), log_path)


def read_topic_stream(
    spark: SparkSession,
    source: str,
    topics: str | None = None,
    per_trigger: int | None = None,
    max_bytes: int | None = None,
) -> DataFrame:
    """Stream ``topics`` from the earliest offset, or resume from the job's checkpoint.

    Each micro-batch is limited to ``per_trigger`` Kafka messages or log files if set, otherwise to
    ``max_bytes``, whose default scales with the number of cores.
    """
    if source.startswith(KAFKA_SCHEME):
        options = kafka_options(source, topics) | kafka_rate_limit_options(
            spark, per_trigger, max_bytes
        )
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )
    messages = stream_parquet(
        spark, source, TABLE_SCHEMAS["messages"], per_trigger, max_bytes
    )
    return repartition_if_unsplittable(_filter_topics(messages, topics), source)


class TopicSink(Protocol):
    """Interface for publishing messages to a topic."""

    def send(
        self, messages: DataFrame, topic: str, delivery_id: int | None = None
    ) -> None:
        """Publish messages built by ``publish_json``. Streaming callers pass a ``delivery_id``."""


@dataclass(frozen=True)
class FolderSink:
    """File sink with one single-writer message log per topic. Duplicate deliveries are skipped."""

    spark: SparkSession
    folder: str

    def _table(self, topic: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/{topic}", PUBLISHED_SCHEMA)

    def send(
        self, messages: DataFrame, topic: str, delivery_id: int | None = None
    ) -> None:
        """Append messages to a topic, with one topic partition per task and increasing offsets."""
        table = self._table(topic)
        delivery_id = table.next_revision() if delivery_id is None else delivery_id
        if table.has(delivery_id):
            return
        row_index = monotonically_increasing_id().bitwiseAND(ROW_INDEX_MASK)
        with_offsets_df = (
            messages.coalesce(1 << PARTITION_BITS)
            .sortWithinPartitions("arrival_time")
            .withColumn("partition_no", spark_partition_id())
            .withColumn("offset_no", row_index + self._next_offset(table, delivery_id))
        )
        message_id = shiftleft("offset_no", PARTITION_BITS) + col("partition_no")
        output_df = with_offsets_df.withColumns(
            {"message_id": message_id, "topic": lit(topic)}
        )
        table.publish(output_df, delivery_id)

    @staticmethod
    def _next_offset(table: VersionedTable, delivery_id: int) -> int:
        for revision in filter(table.has, reversed(range(delivery_id))):
            last_row = (
                table.read(revision)
                .select("offset_no")
                .orderBy(desc("offset_no"))
                .first()
            )
            if last_row:
                return last_row.offset_no + 1
        return 0

    def log(self, topic: str) -> str:
        """Return the topic's log path, creating it so consumers can start before any message."""
        folders.create(self.spark, self._table(topic).path)
        return self._table(topic).path

    def read(self, topic: str) -> DataFrame:
        """Read all messages published to a topic."""
        return self._table(topic).read_all()


@dataclass(frozen=True)
class KafkaSink:
    """Kafka sink with at-least-once delivery: a retried micro-batch is sent again."""

    servers: str

    def send(
        self, messages: DataFrame, topic: str, delivery_id: int | None = None
    ) -> None:
        """Produce the messages to a Kafka topic."""
        writer = to_kafka_records(messages).write.format("kafka")
        writer.option("kafka.bootstrap.servers", self.servers).option(
            "topic", topic
        ).save()


def open_sink(spark: SparkSession, location: str) -> TopicSink:
    """Return a Kafka sink for a ``kafka://`` location, otherwise a file sink."""
    if location.startswith(KAFKA_SCHEME):
        return KafkaSink(location.removeprefix(KAFKA_SCHEME))
    return FolderSink(spark, location)


def publish_json(
    df: DataFrame,
    sink: TopicSink,
    topic: str,
    delivery_id: int | None = None,
    header_cols: Sequence[str] = (),
    arrival_time: Column | None = None,
) -> None:
    """Publish one keyless JSON message per row, moving ``header_cols`` into the message headers.

    A file sink records ``arrival_time``, which defaults to now. Kafka sets its own timestamp.
    """
    payload = struct(*(name for name in df.columns if name not in header_cols))
    header_exprs = (
        expr for name in header_cols for expr in (lit(name), col(name).cast("string"))
    )
    messages = df.select(
        (current_timestamp() if arrival_time is None else arrival_time).alias(
            "arrival_time"
        ),
        lit(None).cast("string").alias("message_key"),
        to_json(payload, {"ignoreNullFields": "false"}).alias("value"),
        create_map(*header_exprs).cast("map<string, string>").alias("headers"),
    )
    sink.send(messages, topic, delivery_id)
