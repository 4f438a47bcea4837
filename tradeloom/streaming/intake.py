"""Streaming jobs that ingest, route, enrich and deduplicate input with exactly-once appends."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    pmod,
    sha2,
    timestamp_millis,
    unhex,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from tradeloom.functions.text import escape_line_breaks
from tradeloom.functions.timestamps import batch_end_millis
from tradeloom.functions.vectors import format_vector, parse_vector
from tradeloom.operators.features import with_line_features, drop_null_vectors
from tradeloom.operators.legs import ReferenceData, enrich_trade_names
from tradeloom.operators.messages import drop_empty_messages, with_features
from tradeloom.operators.relational import deduplicate
from tradeloom.operators.tokens import PANE_SECONDS, message_tokens
from tradeloom.schemas import FEATURES, TABLE_SCHEMAS
from tradeloom.streaming.batches import BatchedJob, BatchRun
from tradeloom.streaming.job import Schedule, StreamJob

BATCH_PARTITION_COLUMN = "batch_end_ms"
TEXT_SCHEMA = f"value string, {BATCH_PARTITION_COLUMN} string"


def _batch_end_from_partition() -> Column:
    return timestamp_millis(col(BATCH_PARTITION_COLUMN).cast("bigint")).alias(
        "batch_end"
    )


class TopicRouter(StreamJob):
    """Writes non-empty messages unchanged, partitioned by topic."""

    def writers(
        self, stream: DataFrame, schedule: Schedule
    ) -> dict[str, DataStreamWriter]:
        """Partition the output without a shuffle, so a hot topic stays spread across tasks."""
        return {
            "topics": self._append(drop_empty_messages(stream), "topics").partitionBy(
                "topic"
            )
        }

    def messages(self) -> DataFrame:
        """Return the routed messages, with ``topic`` read from the partition directory."""
        return self._appended("topics", TABLE_SCHEMAS["messages"]).fillna({"topic": ""})


@dataclass(frozen=True)
class TradeEnrichmentJob(StreamJob):
    """Enriches JSON trade messages with bank, instrument and clearing house names."""

    reference: ReferenceData

    def writers(
        self, stream: DataFrame, schedule: Schedule
    ) -> dict[str, DataStreamWriter]:
        """Build a stateless stream-static join with the reference tables."""
        return {
            "named": self._append(enrich_trade_names(stream, self.reference), "named")
        }

    def trades(self) -> DataFrame:
        """Return the enriched trades."""
        return self._appended(
            "named",
            "message_id bigint, party_name string, party_city string, counterparty_name string, "
            "symbol_name string, last_price string, ccp_name string",
        )


@dataclass(frozen=True)
class MessageDeduplicator(StreamJob):
    """Deduplicates non-empty messages by topic and value, emitting the first occurrence.

    State holds a SHA-256 digest instead of each value. By default, duplicates are dropped however
    late they arrive. Setting ``horizon_seconds`` bounds the state by limiting deduplication to that
    long after the first occurrence is read.
    """

    horizon_seconds: int | None = None

    def writers(
        self, stream: DataFrame, schedule: Schedule
    ) -> dict[str, DataStreamWriter]:
        """Deduplicate in two stages to spread a heavily duplicated value across tasks."""
        hashed_df = drop_empty_messages(stream).withColumn(
            "digest", unhex(sha2("value", 256))
        )
        values_df = hashed_df.select("message_id", "topic", "value", "digest")
        unique_df = deduplicate(
            values_df, ["topic", "digest"], col("message_id"), self.horizon_seconds
        )
        return {"unique": self._append(unique_df.select("topic", "value"), "unique")}

    def values(self) -> DataFrame:
        """Return the deduplicated values for each topic."""
        return self._appended("unique", "topic string, value string")


class VectorIngestionJob(StreamJob):
    """Parses text file lines into a vector table and quarantines invalid lines."""

    def writers(
        self, stream: DataFrame, schedule: Schedule
    ) -> dict[str, DataStreamWriter]:
        """Build one writer for parsed vectors and one for quarantined lines."""
        parsed_df = with_line_features(stream)
        invalid_df = parsed_df.filter(col("features").isNull()).drop("features")
        return {
            "vectors": self._append(
                drop_null_vectors(parsed_df).drop("line"), "vectors"
            ),
            "quarantine": self._append(invalid_df, "quarantine"),
        }

    def vectors(self) -> DataFrame:
        """Return the parsed vectors."""
        schema = "line_id bigint, file_name string, arrival_time timestamp, features array<double>"
        return self._appended("vectors", schema)

    def bad_lines(self) -> DataFrame:
        """Return the quarantined lines that could not be parsed as vectors."""
        return self._appended("quarantine", TABLE_SCHEMAS["vector_lines"])


@dataclass(frozen=True)
class TokenFileWriter(StreamJob):
    """Writes tokens to text files partitioned by batch, one per line with line breaks escaped."""

    batch_seconds: int = PANE_SECONDS

    def writers(
        self, stream: DataFrame, schedule: Schedule
    ) -> dict[str, DataStreamWriter]:
        """Build a text sink that appends to each batch's partition as messages arrive."""
        lines_df = message_tokens(stream).select(
            escape_line_breaks(col("token")).alias("value"),
            batch_end_millis(col("arrival_time"), self.batch_seconds).alias(
                BATCH_PARTITION_COLUMN
            ),
        )
        return {
            "tokens": self._append(lines_df, "tokens", "text").partitionBy(
                BATCH_PARTITION_COLUMN
            )
        }

    def lines(self) -> DataFrame:
        """Return ``batch_end`` and ``line`` for every saved token."""
        tokens_df = self._appended("tokens", TEXT_SCHEMA, "text")
        return tokens_df.select(_batch_end_from_partition(), col("value").alias("line"))


@dataclass(frozen=True, kw_only=True)
class VectorFileWriter(BatchedJob):
    """Writes each batch's vectors as ``[a,b,c,d]`` lines in at most ``files_per_batch`` files.

    ``files_per_batch`` also caps write parallelism per batch, so raise it for very large batches.
    """

    files_per_batch: int = 10

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Parse each message's feature vector, leaving null if it has none."""
        return with_features(stream).select("message_id", "arrival_time", "features")

    def process(self, closed_df: DataFrame, run: BatchRun) -> None:
        """Write the closed batches, overwriting only their partitions."""
        file_bucket = pmod(xxhash64("message_id"), lit(self.files_per_batch))
        lines_df = (
            drop_null_vectors(closed_df)
            .repartition("batch", file_bucket)
            .select(
                format_vector(col("features")),
                col("batch").alias(BATCH_PARTITION_COLUMN),
            )
        )
        writer = lines_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(BATCH_PARTITION_COLUMN).text(self._path("vectors"))

    def vectors(self) -> DataFrame:
        """Return ``batch_end`` and ``features`` for every written line."""
        return self._appended("vectors", TEXT_SCHEMA, "text").select(
            _batch_end_from_partition(),
            parse_vector(col("value"), len(FEATURES)).alias("features"),
        )
