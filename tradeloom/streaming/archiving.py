"""Streaming jobs that archive trades and quarantine rejected messages."""

from abc import abstractmethod
from collections.abc import Mapping
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from tradeloom.functions.json_values import ALLOW_DUPLICATE_KEYS_CONF
from tradeloom.functions.numbers import to_number
from tradeloom.functions.timestamps import utc_date
from tradeloom.operators.messages import (
    REJECT_SCHEMA,
    drop_empty_messages,
    repair_weights,
    parse_and_validate_messages,
)
from tradeloom.operators.open_fields import parse_variant_objects
from tradeloom.schemas import ARCHIVE_FIELDS, CONSOLIDATED_SCHEMA, WEIGHT_FIELDS, to_ddl
from tradeloom.session import UNCOMPRESSED_CACHE, session_settings
from tradeloom.sources import folders
from tradeloom.sources.compaction import CompactedTable
from tradeloom.streaming.job import Schedule, StreamJob
from tradeloom.workspace import cached, materialize

TRADE_COLUMNS = {"message_id": "bigint", "arrival_time": "timestamp"} | ARCHIVE_FIELDS
REJECT_COLUMNS = ("message_id", "topic", "arrival_time", "reason", "value")
REPLAY_BATCH_ID = -1

# A task that writes more date partitions than this falls back to sorting its remaining rows.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


class _BaseArchiveJob(StreamJob):
    """Parses each non-empty message once and writes it to the archive or the rejects table."""

    columns: ClassVar[Mapping[str, str]] = TRADE_COLUMNS

    def writers(
        self, stream: DataFrame, schedule: Schedule
    ) -> dict[str, DataStreamWriter]:
        """Build one query for both outputs. Both writes are idempotent on micro-batch retry."""
        folders.create(self.spark, self.archive)
        parsed_df = self._triage(drop_empty_messages(stream))
        return {"archive": parsed_df.writeStream.foreachBatch(self._file)}

    @property
    def archive(self) -> str:
        """The archive path, which plans can read as the ``trade_legs`` table."""
        return self._path("archive")

    def rejects(self) -> DataFrame:
        """Return all rejected messages with their rejection reasons."""
        return self._table("rejects", REJECT_SCHEMA).read_all()

    def _triage(self, messages: DataFrame) -> DataFrame:
        return parse_and_validate_messages(messages)

    def _file(self, parsed_df: DataFrame, micro_batch_id: int) -> None:
        spark = parsed_df.sparkSession
        is_rejected = col("reason").isNotNull()
        with session_settings(spark, UNCOMPRESSED_CACHE), cached(parsed_df) as messages:
            rejects = messages.filter(is_rejected).select(*REJECT_COLUMNS)
            self._table("rejects").write(rejects, micro_batch_id)
            self._add(
                messages.filter(~is_rejected).select(*self.columns), micro_batch_id
            )

    @abstractmethod
    def _add(self, trades: DataFrame, micro_batch_id: int) -> None:
        """Write a micro-batch of trades to the archive."""


class TradeArchive(_BaseArchiveJob):
    """Archives typed trades, partitioned by ``trade_date`` and then by micro-batch."""

    def _add(
        self, trades: DataFrame, micro_batch_id: int, mode: str = "overwrite"
    ) -> None:
        # Most trades in a micro-batch share a date, so shuffling by date would cause skew. Each
        # task writes its own input instead, keeping one file open per date to avoid a sort.
        output_df = trades.withColumn("delivery", lit(micro_batch_id))
        writer = output_df.write.option("partitionOverwriteMode", "dynamic")
        with session_settings(output_df.sparkSession, _CONCURRENT_WRITER_SETTINGS):
            writer.parquet(self.archive, mode, ["trade_date", "delivery"])

    def _stored(self) -> DataFrame:
        return self._appended("archive", to_ddl(TRADE_COLUMNS | {"delivery": "bigint"}))

    def trades(self) -> DataFrame:
        """Return the archived trades."""
        return self._stored().select(*TRADE_COLUMNS)

    def replayed(self) -> DataFrame:
        """Return the trades that were initially rejected and later archived by a replay."""
        return (
            self._stored()
            .filter(col("delivery") == REPLAY_BATCH_ID)
            .select(*TRADE_COLUMNS)
        )

    def quarantined(self) -> DataFrame:
        """Return the rejected messages that have not been replayed."""
        return self.rejects().join(self.replayed(), "message_id", "left_anti")

    def replay(self) -> DataFrame:
        """Idempotently archive rejects that ``repair_weights`` can fix, and return all outcomes."""
        outcomes = materialize(repair_weights(self.rejects()), "repairs")
        repaired_df = outcomes.filter(col("status") == "replayed").select(
            *TRADE_COLUMNS
        )
        self._add(
            repaired_df.join(self.replayed(), "message_id", "left_anti"),
            REPLAY_BATCH_ID,
            "append",
        )
        return outcomes


class WholeMessageArchive(_BaseArchiveJob):
    """Archives every JSON object in full, partitioned by ``arrival_date`` and micro-batch.

    Fields are stored in one variant column, so new fields and type changes need no restart or
    rewrite. Readers extract typed columns with ``read_fields``. Duplicate keys keep the last value.
    """

    columns = {"message_id": "bigint", "arrival_time": "timestamp", "fields": "variant"}
    settings = ALLOW_DUPLICATE_KEYS_CONF

    def _triage(self, messages: DataFrame) -> DataFrame:
        return parse_variant_objects(
            messages.select("message_id", "topic", "arrival_time", "value")
        )

    def _add(self, trades: DataFrame, micro_batch_id: int) -> None:
        # No shuffle is needed: each task reads a short range of the log, which spans few dates.
        partition_cols = {
            "arrival_date": utc_date(col("arrival_time")),
            "delivery": lit(micro_batch_id),
        }
        writer = trades.withColumns(partition_cols).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.archive, "overwrite", list(partition_cols))

    def objects(self) -> DataFrame:
        """Return the archived objects. Filter on ``arrival_date`` for partition pruning."""
        schema = to_ddl(self.columns | {"arrival_date": "date", "delivery": "bigint"})
        return self._appended("archive", schema).drop("delivery")


class ConsolidatedArchive(_BaseArchiveJob):
    """Combines a legacy archive and the stream in a table keyed by ``origin`` and ``source_id``."""

    @property
    def table(self) -> CompactedTable:
        """The archive table, for reading or compaction."""
        return CompactedTable(
            self.spark, self.archive, CONSOLIDATED_SCHEMA, "trade_date"
        )

    def load(self, legs: DataFrame) -> None:
        """Backfill the legacy archive with weights converted to numbers, unless already loaded."""
        typed_df = legs.withColumns(
            {name: to_number(col(name)) for name in WEIGHT_FIELDS}
        )
        self._take(typed_df, "archive", "row_id", 0)

    def _add(self, trades: DataFrame, micro_batch_id: int) -> None:
        self._take(trades, "stream", "message_id", micro_batch_id + 1)

    def _take(self, df: DataFrame, origin: str, id_col: str, delivery_id: int) -> None:
        lineage_cols = lit(origin).alias("origin"), col(id_col).alias("source_id")
        self.table.append(
            df.select(*lineage_cols, "arrival_time", *ARCHIVE_FIELDS), delivery_id
        )
