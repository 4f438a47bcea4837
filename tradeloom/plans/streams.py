"""Plans that run a streaming job over the stored message log and return its output.

Reruns with the same ``out`` are incremental and read only new files. While the log is still
growing, pass ``complete=False`` to plans that accept it so that the last batch stays open.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_except, lit, map_keys, size, sort_array

from tradeloom.operators.dictionary import category_weights
from tradeloom.operators.messages import typed_trades
from tradeloom.operators.open_fields import field_timeline, non_null_fields, read_fields
from tradeloom.operators.relational import compute_once
from tradeloom.operators.reports import latest_reports
from tradeloom.operators.windows import Windows
from tradeloom.plans.common import (
    read_banks_and_symbols,
    read_message_stream,
    load_reference_data,
)
from tradeloom.schemas import (
    DELIMITED_TOPIC,
    FEATURES,
    REPORT_TOPIC,
    TEST_TOPIC,
    TRADES_TOPIC,
    WIRE_FIELDS,
)
from tradeloom.sources.tables import read_table, stream_table, table_path
from tradeloom.sources.topics import FolderSink
from tradeloom.streaming.archiving import TradeArchive, WholeMessageArchive
from tradeloom.streaming.intake import (
    MessageDeduplicator,
    TokenFileWriter,
    TopicRouter,
    TradeEnrichmentJob,
    VectorFileWriter,
    VectorIngestionJob,
)
from tradeloom.streaming.job import Schedule, run_concurrently
from tradeloom.streaming.pairing import LegPairingJob
from tradeloom.streaming.publishing import MomentReportPublisher, run_trade_stream
from tradeloom.streaming.totals import (
    DailyTotals,
    FeatureBaseline,
    LastTrades,
    MinuteTotals,
    ReadProgress,
    TokenCounts,
    TopicCounts,
)
from tradeloom.streaming.windowing import TokenWindows
from tradeloom.workspace import new_scratch_path

# Fields that producers have added or retyped over time, as column name -> (JSON path, JSON type).
EVOLVED_FIELDS = {
    "volume_number": ("$.volume", "number"),
    "volume_text": ("$.volume", "text"),
    "desk_number": ("$.desk", "number"),
    "desk_text": ("$.desk", "text"),
    "amended": ("$.amended", "boolean"),
    "tags": ("$.tags", "texts"),
    "origin_price": ("$.origin.price", "number"),
    "note": ("$.note", "text"),
}


def stream_cluster_reports(
    spark: SparkSession, tables: str, out: str | None = None, complete: bool = True
) -> DataFrame:
    """Run the main job: report statistics, clusters and labelled examples per five-second batch."""
    out = out or new_scratch_path(spark, "reports")
    log_path = table_path(tables, "messages")
    run_trade_stream(
        spark,
        source=log_path,
        topics=TRADES_TOPIC,
        reports=f"{out}/topics",
        folder=out,
        dictionary=category_weights(*read_banks_and_symbols(spark, tables), FEATURES),
        schedule=Schedule(final=complete),
    )
    return latest_reports(FolderSink(spark, f"{out}/topics").read(REPORT_TOPIC))


def archive_trades(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Append trades to a typed archive partitioned by date, quarantining rejected messages."""
    job = TradeArchive(spark, out or new_scratch_path(spark, "archive"))
    return (
        job.run(read_message_stream(spark, tables, TRADES_TOPIC))
        .trades()
        .drop("arrival_time")
    )


def _archive_raw_messages(
    spark: SparkSession, tables: str, out: str | None, max_bytes: int | None = None
) -> DataFrame:
    job = WholeMessageArchive(spark, out or new_scratch_path(spark, "archive"))
    return job.run(
        read_message_stream(spark, tables, TRADES_TOPIC, max_bytes)
    ).objects()


def archive_evolving_fields(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    fields: Mapping[str, Sequence[str]] = EVOLVED_FIELDS,
    max_bytes: int | None = None,
) -> DataFrame:
    """Archive raw trade messages and extract the given ``fields`` across schema versions.

    Also returns the number of non-null fields (``filled``) and which of them are outside the wire
    schema. A backlog is processed in micro-batches of ``max_bytes`` of log files.
    """
    raw_messages = _archive_raw_messages(spark, tables, out, max_bytes)
    return compute_once(raw_messages, names=map_keys(non_null_fields())).select(
        "message_id",
        size("names").alias("filled"),
        sort_array(array_except("names", lit(list(WIRE_FIELDS)))).alias("new_fields"),
        *read_fields(fields),
    )


def type_whole_messages(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Read typed trades from the raw message archive, so analyses do not need a second archive."""
    return typed_trades(_archive_raw_messages(spark, tables, out)).drop("arrival_time")


def track_field_changes(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Report when each field was first and last seen with each JSON type, to detect schema drift."""
    return field_timeline(_archive_raw_messages(spark, tables, out))


def live_batch_counts(
    spark: SparkSession, tables: str, out: str | None = None, complete: bool = True
) -> DataFrame:
    """Run a report job and return its received, dropped and accepted message counts per batch."""
    out = out or new_scratch_path(spark, "reports")
    job = MomentReportPublisher(spark, out, sink=FolderSink(spark, f"{out}/topics"))
    job.run(read_message_stream(spark, tables, TRADES_TOPIC), Schedule(final=complete))
    return job.intake.counts()


def route_by_topic(
    spark: SparkSession, tables: str, out: str | None = None, topics: str | None = None
) -> DataFrame:
    """Route each non-empty message to its topic's folder, for single-topic consumers."""
    job = TopicRouter(spark, out or new_scratch_path(spark, "routed"))
    routed = job.run(read_message_stream(spark, tables, topics)).messages()
    return routed.select(
        "message_id", "topic", "partition_no", "offset_no", "message_key", "value"
    )


def stream_enrich_trades(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Enrich streaming trades with bank, instrument and clearing house names."""
    reference = load_reference_data(spark, tables).stored()
    job = TradeEnrichmentJob(spark, out or new_scratch_path(spark, "named"), reference)
    return job.run(read_message_stream(spark, tables, TRADES_TOPIC)).trades()


def stream_drop_resent(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    horizon_seconds: int | None = None,
) -> DataFrame:
    """Deduplicate messages that producers resent on the JSON trade topics."""
    job = MessageDeduplicator(
        spark, out or new_scratch_path(spark, "unique"), horizon_seconds
    )
    return job.run(
        read_message_stream(spark, tables, f"{TRADES_TOPIC},{TEST_TOPIC}")
    ).values()


def stream_pair_legs(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Confirm trades by matching buy and sell legs that arrive within a minute of each other."""
    job = LegPairingJob(spark, out or new_scratch_path(spark, "pairs"))
    return job.run(read_message_stream(spark, tables, TRADES_TOPIC)).pairs()


def write_vector_batches(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    files_per_batch: int = 10,
    complete: bool = True,
) -> DataFrame:
    """Write each five-second batch's feature vectors to a folder of text files for later training."""
    job = VectorFileWriter(
        spark,
        out or new_scratch_path(spark, "vectors"),
        files_per_batch=files_per_batch,
    )
    return job.run(
        read_message_stream(spark, tables, TRADES_TOPIC), Schedule(final=complete)
    ).vectors()


def read_vector_folder(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Load vector text files into a training table and return the vectors and malformed lines."""
    job = VectorIngestionJob(spark, out or new_scratch_path(spark, "training"))
    job.run(stream_table(spark, tables, "vector_lines"))
    malformed_lines = job.bad_lines().withColumnRenamed("line", "bad_line")
    return (
        job.vectors()
        .unionByName(malformed_lines, allowMissingColumns=True)
        .drop("arrival_time")
    )


def stream_token_counts(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Write the comma-separated feed's tokens as text and count them per ten-second batch."""
    out = out or new_scratch_path(spark, "tokens")
    count_job = TokenCounts(spark, out)
    run_concurrently(
        [count_job, TokenFileWriter(spark, out)],
        read_message_stream(spark, tables, DELIMITED_TOPIC),
    )
    return count_job.per_batch()


def sliding_token_counts(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Count the comma-separated feed's tokens in one-minute windows sliding every ten seconds."""
    job = TokenCounts(spark, out or new_scratch_path(spark, "tokens"))
    return job.run(read_message_stream(spark, tables, DELIMITED_TOPIC)).sliding()


def close_token_windows(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    length: int = Windows.length,
    slide: int = Windows.slide,
    lateness: int = Windows.lateness,
) -> DataFrame:
    """Publish token counts once per sliding event-time window and return them with late counts."""
    window_config = Windows(length, slide, lateness)
    job = TokenWindows(
        spark, out or new_scratch_path(spark, "windows"), windows=window_config
    )
    return job.run(read_message_stream(spark, tables, DELIMITED_TOPIC)).with_late()


def close_arrival_windows(
    spark: SparkSession, tables: str, out: str | None = None, complete: bool = True
) -> DataFrame:
    """Publish token counts once per arrival-time window, using bounded state.

    Windows are one minute long and slide every ten seconds.
    """
    window_config = Windows(lateness=0, by_arrival=True)
    job = TokenWindows(
        spark, out or new_scratch_path(spark, "windows"), windows=window_config
    )
    job.run(
        read_message_stream(spark, tables, DELIMITED_TOPIC), Schedule(final=complete)
    )
    return job.published()


def running_topic_counts(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Compute running counts of non-empty messages, per topic and overall, to monitor traffic."""
    job = TopicCounts(spark, out or new_scratch_path(spark, "counts"))
    return job.run(read_message_stream(spark, tables)).totals()


def topic_read_progress(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Report read progress, the offset to resume from and offset gaps for each topic partition."""
    job = ReadProgress(spark, out or new_scratch_path(spark, "offsets"))
    return job.run(read_message_stream(spark, tables)).partitions()


def running_feature_stats(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Compute each feature's cumulative mean and variance as a baseline for individual batches."""
    job = FeatureBaseline(spark, out or new_scratch_path(spark, "baseline"))
    return job.run(read_message_stream(spark, tables, TRADES_TOPIC)).running()


def stream_last_trade(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Track each instrument's latest trade. Older trades that arrive late do not overwrite it."""
    job = LastTrades(spark, out or new_scratch_path(spark, "last-trades"))
    return job.run(read_message_stream(spark, tables, TRADES_TOPIC)).totals()


def stream_trade_time_windows(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Aggregate leg count, volume and late leg count per exchange and minute of trade time."""
    job = MinuteTotals(spark, out or new_scratch_path(spark, "minutes"))
    return job.run(read_message_stream(spark, tables, TRADES_TOPIC)).totals()


def upsert_daily_totals(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Backfill daily totals per instrument from the archive, then upsert them from the stream."""
    job = DailyTotals(spark, out or new_scratch_path(spark, "daily"))
    job.backfill(read_table(spark, tables, "trade_legs"))
    return job.run(read_message_stream(spark, tables, TRADES_TOPIC)).totals()
