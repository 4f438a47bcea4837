"""Multi-stage pipelines in which each job reads the previous job's output.

Rerunning a plan with the same ``out`` resumes where it left off without reprocessing data.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, when

from tradeloom.functions.timestamps import batch_end
from tradeloom.operators.archive import daily_positions
from tradeloom.operators.dictionary import category_weights
from tradeloom.operators.features import attach_vector
from tradeloom.operators.messages import with_features
from tradeloom.operators.reports import latest_reports, report_batch_end
from tradeloom.operators.scoring import BASELINE_CENTERS, nearest_centers
from tradeloom.operators.symbols import latest_quotes
from tradeloom.plans.common import (
    read_archive_vectors,
    read_banks_and_symbols,
    lookup_tables,
    read_message_stream,
    report_load_counts,
    read_stored_messages,
)
from tradeloom.plans.reference import convert_delivery
from tradeloom.schemas import (
    CSV_HEADERS,
    FEATURE_WEIGHTS,
    FEATURES,
    REPORT_TOPIC,
    TRADES_TOPIC,
)
from tradeloom.sources.releases import Release
from tradeloom.sources.symbol_table import SymbolTable
from tradeloom.sources.tables import Tables, read_table, stream_table, table_path
from tradeloom.sources.topics import FolderSink
from tradeloom.streaming.archiving import ConsolidatedArchive, TradeArchive
from tradeloom.streaming.job import Schedule
from tradeloom.streaming.publishing import LegPublisher, run_trade_stream
from tradeloom.workspace import materialize, new_scratch_path

HOUR_SECONDS = 3_600


def _publish_legs(
    spark: SparkSession, tables: str, out: str
) -> tuple[LegPublisher, Tables]:
    """Publish legs as of trade time; return the job and tables using its topic as ``messages``."""
    sink = FolderSink(spark, f"{out}/topics")
    reference, max_ids = lookup_tables(spark, tables)
    job = LegPublisher(
        spark, f"{out}/sender", reference, max_ids, sink, at_trade_time=True
    )
    job.publish(stream_table(spark, tables, "executions"))
    return job, Tables(tables, messages=sink.log(TRADES_TOPIC))


def delivery_to_positions(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Load reference CSVs, publish and archive the executions, and compute bank positions.

    Records each stage's row count in ``load_counts``. Raises ``RuntimeError`` if the archived and
    rejected counts do not add up to the published count.
    """
    out = out or new_scratch_path(spark, "positions")
    release = Release(spark, f"{out}/reference")
    if not release.exists():
        convert_delivery(
            read_table(spark, tables, "reference_lines", spread=True), release.folder
        )
    publisher, tables = _publish_legs(spark, release.over(tables), out)
    archive = TradeArchive(spark, out).run(
        read_message_stream(spark, tables, TRADES_TOPIC)
    )

    counts = {name: read_table(spark, tables, name).count() for name in CSV_HEADERS} | {
        "executions_set_aside": publisher.set_aside().count(),
        "published": read_stored_messages(spark, tables).count(),
        "archived": archive.trades().count(),
        "rejected": archive.rejects().count(),
    }
    report_load_counts(spark, out, "delivery_to_positions", **counts)
    if counts["published"] != counts["archived"] + counts["rejected"]:
        raise RuntimeError(f"published legs are not all archived or rejected: {counts}")
    legs = read_archive_vectors(spark, Tables(tables, trade_legs=archive.archive))
    scored = nearest_centers(legs, BASELINE_CENTERS)
    positions = daily_positions(scored, ["country", "currency", "cluster"])
    return positions.select(*positions.drop("cluster").columns, "cluster")


def executions_to_reports(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    batch_seconds: int = HOUR_SECONDS,
) -> DataFrame:
    """Run the publisher, report job and consumer; return each batch's leg counts and report.

    The topic is left open. The final batch is reported because wall-clock time is past its end.
    """
    out = out or new_scratch_path(spark, "reports")
    publisher, tables = _publish_legs(spark, tables, out)
    run_trade_stream(
        spark,
        source=table_path(tables, "messages"),
        topics=TRADES_TOPIC,
        reports=f"{out}/topics",
        folder=f"{out}/reporter",
        dictionary=category_weights(*read_banks_and_symbols(spark, tables), FEATURES),
        schedule=Schedule(by_clock=True),
        batch_seconds=batch_seconds,
    )
    batch_counts = (
        with_features(read_stored_messages(spark, tables))
        .groupBy(batch_end(col("arrival_time"), batch_seconds).alias("batch_end"))
        .agg(count("*").alias("published"), count("features").alias("n"))
        .withColumn("rejected", col("published") - col("n"))
    )
    reports = latest_reports(publisher.sink.read(REPORT_TOPIC)).select(
        report_batch_end(),
        col("rdd_stats")[0].alias("means"),
        col("rdd_stats")[1].alias("variances"),
        "cluster_centers",
        "cluster_nums",
    )
    return batch_counts.join(reports, "batch_end", "left")


def replay_rejected_messages(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Repair quarantined messages by re-encoding their weights, and archive each exactly once."""
    job = TradeArchive(spark, out or new_scratch_path(spark, "archive"))
    outcomes = job.run(read_message_stream(spark, tables, TRADES_TOPIC)).replay()
    archived = job.replayed().select(
        "message_id", array(*FEATURE_WEIGHTS).alias("features")
    )
    return outcomes.select("message_id", "status", "repaired").join(
        archived, "message_id", "left"
    )


def consolidate_archive(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Merge historical and streamed legs into a compacted archive; return it with cluster IDs."""
    job = ConsolidatedArchive(spark, out or new_scratch_path(spark, "archive"))
    job.load(read_table(spark, tables, "trade_legs", spread=True))
    job.run(read_message_stream(spark, tables, TRADES_TOPIC)).table.compact()
    vectors = attach_vector(job.table.read(), array(*FEATURE_WEIGHTS))
    has_vector = col("features").isNotNull()
    return nearest_centers(vectors, BASELINE_CENTERS).select(
        *(
            "origin",
            "source_id",
            "arrival_time",
            "trade_date",
            "party",
            "exchange",
            "symbol",
        ),
        *("side", "price", "volume"),
        *(when(has_vector, col(name)).alias(name) for name in ("cluster", "distance")),
    )


def apply_symbol_deliveries(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Update the symbol table from a CSV delivery, a candidate list and a raw list."""
    table = SymbolTable(spark, out or new_scratch_path(spark, "symbols"))
    responses = read_table(spark, tables, "quote_responses", spread=True)
    quotes = materialize(latest_quotes(responses), "quotes")
    symbol_lines = read_table(spark, tables, "symbol_lines")
    table.start_from(read_table(spark, tables, "symbols"))
    table.merge_csv(read_table(spark, tables, "reference_lines", spread=True))
    table.add_candidates(symbol_lines.filter(col("list_name") == "candidates"), quotes)
    table.add_raw_list(symbol_lines.filter(col("list_name") == "raw"), quotes)
    return table.read()
