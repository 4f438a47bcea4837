"""Readers and helpers shared across plans."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tradeloom.operators.features import count_distinct_vectors, feature_vectors
from tradeloom.operators.legs import ReferenceData
from tradeloom.operators.reference import max_ids
from tradeloom.sources.tables import read_table, table_path
from tradeloom.sources.topics import read_topic_stream, read_topics
from tradeloom.sources.versions import VersionedTable
from tradeloom.workspace import frame_from_rows, materialize

PREVIEW_ROWS = 10

logger = logging.getLogger("tradeloom.plans")


def read_stored_messages(
    spark: SparkSession, tables: str, topics: str | None = None
) -> DataFrame:
    """Read the stored message log as a batch DataFrame."""
    return read_topics(spark, table_path(tables, "messages"), topics)


def read_message_stream(
    spark: SparkSession,
    tables: str,
    topics: str | None = None,
    max_bytes: int | None = None,
) -> DataFrame:
    """Stream the stored message log in size-limited micro-batches. File order is not guaranteed."""
    return read_topic_stream(
        spark, table_path(tables, "messages"), topics, max_bytes=max_bytes
    )


def read_banks_and_symbols(
    spark: SparkSession, tables: str
) -> tuple[DataFrame, DataFrame]:
    """Read ``banks`` and ``symbols``, the two reference tables that grow over time."""
    return read_table(spark, tables, "banks"), read_table(spark, tables, "symbols")


def load_reference_data(spark: SparkSession, tables: str) -> ReferenceData:
    """Load banks, symbols and clearing houses as lookup tables."""
    return ReferenceData.of(
        *read_banks_and_symbols(spark, tables), read_table(spark, tables, "ccps")
    )


def lookup_tables(spark: SparkSession, tables: str) -> tuple[ReferenceData, DataFrame]:
    """Materialize reference data and its maximum IDs so a publishing stream computes them once."""
    max_ids_df = materialize(max_ids(*read_banks_and_symbols(spark, tables)), "maxima")
    return load_reference_data(spark, tables).stored(), max_ids_df


def read_archive_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Read the archived legs that have a feature vector."""
    return feature_vectors(read_table(spark, tables, "trade_legs", spread=True))


def read_dated_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Read the archived legs that have a feature vector and a trade date."""
    return read_archive_vectors(spark, tables).filter(col("trade_date").isNotNull())


def count_archive_vectors(
    spark: SparkSession, tables: str, *group_cols: str
) -> DataFrame:
    """Count occurrences of each distinct feature vector in the archive, per ``group_cols``."""
    return count_distinct_vectors(read_table(spark, tables, "trade_legs"), *group_cols)


def count_vectors_by_date(spark: SparkSession, tables: str) -> DataFrame:
    """Count occurrences of each distinct feature vector per non-null trade date."""
    return count_archive_vectors(spark, tables, "trade_date").filter(
        col("trade_date").isNotNull()
    )


def save(df: DataFrame, out: str, table_name: str) -> DataFrame:
    """Write ``df`` as a new version of ``table_name`` under ``out``, and return the stored data."""
    return VersionedTable(df.sparkSession, f"{out}/{table_name}").write(df)


def report_load_counts(spark: SparkSession, out: str, job: str, **counts: int) -> None:
    """Log a load's row counts and record them in the ``load_counts`` table under ``out``."""
    logger.info(
        "%s: %s", job, ", ".join(f"{name}={count}" for name, count in counts.items())
    )
    rows = (
        {"job": job, "counted": name, "count": count} for name, count in counts.items()
    )
    schema = "job string, counted string, count bigint"
    save(frame_from_rows(spark, rows, schema), out, "load_counts")
