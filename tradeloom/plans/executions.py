"""Plans that enrich raw executions with reference data and expand them into trade legs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json

from tradeloom.operators.features import feature_vectors
from tradeloom.operators.legs import (
    validate_executions,
    expand_legs,
    look_up_executions,
    scaled_ids,
    tradable_executions,
)
from tradeloom.operators.reference import max_ids
from tradeloom.operators.statistics import feature_stats
from tradeloom.plans.common import (
    read_banks_and_symbols,
    lookup_tables,
    load_reference_data,
)
from tradeloom.schemas import TRADES_TOPIC, WIRE_FIELDS, to_ddl
from tradeloom.sources.tables import read_table, stream_table
from tradeloom.sources.topics import FolderSink
from tradeloom.streaming.publishing import LegPublisher
from tradeloom.workspace import new_scratch_path


def _read_joined_executions(spark: SparkSession, tables: str) -> DataFrame:
    executions = read_table(spark, tables, "executions")
    return look_up_executions(executions, load_reference_data(spark, tables))


def _build_trade_legs(spark: SparkSession, tables: str) -> DataFrame:
    return expand_legs(tradable_executions(_read_joined_executions(spark, tables)))


def _read_published_legs(sink: FolderSink, topic: str) -> DataFrame:
    payload_fields = WIRE_FIELDS | {"trade_date": "string", "trade_time": "string"}
    messages = sink.read(topic).withColumn(
        "trade", from_json("value", to_ddl(payload_fields))
    )
    return messages.select(
        col("headers.execution_id").cast("bigint").alias("execution_id"),
        col("headers.leg").cast("int").alias("leg"),
        "trade.*",
    )


def publish_trade_legs(
    spark: SparkSession, tables: str, out: str | None = None, topic: str = TRADES_TOPIC
) -> DataFrame:
    """Publish each execution as enriched, encoded buy and sell legs, and return those legs."""
    out = out or new_scratch_path(spark, "legs")
    sink = FolderSink(spark, f"{out}/topics")
    maxima = max_ids(*read_banks_and_symbols(spark, tables))
    job = LegPublisher(
        spark, out, load_reference_data(spark, tables), maxima, sink, topic
    )
    job.publish(read_table(spark, tables, "executions"))
    return _read_published_legs(sink, topic)


def stream_trade_legs(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    horizon_seconds: int = 86_400,
) -> DataFrame:
    """Publish legs from an execution stream, deduplicating by id within one day by default."""
    out = out or new_scratch_path(spark, "legs")
    sink = FolderSink(spark, f"{out}/topics")
    lookups = lookup_tables(spark, tables)
    job = LegPublisher(spark, out, *lookups, sink, horizon_seconds=horizon_seconds)
    job.publish(stream_table(spark, tables, "executions"))
    return _read_published_legs(sink, job.topic)


def enrich_executions(spark: SparkSession, tables: str) -> DataFrame:
    """Return one row per tradable execution, enriched with bank countries and instrument data."""
    return tradable_executions(_read_joined_executions(spark, tables)).select(
        *read_table(spark, tables, "executions").columns,
        *(
            "party_country",
            "counterparty_country",
            "currency",
            "type",
            "category",
            "unit",
        ),
    )


def unmatched_executions(spark: SparkSession, tables: str) -> DataFrame:
    """Return executions that fail a lookup or validation, with all reasons, for the desk to fix."""
    invalid_executions = validate_executions(_read_joined_executions(spark, tables))
    return invalid_executions.select("execution_id", "reasons", "blocked")


def execution_feature_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each feature's daily mean and variance from executions, bypassing the topic."""
    stats = feature_stats(
        feature_vectors(_build_trade_legs(spark, tables)), "trade_date"
    )
    return stats.select("trade_date", "feature", "n", "mean", "variance")


def normalise_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Encode legs as numeric ids instead of weights, scaling the party id by the max bank id."""
    return scaled_ids(
        _build_trade_legs(spark, tables),
        max_ids(*read_banks_and_symbols(spark, tables)),
    )
