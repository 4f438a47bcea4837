"""Plans that profile the stored message log: ingestion, data quality, statistics and samples."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tradeloom.functions.timestamps import batch_end
from tradeloom.operators.features import (
    DELIMITED_FEATURES,
    DELIMITED_LABEL,
    with_delimited_features,
    drop_null_vectors,
)
from tradeloom.operators.inference import infer_fields, apply_inferred_schema
from tradeloom.operators.messages import (
    message_vectors,
    rejected_messages,
    spec_violations,
)
from tradeloom.operators.sampling import draw_sample
from tradeloom.operators.statistics import feature_stats, intake_counts
from tradeloom.operators.tokens import frequent_tokens
from tradeloom.plans.common import save, read_stored_messages
from tradeloom.schemas import DELIMITED_TOPIC, TEST_TOPIC, TRADES_TOPIC
from tradeloom.session import session_settings
from tradeloom.workspace import materialize, new_scratch_path


def _read_batched_vectors(spark: SparkSession, tables: str) -> DataFrame:
    vectors = message_vectors(read_stored_messages(spark, tables, TRADES_TOPIC))
    return vectors.withColumn("batch_end", batch_end(col("arrival_time"))).drop(
        "arrival_time"
    )


def batch_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count received, dropped and accepted trade messages per 5-second batch to detect outages."""
    return intake_counts(read_stored_messages(spark, tables, TRADES_TOPIC))


def reject_messages(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Quarantine live and test messages that yield no vector, with the reason, for repair."""
    rejects = rejected_messages(
        read_stored_messages(spark, tables, f"{TRADES_TOPIC},{TEST_TOPIC}")
    )
    return save(rejects, out or new_scratch_path(spark, "rejects"), "quarantine").drop(
        "arrival_time"
    )


def validate_trades(spark: SparkSession, tables: str) -> DataFrame:
    """Return every message field that violates the trade specification, to report to producers."""
    return spec_violations(read_stored_messages(spark, tables, TRADES_TOPIC))


def infer_message_schema(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Infer the message schema, write the messages with it, and return its fields and types."""
    out = out or new_scratch_path(spark, "inferred")
    trades = read_stored_messages(spark, tables, TRADES_TOPIC)
    fields = save(infer_fields(trades), out, "fields")
    with session_settings(spark, {"spark.sql.caseSensitive": "true"}):
        save(apply_inferred_schema(trades, fields), out, "trades")
    return fields.drop("nested_type")


def batch_feature_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each feature's count, mean, variance and non-zero count per 5-second batch."""
    return feature_stats(_read_batched_vectors(spark, tables), "batch_end").drop(
        "lowest", "highest"
    )


def adaptive_sample(spark: SparkSession, tables: str, seed: int = 1) -> DataFrame:
    """Sample up to 130 rows with replacement from each 5-second batch, for display."""
    vectors = materialize(_read_batched_vectors(spark, tables), "vectors")
    return draw_sample(vectors, "batch_end", "message_id", seed)


def delimited_features(
    spark: SparkSession,
    tables: str,
    label: int = DELIMITED_LABEL,
    fields: Sequence[int] = DELIMITED_FEATURES,
) -> DataFrame:
    """Extract labelled training vectors from the comma-separated feed by field position."""
    messages = read_stored_messages(spark, tables, DELIMITED_TOPIC)
    vectors = drop_null_vectors(with_delimited_features(messages, label, fields))
    return vectors.select("message_id", "label", "features")


def approx_frequent_tokens(
    spark: SparkSession, tables: str, share: float = 0.001
) -> DataFrame:
    """Estimate counts of frequent tokens, such as hot symbols, in the comma-separated feed."""
    return frequent_tokens(read_stored_messages(spark, tables, DELIMITED_TOPIC), share)
