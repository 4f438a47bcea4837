"""Build feature vectors from archived legs, delimited messages and text lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_insert,
    col,
    collect_list,
    count,
    get,
    inline,
    lit,
    map_from_entries,
    struct,
    trim,
    upper,
    when,
)

from tradeloom.functions.encoding import (
    SUPPORTED_CURRENCIES,
    currency_bucket,
    institution,
    numeric_id,
    weight_text,
)
from tradeloom.functions.numbers import parse_decimal, to_number
from tradeloom.functions.vectors import is_finite_vector, parse_vector
from tradeloom.operators.relational import compute_once
from tradeloom.schemas import FEATURE_WEIGHTS, FEATURES, WEIGHT_FIELDS

# Zero-based positions in a delimited message: the party, counterparty and currency codes.
DELIMITED_FEATURES = (3, 5, 10)
DELIMITED_LABEL = 3


def attach_vector(df: DataFrame, vector: Column) -> DataFrame:
    """Add ``vector`` as the ``features`` column, set to null unless every coordinate is finite."""
    features = col("features")
    with_features = df.withColumn("features", vector)
    return compute_once(
        with_features, features=when(is_finite_vector(features), features)
    )


def drop_null_vectors(df: DataFrame) -> DataFrame:
    """Drop rows where ``features`` is null."""
    return df.filter(col("features").isNotNull())


def feature_vectors(
    legs: DataFrame, columns: Sequence[str] = FEATURE_WEIGHTS
) -> DataFrame:
    """Assemble ``columns`` into ``features``, keeping only legs where all are finite numbers."""
    dtypes = dict(legs.dtypes)
    coordinates = [
        (
            parse_decimal(col(name))
            if dtypes[name] == "string"
            else col(name).cast("double")
        )
        for name in columns
    ]
    return drop_null_vectors(attach_vector(legs, array(*coordinates)))


def count_distinct_vectors(legs: DataFrame, *keys: str) -> DataFrame:
    """Group legs by ``keys`` and raw weights, returning each group's ``features`` and ``count``.

    Weights repeat heavily and are slow to parse, so grouping before ``feature_vectors`` makes
    aggregations several times cheaper.
    """
    return feature_vectors(legs.groupBy(*keys, *FEATURE_WEIGHTS).count()).drop(
        *FEATURE_WEIGHTS
    )


def multiplicity(vectors: DataFrame) -> Column:
    """Return the number of vectors each row represents: ``count`` if present, otherwise 1."""
    return col("count") if "count" in vectors.columns else lit(1)


def id_vectors(legs: DataFrame) -> DataFrame:
    """Build ``features`` from party, counterparty and currency ids, dropping legs missing any."""
    columns = (
        institution(col("party")),
        institution(col("counterparty")),
        col("currency"),
    )
    return drop_null_vectors(attach_vector(legs, array(*map(numeric_id, columns))))


def labeled_id_vectors(legs: DataFrame) -> DataFrame:
    """Label ``id_vectors`` by category and add a vector with the symbol id inserted third."""
    vectors = id_vectors(legs).withColumn("symbol_id", numeric_id(col("symbol")))
    symbol_id = col("symbol_id")
    with_symbol = when(symbol_id.isNotNull(), array_insert("features", 3, symbol_id))
    return vectors.select(
        "row_id",
        col("category").alias("label"),
        "features",
        with_symbol.alias("features_with_symbol"),
    )


def with_delimited_features(
    messages: DataFrame,
    label_index: int = DELIMITED_LABEL,
    feature_indices: Sequence[int] = DELIMITED_FEATURES,
) -> DataFrame:
    """Add ``label`` and ``features`` from the given positions in each comma-separated message."""
    split = messages.withColumn(
        "fields", F.split("value", ",", max(label_index, *feature_indices) + 2)
    )
    labeled = split.withColumn("label", trim(get("fields", label_index)))
    coordinates = [parse_decimal(get("fields", index)) for index in feature_indices]
    return attach_vector(labeled, array(*coordinates)).drop("fields")


def with_line_features(lines: DataFrame, dimensions: int = len(FEATURES)) -> DataFrame:
    """Parse each text line into a ``features`` vector, or null if the line is invalid."""
    return attach_vector(lines, parse_vector(col("line"), dimensions))


def _encoded_texts(currencies: Sequence[str]) -> dict[str, Column]:
    source_columns = {name: col(name.removesuffix("_weight")) for name in WEIGHT_FIELDS}
    return source_columns | {
        "party_weight": institution(col("party")),
        "counterparty_weight": institution(col("counterparty")),
        "currency_weight": currency_bucket(col("currency"), currencies),
    }


def encode_weights(
    legs: DataFrame,
    currencies: Sequence[str] = SUPPORTED_CURRENCIES,
    weights: Sequence[str] = WEIGHT_FIELDS,
) -> DataFrame:
    """Encode ``weights`` from their source columns, bucketing the currency by ``currencies``."""
    source_columns = _encoded_texts(currencies)
    return legs.withColumns(
        {name: weight_text(source_columns[name]) for name in weights}
    )


def find_weight_mismatches(legs: DataFrame) -> DataFrame:
    """Return one row per leg and weight that differs, as a double, from its recomputed value.

    Weights with a null source value are skipped. Only weights whose strings differ are parsed.
    """
    encoded = encode_weights(legs.withColumn("sent", struct(*WEIGHT_FIELDS)))
    checks = (
        struct(
            lit(name).alias("field"),
            col("sent")[name].alias("sent"),
            when(col(name.removesuffix("_weight")).isNotNull(), col(name)).alias(
                "expected"
            ),
        )
        for name in WEIGHT_FIELDS
    )
    sent, expected = col("sent"), col("expected")
    is_match = sent.eqNullSafe(expected) | to_number(sent).eqNullSafe(
        expected.try_cast("double")
    )
    comparisons = encoded.select("row_id", inline(array(*checks)))
    return comparisons.filter(expected.isNotNull() & ~is_match)


def currency_buckets(
    legs: DataFrame, currencies: Sequence[str] = SUPPORTED_CURRENCIES
) -> DataFrame:
    """Count legs per upper-cased currency, with its bucket, bucket total and overall share."""
    bucketed = legs.filter(col("currency").isNotNull()).select(
        upper("currency").alias("currency"),
        currency_bucket(col("currency"), currencies).alias("bucket"),
    )
    counts = bucketed.groupBy("currency", "bucket").agg(count("*").alias("legs"))
    bucket_counts = counts.groupBy("bucket").agg(F.sum("legs").alias("legs"))
    by_bucket = map_from_entries(collect_list(struct("bucket", "legs")))
    totals = bucket_counts.agg(
        struct(by_bucket.alias("by_bucket"), F.sum("legs").alias("all"))
    )
    return counts.withColumn("totals", totals.scalar()).select(
        *counts.columns,
        col("totals.by_bucket")[col("bucket")].alias("bucket_legs"),
        (col("legs") / col("totals.all")).alias("share"),
    )
