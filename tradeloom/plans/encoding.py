"""Plans that encode categories as numbers, audit the encoding and decode vectors to labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tradeloom.functions.encoding import SUPPORTED_CURRENCIES
from tradeloom.functions.vectors import Centers
from tradeloom.operators.archive import recompute_weights
from tradeloom.operators.dictionary import (
    DICTIONARY_FEATURES,
    category_weights,
    colliding_labels,
    attach_exact_labels,
    attach_nearest_labels,
)
from tradeloom.operators.features import (
    currency_buckets,
    labeled_id_vectors,
    with_line_features,
    drop_null_vectors,
    find_weight_mismatches,
)
from tradeloom.operators.reference import max_ids
from tradeloom.operators.scoring import BASELINE_CENTERS
from tradeloom.plans.common import read_banks_and_symbols, save
from tradeloom.schemas import FEATURES
from tradeloom.sources.tables import read_table
from tradeloom.workspace import frame_from_rows, materialize, new_scratch_path


def _build_weight_dictionary(
    spark: SparkSession, tables: str, features: Sequence[str] = DICTIONARY_FEATURES
) -> DataFrame:
    return category_weights(*read_banks_and_symbols(spark, tables), features)


def weight_dictionary(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Write the weight of every category in the reference data, for labelling vectors."""
    return save(
        _build_weight_dictionary(spark, tables),
        out or new_scratch_path(spark, "weights"),
        "dictionary",
    )


def weight_collisions(spark: SparkSession, tables: str) -> DataFrame:
    """Return categories that encode to the same double and are indistinguishable to a model."""
    return colliding_labels(_build_weight_dictionary(spark, tables))


def id_maxima(spark: SparkSession, tables: str) -> DataFrame:
    """Return each attribute's maximum numeric id, which is added to trades and used for scaling."""
    return max_ids(*read_banks_and_symbols(spark, tables))


def labeled_features(spark: SparkSession, tables: str) -> DataFrame:
    """Return each archived trade's category and its bank, symbol and currency ids for training."""
    return labeled_id_vectors(read_table(spark, tables, "trade_legs", spread=True))


def label_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Decode stored vectors into exchange, bank, country and currency labels."""
    lines = read_table(spark, tables, "vector_lines", spread=True)
    vectors = drop_null_vectors(with_line_features(lines)).select("line_id", "features")
    dictionary = materialize(
        _build_weight_dictionary(spark, tables, FEATURES), "dictionary"
    )
    return attach_exact_labels(vectors, dictionary).drop("features")


def label_centers(
    spark: SparkSession, tables: str, centers: Centers = BASELINE_CENTERS
) -> DataFrame:
    """Label each coordinate of each cluster centre with the nearest known category."""
    coordinates = (
        {"cluster": cluster, "feature": feature, "coordinate": coordinate}
        for cluster, center in enumerate(centers)
        for feature, coordinate in zip(FEATURES, center, strict=True)
    )
    coordinates_df = frame_from_rows(
        spark, coordinates, "cluster int, feature string, coordinate double"
    )
    labelled = attach_nearest_labels(
        coordinates_df, _build_weight_dictionary(spark, tables, FEATURES)
    )
    return labelled.select(*coordinates_df.columns, "label", "weight")


def currency_bucket_shares(
    spark: SparkSession, tables: str, keep: Sequence[str] = SUPPORTED_CURRENCIES
) -> DataFrame:
    """Return each currency's bucket and share of trade legs, showing which ones map to OTHER."""
    return currency_buckets(read_table(spark, tables, "trade_legs"), keep)


def reencode_archive(
    spark: SparkSession, tables: str, keep: Sequence[str] = SUPPORTED_CURRENCIES
) -> DataFrame:
    """Re-encode archived legs, for training on corrected weights or different currency buckets."""
    return recompute_weights(read_table(spark, tables, "trade_legs", spread=True), keep)


def audit_wire_weights(spark: SparkSession, tables: str) -> DataFrame:
    """Return archived weights that do not match the encoding of their source fields."""
    return find_weight_mismatches(read_table(spark, tables, "trade_legs", spread=True))
