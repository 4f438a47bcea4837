"""Per-batch cluster reports with statistics, a newly fitted model and labelled examples.

A report row holds k centres and at most 130 sampled vectors, regardless of batch size.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_list,
    concat,
    flatten,
    from_json,
    get,
    get_json_object,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    substring_index,
    timestamp_millis,
    transform,
)

from tradeloom.functions.vectors import argmin, squared_distances
from tradeloom.operators.dictionary import (
    MAX_BROADCAST_BYTES,
    build_broadcast_label_lookup,
    attach_nearest_labels,
)
from tradeloom.operators.kmeans import CLUSTERS, fit_kmeans
from tradeloom.operators.relational import compute_once, last_per_key
from tradeloom.operators.sampling import attach_sample
from tradeloom.operators.scoring import EXAMPLES_PER_CLUSTER
from tradeloom.operators.statistics import feature_summary
from tradeloom.schemas import FEATURES, to_ddl
from tradeloom.workspace import materialize

# The keys of a published report, in order.
REPORT_FIELDS = {
    "time": "string",
    "rdd-stats": "array<array<double>>",
    "cluster-centers": "array<array<double>>",
    "cluster-centers-labels": "array<array<string>>",
    "cluster-nums": "array<bigint>",
    "cluster-data": "array<array<array<double>>>",
    "cluster-labels": "array<array<array<string>>>",
}


def moments_report(vectors: DataFrame) -> DataFrame:
    """Compute the feature ``means`` and sample ``variances`` per ``batch``."""
    return feature_summary(vectors, "batch").select(
        "batch",
        F.col("stats.mean").alias("means"),
        F.col("stats.variance").alias("variances"),
    )


def cluster_report(
    vectors: DataFrame,
    key: str,
    k: int = CLUSTERS,
    max_examples: int = EXAMPLES_PER_CLUSTER,
    seed: int = 1,
) -> DataFrame:
    """Build one report row per ``batch``. ``key`` must uniquely identify each vector.

    Each row has ``n``, the moments, the sample size (``draws``) and four arrays indexed by cluster:
    ``centers``, ``sizes``, ``sample_sizes`` and ``examples`` (the first ``max_examples`` sampled
    vectors). ``vectors`` is scanned three times, so callers should cache it.
    """
    models = fit_kmeans(vectors, len(FEATURES), [k], by="batch", seed=seed)
    summaries = models.join(moments_report(vectors), "batch")

    def assign_cluster(row: Column) -> Column:
        sq_distances = squared_distances(row["features"], F.col("centers"))
        return row.withField("cluster", argmin(sq_distances))

    def get_cluster_members(_: Column, cluster: Column) -> Column:
        return F.filter("sample", lambda row: row["cluster"] == cluster)["features"]

    sampled = attach_sample(
        summaries, vectors.select("batch", key, "features"), "batch", key, seed
    )
    assigned = compute_once(sampled, sample=transform("sample", assign_cluster))
    reports = assigned.withColumn("members", transform("centers", get_cluster_members))
    return reports.select(
        "batch",
        "n",
        "means",
        "variances",
        size("sample").alias("draws"),
        "centers",
        "sizes",
        transform("members", lambda sample: size(sample).cast("bigint")).alias(
            "sample_sizes"
        ),
        transform("members", lambda sample: F.slice(sample, 1, max_examples)).alias(
            "examples"
        ),
    )


def _coordinates() -> Column:
    return flatten(concat("centers", flatten("examples")))


def _reshape_labels(reports: DataFrame) -> DataFrame:
    """Reshape the flat ``labels`` array, aligned with ``_coordinates``, into per-vector arrays."""
    dims = len(FEATURES)

    def slice_labels(vectors: Column, offset: Column) -> Column:
        return transform(
            vectors, lambda _, i: F.slice("labels", (offset + i) * dims + 1, dims)
        )

    def slice_example_labels(examples: Column, cluster: Column) -> Column:
        preceding_examples = flatten(F.slice("examples", 1, cluster))
        return slice_labels(examples, size("centers") + size(preceding_examples))

    label_cols = {
        "center_labels": slice_labels(F.col("centers"), lit(0)),
        "example_labels": transform("examples", slice_example_labels),
    }
    return reports.withColumns(label_cols).drop("labels")


def _label_by_join(dictionary: DataFrame, reports: DataFrame) -> DataFrame:
    reports = materialize(reports, "reports")
    coordinates = reports.select(
        "batch", posexplode(_coordinates()).alias("slot", "coordinate")
    )
    feature = get(lit(list(FEATURES)), F.col("slot") % len(FEATURES))
    labelled = attach_nearest_labels(
        coordinates.withColumn("feature", feature), dictionary
    )
    ordered_labels = sort_array(collect_list(struct("slot", "label")))["label"]
    labels = labelled.groupBy("batch").agg(ordered_labels.alias("labels"))
    return _reshape_labels(reports.join(labels, "batch"))


def report_labeller(
    dictionary: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that adds ``center_labels`` and ``example_labels`` by nearest weight.

    If the dictionary's measured size fits ``max_broadcast_bytes``, it is broadcast once and reused
    across micro-batches. Otherwise it is materialized and joined.
    """
    lookup = build_broadcast_label_lookup(dictionary, max_broadcast_bytes)
    if lookup is None:
        return partial(_label_by_join, materialize(dictionary, "dictionary"))
    return lambda reports: _reshape_labels(
        reports.withColumn("labels", lookup(_coordinates()))
    )


def report_documents(reports: DataFrame) -> DataFrame:
    """Map reports to the published schema, omitting fields whose source column is missing."""
    cols = ("centers", "center_labels", "sample_sizes", "examples", "example_labels")
    time_key, stats_key, *cluster_keys = REPORT_FIELDS
    return reports.select(
        concat(F.col("batch").cast("string"), lit(" ms")).alias(time_key),
        array("means", "variances").alias(stats_key),
        *(
            F.col(col).alias(key)
            for col, key in zip(cols, cluster_keys)
            if col in reports.columns
        ),
    )


def parse_reports(messages: DataFrame) -> DataFrame:
    """Parse published JSON reports, replacing hyphens in field names with underscores."""
    reports = messages.select(from_json("value", to_ddl(REPORT_FIELDS)).alias("report"))
    return reports.select("report.*").toDF(
        *(key.replace("-", "_") for key in REPORT_FIELDS)
    )


def latest_reports(messages: DataFrame) -> DataFrame:
    """Parse only the latest report per batch, which includes its late-arriving rows."""
    report_time = get_json_object("value", "$.time").alias("time")
    timestamped = messages.select("offset_no", "value", report_time)
    return parse_reports(last_per_key(timestamped, ["time"], "offset_no"))


def report_batch_end() -> Column:
    """Convert a parsed report's ``time`` to a ``batch_end`` timestamp."""
    return timestamp_millis(substring_index("time", " ", 1).cast("bigint")).alias(
        "batch_end"
    )
