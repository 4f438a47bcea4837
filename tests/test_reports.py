"""Validate cluster reports and sampling against brute-force reference implementations."""

import json
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests import brute_force as slow
from tests.support import (
    assert_same_rows,
    append_to_table,
    connect_duckdb,
    message,
    collect_records,
    stored,
    trade_json,
)
from tradeloom.operators.reports import report_labeller
from tradeloom.operators.sampling import draw_sample
from tradeloom.plans import clustering, encoding_sql, messages, reference, streams
from tradeloom.schemas import FEATURES
from tradeloom.sources.topics import FolderSink


def expected_sample_size(n: int) -> int:
    return 130 if n >= 260 else n // 2 if n >= 140 else 3 * n // 4


def nearest_label(entries, feature: str, x: float) -> str | None:
    candidates = [
        (abs(weight - x), weight, label) for f, label, weight in entries if f == feature
    ]
    min_dist = min(candidates)[0] if candidates else None
    ties = [
        (abs(Fraction(w) - Fraction(x)), label)
        for dist, w, label in candidates
        if dist == min_dist
    ]
    return min(ties)[1] if ties else None


def nearest_labels(values, entries):
    """Return the nearest label for each coordinate, preserving the input's nesting."""
    if not values or isinstance(values[0], list):
        return [nearest_labels(sublist, entries) for sublist in values]
    return [nearest_label(entries, feature, x) for feature, x in zip(FEATURES, values)]


def assert_report(vectors, means, variances, centers, sample_sizes, examples) -> None:
    np.testing.assert_allclose(means, vectors.mean(axis=0))
    expected_variances = vectors.var(axis=0, ddof=1) if len(vectors) > 1 else 0
    np.testing.assert_allclose(variances, expected_variances, atol=1e-20)
    slow.assert_centers_converged(vectors, centers, 5)
    assert sum(sample_sizes) == expected_sample_size(len(vectors))
    assert [len(cluster_examples) for cluster_examples in examples] == [
        min(size, 20) for size in sample_sizes
    ]
    cluster_by_vector = dict(
        zip(map(tuple, vectors), slow.assign_clusters(vectors, centers)[0])
    )
    for cluster, cluster_examples in zip(range(len(centers)), examples, strict=True):
        assert all(
            cluster_by_vector[tuple(example)] == cluster for example in cluster_examples
        )


@pytest.mark.parametrize("source", ["tables", "larger_tables"])
def test_stream_reports(spark, tmp_path, request, source, caplog):
    tables = request.getfixturevalue(source)
    caplog.set_level("INFO", "tradeloom")
    reports = collect_records(
        streams.stream_cluster_reports(spark, tables, str(tmp_path)).orderBy("time")
    )
    dictionary_sql = (
        f"SELECT feature, label, weight FROM ({encoding_sql.WEIGHT_DICTIONARY})"
    )
    entries = (
        connect_duckdb(tables)
        .execute(f"{dictionary_sql} WHERE feature <> 'symbol'")
        .fetchall()
    )
    for report, (batch_end, rows) in zip(
        reports, slow.message_batches(tables).items(), strict=True
    ):
        time, stats, centers, center_labels, sizes, examples, example_labels = (
            report.values()
        )
        assert time == f"{int(batch_end.timestamp()) * 1000} ms"
        assert_report(slow.matrix(rows), *stats, centers, sizes, examples)
        assert center_labels == nearest_labels(centers, entries)
        assert example_labels == nearest_labels(examples, entries)
        assert any(
            time in line and f" {len(rows)} vectors" in line for line in caplog.messages
        )
    published = FolderSink(spark, f"{tmp_path}/topics").read("kmstats").first()
    assert published.message_key is None
    assert list(json.loads(published.value)) == [
        name.replace("_", "-") for name in reports[0]
    ]


def test_daily_reports(spark, tables):
    legs_by_date = defaultdict(list)
    for leg in slow.archived(tables):
        legs_by_date[leg["trade_date"]].append(leg)
    reports = collect_records(clustering.replay_daily_reports(spark, tables))
    assert sorted(report["trade_date"] for report in reports) == sorted(
        filter(None, legs_by_date)
    )
    for report in reports:
        day, n, means, variances, draws, centers, sizes, sample_sizes, examples = (
            report.values()
        )
        vectors = slow.matrix(legs_by_date[day])
        assert (n, draws) == (len(vectors), expected_sample_size(n))
        assert (
            sizes
            == np.bincount(
                slow.assign_clusters(vectors, centers)[0], None, len(centers)
            ).tolist()
        )
        assert_report(vectors, means, variances, centers, sample_sizes, examples)


@pytest.mark.parametrize("max_broadcast_bytes", [0, 1 << 20])
def test_broadcast_and_join_lookups_produce_same_labels(spark, max_broadcast_bytes):
    rng = np.random.default_rng(2)
    entries = [
        ("exchange", "b", 0.25),
        ("exchange", "a", 0.75),
        ("exchange", "c", 0.75),
    ]
    entries += [("country", "a", 0.25), ("country", "b", 0.75)]
    entries += [("party", f"p{i}", 0.6 + rng.random() / 2000) for i in range(200)]
    vectors = [
        [x, 0.6 + rng.normal() / 2000, x, x] for x in (-3.0, 0.25, 0.5, 0.6, 1e30) * 20
    ]
    centers = vectors[:3]
    examples = [vectors[3:50], [], vectors[50:]]
    dictionary = spark.createDataFrame(
        entries, "feature string, label string, weight double"
    )
    reports = spark.createDataFrame(
        [(1, centers, examples)], ["batch", "centers", "examples"]
    )
    labelled = report_labeller(dictionary, max_broadcast_bytes)(reports).first()
    assert labelled.center_labels == nearest_labels(centers, entries)
    assert labelled.example_labels == nearest_labels(examples, entries)


def test_adaptive_samples_have_exact_sizes(spark, larger_tables):
    batches = slow.message_batches(larger_tables)
    samples_by_batch = defaultdict(list)
    for row in collect_records(
        messages.adaptive_sample(spark, larger_tables).orderBy("draw")
    ):
        samples_by_batch[row["batch_end"]].append(row)
    assert set(samples_by_batch) <= set(batches)
    for batch_end, rows in batches.items():
        vectors = {row["message_id"]: row["vector"] for row in rows}
        assert [row["draw"] for row in samples_by_batch[batch_end]] == list(
            range(1, expected_sample_size(len(rows)) + 1)
        )
        for row in samples_by_batch[batch_end]:
            assert (row["n"], row["features"]) == (
                len(rows),
                vectors[row["message_id"]],
            )


def test_sampling_is_uniform_with_replacement_and_deterministic(spark):
    num_batches, n = 200, 300
    df = spark.range(num_batches * n).withColumn("batch", expr(f"id div {n}"))
    samples = collect_records(draw_sample(df, "batch", "id"))
    counts = np.bincount([row["id"] % n for row in samples], minlength=n)
    chi_square = ((counts - counts.mean()) ** 2).sum() / counts.mean()
    assert abs(chi_square - (n - 1)) < 5 * np.sqrt(2 * (n - 1))
    distinct_per_batch = len({row["id"] for row in samples}) / num_batches
    assert distinct_per_batch == pytest.approx(n * (1 - (1 - 1 / n) ** 130), abs=1.5)
    assert_same_rows(
        collect_records(draw_sample(df.repartition(3), "batch", "id")), samples
    )


def test_reference_row_sampling(spark, larger_tables):
    def collect_sample(**options):
        result = reference.sample_reference_rows(spark, larger_tables, **options)
        return collect_records(result.orderBy("source", "position"))

    rows = collect_sample()
    sizes = Counter(row["source"] for row in rows)
    assert sizes == {"banks": 30, "symbols": 10, "ccps": 10, "exchanges": 10}
    banks = stored(larger_tables, "banks")
    valid_ids = {
        bank["bank_id"] for bank in banks if bank["swift"] and '"' not in bank["swift"]
    }
    sampled_ids = [int(row["row_key"]) for row in rows[:30]]
    assert sampled_ids == sorted(set(sampled_ids) & valid_ids)
    for position, row in enumerate(rows[:30], start=1):
        assert (row["position"], row["population"]) == (position, len(valid_ids))
    assert (
        collect_sample(sizes={"banks": 30})
        == rows[:30]
        != collect_sample(sizes={"banks": 30}, seed=2)
    )
    bic_codes = sorted(ccp["bic_code"] for ccp in stored(larger_tables, "ccps"))
    assert [row["row_key"] for row in collect_sample(sizes={"ccps": 1000})] == bic_codes


def test_reports_handle_extreme_weights(spark, tables, tmp_path):
    # Synthetic messages whose weights are valid numbers but overflow when squared or summed.
    weights = [
        [x, 0.5, 0.5, i]
        for i, x in enumerate([1e308, 1e308, -1e308, 1e200, 1e-320] * 3)
    ]
    append_to_table(
        tmp_path,
        "messages",
        [message(i, trade_json(w)) for i, w in enumerate(weights * 2)],
    )
    for name in ("banks", "symbols"):
        append_to_table(tmp_path, name, stored(tables, name))
    (report,) = collect_records(streams.stream_cluster_reports(spark, str(tmp_path)))
    assert sum(report["cluster_nums"]) == expected_sample_size(30)
    assert np.isfinite(report["cluster_centers"]).all()
