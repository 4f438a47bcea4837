"""Compare streaming k-means models with strictly sequential training."""

import json

import numpy as np
import pytest

from tests import brute_force as slow
from tests.support import assert_same_rows, collect_records, stored
from tradeloom.operators import online_kmeans
from tradeloom.operators.online_kmeans import Forgetting
from tradeloom.operators.scoring import BASELINE_CENTERS
from tradeloom.plans import online


def group_by_version(history_df, version_col: str = "version") -> list[dict[str, list]]:
    """Return one dict per model version, mapping each column to its values in cluster order."""
    versions: dict = {}
    for row in collect_records(history_df.orderBy(version_col, "cluster")):
        for name, value in row.items():
            versions.setdefault(row[version_col], {}).setdefault(name, []).append(value)
    return list(versions.values())


def assert_trained(
    versions, batches, initial_centers, decay_fn=lambda num_points: 1.0
) -> None:
    expected = slow.train_sequentially(
        map(slow.matrix, batches.values()), initial_centers, decay_fn
    )
    for version, end, (centers, weights, counts) in zip(
        versions, batches, expected, strict=True
    ):
        assert set(version["batch_end"]) == {end}
        np.testing.assert_allclose(version["center"], centers, rtol=1e-11)
        np.testing.assert_allclose(version["weight"], weights, rtol=1e-11)
        assert version.get("received", counts.tolist()) == counts.tolist()


def assert_starts_from_first_batch(initial_model, batches, k: int) -> None:
    distinct = {tuple(row["vector"]) for row in next(iter(batches.values()))}
    centers = set(map(tuple, initial_model["center"]))
    assert centers <= distinct and len(centers) == len(initial_model["center"]) == min(
        k, len(distinct)
    )
    assert set(initial_model["weight"]) == {0} and set(initial_model["batch_end"]) == {
        None
    }


@pytest.mark.parametrize(
    ("forgetting", "kept"),
    [
        (online.MINUTE_HALF_LIFE, lambda num_points: 0.5 ** (1 / 12)),
        (
            Forgetting.half_life(50, "points"),
            lambda num_points: 0.5 ** (num_points / 50),
        ),
        (Forgetting(0.0), lambda num_points: 0.0),
    ],
)
def test_decay_matches_sequential_training(spark, tables, forgetting, kept):
    history_df = online.streaming_kmeans_half_life(spark, tables, forgetting=forgetting)
    batches = slow.message_batches(tables)
    assert_trained(
        group_by_version(history_df, "batch_end"), batches, BASELINE_CENTERS, kept
    )


def test_rejects_invalid_decay_factor():
    with pytest.raises(ValueError):
        Forgetting(1.5)


@pytest.mark.parametrize("lookahead", [0, 5, online_kmeans.LOOKAHEAD_PER_CORE])
def test_vector_folder_training_is_independent_of_lookahead(
    spark, tables, monkeypatch, lookahead
):
    monkeypatch.setattr(online_kmeans, "LOOKAHEAD_PER_CORE", lookahead)
    monkeypatch.setattr(online_kmeans, "BATCHES_PER_PAGE", 12)
    lines = stored(tables, "vector_lines")
    batches = slow.batches(
        [row | {"vector": slow.parse_line_vector(row["line"])} for row in lines]
    )
    initial_model, *versions = group_by_version(
        online.train_from_vector_folder(spark, tables)
    )
    assert_starts_from_first_batch(initial_model, batches, 5)
    assert_trained(versions, batches, initial_model["center"])
    assert all(set(version["seen"]) == {sum(version["weight"])} for version in versions)


def test_delimited_feed_predictions_use_updated_model(spark, larger_tables):
    batches = slow.message_batches(
        larger_tables, "flat_trades", slow.delimited_vector, seconds=2
    )
    initial_model, *versions = group_by_version(
        online.stream_train_and_predict(spark, larger_tables)
    )
    assert_starts_from_first_batch(initial_model, batches, 34)
    assert_trained(versions, batches, initial_model["center"])
    assert set(initial_model["predicted"]) == {0}
    for version, rows in zip(versions, batches.values()):
        clusters, _ = slow.assign_clusters(slow.matrix(rows), version["center"])
        assert (
            version["predicted"]
            == np.bincount(clusters, None, len(initial_model["center"])).tolist()
        )


def test_held_out_topic_is_scored_but_excluded_from_training(spark, tables):
    training_batches = slow.message_batches(tables)
    models = slow.train_sequentially(
        map(slow.matrix, training_batches.values()), BASELINE_CENTERS
    )
    models_by_end = dict(zip(training_batches, models))
    expected = []
    for end, rows in slow.message_batches(tables, "ttrades").items():
        center_history = [
            model[0] for model_end, model in models_by_end.items() if model_end <= end
        ]
        centers = center_history[-1] if center_history else np.array(BASELINE_CENTERS)
        for row, cluster in zip(
            rows, slow.assign_clusters(slow.matrix(rows), centers)[0].tolist()
        ):
            label = json.loads(row["value"]).get("category")
            expected.append(
                (row["message_id"], end, label, cluster, centers[cluster].tolist())
            )
    assert_same_rows(collect_records(online.score_test_stream(spark, tables)), expected)


def test_dead_clusters_are_reseeded_by_splitting_largest_cluster(spark, larger_tables):
    history_df = online.streaming_kmeans_revive_clusters(
        spark, larger_tables, forgetting=Forgetting()
    )
    initial_model, *versions = group_by_version(history_df)
    splits = [
        (version, cluster, source)
        for version in versions
        for cluster, source in enumerate(version["split_from"])
        if source is not None
    ]
    assert splits
    for version, cluster, source in splits:
        weights = version["weight"]
        assert weights[cluster] == weights[source] >= max(weights) / 2
        np.testing.assert_allclose(
            version["center"][cluster], version["center"][source], atol=1e-4
        )
    assert all(sum(version["weight"]) == version["seen"][0] for version in versions)
    assert min(versions[-1]["weight"]) > 0
    held_out = slow.matrix(
        sum(slow.message_batches(larger_tables, "ttrades").values(), [])
    )
    single_cluster_cost = slow.assign_clusters(held_out, [held_out.mean(axis=0)])[
        1
    ].sum()
    assert (
        slow.assign_clusters(held_out, versions[-1]["center"])[1].sum()
        < single_cluster_cost / 3
    )


def test_archive_model_scores_the_stream(spark, tables):
    rows = collect_records(online.train_archive_score_stream(spark, tables))
    centers = rows[0]["centers"]
    slow.assert_centers_converged(slow.matrix(slow.archived(tables)), centers, 5)
    messages = sum(slow.message_batches(tables).values(), [])
    clusters, sq_distances = slow.assign_clusters(slow.matrix(messages), centers)
    scores = zip(messages, clusters.tolist(), np.sqrt(sq_distances).tolist())
    expected = [
        (msg["message_id"], msg["vector"], centers, *score) for msg, *score in scores
    ]
    assert_same_rows(rows, expected)
