"""Check k-means models against brute force for exact sizes and costs, and near-best-known fit."""

import math
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.clustering import KMeansModel

from tests import brute_force as slow
from tests.support import assert_same_rows, collect_records, stored
from tradeloom import workspace
from tradeloom.operators import kernels, kmeans, points
from tradeloom.operators.ml_kmeans import fit_ml_kmeans
from tradeloom.operators.scoring import BASELINE_CENTERS, nearest_centers
from tradeloom.plans import clustering


def create_vector_df(spark, batches: dict[int, np.ndarray]):
    rows = [
        {"batch": b, "features": list(map(float, v))}
        for b, vs in batches.items()
        for v in vs
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def assert_scored(vectors: np.ndarray, row: dict) -> None:
    _, sq_distances = slow.assign_clusters(vectors, row["centers"])
    assert row["n"] == len(vectors)
    assert row["cost"] == pytest.approx(sq_distances.sum())
    assert row["score"] == pytest.approx(np.sqrt(sq_distances).mean())


def test_fits_one_model_per_batch(spark, larger_tables):
    rows = collect_records(
        clustering.batch_kmeans_models(spark, larger_tables).orderBy("batch_end")
    )
    models = {end: list(group) for end, group in groupby(rows, itemgetter("batch_end"))}
    batches = {
        end: slow.matrix(b) for end, b in slow.message_batches(larger_tables).items()
    }
    assert list(models) == list(batches)
    for end, vectors in batches.items():
        assert {row["n"] for row in models[end]} == {len(vectors)}
        slow.assert_centers_converged(
            vectors, slow.assert_cluster_rows(vectors, models[end]), 5
        )
    best_cost = sum(slow.best_kmeans_cost(vectors, 5) for vectors in batches.values())
    assert sum(row["cost"] for row in rows) <= 1.1 * best_cost


def test_id_clustering_cost(spark, larger_tables):
    legs = stored(larger_tables, "trade_legs")
    texts = (
        ((r["party"] or "")[:4], (r["counterparty"] or "")[:4], r["currency"])
        for r in legs
    )
    vectors = np.array(
        [v for names in texts if (v := slow.vector(map(slow.code, names)))]
    )
    rows = collect_records(clustering.id_clustering_cost(spark, larger_tables))
    assert len(slow.assert_cluster_rows(vectors, rows)) == 2
    assert rows[0]["total_cost"] == pytest.approx(sum(row["cost"] for row in rows))
    assert rows[0]["total_cost"] <= 1.05 * slow.best_kmeans_cost(vectors, 2)


def test_restarts_differ_and_lowest_cost_is_selected(spark, larger_tables):
    vectors = slow.matrix(slow.archived(larger_tables, clustering.RELATIONSHIP_WEIGHTS))
    rows = collect_records(
        clustering.best_of_restarts_score(spark, larger_tables).orderBy("cost", "run")
    )
    assert sorted(row["run"] for row in rows) == list(range(10))
    assert [row["chosen"] for row in rows] == [True] + [False] * 9
    assert len({row["cost"] for row in rows}) == 10
    for row in rows:
        assert len(row["centers"]) == 34
        assert_scored(vectors, row)
    assert rows[0]["cost"] <= 1.1 * slow.best_kmeans_cost(vectors, 34, fits=3)


def test_cost_decreases_as_k_increases(spark, larger_tables):
    vectors = slow.matrix(slow.archived(larger_tables))
    rows = collect_records(
        clustering.choose_cluster_count(spark, larger_tables).orderBy("cost")
    )
    assert [row["k"] for row in rows] == [34, 20, 10, 5, 2]
    for row in rows:
        assert_scored(vectors, row)
        slow.assert_centers_converged(vectors, row["centers"], row["k"])
        assert row["cost"] <= 1.25 * slow.best_kmeans_cost(vectors, row["k"], fits=3)


def test_category_mix(spark, tables):
    legs = slow.archived(tables)
    rows = collect_records(clustering.cluster_category_mix(spark, tables))
    centers = [
        center
        for _, center in sorted({r["cluster"]: r["center"] for r in rows}.items())
    ]
    slow.assert_centers_converged(slow.matrix(legs), centers, 5)
    clusters, _ = slow.assign_clusters(slow.matrix(legs), centers)
    categories = np.array([leg["category"] or "" for leg in legs])
    assert sum(row["legs"] for row in rows) == len(legs)
    for row in rows:
        in_cluster = clusters == row["cluster"]
        in_category = categories == row["category"]
        assert row["legs"] == (in_cluster & in_category).sum()
        assert row["share"] == pytest.approx(row["legs"] / in_cluster.sum())
        assert row["category_legs"] == in_category.sum()


def test_price_is_standardised(spark, larger_tables):
    unscaled = slow.matrix(slow.archived(larger_tables, (*slow.WEIGHT_FIELDS, "price")))
    rows = collect_records(clustering.kmeans_with_price(spark, larger_tables))
    assert rows[0]["means"] == pytest.approx(unscaled.mean(axis=0))
    assert rows[0]["deviations"] == pytest.approx(unscaled.std(axis=0, ddof=1))
    vectors = (unscaled - rows[0]["means"]) / rows[0]["deviations"]
    slow.assert_centers_converged(
        vectors, slow.assert_cluster_rows(vectors, rows), 5, within=0.05
    )
    assert sum(row["cost"] for row in rows) <= 1.15 * slow.best_kmeans_cost(vectors, 5)


def test_exported_model_loads_with_converged_centers(spark, tables, tmp_path):
    rows = collect_records(clustering.export_ml_model(spark, tables, str(tmp_path)))
    centers = [row["center"] for row in rows]
    slow.assert_centers_converged(slow.matrix(slow.archived(tables)), centers, 5)
    assert np.array_equal(
        KMeansModel.load(f"{tmp_path}/kmeans").clusterCenters(), centers
    )


def test_well_separated_clusters_match_pyspark_ml(spark):
    blobs = np.random.default_rng(3).normal(
        np.repeat([[0, 0], [9, 0], [0, 20]], 100, axis=0), 0.1
    )
    vectors_df = create_vector_df(spark, {0: blobs})
    ml_centers = [
        center.tolist() for center in fit_ml_kmeans(vectors_df, 3).clusterCenters()
    ]
    assert_same_rows(kmeans.fit_kmeans(vectors_df, 2, [3]).first().centers, ml_centers)


@pytest.mark.parametrize("start", [BASELINE_CENTERS, [[0.7] * 4, [0.7] * 4, [9.0] * 4]])
def test_refine_centers_matches_lloyd_iterations(spark, tables, start):
    vectors = slow.matrix(slow.archived(tables))
    history = [np.array(start)]
    while len(history) == 1 or max(map(math.dist, history[-1], history[-2])) > 0.0001:
        history.append(slow.lloyd_step(vectors, history[-1]))
    rows = collect_records(clustering.refine_centers(spark, tables, centers=start))
    np.testing.assert_allclose(slow.assert_cluster_rows(vectors, rows), history[-1])
    assert {row["rounds"] for row in rows} == {len(history) - 1}


def test_fit_converges_on_full_dataset_not_just_sample(spark):
    vectors = np.random.default_rng(2).random((20 * kmeans.MIN_SAMPLE, 2)) / 20
    for model in kmeans.fit_kmeans(
        create_vector_df(spark, {0: vectors}), 2, [2, 4]
    ).collect():
        next_centers = slow.lloyd_step(vectors, np.array(model.centers))
        assert model.iterations > 0
        assert max(map(math.dist, next_centers, model.centers)) <= 1e-4


def test_rare_vectors_are_preserved_in_skewed_data(spark):
    batches = {
        -1: np.array([[0.1, 0.3]] * 7),
        1: np.array([[0.1, 0.1]] * 20_000 + [[0.1, 0.2], [5.0, 5.0]]),
        2: np.vstack([np.random.default_rng(0).random((30_000, 2)), [[1e4, 1e4]]]),
        3: np.array(
            [[0.0, float(i)] for i in range(9)] + [[1e200, 0.0], [-1e300, 1e300]]
        ),
    }
    models_df = kmeans.fit_kmeans(create_vector_df(spark, batches), 2, by="batch")
    models = collect_records(models_df.orderBy("batch"))
    assert (models[0]["centers"], models[0]["cost"]) == ([[0.1, 0.3]], 0)
    assert (sorted(models[1]["sizes"]), models[1]["cost"]) == ([1, 1, 20_000], 0)
    assert [1e4, 1e4] in models[2]["centers"]
    assert sum(models[3]["sizes"]) == 11 and np.isfinite(models[3]["centers"]).all()


def test_size_limits_and_partitioning_do_not_change_models(spark, monkeypatch):
    rng = np.random.default_rng(1)
    vectors_df = create_vector_df(
        spark, {n: rng.random((n, 3)) for n in (3, 9, 40, 4000)}
    )
    expected = collect_records(kmeans.fit_kmeans(vectors_df, 3, [2, 4], by="batch"))
    monkeypatch.setattr(kmeans, "CLUSTERS_PER_PAGE", 12)
    monkeypatch.setattr(points, "MAX_PARTIAL_ROWS", 0)
    monkeypatch.setattr(workspace, "ROWS_IN_MEMORY", 3)
    paged_df = kmeans.fit_kmeans(vectors_df.repartition(5), 3, [2, 4], by="batch")
    assert_same_rows(collect_records(paged_df), expected)


def test_poorly_initialised_larger_model_is_refitted(spark, monkeypatch):
    def stub_initial_states(*_):
        good_centers = [[0.5], [150.0]]
        poor_centers = [[0.0], [1.0], [1000.0]]
        return [
            kmeans.FitState(0, 0, np.array(good_centers)),
            kmeans.FitState(0, 1, np.array(poor_centers)),
        ]

    monkeypatch.setattr(kmeans, "_starts", stub_initial_states)
    vectors_df = create_vector_df(spark, {0: np.array([[0], [1], [100], [200]])})
    small, large = collect_records(
        kmeans.fit_kmeans(vectors_df, 1, [2, 3], max_iterations=0).orderBy("run")
    )
    assert len(large["centers"]) == 3 and large["cost"] <= small["cost"]


@pytest.mark.parametrize("k", [1, 25, 300])
def test_nearest_centers_matches_brute_force_for_any_k(spark, k):
    rng = np.random.default_rng(k)
    vectors = rng.integers(-2, 3, (200, 4))
    centers = rng.integers(-2, 3, (k, 4))
    rows = collect_records(
        nearest_centers(create_vector_df(spark, {0: vectors}), centers.tolist())
    )
    clusters, sq_distances = slow.assign_clusters(vectors, centers)
    assert [row["cluster"] for row in rows] == clusters.tolist()
    assert [row["distance"] for row in rows] == np.sqrt(sq_distances).tolist()


def test_pruning_gives_same_models_with_fewer_distance_computations(
    spark, larger_tables
):
    vectors = slow.matrix(slow.archived(larger_tables, clustering.RELATIONSHIP_WEIGHTS))
    vectors_df = create_vector_df(spark, {0: vectors})
    unpruned, pruned = (
        collect_records(
            kmeans.fit_kmeans(
                vectors_df, 4, [34, 34], max_iterations=4, attempts=1, prune=prune
            )
        )
        for prune in (False, True)
    )
    for unpruned_model, pruned_model in zip(unpruned, pruned, strict=True):
        assert pruned_model.pop("distances") < 0.6 * unpruned_model.pop("distances")
        assert_scored(vectors, pruned_model)
    assert_same_rows(pruned, unpruned)


@pytest.mark.parametrize("scale", [1e-170, 1e-9, 1, 1e12, 1e154, 1e300])
@pytest.mark.parametrize("k", [1, 2, 34])
def test_pruning_preserves_results_for_ties_and_extreme_values(scale, k):
    rng = np.random.default_rng(k)
    grid = rng.integers(-4, 5, (3, 5_000)) * float(scale)
    grid = grid[:, np.argsort(kernels._z_order(grid))]
    centers = rng.choice(grid.T, k)
    counts = rng.integers(1, 9, 5_000)
    centers[-1] = centers[0]
    with np.errstate(all="ignore"):
        unpruned, pruned = (
            np.delete(
                kernels.summarise(grid, counts, centers, pivots),
                kernels.COMPARED,
                axis=1,
            )
            for pivots in (None, kernels.Pivots.among(grid))
        )
    assert np.array_equal(pruned, unpruned)
