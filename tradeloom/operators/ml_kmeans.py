"""Fit a single ``pyspark.ml`` k-means model for use in standard Spark ML pipelines."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from tradeloom.operators.features import multiplicity
from tradeloom.operators.kmeans import CLUSTERS, MAX_ITERATIONS
from tradeloom.workspace import cached


def fit_ml_kmeans(
    vectors: DataFrame,
    k: int = CLUSTERS,
    max_iterations: int = MAX_ITERATIONS,
    seed: int = 1,
) -> KMeansModel | None:
    """Fit one model to all ``features``, or return None if the input is empty."""
    weighted = vectors.select(
        array_to_vector("features").alias("features"),
        multiplicity(vectors).alias("weight"),
    )
    with cached(weighted) as points:
        if points.isEmpty():
            return None
        return KMeans(k=k, maxIter=max_iterations, seed=seed, weightCol="weight").fit(
            points
        )
