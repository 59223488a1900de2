"""User segmentation by k-means clustering of the model's factor vectors."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.vectors import squared_distance
from tastemill.operators.frames import with_column_computed_once


def cluster_vectors(
    vectors: DataFrame, n_segments: int = 8, seed: int = 42, max_iter: int = 20
) -> DataFrame:
    """Cluster vectors with k-means, returning each ``id`` with its ``segment``, ``centre`` and ``sq_distance``.

    ``sq_distance`` is the squared distance to the segment's centroid. Fewer than ``n_segments`` segments are returned
    only if there are fewer distinct vectors than that.
    """
    if n_segments < 2:
        raise ValueError(f"n_segments must be at least 2, not {n_segments}")
    if vectors.isEmpty():
        return _assign_segments(vectors, [[0.0]])
    points = vectors.select(array_to_vector(F.col("features")).alias("features"))
    model = KMeans(k=n_segments, seed=seed, maxIter=max_iter).fit(points)
    centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
    # MLlib initializes centroids from a sample, which can miss rare vectors in heavily duplicated data.
    while len(centroids) < n_segments:
        farthest = (
            _assign_segments(vectors, centroids)
            .orderBy(F.desc("sq_distance"), "id")
            .first()
        )
        if farthest.sq_distance < 1e-18:
            break
        centroids.append(farthest.features)
    return _assign_segments(vectors, centroids)


def _assign_segments(vectors: DataFrame, centroids: list[list[float]]) -> DataFrame:
    distances = F.array(
        *(squared_distance("features", centroid) for centroid in centroids)
    )
    segment = (F.array_position("distances", F.array_min("distances")) - 1).cast("int")
    return with_column_computed_once(vectors, "distances", distances).select(
        "id",
        "features",
        segment.alias("segment"),
        F.lit(centroids)[segment].alias("centre"),
        F.array_min("distances").alias("sq_distance"),
    )
