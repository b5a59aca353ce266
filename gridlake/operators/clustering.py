"""K-means clustering from a given initial assignment.

Spark's built-in k-means uses random initial centroids. Starting from a known assignment instead gives
deterministic clusters that fit at least as well as that assignment does.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

Centroids = dict[int, list[float]]

# Squared distances below this are treated as floating-point error.
_DISTANCE_TOLERANCE = 1e-20


def run_kmeans(
    df: DataFrame,
    vector_col: str,
    num_dims: int,
    initial_assignment: Column,
    k: int,
    tolerance: float = 0.02,
    max_iterations: int = 1000,
) -> DataFrame:
    """Add `cluster_id` (0 to k - 1) and the `distance` from `vector_col` to its cluster's centroid.

    Each iteration is one aggregation that returns k rows. The algorithm converges when the fraction
    of rows closer to another centroid is at most `tolerance`. Empty clusters are reseeded with the row
    farthest from its nearest centroid, so there are fewer than k clusters only if there are fewer than
    k distinct vectors. `df` is scanned in every iteration and should be materialized. Raises
    `RuntimeError` if the clusters have not converged after `max_iterations`.
    """
    assignment = initial_assignment
    means = _get_centroids(
        _summarise_clusters(df, vector_col, num_dims, assignment, assignment)
    )
    if not means:
        return df.selectExpr("*", "int(NULL) AS cluster_id", "double(NULL) AS distance")
    for _ in range(max_iterations):
        centroids = _reseed_empty_clusters(df, vector_col, means, k)
        new_assignment = _nearest_centroid(vector_col, centroids)["cluster_id"]
        clusters = _summarise_clusters(
            df, vector_col, num_dims, new_assignment, assignment
        )
        moved_fraction = sum(cluster.moved for cluster in clusters) / sum(
            cluster.members for cluster in clusters
        )
        if moved_fraction <= tolerance and len(centroids) == len(means):
            break
        assignment, means = new_assignment, _get_centroids(clusters)
    else:
        raise RuntimeError(
            f"the clusters have not settled after {max_iterations} passes"
        )
    cases = " ".join(
        f"WHEN {label} THEN {_squared_distance_sql(vector_col, mean)}"
        for label, mean in means.items()
    )
    distance = F.expr(f"sqrt(CASE cluster_id {cases} END)")
    return df.withColumn("cluster_id", assignment).withColumn("distance", distance)


def _summarise_clusters(
    df: DataFrame, vector_col: str, num_dims: int, assignment: Column, previous: Column
) -> list[Row]:
    mean_sql = ", ".join(f"avg({vector_col}[{index}])" for index in range(num_dims))
    return (
        df.select(vector_col, assignment.alias("cluster_id"), previous.alias("earlier"))
        .groupBy("cluster_id")
        .agg(
            F.count("*").alias("members"),
            F.expr("count_if(cluster_id != earlier) AS moved"),
            F.expr(f"array({mean_sql}) AS mean"),
        )
        .collect()
    )


def _get_centroids(clusters: list[Row]) -> Centroids:
    return {cluster.cluster_id: cluster.mean for cluster in clusters}


def _reseed_empty_clusters(
    df: DataFrame, vector_col: str, means: Centroids, k: int
) -> Centroids:
    centroids = dict(means)
    for cluster_id in sorted(set(range(k)) - set(means)):
        squared_distance = _nearest_centroid(vector_col, centroids)["squared"].alias(
            "squared"
        )
        farthest = df.agg(F.max(F.struct(squared_distance, vector_col))).first()[0]
        if farthest.squared <= _DISTANCE_TOLERANCE:
            break
        centroids[cluster_id] = farthest[vector_col]
    return centroids


def _nearest_centroid(vector_col: str, centroids: Centroids) -> Column:
    """Return a struct of the `squared` distance to the nearest centroid and its `cluster_id`."""
    candidates = (
        f"named_struct('squared', {_squared_distance_sql(vector_col, centroid)}, 'cluster_id', {cluster_id})"
        for cluster_id, centroid in centroids.items()
    )
    return F.expr(f"array_min(array({', '.join(candidates)}))")


def _squared_distance_sql(vector_col: str, centroid: list[float]) -> str:
    coordinates = ", ".join(f"{value!r}D" for value in centroid)
    return f"aggregate(zip_with({vector_col}, array({coordinates}), (a, b) -> a - b), 0D, (sum, d) -> sum + d * d)"
