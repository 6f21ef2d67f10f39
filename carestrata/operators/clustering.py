"""Deterministic k-means that produces the same clusters on every run, regardless of partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from carestrata.operators.ranking import compute_exact_quantiles

Centroids = list[list[float]]

# Squared distances below this are floating-point error from averaging identical points.
_SAME_POINT_TOLERANCE = 1e-20


def with_clusters(
    points: DataFrame,
    features: Sequence[str],
    k: int,
    max_reassigned_fraction: float = 0.01,
) -> DataFrame:
    """Add `cluster_id` and the `squared_distance` to its centroid. `points` is scanned once per iteration.

    Lloyd's algorithm starts from k quantile buckets of the first feature and converges when at most
    `max_reassigned_fraction` of the points are closer to another centroid. Returns fewer than k clusters only if
    there are fewer than k distinct points.
    """
    centroids = _init_centroids(points, features, k)
    if not centroids:
        return points.withColumns(
            {"cluster_id": F.lit(0), "squared_distance": F.lit(0.0)}
        )
    prev_centroids = None
    while True:
        clusters = _summarize_clusters(
            points, features, centroids, prev_centroids or centroids
        )
        max_squared_distance = max(cluster.farthest for cluster in clusters)
        means = [cluster.mean for cluster in clusters]
        if len(clusters) < k and max_squared_distance > _SAME_POINT_TOLERANCE:
            prev_centroids = None
            centroids = [*means, _find_farthest_point(points, features, centroids)]
        elif len(clusters) < len(centroids):
            prev_centroids, centroids = None, means
        elif prev_centroids and sum(
            c.moved for c in clusters
        ) <= max_reassigned_fraction * sum(c.size for c in clusters):
            break
        else:
            prev_centroids, centroids = centroids, means
    assigned_df = points.withColumn(
        "cluster_id", F.expr(_build_nearest_centroid_sql(features, prev_centroids))
    )
    return assigned_df.withColumn(
        "squared_distance",
        F.expr(f"{_build_distances_sql(features, centroids)}[cluster_id]"),
    )


def _init_centroids(points: DataFrame, features: Sequence[str], k: int) -> Centroids:
    count, *quantiles = compute_exact_quantiles(
        points, [], features[0], {f"cut{i}": i / k for i in range(1, k)}
    ).first()
    if not count:
        return []
    bucket_sql = " + ".join(
        ["int(0)", *(f"int({features[0]} > {quantile!r}D)" for quantile in quantiles)]
    )
    bucket_means = points.groupBy(F.expr(bucket_sql)).agg(
        F.array(*map(F.avg, features))
    )
    return [mean for _, mean in sorted(bucket_means.collect())]


def _summarize_clusters(
    points: DataFrame,
    features: Sequence[str],
    centroids: Centroids,
    prev_centroids: Centroids,
) -> list[Row]:
    assigned_df = points.selectExpr(
        *features,
        f"{_build_nearest_centroid_sql(features, centroids)} AS cluster_id",
        f"{_build_nearest_centroid_sql(features, prev_centroids)} AS previous_id",
        f"array_min({_build_distances_sql(features, centroids)}) AS distance",
    )
    clusters = assigned_df.groupBy("cluster_id").agg(
        F.expr("count(*) AS size"),
        F.expr("count_if(cluster_id != previous_id) AS moved"),
        F.expr("max(distance) AS farthest"),
        F.array(*map(F.avg, features)).alias("mean"),
    )
    return sorted(clusters.collect())


def _find_farthest_point(
    points: DataFrame, features: Sequence[str], centroids: Centroids
) -> list[float]:
    sort_key_sql = f"struct(array_min({_build_distances_sql(features, centroids)}), {', '.join(features)})"
    return list(points.selectExpr(f"max({sort_key_sql})").first()[0][1:])


def _build_distances_sql(features: Sequence[str], centroids: Centroids) -> str:
    distance_exprs = (
        " + ".join(
            f"pow({name} - {coordinate!r}D, 2)"
            for name, coordinate in zip(features, centroid, strict=True)
        )
        for centroid in centroids
    )
    return f"array({', '.join(distance_exprs)})"


def _build_nearest_centroid_sql(features: Sequence[str], centroids: Centroids) -> str:
    distances_sql = _build_distances_sql(features, centroids)
    return f"int(array_position({distances_sql}, array_min({distances_sql})) - 1)"
