"""Cluster evaluation: silhouette scores, exemplars, outliers, and agreement with labels."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    count_if,
    isnotnull,
    lit,
    sort_array,
    struct,
)

from fitloom.functions.matrices import squared_distances, to_matrix
from fitloom.operators.centers import (
    AnyCenters,
    StoredCenters,
    load_centers,
    cluster_centroids,
    cluster_members,
    nearest_centers,
)
from fitloom.operators.folds import vector_mean
from fitloom.operators.kmeans import centers_before_round, fit_from_starts, kmeans_trace
from fitloom.operators.ordering import first_per_group
from fitloom.operators.point_sets import packed_points
from fitloom.operators.side_tables import broadcast_if_small
from fitloom.sources.small_tables import create_small_dataframe
from fitloom.workspace import materialize


def find_exemplars(
    points: DataFrame, key: str, centers: AnyCenters, n: int
) -> DataFrame:
    """Return the ``n`` members nearest to each cluster's center.

    ``place`` is the 1-based rank, with ties broken by the lowest ``key``.
    """
    members = cluster_members(points, centers).select("cluster_id", key, "distance")
    return first_per_group(members, "cluster_id", n, "distance", key).select(
        "cluster_id", "place", key, "distance"
    )


def find_outliers(
    points: DataFrame, initial_centers: AnyCenters, n_rounds: int, factor: float
) -> DataFrame:
    """Fit k-means and return points more than ``factor`` times their cluster's ``mean_distance`` from its center."""
    if isinstance(initial_centers, StoredCenters):
        members = cluster_members(
            points, kmeans_trace(points, initial_centers, n_rounds)[-1].centers
        )
        means = members.groupBy("cluster_id").agg(
            avg("distance").alias("mean_distance")
        )
        means = broadcast_if_small(materialize(means))
    else:
        with packed_points(points, initial_centers.width) as packed:
            ((last_round, final_stats),) = fit_from_starts(
                packed, [initial_centers], n_rounds
            )
        members = cluster_members(points, last_round.centers)
        rows = zip(
            last_round.centers.ids,
            final_stats.distance / np.maximum(final_stats.n_points, 1),
        )
        # Safe to broadcast: there is one row per center, and the centers are within the model size limit.
        means = broadcast(
            create_small_dataframe(
                points.sparkSession, rows, "cluster_id bigint, mean_distance double"
            )
        )
    return members.join(means, "cluster_id").filter(
        col("distance") > factor * col("mean_distance")
    )


def silhouette(points: DataFrame, centers: AnyCenters) -> DataFrame:
    """Compute ``n_points``, mean ``silhouette`` and ``n_misplaced`` (negative scores) for each non-empty cluster.

    A point's score is ``(b - a) / max(a, b)``, where ``a`` is its mean squared distance to the other points in its
    cluster and ``b`` is the minimum such mean over the other clusters. The score is 0 in a singleton cluster or if
    there is no other cluster. The mean squared distance to a cluster's points equals the squared distance to their
    mean plus their variance, so the score is exact after two passes and needs no pairwise comparisons.
    """
    mean = sort_array(collect_list(struct("pos", "coordinate")))["coordinate"]
    stats = concat(
        mean, array(F.sum(col("spread") ** 2), F.max("n_points").cast("double"))
    ).alias("center")
    cluster_stats = (
        cluster_centroids(cluster_members(points, centers))
        .groupBy("cluster_id")
        .agg(stats)
    )
    # Send each cluster's mean, variance and size to the tasks by packing them as a center with two extra dimensions.
    clusters = load_centers(cluster_stats, centers.width + 2)
    width = centers.width
    center_pages = centers.pages
    cluster_pages = clusters.pages

    @arrow_udf("cluster_id bigint, score double")
    def silhouette_score(vectors: pa.Array) -> pa.Array:
        matrix = to_matrix(vectors, width)
        assigned_ids, _ = nearest_centers(matrix, center_pages)
        intra_dists, inter_dists = np.full((2, len(matrix)), np.inf)
        for ids, page in cluster_pages():
            for cluster_id, mean, variance, size in zip(
                ids, page[:, :-2], page[:, -2], page[:, -1]
            ):
                mean_sq_dists = squared_distances(matrix, mean) + variance
                np.minimum(
                    inter_dists,
                    mean_sq_dists,
                    out=inter_dists,
                    where=assigned_ids != cluster_id,
                )
                if size > 1:
                    np.multiply(
                        mean_sq_dists,
                        size / (size - 1),
                        out=intra_dists,
                        where=assigned_ids == cluster_id,
                    )
        max_dists = np.maximum(intra_dists, inter_dists)
        scores = np.zeros(len(matrix))
        is_defined = np.isfinite(max_dists) & (max_dists > 0)
        scores[is_defined] = (
            inter_dists[is_defined] - intra_dists[is_defined]
        ) / max_dists[is_defined]
        return pa.StructArray.from_arrays(
            [assigned_ids, scores], ["cluster_id", "score"]
        )

    scored = points.filter(lit(len(clusters) > 0)).select(
        silhouette_score("features").alias("scored")
    )
    scores = scored.select("scored.*")
    return scores.groupBy("cluster_id").agg(
        count("*").alias("n_points"),
        avg("score").alias("silhouette"),
        count_if(col("score") < 0).alias("n_misplaced"),
    )


def label_agreement(
    points: DataFrame, label_col: str, width: int, n_rounds: int
) -> DataFrame:
    """Initialize a cluster at each integer label's mean and count the labels in the final round's clusters.

    Returns one row per observed ``cluster_id`` and label pair, with ``n_points`` and their ``share`` of the cluster.
    Unlabeled points are excluded from initialization, but are still clustered and counted.
    """
    means = vector_mean(
        points.filter(isnotnull(label_col)), "features", width, [label_col]
    )
    initial_centers = load_centers(
        means.withColumnsRenamed({label_col: "cluster_id", "mean": "center"}), width
    )
    members = cluster_members(
        points, centers_before_round(points, initial_centers, n_rounds)
    )
    counts = members.groupBy("cluster_id", label_col).agg(count("*").alias("n_points"))
    return counts.withColumn(
        "share",
        col("n_points") / F.sum("n_points").over(Window.partitionBy("cluster_id")),
    )
