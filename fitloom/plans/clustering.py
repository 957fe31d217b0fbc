"""Clustering and cluster evaluation queries. Centers are exploded to one row per ``pos``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fitloom.jobs import clustering as jobs
from fitloom.jobs import projection
from fitloom.jobs.outputs import publish_table
from fitloom.operators import centers, cluster_reports, kmeans
from fitloom.operators.grouped_kmeans import kmeans_per_group
from fitloom.operators.rows import explode_vectors
from fitloom.operators.validation import filter_valid_vectors
from fitloom.plans.tables import (
    EMBEDDING_WIDTH,
    POINT_WIDTH,
    load_embedding_points,
    load,
    start_centers,
    load_valid_centers,
    load_valid_points,
)
from fitloom.workspace import generate_output_path

# Unless noted otherwise, k-means runs this many iterations on the valid points, starting from the valid input centers.
N_ROUNDS = 5


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ten randomly initialized clusters to the embeddings and return their sizes and centers."""
    points = load_embedding_points(spark, data_dir)
    output = generate_output_path(spark, "embedding-clusters")
    clusters = _explode_centers(
        jobs.cluster_table(
            points, "vec_id", EMBEDDING_WIDTH, output, k=10, n_rounds=N_ROUNDS
        )
    )
    return clusters.select(
        "cluster_id",
        "pos",
        col("start_id").alias("start_vec_id"),
        "n_points",
        "coordinate",
    )


def kmeans_init(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample two distinct points as initial centers."""
    return kmeans.kmeans_init(load_valid_points(spark, data_dir), "point_id", k=2)


def center_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance from every valid point to every valid center."""
    distances = centers.center_distances(
        load_valid_points(spark, data_dir),
        load_valid_centers(spark, data_dir),
        POINT_WIDTH,
    )
    return distances.select("point_id", "cluster_id", "distance")


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point's nearest input center and the distance to it; both are null for invalid points."""
    points = load(spark, data_dir, "points")
    assigned = centers.assign_clusters(
        points, load_valid_centers(spark, data_dir), POINT_WIDTH
    )
    return assigned.select("point_id", "cluster_id", "distance")


def cluster_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation and count of the points assigned to each input center."""
    members = centers.cluster_members(
        load_valid_points(spark, data_dir), start_centers(spark, data_dir)
    )
    return centers.cluster_centroids(members)


def kmeans_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means and return the center and size of each non-empty cluster from the final iteration."""
    points = load_valid_points(spark, data_dir)
    initial_centers = load_valid_centers(spark, data_dir)
    return _explode_centers(
        kmeans.kmeans_fit(points, initial_centers, POINT_WIDTH, N_ROUNDS)
    )


def kmeans_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centers of the non-empty clusters after each iteration."""
    trace = kmeans.kmeans_trace(
        load_valid_points(spark, data_dir), start_centers(spark, data_dir), N_ROUNDS
    )
    return _explode_centers(kmeans.trace_table(spark, trace))


def kmeans_trace_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop k-means after two iterations, resume from the checkpoint, and return the centers for every iteration."""
    points = load_valid_points(spark, data_dir)
    output = generate_output_path(spark, "resumed-kmeans")
    jobs.resumable_kmeans(
        points, POINT_WIDTH, start_centers(spark, data_dir), 2, output
    )
    return _explode_centers(
        jobs.resumable_kmeans(points, POINT_WIDTH, None, N_ROUNDS, output)
    )


def kmeans_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means until at most 1% of the points are reassigned, for up to 30 iterations.

    Publish the final centers and return the convergence history.
    """
    trace = kmeans.kmeans_until_converged(
        load_valid_points(spark, data_dir), start_centers(spark, data_dir), 30, 0.01
    )
    publish_table(
        trace[-1].table(spark), generate_output_path(spark, "stable-kmeans"), "centers"
    )
    return kmeans.progress_table(spark, trace)


def kmeans_elbow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare fits initialized from the first 2, 4, 8 and 12 input centers, to choose k by the elbow method."""
    points = load_valid_points(spark, data_dir)
    initial_centers = load_valid_centers(spark, data_dir)
    return kmeans.kmeans_elbow(
        points, initial_centers, POINT_WIDTH, [2, 4, 8, 12], N_ROUNDS
    )


def kmeans_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run four random restarts with k=8 and publish the centers of the run with the lowest inertia."""
    points = load_valid_points(spark, data_dir)
    runs, best = kmeans.kmeans_restarts(
        points, "point_id", POINT_WIDTH, k=8, n_runs=4, n_rounds=N_ROUNDS
    )
    publish_table(
        best.last.table(spark), generate_output_path(spark, "best-kmeans"), "centers"
    )
    return runs


def kmeans_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit two clusters per non-null source, initialized from its first two points."""
    points = load_valid_points(spark, data_dir)
    return _explode_centers(
        kmeans_per_group(
            points, "source_id", "point_id", POINT_WIDTH, k=2, n_rounds=N_ROUNDS
        )
    )


def kmeans_minibatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit mini-batch k-means for 20 steps, each on a new 10% sample of the points."""
    points = load_valid_points(spark, data_dir)
    initial_centers = start_centers(spark, data_dir)
    return _explode_centers(
        kmeans.kmeans_minibatch(
            points, "point_id", initial_centers, steps=20, fraction=0.1
        )
    )


def cluster_and_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means, write the points partitioned by cluster, and return the exported rows."""
    points = load_valid_points(spark, data_dir)
    initial_centers = start_centers(spark, data_dir)
    exported = jobs.cluster_and_export(
        points, initial_centers, N_ROUNDS, generate_output_path(spark, "cluster-export")
    )
    return exported.select("point_id", "source_id", "cluster_id", "distance")


def cluster_tree_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run bisecting k-means to depth four, publish the leaves, and return the cluster hierarchy."""
    points = load(spark, data_dir, "points")
    output = generate_output_path(spark, "cluster-tree")
    return _explode_centers(
        jobs.cluster_tree_job(
            points, "point_id", POINT_WIDTH, output, depth=4, n_rounds=N_ROUNDS
        )
    )


def principal_components_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid point's PCA projection and reconstruction error.

    Use the fewest components that explain 90% of the variance.
    """
    points = load(spark, data_dir, "points")
    output = generate_output_path(spark, "principal-components")
    return projection.principal_components_job(
        points.select("point_id", "features"), POINT_WIDTH, output
    )


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the silhouette score of each cluster defined by the input centers."""
    return cluster_reports.silhouette(
        load_valid_points(spark, data_dir), start_centers(spark, data_dir)
    )


def cluster_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find points whose distance to their fitted center exceeds twice the cluster's mean distance."""
    outliers = cluster_reports.find_outliers(
        load_valid_points(spark, data_dir),
        start_centers(spark, data_dir),
        N_ROUNDS,
        2.0,
    )
    return outliers.select("point_id", "cluster_id", "distance", "mean_distance")


def cluster_exemplars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five points in each cluster that are closest to its input center."""
    return cluster_reports.find_exemplars(
        load_valid_points(spark, data_dir),
        "point_id",
        start_centers(spark, data_dir),
        5,
    )


def cluster_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the label distribution per cluster, with k-means initialized from each label's mean embedding."""
    points = filter_valid_vectors(
        load_embedding_points(spark, data_dir), EMBEDDING_WIDTH
    )
    return cluster_reports.label_agreement(points, "label", EMBEDDING_WIDTH, N_ROUNDS)


def _explode_centers(df: DataFrame) -> DataFrame:
    return explode_vectors(df, coordinate="center")
