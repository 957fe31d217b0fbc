"""Per-group k-means for any number of groups of any size.

The number of centers scales with the data, so they stay in a DataFrame that is joined to the points each round. The
points are shuffled once, with skewed groups salted into buckets. All rounds in a query plan reuse that shuffle, so only
centers and partial sums are shuffled afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    get,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
)

from fitloom.functions.vectors import squared_distance_to_each
from fitloom.operators.folds import vector_mean
from fitloom.operators.ordering import first_per_group
from fitloom.workspace import materialize, get_shuffle_partitions

_ROWS_PER_LANE = 20_000
_ROUNDS_PER_PLAN = 5


def kmeans_per_group(
    points: DataFrame, group_col: str, key: str, width: int, k: int, n_rounds: int
) -> DataFrame:
    """Fit k-means per non-null group and return ``cluster_id``, ``center`` and ``n_points`` for each non-empty cluster.

    Each group's initial centers are its ``k`` validated points with the lowest unique ``key``, numbered from 0.
    ``n_points`` is the number of points assigned in the last round.
    """
    if k < 1 or n_rounds < 1:
        raise ValueError("k-means needs at least one cluster and one round")
    points = points.filter(isnotnull(group_col)).select(group_col, key, "features")
    skewed_groups = broadcast(_find_skewed_groups(points, group_col))
    n_salts = coalesce("_lanes", lit(1))

    salted_points = points.join(skewed_groups, group_col, "left").withColumn(
        "_lane", pmod(F.hash(key), n_salts)
    )
    partitioned = salted_points.select(group_col, "_lane", "features").repartition(
        group_col, "_lane"
    )

    seeds = first_per_group(points, group_col, k, key)
    centers = seeds.select(
        group_col,
        expr("bigint(place - 1) AS cluster_id"),
        col("features").alias("center"),
    )
    all_salts = explode(sequence(lit(0), n_salts - 1))
    sorted_centers = sort_array(collect_list(struct("cluster_id", "center")))
    center_aggs = sorted_centers["cluster_id"].alias("_ids"), sorted_centers[
        "center"
    ].alias("_centers")
    for round_no in range(n_rounds):
        if round_no and round_no % _ROUNDS_PER_PLAN == 0:
            centers = materialize(centers)
        salted_centers = centers.join(skewed_groups, group_col, "left").withColumn(
            "_lane", all_salts
        )
        bucket_centers = (
            salted_centers.repartition(group_col, "_lane")
            .groupBy(group_col, "_lane")
            .agg(*center_aggs)
        )
        assignments = _assign_nearest_cluster(
            partitioned.join(bucket_centers.hint("shuffle_hash"), [group_col, "_lane"]),
            width,
            k,
        )
        means = vector_mean(assignments, "features", width, [group_col, "cluster_id"])
        centers = means.select(
            group_col,
            "cluster_id",
            col("mean").alias("center"),
            col("n_rows").alias("n_points"),
        )
    return centers


def _find_skewed_groups(points: DataFrame, group_col: str) -> DataFrame:
    """Return the salt bucket count (``_lanes``) of the largest groups, limited to eight groups per shuffle partition.

    At most eight groups per task can exceed an eighth of a task's share of the rows. All other groups are small
    enough for a single bucket.
    """
    max_count = 8 * get_shuffle_partitions(points.sparkSession)
    sizes = (
        points.groupBy(group_col)
        .agg(count("*").alias("_rows"))
        .filter(col("_rows") > _ROWS_PER_LANE)
    )
    n_salts = least(ceil(col("_rows") / _ROWS_PER_LANE), lit(max_count)).cast("int")
    return materialize(
        sizes.orderBy(desc("_rows"))
        .limit(max_count)
        .select(group_col, n_salts.alias("_lanes"))
    )


def _assign_nearest_cluster(points: DataFrame, width: int, k: int) -> DataFrame:
    """Add the ``cluster_id`` of the nearest center in each row's ``_centers`` (at most ``k``); ties go to the first."""
    with_distances = points.withColumn(
        "_distances", squared_distance_to_each("features", "_centers", width, k)
    )
    nearest_idx = array_position("_distances", array_min("_distances")).cast("int") - 1
    return with_distances.withColumn("cluster_id", get("_ids", nearest_idx))
