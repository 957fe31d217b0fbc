import numpy as np
import pytest
from pyspark.sql.functions import expr

from fitloom import workspace
from fitloom.errors import ModelTooLargeError
from fitloom.operators import grouped_kmeans, side_tables
from fitloom.operators.centers import (
    InMemoryCenters,
    assign_clusters,
    center_distances,
    cluster_members,
)
from fitloom.operators.cluster_reports import silhouette
from fitloom.operators.grouped_kmeans import kmeans_per_group
from fitloom.operators.kmeans import (
    kmeans_fit,
    kmeans_init,
    kmeans_restarts,
    kmeans_trace,
    kmeans_until_converged,
)
from fitloom.sources.small_tables import create_small_dataframe
from tests import brute_force as plain
from tests.support import (
    NAN,
    assert_same_rows,
    column,
    inject_first_attempt_failure,
    get_physical_plan,
)

SIX_POINTS = [[0, 0], [0, 2], [2, 0], [10, 10], [10, 12], [12, 10]]


def create_points_df(spark, vectors):
    return create_small_dataframe(
        spark, enumerate(vectors), "id bigint, features array<double>"
    ).repartition(3)


def create_centers_df(spark, vectors):
    return create_small_dataframe(
        spark, enumerate(vectors), "cluster_id bigint, center array<double>"
    )


def make_local_centers(vectors):
    return InMemoryCenters.of(enumerate(vectors), len(vectors[0]))


@pytest.fixture(params=["within the size bound", "beyond the size bound"])
def any_size(request, monkeypatch):
    if request.param.startswith("beyond"):
        monkeypatch.setattr(side_tables, "MAX_MODEL_VALUES", 2)
        monkeypatch.setattr(side_tables, "MAX_CONSTANT_VALUES", 2)


def test_trace_matches_hand_computed_values(spark):
    first, second, third = kmeans_until_converged(
        create_points_df(spark, SIX_POINTS),
        make_local_centers([[0, 0], [0, 2]]),
        10,
        tolerance=0,
    )
    assert (first.centers.coordinates.tolist(), first.n_points.tolist()) == (
        [[1, 0], [8, 8.5]],
        [2, 4],
    )
    assert second.centers.coordinates == pytest.approx(
        np.array([[2 / 3, 2 / 3], [32 / 3, 32 / 3]])
    )
    assert (first.n_moved, second.n_moved, third.n_moved) == (6, 1, 0)


def test_drops_empty_clusters_and_preserves_remaining_ids(spark, any_size):
    fitted = kmeans_fit(
        create_points_df(spark, SIX_POINTS),
        create_centers_df(spark, [[0, 0], [100, 100], [10, 10]]),
        2,
        2,
    )
    assert_same_rows(
        fitted.collect(), [(0, [2 / 3, 2 / 3], 3), (2, [32 / 3, 32 / 3], 3)]
    )


def test_breaks_ties_by_lowest_id_and_leaves_invalid_points_unassigned(spark, any_size):
    points = create_points_df(spark, [None, [1, 0], [5, 4], [1], [NAN, 0], [0, 0]])
    assigned = assign_clusters(
        points, create_centers_df(spark, [[2, 0], [0, 0], [2, 0]]), 2
    ).drop("features")
    expected = [
        (0, None, None),
        (1, 0, 1.0),
        (2, 0, 5.0),
        (3, None, None),
        (4, None, None),
        (5, 1, 0.0),
    ]
    assert_same_rows(assigned.collect(), expected)


def test_center_distances(spark, any_size):
    distances = center_distances(
        create_points_df(spark, [[0, 0], [3, 4]]),
        create_centers_df(spark, [[0, 0], [0, 0], [3, 0]]),
        2,
    )
    expected = [(0, 0, 0), (0, 1, 0), (0, 2, 3), (1, 0, 5), (1, 1, 5), (1, 2, 4)]
    assert sorted(distances.drop("features").collect()) == expected


def test_filtered_assignment_avoids_shuffle_and_duplicate_udf_evaluation(spark):
    points = spark.range(9).selectExpr("array(double(id)) AS features")
    plan = get_physical_plan(
        cluster_members(points, make_local_centers([[0], [5]])).filter(
            "distance > 1 AND cluster_id = 1"
        )
    )
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_rejects_centers_exceeding_driver_size_limit(spark, monkeypatch):
    monkeypatch.setattr(side_tables, "MAX_MODEL_VALUES", 11)
    with pytest.raises(ModelTooLargeError):
        InMemoryCenters.collect(create_centers_df(spark, SIX_POINTS), 2)
    with pytest.raises(ModelTooLargeError):
        kmeans_trace(
            create_points_df(spark, SIX_POINTS), make_local_centers(SIX_POINTS), 1
        )


def test_init_uses_all_points_when_k_exceeds_point_count(spark):
    centers = kmeans_init(create_points_df(spark, SIX_POINTS), "id", 8)
    assert (
        sorted(column(centers, "cluster_id"))
        == sorted(column(centers, "id"))
        == list(range(6))
    )


def test_restarts_sample_from_points_excluded_by_prior_sample_with_same_seed(spark):
    remaining_keys = plain.sample_keys_by_hash(range(1000), 1000, 42)[500:]
    points = create_small_dataframe(
        spark,
        [(key, [key]) for key in remaining_keys],
        "id bigint, features array<double>",
    )
    runs, _ = kmeans_restarts(points, "id", 1, k=3, n_runs=2, n_rounds=1)
    assert column(runs, "start_ids") == [
        plain.sample_keys_by_hash(remaining_keys, 3, 42, run_no) for run_no in range(2)
    ]


@pytest.mark.parametrize(
    ("width", "max_collected", "few_tasks"),
    [(1, 10**6, 9), (7, 0, 9), (7, 10**6, 0), (100, 10**6, 9), (100, 0, 0)],
)
def test_large_input_matches_brute_force_after_task_retries(
    spark, monkeypatch, width, max_collected, few_tasks
):
    monkeypatch.setattr(side_tables, "MAX_CONSTANT_VALUES", max_collected)
    monkeypatch.setattr(workspace, "_MIN_VALUES_PER_TASK", 10_000)
    monkeypatch.setattr(workspace, "_FEW_TASKS", few_tasks)
    matrix = np.random.default_rng(width).normal(size=(40_000 // width, width))
    trace = kmeans_trace(
        inject_first_attempt_failure(create_points_df(spark, matrix)),
        make_local_centers(matrix[:5]),
        3,
    )
    for iteration, (centers, sizes) in zip(
        trace, plain.run_lloyd_kmeans(matrix, dict(enumerate(matrix[:5])), 3)
    ):
        assert iteration.n_points.tolist() == list(sizes.values())
        assert iteration.centers.coordinates == pytest.approx(
            np.array(list(centers.values()))
        )
    assert trace[0].inertia >= trace[1].inertia >= trace[2].inertia


def test_silhouette_is_zero_for_single_nonempty_cluster(spark):
    assert silhouette(
        create_points_df(spark, SIX_POINTS), make_local_centers([[5, 5], [99, 99]])
    ).collect() == [(0, 6, 0.0, 0)]


@pytest.mark.parametrize(("width", "k"), [(2, 3), (80, 2), (3, 40)])
def test_kmeans_per_group_clusters_each_group_independently(
    spark, monkeypatch, width, k
):
    monkeypatch.setattr(grouped_kmeans, "_ROWS_PER_LANE", 20)
    monkeypatch.setattr(grouped_kmeans, "_ROUNDS_PER_PLAN", 2)
    matrix = np.random.default_rng(1).normal(size=(300, width))
    matrix[2] = matrix[1]
    group_key = expr(
        "CASE WHEN id = 0 THEN 'one' WHEN id < 9 THEN 'few' WHEN id < 290 THEN 'most' END"
    )
    expected = []
    for group, rows in {
        "one": matrix[:1],
        "few": matrix[1:9],
        "most": matrix[9:290],
    }.items():
        centers, sizes = plain.run_lloyd_kmeans(rows, dict(enumerate(rows[:k])), 3)[-1]
        expected += [
            (group, cluster_id, center.tolist(), sizes[cluster_id])
            for cluster_id, center in centers.items()
        ]
    fitted = kmeans_per_group(
        create_points_df(spark, matrix).withColumn("source", group_key),
        "source",
        "id",
        width,
        k,
        3,
    )
    assert_same_rows(fitted.collect(), expected)
