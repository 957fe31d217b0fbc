import numpy as np
import pytest

from fitloom.jobs.outputs import read_output
from fitloom.jobs.projection import principal_components_job
from fitloom.operators.principal_components import Projection
from fitloom.plans import clustering
from fitloom.sources.small_tables import create_small_dataframe
from tests import brute_force as plain
from tests.support import (
    assert_same_rows,
    inject_first_attempt_failure,
    get_physical_plan,
)


def create_points_df(spark, matrix):
    return create_small_dataframe(
        spark, enumerate(np.asarray(matrix, float)), "id bigint, features array<double>"
    )


def test_pca_query_projects_onto_leading_eigenvectors(spark, any_tables):
    points = plain.read_valid_vectors(any_tables, "points", "features", 16)
    centered = np.array(list(points.values())) - np.mean(list(points.values()), axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(centered.T @ centered)
    axes = eigenvectors.T[::-1][
        : 1 + np.sum(np.cumsum(eigenvalues[::-1]) < 0.9 * eigenvalues.sum())
    ]
    axes = np.array([axis * np.sign(max(axis, key=abs)) for axis in axes])
    distances = np.linalg.norm(centered - centered @ axes.T @ axes, axis=1)
    expected = zip(points, (centered @ axes.T).tolist(), distances.tolist())
    assert_same_rows(
        clustering.principal_components_job(spark, any_tables).collect(), expected
    )


@pytest.mark.parametrize("offset", [0, 1e12])
def test_projection_handles_exact_variance_threshold_and_sign_tie(spark, offset):
    points = create_points_df(
        spark, np.add([[-3, 3], [3, -3], [1, 1], [-1, -1]], offset)
    )
    projection = Projection.fit(inject_first_attempt_failure(points), 2)
    assert projection.axes == pytest.approx(
        np.array([[1, -1]]) / 2**0.5
    ) and projection.shares == pytest.approx([0.9])
    expected = [
        (0, [-(18**0.5)], 0.0),
        (1, [18**0.5], 0.0),
        (2, [0.0], 2**0.5),
        (3, [0.0], 2**0.5),
    ]
    assert_same_rows(projection.apply(points).drop("features").collect(), expected)
    assert len(Projection.fit(points, 2, min_share=1).axes) == 2


def test_duplicate_points_project_identically_without_shuffle(spark):
    rng = np.random.default_rng(0)
    points = create_points_df(
        spark, rng.normal(size=(7, 37))[rng.integers(7, size=5003)]
    )
    projected_df = Projection.fit(points, 37).apply(points)
    assert projected_df.select(
        "scores", "distance"
    ).distinct().count() == 7 and "Exchange" not in get_physical_plan(projected_df)


@pytest.mark.parametrize(
    "matrix", [[[0.1, 7.0]] * 3, [[0.1, 7.0]], [[0, 1], [5, 2], [9, 9]]]
)
def test_saved_projection_reproduces_job_output(spark, output, matrix):
    points = create_points_df(spark, matrix)
    output_rows = principal_components_job(points, 2, output).collect()
    saved_projection = Projection.read(read_output(spark, output, "projection"))
    assert_same_rows(
        saved_projection.apply(points).drop("features").collect(), output_rows
    )
    assert all(row[1:] == ([], 0) for row in output_rows) == (matrix[0] == matrix[-1])
