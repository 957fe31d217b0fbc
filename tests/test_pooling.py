import numpy as np
import pytest
from pyspark.sql.functions import col

from fitloom.jobs.outputs import read_output
from fitloom.jobs.training import pooled_training_job
from fitloom.operators.pooling import fit_pooled
from fitloom.plans import regression
from fitloom.plans.tables import load
from tests import brute_force as plain
from tests.handmade import EDGE_CASE_PROBLEMS, make_edge_case_problem
from tests.support import (
    create_examples_df,
    assert_same_rows,
    column,
    inject_first_attempt_failure,
)


def solve_joint_system(x, y, groups, penalty):
    """Solve for shared and per-group weights, using one design column and one penalty row per adjustment."""
    group_keys = list(dict.fromkeys(groups))
    width = x.shape[1]
    design = np.hstack(
        [x, *(x * (np.array(groups) == key)[:, None] for key in group_keys)]
    )
    penalties = penalty**0.5 * np.eye(design.shape[1])[width:]
    fit = plain.fit_least_squares(
        np.vstack([design, penalties]), np.append(y, np.zeros(len(penalties)))
    ).reshape(-1, width)
    return fit[0], dict(zip(group_keys, fit[0] + fit[1:]))


def test_pooled_query_matches_joint_penalized_solution(spark, any_tables):
    rows = plain.read(any_tables, "examples")
    ids, x, y = plain.build_design_matrix(rows)
    sources = list(map({row["example_id"]: row["source_id"] for row in rows}.get, ids))
    shared_weights, weights_by_source = solve_joint_system(x, y, sources, 10)
    expected = []
    for source, weights in weights_by_source.items():
        mask = np.array(sources) == source
        metrics = int(mask.sum()), plain.half_mean_squared_error(
            x[mask], y[mask], weights
        )
        expected += [
            (source, pos, float(shared_weights[pos]), float(weights[pos]), *metrics)
            for pos in range(9)
        ]
    assert_same_rows(
        regression.pooled_sources_job(spark, any_tables).collect(), expected
    )


@pytest.mark.parametrize("name", EDGE_CASE_PROBLEMS)
def test_edge_case_features_yield_minimum_norm_shared_weights_under_task_retries(
    spark, name
):
    x, y = make_edge_case_problem(name)
    fit = fit_pooled(
        inject_first_attempt_failure(create_examples_df(spark, x, y)).withColumn(
            "site", col("id") % 3
        ),
        5,
        "site",
        2.0,
    )
    shared_weights, weights_by_site = solve_joint_system(
        x, y, np.arange(len(y)) % 3, 2.0
    )
    assert fit.shared == pytest.approx(shared_weights, rel=1e-5, abs=1e-8)
    for row in fit.groups.collect():
        assert row.weights == pytest.approx(
            weights_by_site[row.site], rel=1e-5, abs=1e-8
        )


def test_job_saves_shared_weights_and_zero_sum_adjustments(spark, odd_tables, output):
    fit = pooled_training_job(
        load(spark, odd_tables, "examples"), 8, "source_id", 10.0, output
    )
    assert read_output(spark, output, "model").collect() == [(fit.shared.tolist(), 63)]
    adjustments = np.array(column(read_output(spark, output, "groups"), "adjustments"))
    assert adjustments.shape == (5, 9) and adjustments.sum(axis=0) == pytest.approx(
        np.zeros(9), abs=1e-9
    )
