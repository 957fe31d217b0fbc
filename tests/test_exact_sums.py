from fractions import Fraction

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from fitloom.operators.exact_sums import ExactSums, exact_sums
from fitloom.operators.least_squares import solve_least_squares
from tests import brute_force as plain
from tests.handmade import (
    EDGE_CASE_PROBLEMS,
    make_edge_case_problem,
    make_random_problem,
)
from tests.support import INF, create_examples_df, inject_first_attempt_failure


def test_sums_match_rational_arithmetic_across_full_double_range(spark):
    rng = np.random.default_rng(0)
    rows = rng.normal(size=(30, 3)) * 10.0 ** rng.integers(-30, 30, (30, 3))
    rows = np.vstack(
        [rows, [5e-324, -1.7e308, 0.0], [0.0, 0.0, 0.0], [2.0**20, 1 - 2.0**-53, -1.0]]
    )
    exact_rows = np.array([list(map(Fraction, row)) for row in rows])
    sums = exact_sums(
        inject_first_attempt_failure(
            create_examples_df(spark, rows[:, :2], rows[:, 2])
        ),
        2,
    )
    assert (
        sums.n_rows == 33
        and (sums.products == exact_rows.T @ exact_rows * 4**1080).all()
    )


def test_retracting_examples_exactly_matches_full_recompute(spark):
    x, y = make_random_problem(30_000, 3)
    x[0], y[1] = 1e200, -1e150
    examples = create_examples_df(spark, x, y)
    is_deleted = col("id") < 10_000
    remaining_sums = exact_sums(examples, 3) + exact_sums(
        examples.filter(is_deleted), 3, is_removed=True
    )
    assert (
        remaining_sums.pack()
        == exact_sums(examples.filter(~is_deleted).coalesce(1), 3).pack()
    )
    restored = ExactSums.unpack(*remaining_sums.pack())
    assert solve_least_squares(restored.moments()) == pytest.approx(
        plain.fit_least_squares(x[10_000:], y[10_000:])
    )


@pytest.mark.parametrize("name", EDGE_CASE_PROBLEMS)
def test_solution_from_factor_matches_direct_least_squares(spark, name):
    x, y = make_edge_case_problem(name)
    weights = solve_least_squares(
        exact_sums(create_examples_df(spark, x, y), 5).moments()
    )
    assert weights == pytest.approx(plain.fit_least_squares(x, y), rel=1e-6, abs=1e-9)


def test_empty_input_returns_zeros_and_infinite_values_raise(spark):
    examples = create_examples_df(spark, [[1.0]], [INF])
    moments = exact_sums(examples.limit(0), 1).moments()
    assert moments.n_rows == 0 and not moments.factor.any()
    with pytest.raises(PythonException, match="validate the rows"):
        exact_sums(examples, 1)
