import numpy as np
import pytest

from fitloom.errors import DivergedError
from fitloom.jobs.outputs import read_output
from fitloom.jobs.training import Schedule, line_search_job
from fitloom.operators.block_losses import BlockLoss, squared_block_loss
from fitloom.operators.line_search import Backtracking, SearchUpdate, train_by_search
from fitloom.operators.losses import squared_loss
from fitloom.plans import regression
from fitloom.plans.tables import load
from tests import brute_force as plain
from tests.handmade import make_random_problem
from tests.support import INF, create_examples_df, assert_same_rows

LOSSES = {"moments": lambda: None, "blocks": squared_block_loss, "rows": squared_loss}


def test_line_search_query_selects_largest_rate_with_sufficient_decrease(
    spark, any_tables
):
    def huber_cost(weights):
        residuals = x @ weights - y
        return float(
            np.mean(residuals.clip(-1, 1) * (residuals - residuals.clip(-1, 1) / 2))
        )

    _, x, y = plain.build_design_matrix(plain.read(any_tables, "examples"))
    weights, rate, expected = np.zeros(9), None, []
    for step in range(51):
        expected += [
            (step, pos, rate, huber_cost(weights), weight)
            for pos, weight in enumerate(weights.tolist())
        ]
        g = (x @ weights - y).clip(-1, 1) @ x / len(y)
        rate = max(
            2.0**n
            for n in range(-20, 5)
            if huber_cost(weights - 2.0**n * g)
            <= huber_cost(weights) - 2.0**n * (g @ g) / 2
        )
        weights = weights - rate * g
    assert_same_rows(regression.line_search_job(spark, any_tables).collect(), expected)


@pytest.mark.parametrize("loss", LOSSES)
def test_search_rule_receives_settings_and_evaluates_candidates_on_any_batch(
    spark, loss
):
    def search_rule(state):
        assert (
            state[2:] == (len(state.history), 0.5, 0.25, 0.2, 7)
            and "features" in state.data.examples.columns
        )
        candidates = [state.history[-1].weights, np.arange(3)]
        for batch in (0, state.step, 99):
            mask = np.isin(
                np.arange(100) % 20,
                plain.sample_keys_by_hash(range(20), 4 if batch else 20, 7, batch),
            )
            for weights, (n_rows, cost, gradient) in zip(
                candidates, state.data.measure_each(candidates, batch)
            ):
                assert (n_rows, cost) == pytest.approx(
                    (
                        mask.sum(),
                        plain.half_mean_squared_error(x[mask], y[mask], weights),
                    )
                )
                assert gradient == pytest.approx(
                    (x[mask] @ weights - y[mask]) @ x[mask]
                )
        return SearchUpdate(candidates[0] + 1) if state.step < 2 else None

    x, y = make_random_problem(100, 3)
    settings = {
        "rate": 0.5,
        "momentum": 0.25,
        "batch_fraction": 0.2,
        "block_size": 5,
        "seed": 7,
    }
    history = train_by_search(
        create_examples_df(spark, x, y),
        3,
        "id",
        search_rule,
        5,
        loss=LOSSES[loss](),
        **settings
    )
    assert [(entry.step, entry.rate, *entry.weights) for entry in history] == [
        (0, None, 0, 0, 0),
        (1, None, 1, 1, 1),
    ]


def test_backtracking_uses_one_pass_per_step_and_rate_batching_does_not_change_selection(
    spark,
):
    class CountingLoss(BlockLoss):
        def __call__(self, *args, **kwargs):
            passes.append(None)
            return super().__call__(*args, **kwargs)

    passes = []
    examples = create_examples_df(spark, *make_random_problem(50, 3))
    base_loss = squared_block_loss()
    counting_loss = CountingLoss(base_loss.cost, base_loss.gradient)
    batched_history = train_by_search(
        examples, 3, "id", Backtracking(), 4, rate=16, loss=counting_loss
    )
    sequential_history = train_by_search(
        examples, 3, "id", Backtracking(rates_per_pass=1), 4, rate=2.0**700
    )
    assert len(passes) == 5 and [entry.rate for entry in batched_history] == [
        entry.rate for entry in sequential_history
    ]


def test_search_stops_on_convergence_or_when_no_rate_is_accepted(spark):
    x, y = make_random_problem(50, 2)
    history = train_by_search(
        create_examples_df(spark, x, y), 2, "id", Backtracking(), 500, rate=16
    )
    assert len(history) < 100 and history[-1].weights == pytest.approx(
        plain.fit_least_squares(x, y), abs=1e-5
    )
    assert (
        len(
            train_by_search(
                create_examples_df(spark, 1e5 * x, y),
                2,
                "id",
                Backtracking(),
                500,
                rate=16,
            )
        )
        == 1
    )


def test_mini_batch_search_approaches_least_squares_cost(spark):
    x, y = make_random_problem(3000, 3)
    history = train_by_search(
        create_examples_df(spark, x, y),
        3,
        "id",
        Backtracking(),
        40,
        rate=16,
        batch_fraction=0.1,
    )
    assert history[-1].measured.cost < 1.05 * plain.half_mean_squared_error(
        x, y, plain.fit_least_squares(x, y)
    )


def test_job_writes_outputs_unless_initial_cost_is_non_finite(
    spark, odd_tables, output
):
    examples = load(spark, odd_tables, "examples")
    with pytest.raises(DivergedError):
        line_search_job(
            examples, 8, output, initializer=lambda width, seed: np.full(width, INF)
        )
    history = line_search_job(
        examples, 8, output, schedule=Schedule(steps=3, batch_fraction=1.0)
    ).collect()
    assert_same_rows(read_output(spark, output, "history").collect(), history)
    assert read_output(spark, output, "model").collect() == [
        (history[3].weights, 63, history[3].cost)
    ]
    assert read_output(spark, output, "input_report").collect() == [(77, 63, 14)]
