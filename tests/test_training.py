import math

import numpy as np
import pytest
from pyspark.sql.functions import col, count, expr, lit

from fitloom.errors import DivergedError, InvalidInputError
from fitloom.operators import moments, side_tables, training
from fitloom.operators.block_losses import (
    BlockLoss,
    check_gradients,
    huber_block_loss,
    ranking_loss,
)
from fitloom.operators.bootstrap import (
    CELL_ROWS,
    bootstrap_weights,
    compute_draw_counts,
)
from fitloom.operators.descent import Adagrad, Sgd, StandardAdagrad, zero_start
from fitloom.operators.evaluation import cross_validate, evaluate_holdout
from fitloom.operators.lasso import lasso_path
from fitloom.operators.least_squares import influential_examples, least_squares_fit
from fitloom.operators.losses import huber_loss, logistic_loss, squared_loss
from fitloom.operators.minibatch import MiniBatches
from fitloom.operators.moments import sum_moments, total_moments
from fitloom.operators.scaling import train_standardized
from fitloom.operators.scoring import (
    linreg_cost,
    linreg_gradient,
    predict,
    residuals_by_group,
)
from fitloom.operators.training import compare_rules, train_model, train_per_group
from fitloom.sources.small_tables import create_small_dataframe
from fitloom.workspace import materialize
from tests import brute_force as plain
from tests.handmade import (
    EDGE_CASE_PROBLEMS,
    make_edge_case_problem,
    make_random_problem,
)
from tests.support import (
    create_examples_df,
    assert_same_rows,
    column,
    inject_first_attempt_failure,
    measured_work,
    get_physical_plan,
)


@pytest.fixture(scope="module")
def four_rows(spark):
    """Return four examples on the line y = 1 + 2x."""
    return create_examples_df(spark, [[1, 0], [1, 1], [1, 2], [1, 3]], [1, 3, 5, 7])


@pytest.mark.parametrize("max_constant_values", [0, 100])
def test_cost_is_averaged_and_gradient_is_summed_over_rows(
    spark, four_rows, monkeypatch, max_constant_values
):
    monkeypatch.setattr(side_tables, "MAX_CONSTANT_VALUES", max_constant_values)
    models = create_small_dataframe(
        spark,
        [(1, [0.0, 0.0]), (2, [1.0, 2.0])],
        "model_id bigint, weights array<double>",
    )
    assert sorted(linreg_cost(four_rows, models, 2).collect()) == [
        (1, 4, 10.5),
        (2, 4, 0),
    ]
    assert sorted(linreg_gradient(four_rows, models, 2).collect()) == [
        (1, 0, -16),
        (1, 1, -34),
        (2, 0, 0),
        (2, 1, 0),
    ]
    plan = get_physical_plan(predict(four_rows, models, 2))
    assert "Broadcast" not in plan and ("Join" in plan) == (max_constant_values == 0)


def test_residuals_by_group_breaks_worst_example_ties_by_lowest_id(spark):
    examples = create_examples_df(spark, [[1]] * 4, [1, 3, -3, 3]).withColumn(
        "source", lit("only")
    )
    models = create_small_dataframe(
        spark, [(1, [0.0])], "model_id bigint, weights array<double>"
    )
    assert residuals_by_group(examples, models, 1, "source", "id").collect() == [
        (1, "only", 4, -1, 3.5, 1)
    ]


@pytest.mark.parametrize(
    ("rule", "first", "second_cost", "second"),
    [
        (Sgd(0.1, 0.9, averaged=False), [0.8, 1.7], 0.2675, [1.611924, 3.420919]),
        (
            Adagrad(0.1, 0.9, averaged=False),
            [1.131371, 2.404163],
            0.374131,
            [1.986693, 4.336791],
        ),
        (
            StandardAdagrad(0.1, 0.9, averaged=False),
            [0.1, 0.1],
            9.2875,
            [0.258394, 0.258536],
        ),
    ],
)
def test_two_steps_match_hand_computed_values(
    four_rows, rule, first, second_cost, second
):
    initial_state, step1, step2 = train_model(
        four_rows, 2, rule, 2, initializer=zero_start
    ).history
    assert (initial_state.measured.cost, step1.measured.cost) == (10.5, 10.5)
    assert step1.weights == pytest.approx(first, abs=1e-6)
    assert step2.measured.cost == pytest.approx(second_cost, abs=1e-6)
    assert step2.weights == pytest.approx(second, abs=1e-6)
    assert step2.delta == pytest.approx(step2.weights - step1.weights)


def test_adagrad_accepts_per_weight_initial_accumulators(four_rows):
    rule = Adagrad(0.1, averaged=False, initial=np.array([4.0, 100.0]))
    assert train_model(
        four_rows, 2, rule, 1, initializer=zero_start
    ).weights == pytest.approx([0.8, 0.34])


def test_zero_steps_returns_seeded_initial_weights(four_rows):
    runs = [train_model(four_rows, 2, Sgd(), 0, seed=seed) for seed in (1, 1, 2)]
    assert [len(run.history) for run in runs] == [1, 1, 1]
    assert (
        runs[0].weights.tolist() == runs[1].weights.tolist() != runs[2].weights.tolist()
    )


@pytest.mark.parametrize("scans", [False, True])
def test_divergence_raises_error(four_rows, scans):
    with pytest.raises(DivergedError):
        train_model(four_rows, 2, Sgd(1e90), 3, loss=squared_loss() if scans else None)


def test_training_reports_convergence_status(four_rows):
    assert not train_model(four_rows, 2, Sgd(1e-6), 5, tolerance=0.01).converged
    converged_run = train_model(four_rows, 2, Sgd(0.2), 500, tolerance=0.01)
    assert converged_run.converged and len(converged_run.history) < 500


@pytest.mark.parametrize("width", [3, 12, 80])
def test_moments_match_row_level_cost_and_gradient_after_task_retries(spark, width):
    x, y = make_random_problem(50, width)
    weights = np.linspace(-1, 1, width)
    loss_result = total_moments(
        inject_first_attempt_failure(create_examples_df(spark, x, y)), width
    ).measure(weights)
    assert (loss_result.n_rows, loss_result.cost) == pytest.approx(
        (50, plain.half_mean_squared_error(x, y, weights))
    )
    assert loss_result.gradient == pytest.approx((x @ weights - y) @ x)


@pytest.mark.parametrize("width", [3, 80])
@pytest.mark.parametrize("make_loss", [huber_loss, logistic_loss])
def test_gradients_match_finite_differences(spark, make_loss, width):
    x, y = make_random_problem(40, width)
    examples = create_examples_df(spark, x, y > np.median(y))
    loss = make_loss()
    weights = np.linspace(-2, 2, width)
    perturbation = 1e-6 * np.cos(np.arange(width))
    cost_diff = (
        loss(examples, weights + perturbation).cost
        - loss(examples, weights - perturbation).cost
    )
    assert loss(examples, weights).mean_gradient @ perturbation == pytest.approx(
        cost_diff / 2, rel=1e-5
    )


def test_logistic_loss_does_not_overflow(spark):
    loss_result = logistic_loss()(
        create_examples_df(spark, [[1], [-1], [1]], [0, 0, 1]), np.array([3000.0])
    )
    assert (loss_result.cost, loss_result.gradient.tolist()) == (1000, [1])


def test_training_supports_custom_regularized_loss(spark):
    x, y = make_random_problem(30, 2)

    def ridge_loss(examples, weights):
        loss_result = squared_loss()(examples, weights)
        return loss_result._replace(
            cost=loss_result.cost + weights @ weights,
            gradient=loss_result.gradient + 2 * loss_result.n_rows * weights,
        )

    def apply_gradient_step(state, loss_result):
        return state.moved(-0.36 * loss_result.mean_gradient)

    run = train_model(
        create_examples_df(spark, x, y), 2, apply_gradient_step, 10, loss=ridge_loss
    )
    assert run.weights == pytest.approx(
        np.linalg.solve(x.T @ x / 30 + 2 * np.eye(2), y @ x / 30), abs=1e-6
    )


@pytest.mark.parametrize(("width", "block_size"), [(3, 5), (3, 60), (12, 5)])
def test_mini_batch_history_matches_between_moments_and_scans(
    spark, monkeypatch, width, block_size
):
    examples = create_examples_df(spark, *make_random_problem(203, width))

    def train_and_collect_history():
        run = train_model(
            MiniBatches.of(examples, "id", block_size, 0.25), width, Sgd(0.5, 0.9), 5
        )
        return run.history_table(spark).collect()

    single_pass_history = train_and_collect_history()
    monkeypatch.setattr(side_tables, "MAX_CONSTANT_VALUES", 8)
    monkeypatch.setattr(training, "_MAX_SMALL_BLOCK_ROWS", 1)
    assert_same_rows(train_and_collect_history(), single_pass_history)
    monkeypatch.setattr(training, "_MAX_MOMENTS_WIDTH", 0)
    assert_same_rows(train_and_collect_history(), single_pass_history)


def test_compare_rules_matches_individual_runs(spark):
    batches = MiniBatches.of(
        create_examples_df(spark, *make_random_problem(100, 3)), "id", 4, 0.2
    )
    rules = {"one": Sgd(0.5, 0.9), "other": StandardAdagrad(0.3)}
    for name, run in compare_rules(batches, 3, rules, 8).items():
        assert run.weights == pytest.approx(
            train_model(batches, 3, rules[name], 8).weights
        )


def test_long_mini_batch_run_triggers_few_spark_jobs(spark):
    sc = spark.sparkContext
    sc.setJobGroup("long-run", "counting jobs")
    try:
        train_model(
            MiniBatches.of(
                create_examples_df(spark, *make_random_problem(500, 3)), "id", 5, 0.1
            ),
            3,
            Sgd(),
            1000,
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(sc.statusTracker().getJobIdsForGroup("long-run")) < 25


@pytest.mark.parametrize("width", [3, 12])
def test_each_group_is_trained_independently(spark, width):
    x, y = make_random_problem(61, width)
    source_expr = expr("CASE WHEN id = 0 THEN 'a' WHEN id < 9 THEN 'b' END")
    examples = create_examples_df(spark, x, y).withColumn("source", source_expr)
    expected = []
    for source, rows in {"a": slice(1), "b": slice(1, 9), None: slice(9, 61)}.items():
        weights = plain.full_batch_sgd(x[rows], y[rows], 20)
        expected.append(
            (
                source,
                weights.tolist(),
                len(y[rows]),
                plain.half_mean_squared_error(x[rows], y[rows], weights),
            )
        )
    assert_same_rows(
        train_per_group(examples, width, "source", Sgd(1.0, 0.9), 20).collect(),
        expected,
    )


def test_holdout_reports_train_and_test_costs(spark):
    scored_df, costs_df = evaluate_holdout(
        create_examples_df(spark, *make_random_problem(45, 3)),
        3,
        "id",
        0.7,
        Sgd(1.0, 0.9),
        30,
    )
    expected_df = scored_df.groupBy("held_out").agg(
        count("*"), expr("avg(residual * residual) / 2")
    )
    assert_same_rows(costs_df.collect(), expected_df.collect())
    assert sorted(row[:2] for row in costs_df.collect()) == [(False, 32), (True, 13)]


def test_cross_validation_rejects_more_folds_than_rows(four_rows):
    with pytest.raises(InvalidInputError, match="5 folds of 4"):
        cross_validate(four_rows, 2, "id", 5, Sgd(), 3)


@pytest.mark.parametrize("name", EDGE_CASE_PROBLEMS)
def test_least_squares_returns_minimum_norm_solution(spark, name):
    x, y = make_edge_case_problem(name)
    fit = least_squares_fit(create_examples_df(spark, x, y), 5).first()
    assert fit.weights == pytest.approx(
        plain.fit_least_squares(x, y), rel=1e-6, abs=1e-9
    )
    assert fit.cost == pytest.approx(
        plain.half_mean_squared_error(x, y, plain.fit_least_squares(x, y))
    )


@pytest.mark.parametrize("target", [0.0, 0.1, 1e9 / 3])
def test_r_squared_is_null_when_all_targets_are_equal(spark, target):
    x, _ = make_random_problem(37, 3)
    assert (
        least_squares_fit(create_examples_df(spark, x, [target] * 37), 3)
        .first()
        .r_squared
        is None
    )


def compute_bootstrap_counts(n_rows, n_resamples, seed):
    return np.hstack(
        [
            compute_draw_counts(cell, n_rows, n_resamples, seed)
            for cell in range(math.ceil(n_rows / CELL_ROWS))
        ]
    )


def test_bootstrap_resample_size_equals_row_count():
    n_rows = 5 * CELL_ROWS + 17
    draw_counts = compute_bootstrap_counts(n_rows, 200, seed=1)
    assert set(draw_counts.sum(axis=1)) == {n_rows}
    assert (draw_counts == 0).mean() == pytest.approx(math.exp(-1), abs=0.002)
    assert draw_counts[:, : n_rows // 2].sum(axis=1).std() == pytest.approx(
        math.sqrt(n_rows / 4), rel=0.2
    )
    assert draw_counts[:, -17:].mean() == pytest.approx(1, abs=0.1)


def test_bootstrap_refits_each_resample(spark):
    x, y = make_random_problem(5000, 3)
    fits = [
        plain.fit_least_squares(x.repeat(n, axis=0), y.repeat(n))
        for n in compute_bootstrap_counts(5000, 6, seed=3)
    ]
    expected = [
        plain.fit_least_squares(x, y),
        np.mean(fits, axis=0),
        np.std(fits, axis=0, ddof=1),
    ]
    bootstrap_df = bootstrap_weights(
        create_examples_df(spark, x, y), 3, "id", 6, seed=3
    )
    assert_same_rows(bootstrap_df.collect(), [np.array(expected).tolist()])


@pytest.mark.parametrize("name", EDGE_CASE_PROBLEMS)
def test_bootstrap_matches_reference_on_edge_cases(spark, monkeypatch, name):
    monkeypatch.setattr(side_tables, "MAX_MODEL_VALUES", 150)
    x, y = make_edge_case_problem(name)
    fits = [
        plain.fit_least_squares(x.repeat(n, axis=0), y.repeat(n))
        for n in compute_bootstrap_counts(len(y), 5, seed=42)
    ]
    actual = bootstrap_weights(create_examples_df(spark, x, y), 5, "id", 5).first()
    assert actual.weights == pytest.approx(
        plain.fit_least_squares(x, y), rel=1e-6, abs=1e-9
    )
    assert actual.boot_std == pytest.approx(
        np.std(fits, axis=0, ddof=1), rel=1e-4, abs=1e-9
    )


@pytest.mark.parametrize("max_moments_width", [0, 2048])
@pytest.mark.parametrize("name", EDGE_CASE_PROBLEMS)
def test_moments_and_scans_match_least_squares_cost(
    spark, monkeypatch, name, max_moments_width
):
    monkeypatch.setattr(training, "_MAX_MOMENTS_WIDTH", max_moments_width)
    x, y = make_edge_case_problem(name)
    run = train_model(
        create_examples_df(spark, x, y),
        5,
        Sgd(),
        0,
        initializer=lambda *_: plain.fit_least_squares(x, y),
    )
    assert run.final.cost == pytest.approx(
        plain.half_mean_squared_error(x, y, plain.fit_least_squares(x, y))
    )


def test_sum_moments_handles_many_groups_with_small_buffer_and_two_level_merge(
    spark, monkeypatch
):
    monkeypatch.setattr(moments, "_HELD_VALUES", 100)
    monkeypatch.setattr(moments, "_MERGE_FAN_IN", 2)
    x, y = make_random_problem(70_000, 2)
    keys = np.where(np.arange(len(y)) % 3, np.arange(len(y)) % 11_000, -1)
    examples = create_examples_df(spark, x, y).withColumn(
        "key", expr("struct(if(id % 3 > 0, id % 11000, NULL) AS inner)")
    )
    moment_rows = sum_moments(examples, 2, "key").collect()
    assert len(moment_rows) == len(set(keys))
    for row in [*moment_rows[::500], max(moment_rows, key=lambda row: row.n_rows)]:
        group_matrix = np.column_stack([x, y])[
            keys == (-1 if row.key.inner is None else row.key.inner)
        ]
        factor = np.frombuffer(row.factor).reshape(-1, 3)
        assert row.n_rows == len(group_matrix) and factor.T @ factor == pytest.approx(
            group_matrix.T @ group_matrix
        )


@pytest.mark.parametrize("width", [10, 11, 200])
def test_per_task_shuffle_is_bounded_by_group_count_and_input_size(spark, width):
    examples = materialize(
        create_examples_df(spark, *make_random_problem(1500, width)).withColumn(
            "source", col("id") % 100
        )
    )
    with measured_work(spark) as metrics:
        assert train_per_group(examples, width, "source", Sgd(), 3).count() == 100
    assert metrics["shuffled"] <= 3 * 100 + 8 and metrics[
        "shuffled_bytes"
    ] < 1.2 * 1500 * 8 * (width + 1)


@pytest.mark.parametrize("width", [12, 257])
def test_wide_mini_batches_have_bounded_shuffle_size(spark, width):
    examples = materialize(create_examples_df(spark, *make_random_problem(500, width)))
    with measured_work(spark) as metrics:
        train_model(MiniBatches.of(examples, "id", 10, 0.1), width, Sgd(), 20)
    assert metrics["shuffled"] < 4000 and metrics["shuffled_bytes"] < 6 * 500 * 8 * (
        width + 1
    )


@pytest.mark.parametrize("block_size", [5, 60])
def test_row_and_block_losses_produce_same_history(spark, block_size):
    batches = MiniBatches.of(
        create_examples_df(spark, *make_random_problem(203, 3)), "id", block_size, 0.25
    )
    row_run, block_run = (
        train_model(batches, 3, Sgd(), 4, loss=loss)
        for loss in (huber_loss(), huber_block_loss())
    )
    assert_same_rows(
        block_run.history_table(spark).collect(), row_run.history_table(spark).collect()
    )


@pytest.mark.parametrize(
    ("block_size", "n_blocks", "n_drawn"), [(5, 10, 5), (100, 2, 25)]
)
def test_per_block_loss_receives_each_block_separately(
    spark, block_size, n_blocks, n_drawn
):
    block_size_loss = BlockLoss(
        lambda targets, *_: len(targets),
        lambda _, features, weights: features.shape,
        per_block=True,
    )
    batches = MiniBatches.of(
        create_examples_df(spark, *make_random_problem(200, 2)), "id", block_size, 0.25
    )
    n_rows, cost, gradient = (
        train_model(batches, 2, Sgd(), 1, loss=block_size_loss).history[1].measured
    )
    assert (n_rows, cost, gradient.tolist()) == (
        n_blocks,
        n_drawn,
        [n_blocks * n_drawn, n_blocks * 2],
    )


def test_ranking_loss_matches_hand_computed_values_after_task_retries(spark):
    # Softmax is shift-invariant, so the targets give 1/4 and 3/4 in both blocks; zero weights give 1/2 each.
    rows = [([shift, shift + math.log(3)], [[1.0], [5.0]]) for shift in (0, 5000)]
    blocks = inject_first_attempt_failure(
        create_small_dataframe(
            spark,
            [*rows, ([], [])],
            "targets array<double>, features array<array<double>>",
        )
    )
    n_blocks, cost, gradient = ranking_loss()(blocks, np.zeros(1))
    assert (n_blocks, cost, *gradient) == pytest.approx((2, math.log(2), -2))


def test_check_gradients_detects_incorrect_gradient_with_multiple_models(
    spark, four_rows, monkeypatch
):
    monkeypatch.setattr(side_tables, "MAX_MODEL_VALUES", 7)
    models = create_small_dataframe(
        spark,
        [(2, [1.0, 2.0]), (1, [0.0, 0.0])],
        "model_id bigint, weights array<double>",
    )
    quadratic_loss = huber_block_loss(threshold=100)
    candidates = {
        "right": quadratic_loss.gradient,
        "swapped": lambda *args: quadratic_loss.gradient(*args)[[0, 0]],
    }
    expected = [(1, "right", 0, -4.0, -4.0, True), (1, "right", 1, -8.5, -8.5, True)]
    expected += [
        (1, "swapped", 0, -4.0, -4.0, True),
        (1, "swapped", 1, -4.0, -8.5, False),
    ]
    expected += [
        (2, name, pos, 0.0, 0.0, True) for name in candidates for pos in range(2)
    ]
    assert_same_rows(
        check_gradients(
            four_rows, models, 2, quadratic_loss.cost, candidates
        ).collect(),
        expected,
    )


def test_standardized_predictions_are_invariant_to_feature_shift_and_scale(spark):
    x, y = make_random_problem(60, 4)
    predictions = []
    for features in (x, x * [7, 1e-3, 1e6, -2] + [0.1, 0, 1.7e9, 5]):
        model = train_standardized(
            create_examples_df(spark, features, y), 4, Sgd(0.1, 0.9), 199
        ).first()
        assert (model.input_stds[0], model.slopes[0]) == (0, 0)
        predictions.append(model.intercept + features @ model.slopes)
    assert predictions[0] == pytest.approx(predictions[1], abs=1e-9)
    assert predictions[0] == pytest.approx(x @ plain.fit_least_squares(x, y), abs=1e-3)


def test_single_example_produces_constant_model(spark):
    examples = create_examples_df(spark, [[1, 4], [1, 2]], [3, 5])
    assert train_standardized(examples.filter("id = 1"), 2, Sgd(), 3).first()[3:] == (
        [0, 0],
        1,
        5,
        0,
    )
    assert lasso_path(examples, 2, "id", 2, 5).collect() == [
        (1, 0, [5, 0], 2, True),
        (2, 0, [5, 0], 2, False),
    ]
    with pytest.raises(InvalidInputError, match="left to train"):
        lasso_path(examples.filter("id = 1"), 2, "id", 2, 5)


@pytest.mark.parametrize("gross", [50, 1e9])
def test_influence_matches_reference_for_high_leverage_examples(spark, gross):
    x, y = make_random_problem(30, 4)
    x[3, 1], x[:, 3] = gross, np.arange(30) == 7
    influential_df = influential_examples(
        create_examples_df(spark, x, y), 4, "id"
    ).drop("target", "features")
    expected = plain.find_influential_rows(x, y)
    assert (
        3 in expected
        and 7 not in expected
        and sorted(column(influential_df, "id")) == sorted(expected)
    )
    assert all(
        row[1:] == pytest.approx(expected[row.id], rel=1e-6, abs=1e-9)
        for row in influential_df.collect()
    )


@pytest.mark.parametrize("name", ["one row", "dependent column", "perfect"])
def test_no_influential_examples_for_rank_deficient_or_perfect_fit(spark, name):
    x, y = make_edge_case_problem("large offset" if name == "perfect" else name)
    examples = create_examples_df(
        spark, x, x @ np.arange(5) if name == "perfect" else y
    )
    assert influential_examples(examples, 5, "id").collect() == []
