"""Jobs that train linear models and write their histories and weights."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_size, count, greatest, transform

from fitloom.functions.vectors import with_intercept
from fitloom.jobs.outputs import publish_table, read_output, publish_input_report
from fitloom.operators.block_losses import BlockLoss
from fitloom.operators.blocks import count_blocks
from fitloom.operators.descent import (
    HISTORY_SCHEMA,
    RULES,
    SAVED_STEP_SCHEMA,
    Adagrad,
    Initializer,
    State,
    Step,
    UpdateRule,
    descend,
    gaussian_start,
    resume_descent,
    zero_start,
)
from fitloom.operators.evaluation import evaluate_holdout
from fitloom.operators.lasso import lasso_path
from fitloom.operators.line_search import (
    SEARCH_HISTORY_SCHEMA,
    Backtracking,
    SearchRule,
    SearchStep,
    train_by_search,
)
from fitloom.operators.losses import Loss
from fitloom.operators.minibatch import Batches, BlockBatches, MiniBatches
from fitloom.operators.ordering import zip_by_position
from fitloom.operators.pooling import PooledFit, fit_pooled
from fitloom.operators.sampling import DEFAULT_SEED
from fitloom.operators.scaling import train_standardized
from fitloom.operators.scoring import score_all
from fitloom.operators.training import (
    MODEL_SCHEMA,
    TrainingResult,
    compare_rules,
    objective_of,
    train_model,
)
from fitloom.operators.validation import (
    add_intercept,
    assemble_examples,
    filter_valid_blocks,
    filter_valid_examples,
)
from fitloom.sources.small_tables import create_small_dataframe
from fitloom.sources.synthetic import generate_linear_data
from fitloom.sources.versioned import VersionedTable

logger = logging.getLogger(__name__)

# Learning rates for the mean gradient, suitable for features between 0 and 1.
DEFAULT_RATES = {
    "sgd": 1.0,
    "adagrad": 10.0,
    "adagrad_seeded": 10.0,
    "adagrad_standard": 1.0,
}

# Builds an update rule from a learning rate and a momentum coefficient.
UpdateRuleFactory = Callable[[float, float], UpdateRule]

# Comparisons skip the first steps, whose large costs would dominate the learning curve.
FIRST_COMPARED_STEP = 2


@dataclass(frozen=True)
class Schedule:
    """Settings for a mini-batch training run. The seed controls both weight initialization and batch sampling."""

    steps: int = 199
    block_size: int = 10
    batch_fraction: float = 0.1
    momentum: float = 0.9
    seed: int = 123

    def rule(
        self,
        optimizer: str | UpdateRuleFactory,
        rate: float | None,
        n_rows: int,
        seed_weights: np.ndarray | None = None,
    ) -> UpdateRule:
        """Build an update rule for a batch's summed gradient, scaling ``rate`` to be independent of the table size.

        ``adagrad_seeded`` initializes each weight's accumulator to twice the square of its ``seed_weights`` value. A
        custom factory receives the unscaled rate, which defaults to 1.
        """
        if callable(optimizer):
            return optimizer(1.0 if rate is None else rate, self.momentum)
        if optimizer not in DEFAULT_RATES:
            raise ValueError(
                f"unknown optimizer {optimizer!r}; choose one of {', '.join(DEFAULT_RATES)}"
            )
        rate = DEFAULT_RATES[optimizer] if rate is None else rate
        expected_rows = self.batch_fraction * max(1, n_rows)
        if optimizer == "adagrad_seeded":
            return Adagrad(
                rate / expected_rows,
                self.momentum,
                averaged=False,
                initial=2 * np.square(seed_weights),
            )
        scale = {
            "sgd": math.sqrt(expected_rows),
            "adagrad": expected_rows,
            "adagrad_standard": 1.0,
        }[optimizer]
        return RULES[optimizer](rate / scale, self.momentum, averaged=False)


# Line search runs full-batch and starts from a learning rate that is too large for most features between 0 and 1.
SEARCH_SCHEDULE = Schedule(steps=50, batch_fraction=1.0, momentum=0.0)
FIRST_SEARCHED_RATE = 16.0


def training_job(
    examples: DataFrame,
    width: int,
    output: str,
    optimizer: str | UpdateRuleFactory = "sgd",
    rate: float | None = None,
    schedule: Schedule = Schedule(),
    key: str = "example_id",
    *,
    loss: Loss | None = None,
    initializer: Initializer = gaussian_start,
) -> DataFrame:
    """Validate raw examples with ``width`` features, group them into blocks, and train on mini-batches.

    ``optimizer`` is a key of ``DEFAULT_RATES`` or a custom update rule factory; ``adagrad_seeded`` seeds its
    accumulators by calling the initializer with ``schedule.seed + 1``. ``loss`` defaults to half the squared error;
    ``BlockLoss(cost, gradient)`` receives each batch as blocks. Empty input or a non-finite cost raises an error.

    Publishes ``input_report``, ``history`` and ``model``, and returns the history.
    """
    spark = examples.sparkSession
    valid_examples = assemble_examples(examples, width)
    batches = MiniBatches.of(
        valid_examples, key, schedule.block_size, schedule.batch_fraction, schedule.seed
    )
    publish_input_report(spark, output, examples.count(), batches.n_rows)
    rule = schedule.rule(
        optimizer, rate, batches.n_rows, initializer(width + 1, schedule.seed + 1)
    )
    run = train_model(
        batches,
        width + 1,
        rule,
        schedule.steps,
        loss=loss,
        initializer=initializer,
        seed=schedule.seed,
    )
    history = run.history_table(spark)
    publish_table(history, output, "history")
    publish_table(run.model_table(spark), output, "model")
    return history


def block_training_job(
    blocks: DataFrame,
    width: int,
    output: str,
    optimizer: str | UpdateRuleFactory = "sgd",
    rate: float | None = None,
    schedule: Schedule = Schedule(),
    key: str = "block_id",
    *,
    loss: Loss | None = None,
    initializer: Initializer = gaussian_start,
    intercept: bool = True,
    min_rows: int = 1,
) -> DataFrame:
    """Train like :func:`training_job` on raw blocks. The loss receives the original blocks minus invalid examples.

    A valid block has two arrays of equal length and at least ``min_rows`` valid examples. ``schedule.block_size`` is
    ignored. If ``intercept`` is false, no constant term is prepended to the features.

    Publishes ``block_report``, ``example_report``, ``history`` (with an extra ``batch_blocks`` column) and ``model``.
    """
    spark = blocks.sparkSession
    valid_blocks = filter_valid_blocks(blocks, width, min_rows)
    if intercept:
        valid_blocks = valid_blocks.withColumn(
            "features", transform("features", with_intercept)
        )
        width = width + 1
    batches = BlockBatches(valid_blocks, key, schedule.batch_fraction, schedule.seed)
    example_count = F.sum(greatest(array_size("targets"), array_size("features")))
    ((n_blocks, n_examples),) = blocks.agg(count("*"), example_count).collect()
    publish_input_report(spark, output, n_blocks, batches.n_blocks, "block")
    publish_input_report(spark, output, n_examples, batches.n_rows, "example")

    n_terms = (
        batches.n_blocks
        if isinstance(loss, BlockLoss) and loss.per_block
        else batches.n_rows
    )
    rule = schedule.rule(
        optimizer, rate, n_terms, initializer(width, schedule.seed + 1)
    )
    run = train_model(
        batches,
        width,
        rule,
        schedule.steps,
        loss=loss,
        initializer=initializer,
        seed=schedule.seed,
    )
    steps = zip(
        map(Step.row, run.history), batches.batch_sizes(range(len(run.history)))
    )
    rows = [
        (step, batch_rows, *rest, batch_blocks)
        for (step, _, *rest), (batch_blocks, batch_rows) in steps
    ]
    history = create_small_dataframe(
        spark, rows, f"{HISTORY_SCHEMA}, batch_blocks bigint"
    )
    publish_table(history, output, "history")
    publish_table(
        create_small_dataframe(
            spark, [(run.weights, batches.n_rows, run.final.cost)], MODEL_SCHEMA
        ),
        output,
        "model",
    )
    return history


def line_search_job(
    examples: DataFrame,
    width: int,
    output: str,
    rule: SearchRule = Backtracking(),
    rate: float = FIRST_SEARCHED_RATE,
    schedule: Schedule = SEARCH_SCHEDULE,
    key: str = "example_id",
    *,
    loss: Loss | None = None,
    initializer: Initializer = zero_start,
) -> DataFrame:
    """Validate raw examples and train with a search ``rule`` that evaluates the loss itself; see ``train_by_search``.

    By default, each step backtracks from ``rate``, halving it until the full-batch cost decreases sufficiently.
    Publishes ``input_report``, ``history`` and ``model``, and returns the history.
    """
    spark = examples.sparkSession
    valid_examples = assemble_examples(examples, width)
    settings = {"rate": rate, **asdict(schedule)}
    steps = train_by_search(
        valid_examples,
        width + 1,
        key,
        rule,
        loss=loss,
        initializer=initializer,
        **settings,
    )
    n_used, cost, _ = steps[-1].measured
    publish_input_report(spark, output, examples.count(), n_used)
    history = create_small_dataframe(
        spark, map(SearchStep.row, steps), SEARCH_HISTORY_SCHEMA
    )
    publish_table(history, output, "history")
    publish_table(
        create_small_dataframe(
            spark, [(steps[-1].weights, n_used, cost)], MODEL_SCHEMA
        ),
        output,
        "model",
    )
    return history


def pooled_training_job(
    examples: DataFrame, width: int, group_col: str, penalty: float, output: str
) -> PooledFit:
    """Validate raw examples and fit shared weights plus a regularized adjustment for each value of ``group_col``.

    Publishes ``input_report``, ``model`` (the shared weights, which are also the fallback for unseen groups) and
    ``groups``. The returned fit reads from the published ``groups`` table.
    """
    spark = examples.sparkSession
    fit = fit_pooled(assemble_examples(examples, width), width + 1, group_col, penalty)
    publish_input_report(spark, output, examples.count(), fit.n_examples)
    publish_table(fit.groups, output, "groups")
    publish_table(
        create_small_dataframe(
            spark, [fit[:2]], "weights array<double>, n_examples bigint"
        ),
        output,
        "model",
    )
    return fit._replace(groups=read_output(spark, output, "groups"))


def scaled_training_job(
    examples: DataFrame, width: int, rule: UpdateRule, steps: int, output: str
) -> DataFrame:
    """Train on the valid examples with standardized features and return the one-row result of ``train_standardized``.

    Publishes that result as ``scaling``, along with ``model``, whose weights apply to the unscaled features.
    """
    fitted = train_standardized(
        filter_valid_examples(examples, width), width, rule, steps
    )
    publish_table(fitted, output, "scaling")
    publish_table(
        fitted.selectExpr(
            "array_prepend(slopes, intercept) AS weights", "n_examples", "cost"
        ),
        output,
        "model",
    )
    return fitted


def sparse_model_job(
    examples: DataFrame,
    width: int,
    key: str,
    output: str,
    n_levels: int = 6,
    hold_out_every: int = 5,
) -> DataFrame:
    """Run lasso feature selection on raw examples, choosing the penalty that performs best on the holdout set.

    Publishes and returns ``path``, the result of ``lasso_path``. Publishes the best fit and its penalty as ``model``.
    """
    path = lasso_path(
        assemble_examples(examples, width), width + 1, key, n_levels, hold_out_every
    )
    publish_table(path, output, "path")
    publish_table(
        path.filter("is_best").select("weights", "penalty", "holdout_cost"),
        output,
        "model",
    )
    return path


def noisy_line_job(
    spark: SparkSession,
    n_rows: int,
    output: str,
    *,
    intercept: float = 3.0,
    slope: float = 10.0,
    data_seed: int = DEFAULT_SEED,
    sgd_rate: float | None = None,
    adagrad_rate: float | None = None,
    schedule: Schedule = Schedule(),
) -> DataFrame:
    """Generate noisy linear data and fit it with mini-batch SGD and Adagrad, from the same initial weights and batches.

    Publishes ``curves`` and ``coefficients``, and returns the curves.
    """
    examples = _to_training_examples(
        generate_linear_data(spark, n_rows, intercept, slope, seed=data_seed)
    )
    n_blocks = count_blocks(n_rows, schedule.block_size)
    batches = MiniBatches(
        add_intercept(examples),
        n_rows,
        n_blocks,
        schedule.batch_fraction,
        schedule.seed,
    )
    rules = {
        "sgd": schedule.rule("sgd", sgd_rate, n_rows),
        "adagrad": schedule.rule("adagrad", adagrad_rate, n_rows),
    }
    return _publish_comparison(
        spark,
        compare_rules(batches, 2, rules, schedule.steps, seed=schedule.seed),
        output,
    )


def compare_optimizers(
    feature_log: DataFrame,
    target_log: DataFrame,
    rules: Mapping[str, UpdateRule],
    steps: int,
    output: str,
) -> DataFrame:
    """Join two logs by row position and fit a line to the finite pairs with each rule, starting from zero weights.

    The logs have the columns ``feature_seq, feature`` and ``target_seq, target``. Publishes ``input_report``,
    ``curves`` and ``coefficients``, and returns the curves.
    """
    spark = feature_log.sparkSession
    pairs = zip_by_position(feature_log, "feature_seq", target_log, "target_seq")
    runs = compare_rules(
        assemble_examples(_to_training_examples(pairs), 1),
        2,
        rules,
        steps,
        initializer=zero_start,
    )
    n_used = max((run.final.n_rows for run in runs.values()), default=0)
    publish_input_report(
        spark, output, min(feature_log.count(), target_log.count()), n_used
    )
    return _publish_comparison(spark, runs, output)


def resumable_training(
    data: DataFrame | Batches,
    width: int,
    rule: UpdateRule,
    steps: int,
    output: str,
    *,
    loss: Loss | None = None,
    initializer: Initializer = zero_start,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train up to step ``steps``, checkpointing after each step, and return the full saved history.

    Rerunning with the same ``output``, after a crash or with more steps, resumes from the last complete checkpoint and
    restores the step number, momentum and optimizer state. Resuming reads only that checkpoint. See ``train_model``
    for the other arguments.
    """
    spark = (data.rows if isinstance(data, Batches) else data).sparkSession
    checkpoints = VersionedTable(spark, f"{output}/steps")
    n_saved = checkpoints.unbroken_until()
    if n_saved <= steps:
        with objective_of(data, width, steps, loss) as objective:
            if n_saved:
                (last_checkpoint,) = checkpoints.read_rows(n_saved - 1)
                remaining_steps = resume_descent(
                    objective, rule, State.after(last_checkpoint), steps
                )
            else:
                remaining_steps = descend(
                    objective, rule, initializer(width, seed), steps
                )
            for step in remaining_steps:
                checkpoints.write_rows([step.saved_row()], SAVED_STEP_SCHEMA, step.step)
    return checkpoints.read_log(stop=steps + 1).drop("memory")


def fit_and_score(
    examples: DataFrame, width: int, rule: UpdateRule, steps: int, output: str
) -> DataFrame:
    """Train on the valid examples starting from zero weights, then score every example with the saved model.

    Publishes ``model`` and ``predictions`` (``example_id``, ``prediction``, ``residual``), and returns the predictions.
    """
    spark = examples.sparkSession
    run = train_model(
        assemble_examples(examples, width),
        width + 1,
        rule,
        steps,
        initializer=zero_start,
    )
    publish_table(run.model_table(spark), output, "model")
    scored = score_all(
        add_intercept(examples),
        read_output(spark, output, "model").select("weights"),
        width + 1,
    )
    publish_table(
        scored.select("example_id", "prediction", "residual"), output, "predictions"
    )
    return read_output(spark, output, "predictions")


def holdout_job(
    examples: DataFrame,
    width: int,
    key: str,
    fraction: float,
    rule: UpdateRule,
    steps: int,
    output: str,
) -> DataFrame:
    """Train on a random ``fraction`` of the valid examples and return all of them with ``held_out`` and ``residual``.

    Logs the training and holdout costs, and publishes both as ``costs``.
    """
    scored, costs = evaluate_holdout(
        assemble_examples(examples, width), width + 1, key, fraction, rule, steps
    )
    for held_out, n_examples, cost in costs.collect():
        logger.info(
            "the cost on %d %s rows is %g",
            n_examples,
            "held-out" if held_out else "drawn",
            cost,
        )
    publish_table(costs, output, "costs")
    return scored


def _to_training_examples(df: DataFrame) -> DataFrame:
    return df.select("row_idx", "target", array("feature").alias("features"))


def _publish_comparison(
    spark: SparkSession, runs: Mapping[str, TrainingResult], output: str
) -> DataFrame:
    curves = create_small_dataframe(
        spark,
        [
            (name, step.step, step.measured.cost, *step.weights)
            for name, run in runs.items()
            for step in run.history[FIRST_COMPARED_STEP:]
        ],
        "optimizer string, step int, cost double, intercept double, slope double",
    )
    coefficients = create_small_dataframe(
        spark,
        [(name, run.final.cost, *run.weights) for name, run in runs.items()],
        "optimizer string, cost double, intercept double, slope double",
    )
    publish_table(curves, output, "curves")
    publish_table(coefficients, output, "coefficients")
    return curves
