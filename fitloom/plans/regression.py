"""Queries that train linear models. Weights are returned as one row per ``pos``, with the intercept first."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, get, isnotnull, lit

from fitloom.functions.constants import typed_literal
from fitloom.jobs import training as jobs
from fitloom.operators import least_squares, training
from fitloom.operators.block_losses import huber_block_loss, ranking_loss
from fitloom.operators.centers import InMemoryCenters, cluster_members
from fitloom.operators.descent import (
    Adagrad,
    Measurement,
    Sgd,
    StandardAdagrad,
    State,
    UpdateRule,
    zero_start,
)
from fitloom.operators.kmeans import centers_before_round
from fitloom.operators.losses import Loss, huber_loss, logistic_loss
from fitloom.operators.minibatch import MiniBatches
from fitloom.operators.ordered_sgd import ordered_sgd
from fitloom.operators.ordering import take_first
from fitloom.operators.rows import explode_vectors
from fitloom.operators.scoring import predict
from fitloom.operators.validation import (
    add_intercept,
    assemble_examples,
    filter_valid_blocks,
    filter_valid_examples,
)
from fitloom.plans.tables import (
    EXAMPLE_WIDTH,
    MODEL_WIDTH,
    POINT_WIDTH,
    WIDE_EXAMPLE_WIDTH,
    load_block_examples,
    load,
    load_training_examples,
    load_valid_points,
)
from fitloom.workspace import generate_output_path

# Unless stated otherwise, queries run full-batch training from zero weights with this step count and optimizer.
STEPS = 50
SGD = Sgd(rate=1.0, momentum=0.9)


def sgd_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of 199 mini-batch SGD steps on ``examples``, sampling 10% of the blocks per step."""
    return _mini_batch_history(spark, data_dir, "sgd")


def adagrad_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of 199 mini-batch Adagrad steps on ``examples``, sampling 10% of the blocks per step."""
    return _mini_batch_history(spark, data_dir, "adagrad")


def custom_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of 199 mini-batch SGD steps with a custom, outlier-robust loss (Huber)."""
    return _mini_batch_history(spark, data_dir, "sgd", huber_block_loss(threshold=1.0))


def block_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of 199 steps with a within-block ranking loss, sampling 10% of the blocks per step."""
    blocks = load(spark, data_dir, "example_blocks")
    output_path = generate_output_path(spark, "block-training")
    ranking_options = {"loss": ranking_loss(), "intercept": False, "min_rows": 2}
    history = jobs.block_training_job(
        blocks, EXAMPLE_WIDTH, output_path, Sgd, **ranking_options
    )
    exploded = explode_vectors(history, gradient="gradient", weight="weights")
    mean_gradient = (col("gradient") / col("batch_blocks")).alias("gradient")
    return exploded.select(
        "step", "pos", "batch_blocks", "batch_rows", "cost", mean_gradient, "weight"
    )


def line_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training history of a Huber regression that chooses each step size by line search."""
    examples = load(spark, data_dir, "examples")
    output_path = generate_output_path(spark, "line-search")
    history = jobs.line_search_job(
        examples, EXAMPLE_WIDTH, output_path, loss=huber_block_loss(threshold=1.0)
    )
    return _weight_rows(history).select("step", "pos", "rate", "cost", "weight")


def pooled_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit shared and per-source weights by partial pooling, which shrinks small sources toward the shared weights."""
    examples = load(spark, data_dir, "examples")
    output_path = generate_output_path(spark, "pooled-sources")
    fit = jobs.pooled_training_job(
        examples, EXAMPLE_WIDTH, "source_id", penalty=10.0, output=output_path
    )
    source_models = fit.groups.withColumn(
        "shared", typed_literal(fit.shared.tolist(), "array<double>")
    )
    exploded = explode_vectors(source_models, shared_weight="shared", weight="weights")
    return exploded.select(
        "source_id", "pos", "shared_weight", "weight", "n_examples", "cost"
    )


def scaled_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress the points' last feature on the others and the much larger arrival time, standardizing the inputs."""
    inputs = array_append(
        F.slice("features", 1, POINT_WIDTH - 1), col("arrived_at").cast("double")
    )
    target = get("features", POINT_WIDTH - 1)
    examples = load_valid_points(spark, data_dir).select(
        target.alias("target"), inputs.alias("features")
    )
    model = jobs.scaled_training_job(
        examples,
        POINT_WIDTH,
        Sgd(0.1, 0.9),
        199,
        generate_output_path(spark, "scaled-training"),
    )
    return explode_vectors(
        model,
        input_mean="input_means",
        input_std="input_stds",
        scaled_weight="scaled_weights",
        weight="slopes",
    )


def sparse_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ``wide_examples`` at six regularization strengths and flag the best model on a 20% holdout set."""
    examples = load(spark, data_dir, "wide_examples")
    output_path = generate_output_path(spark, "sparse-model")
    regularization_path = _weight_rows(
        jobs.sparse_model_job(examples, WIDE_EXAMPLE_WIDTH, "wide_id", output_path)
    )
    return regularization_path.select(
        "level", "pos", "penalty", "weight", "holdout_cost", "is_best"
    )


def noisy_line_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mini-batch SGD and Adagrad training curves on noisy linear data with as many rows as ``examples``."""
    return jobs.noisy_line_job(
        spark,
        load(spark, data_dir, "examples").count(),
        generate_output_path(spark, "noisy-line"),
    )


def compare_optimizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 199-step training curves for three optimizers fitting a line to the paired feature and target series."""
    optimizers = {
        "sgd": SGD,
        "adagrad": Adagrad(10.0, 0.9),
        "adagrad_standard": StandardAdagrad(0.1, 0.9),
    }
    features = load(spark, data_dir, "feature_series")
    targets = load(spark, data_dir, "target_series")
    return jobs.compare_optimizers(
        features, targets, optimizers, 199, generate_output_path(spark, "comparison")
    )


def training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on ``example_blocks`` and return the cost, gradient, weights and weight update for each step."""
    run = training.train_model(
        load_block_examples(spark, data_dir),
        MODEL_WIDTH,
        SGD,
        STEPS,
        initializer=zero_start,
    )
    return _history_rows(run.history_table(spark))


def training_history_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on ``examples`` for 20 steps, resume to completion in a second run, and return the full history."""
    examples = load_training_examples(spark, data_dir)
    output_path = generate_output_path(spark, "resumed-training")
    jobs.resumable_training(examples, MODEL_WIDTH, SGD, 20, output_path)
    return _history_rows(
        jobs.resumable_training(examples, MODEL_WIDTH, SGD, STEPS, output_path)
    )


def train_sgd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on ``example_blocks`` using gradient descent with momentum and learning rate decay."""
    return _fit(load_block_examples(spark, data_dir), MODEL_WIDTH, SGD)


def train_adagrad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on ``example_blocks`` with per-weight learning rates that decay based on each weight's past updates."""
    return _fit(
        load_block_examples(spark, data_dir),
        MODEL_WIDTH,
        Adagrad(rate=1.0, momentum=0.9),
    )


def train_adagrad_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on ``examples`` using standard Adagrad on the summed gradient, with momentum."""
    rule = StandardAdagrad(rate=1.0, momentum=0.9, averaged=False)
    return _fit(load_training_examples(spark, data_dir), MODEL_WIDTH, rule)


def train_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model with 256 features, which may outnumber the rows."""
    examples = assemble_examples(
        load(spark, data_dir, "wide_examples"), WIDE_EXAMPLE_WIDTH
    )
    return _fit(examples, WIDE_EXAMPLE_WIDTH + 1, SGD)


def train_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a robust regression with a custom loss, update rule and initializer."""

    def apply_constant_rate_update(state: State, measurement: Measurement) -> State:
        return state.moved(0.9 * state.delta - 0.5 * measurement.mean_gradient)

    run = training.train_model(
        load_training_examples(spark, data_dir),
        MODEL_WIDTH,
        apply_constant_rate_update,
        STEPS,
        loss=huber_loss(threshold=1.0),
        initializer=lambda width, seed: np.ones(width),
    )
    return _weight_rows(run.model_table(spark))


def train_model_minibatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a Huber regression from random initial weights, resampling 10% of the blocks at each step."""
    batches = MiniBatches.of(
        load_training_examples(spark, data_dir),
        "example_id",
        block_size=10,
        fraction=0.1,
    )
    run = training.train_model(
        batches, MODEL_WIDTH, SGD, STEPS, loss=huber_block_loss(threshold=1.0)
    )
    return _weight_rows(run.model_table(spark))


def train_block_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model to rank the examples within each input block, using a block-level loss."""
    blocks = filter_valid_blocks(
        load(spark, data_dir, "example_blocks"), EXAMPLE_WIDTH, min_rows=2
    )
    run = training.train_model(
        blocks, EXAMPLE_WIDTH, SGD, STEPS, loss=ranking_loss(), initializer=zero_start
    )
    return _weight_rows(
        run.model_table(spark).withColumnRenamed("n_examples", "n_blocks")
    )


def reduce_any_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply one SGD update per example in strict input order, composing the updates by ordered matrix reduction."""
    model = ordered_sgd(
        load_training_examples(spark, data_dir), MODEL_WIDTH, "example_id", rate=0.1
    )
    return explode_vectors(model, weight="weights", mean_weight="mean_weights")


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a logistic regression for ``target > 0`` and count the correctly classified examples in ``n_correct``."""
    examples = load_training_examples(spark, data_dir).withColumn(
        "target", (col("target") > 0).cast("double")
    )
    run = training.train_model(
        examples, MODEL_WIDTH, SGD, STEPS, loss=logistic_loss(), initializer=zero_start
    )
    model = run.model_table(spark)
    n_correct = (
        predict(examples, model, MODEL_WIDTH)
        .filter("(prediction > 0) = (target = 1)")
        .count()
    )
    return _weight_rows(model.withColumn("n_correct", lit(n_correct).cast("bigint")))


def train_until_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train until the gradient norm falls to 1% of its initial value, for at most 199 steps."""
    examples = load_training_examples(spark, data_dir)
    run = training.train_model(
        examples, MODEL_WIDTH, SGD, 199, initializer=zero_start, tolerance=0.01
    )
    convergence_cols = {
        "n_steps": lit(run.history[-1].step),
        "converged": lit(run.converged),
    }
    return _weight_rows(run.model_table(spark).withColumns(convergence_cols))


def train_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a separate model for each non-null ``source_id``."""
    examples = load_training_examples(spark, data_dir).filter(isnotnull("source_id"))
    return _weight_rows(
        training.train_per_group(examples, MODEL_WIDTH, "source_id", SGD, STEPS)
    )


def clusterwise_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one model per cluster after five k-means iterations initialized from the first four valid examples."""
    examples = filter_valid_examples(load(spark, data_dir, "examples"), EXAMPLE_WIDTH)
    initial_centers = take_first(
        examples, 4, "example_id", name="cluster_id"
    ).withColumnRenamed("features", "center")
    members = cluster_members(
        examples,
        centers_before_round(
            examples, InMemoryCenters.collect(initial_centers, EXAMPLE_WIDTH), 5
        ),
    )
    return _weight_rows(
        training.train_per_group(
            add_intercept(members), MODEL_WIDTH, "cluster_id", SGD, STEPS
        )
    )


def least_squares_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the least-squares solution for ``examples``, a baseline for checking a trained model's convergence."""
    return _weight_rows(
        least_squares.least_squares_fit(
            load_training_examples(spark, data_dir), MODEL_WIDTH
        )
    )


def fit_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, then use the saved model to score every row of ``examples``."""
    examples = load(spark, data_dir, "examples")
    return jobs.fit_and_score(
        examples, EXAMPLE_WIDTH, SGD, STEPS, generate_output_path(spark, "scoring")
    )


def _fit(examples: DataFrame, width: int, rule: UpdateRule) -> DataFrame:
    run = training.train_model(examples, width, rule, STEPS, initializer=zero_start)
    return _weight_rows(run.model_table(examples.sparkSession))


def _mini_batch_history(
    spark: SparkSession, data_dir: str, optimizer: str, loss: Loss | None = None
) -> DataFrame:
    examples = load(spark, data_dir, "examples")
    output_path = generate_output_path(spark, f"{optimizer}-training")
    history = jobs.training_job(
        examples, EXAMPLE_WIDTH, output_path, optimizer, loss=loss
    )
    return _history_rows(history).drop("delta")


def _history_rows(history: DataFrame) -> DataFrame:
    exploded = explode_vectors(
        history, gradient="gradient", weight="weights", delta="delta"
    )
    return exploded.select(
        "step", "pos", "batch_rows", "cost", "gradient", "weight", "delta"
    )


def _weight_rows(models: DataFrame) -> DataFrame:
    return explode_vectors(models, weight="weights")
