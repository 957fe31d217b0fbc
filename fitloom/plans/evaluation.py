"""Queries that evaluate, compare and apply linear models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fitloom.jobs.predictions import PredictionTable
from fitloom.jobs.training import holdout_job
from fitloom.operators import bootstrap, evaluation, least_squares, scoring
from fitloom.operators.block_losses import (
    check_gradients,
    huber_block_loss,
    squared_block_loss,
)
from fitloom.operators.rows import explode_vectors
from fitloom.plans.regression import SGD, STEPS
from fitloom.plans.tables import (
    EXAMPLE_WIDTH,
    MODEL_WIDTH,
    load_block_examples,
    load,
    load_training_examples,
    load_trial_models,
)
from fitloom.workspace import generate_output_path


def linreg_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trial model's half mean squared error on the training examples."""
    return scoring.linreg_cost(
        load_training_examples(spark, data_dir),
        load_trial_models(spark, data_dir),
        MODEL_WIDTH,
    )


def linreg_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trial model's squared-error gradient, summed over the examples in all input blocks."""
    return scoring.linreg_gradient(
        load_block_examples(spark, data_dir),
        load_trial_models(spark, data_dir),
        MODEL_WIDTH,
    )


def gradient_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each trial model's numerical Huber gradient with the analytic Huber and squared-error gradients."""
    examples = load_training_examples(spark, data_dir)
    models = load_trial_models(spark, data_dir)
    huber = huber_block_loss(1.0)
    candidates = {"clipped": huber.gradient, "plain": squared_block_loss().gradient}
    return check_gradients(examples, models, MODEL_WIDTH, huber.cost, candidates)


def influential_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return examples with unusually high influence on the least-squares fit, with their leave-one-out residuals."""
    influential = least_squares.influential_examples(
        load_training_examples(spark, data_dir), MODEL_WIDTH, "example_id"
    )
    return influential.select(
        "example_id", "source_id", "residual", "left_out_residual", "influence"
    )


def residuals_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bias, cost and example with the largest error for each trial model and source."""
    examples = load_training_examples(spark, data_dir)
    models = load_trial_models(spark, data_dir)
    return scoring.residuals_by_group(
        examples, models, MODEL_WIDTH, "source_id", "example_id"
    )


def approx_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each trial model's cost and its standard error from a shared 10% sample of the examples."""
    examples = load_training_examples(spark, data_dir)
    models = load_trial_models(spark, data_dir)
    return scoring.approx_cost(
        examples, models, MODEL_WIDTH, "example_id", fraction=0.1
    )


def approx_residual_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 absolute error of each trial model, within 0.1% rank error."""
    examples = load_training_examples(spark, data_dir)
    models = load_trial_models(spark, data_dir)
    return scoring.residual_quantiles(
        examples, models, MODEL_WIDTH, percents=[50, 90, 99]
    )


def bootstrap_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the least-squares weights with their mean and standard deviation over 50 bootstrap resamples."""
    fits = bootstrap.bootstrap_weights(
        load_training_examples(spark, data_dir), MODEL_WIDTH, "example_id", 50
    )
    return explode_vectors(
        fits, weight="weights", boot_mean="boot_mean", boot_std="boot_std"
    )


def settings_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final training cost for each optimizer, learning rate and momentum in ``train_settings``."""
    settings = load(spark, data_dir, "train_settings")
    return evaluation.sweep_settings(
        load_training_examples(spark, data_dir), MODEL_WIDTH, settings
    )


def cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate on five round-robin folds and return the training and validation cost for each."""
    return evaluation.cross_validate(
        load_training_examples(spark, data_dir),
        MODEL_WIDTH,
        "example_id",
        5,
        SGD,
        STEPS,
    )


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on a random 80% split, publish the training and holdout costs, and return each example's residual."""
    examples = load(spark, data_dir, "examples")
    output = generate_output_path(spark, "holdout")
    scored = holdout_job(examples, EXAMPLE_WIDTH, "example_id", 0.8, SGD, STEPS, output)
    return scored.select("example_id", "held_out", "residual")


def upsert_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the trial models' predictions, upsert those for ``example_feed``, and return the updated table."""
    table = PredictionTable(
        generate_output_path(spark, "predictions"),
        load_trial_models(spark, data_dir),
        EXAMPLE_WIDTH,
    )
    table.load(load(spark, data_dir, "examples"))
    table.merge(load(spark, data_dir, "example_feed"))
    return table.read()
