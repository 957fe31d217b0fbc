"""Applying a table of linear models to examples, and measuring their errors.

Both tables must be validated and ``width`` wide, the constant feature included. All models share one pass.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    avg,
    bitwise_not,
    col,
    count,
    expr,
    lit,
    max_by,
    percentile_approx,
    sqrt,
    stddev_pop,
    struct,
    when,
)

from fitloom.errors import EmptyInputError
from fitloom.functions.vectors import dot, is_finite, is_vector, require_vector
from fitloom.operators.folds import vector_sum
from fitloom.operators.rows import explode_vectors
from fitloom.operators.sampling import (
    DEFAULT_SEED,
    ExactSampler,
    check_fraction,
    compute_sample_size,
)
from fitloom.operators.side_tables import cross_join_side_table
from fitloom.workspace import cached


def predict(rows: DataFrame, models: DataFrame, width: int) -> DataFrame:
    """Every row once for each model, with the model's other columns and its ``prediction``."""
    return _predict(
        rows.withColumn("features", require_vector("features", width)), models, width
    )


def score(examples: DataFrame, models: DataFrame, width: int) -> DataFrame:
    """Like :func:`predict`, with the ``residual``: prediction minus target, null unless the target is finite."""
    return predict(examples, models, width).withColumn("residual", _residual())


def score_all(examples: DataFrame, models: DataFrame, width: int) -> DataFrame:
    """Like :func:`score` for examples that are not validated: one with unusable features keeps a row of nulls."""
    prediction = when(is_vector("features", width), col("prediction"))
    return (
        _predict(examples, models, width)
        .withColumn("prediction", prediction)
        .withColumn("residual", _residual())
    )


def half_mean_square() -> Column:
    """The aggregate ``cost`` of a ``residual`` column."""
    return expr("avg(residual * residual) / 2 AS cost")


def linreg_cost(examples: DataFrame, models: DataFrame, width: int) -> DataFrame:
    """For each model, ``n_examples`` and the half mean squared error as ``cost``. Empty input is an error."""
    if examples.isEmpty():
        raise EmptyInputError("there is no usable example")
    return (
        score(examples, models, width)
        .groupBy("model_id")
        .agg(count("*").alias("n_examples"), half_mean_square())
    )


def linreg_gradient(examples: DataFrame, models: DataFrame, width: int) -> DataFrame:
    """For each model and ``pos``, the ``gradient`` ``X'(Xw - y)``: a sum over the examples, and 0 if there is none."""
    terms = score(examples, models, width).select("model_id", "residual", "features")
    zeros = models.select("model_id", lit(0.0), array_repeat(lit(0.0), width))
    sums = vector_sum(
        terms.union(zeros), "features", width, ["model_id"], weight="residual"
    )
    return explode_vectors(sums.drop("n_rows"), gradient="total")


def residuals_by_group(
    examples: DataFrame, models: DataFrame, width: int, group: str, key: str
) -> DataFrame:
    """For each model and group: ``n_examples``, ``mean_residual``, ``cost`` and ``worst_<key>``.

    That is the integer ``key`` of the example with the largest absolute residual, the lowest one in a tie.
    """
    worst = max_by(key, struct(F.abs("residual"), bitwise_not(key))).alias(
        f"worst_{key}"
    )
    # Tasks sort their rows for this aggregate, which goes faster with the more varied column first.
    grouped = score(examples, models, width).groupBy(group, "model_id")
    errors = grouped.agg(
        count("*").alias("n_examples"),
        avg("residual").alias("mean_residual"),
        half_mean_square(),
        worst,
    )
    return errors.select("model_id", group, *errors.columns[2:])


def approx_cost(
    examples: DataFrame,
    models: DataFrame,
    width: int,
    key: str,
    fraction: float,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Each model's cost on one shared exact-size sample: ``n_sampled``, ``cost_estimate`` and its ``std_error``."""
    check_fraction(fraction)
    with cached(examples.select(key)) as keys:
        lottery = ExactSampler(keys, key, seed)
        if not lottery.n_rows:
            raise EmptyInputError("there is no usable example")
        is_drawn = lottery.draw(max(1, compute_sample_size(lottery.n_rows, fraction)))
    losses = score(examples.filter(is_drawn), models, width).withColumn(
        "loss", expr("residual * residual / 2")
    )
    return losses.groupBy("model_id").agg(
        count("*").alias("n_sampled"),
        avg("loss").alias("cost_estimate"),
        (stddev_pop("loss") / sqrt(count("*"))).alias("std_error"),
    )


def residual_quantiles(
    examples: DataFrame,
    models: DataFrame,
    width: int,
    percents: Sequence[int],
    rank_error: float = 0.001,
) -> DataFrame:
    """For each model and ``pct``: ``n_examples`` and that percentile of the absolute residuals as ``abs_residual``.

    A mergeable sketch replaces the sort; the value's rank is off by less than ``rank_error`` times the row count.
    """
    values = percentile_approx(
        F.abs("residual"), [pct / 100 for pct in percents], math.ceil(2 / rank_error)
    )
    grouped = score(examples, models, width).groupBy("model_id")
    sketched = grouped.agg(
        count("*").alias("n_examples"),
        values.alias("values"),
        lit(list(percents)).alias("at"),
    )
    quantiles = explode_vectors(sketched, pct="at", abs_residual="values")
    return quantiles.select("model_id", "pct", "n_examples", "abs_residual")


def _predict(rows: DataFrame, models: DataFrame, width: int) -> DataFrame:
    paired = cross_join_side_table(
        rows, models.withColumn("weights", require_vector("weights", width)), width
    )
    return paired.withColumn("prediction", dot("features", "weights", width)).drop(
        "weights"
    )


def _residual() -> Column:
    return when(is_finite("target"), col("prediction") - col("target"))
