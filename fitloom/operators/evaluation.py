"""Hyperparameter tuning and estimation of a trained model's error on unseen data.

All models here are trained by full-batch gradient descent on the squared error, starting from zero weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit, lower, trim

from fitloom.errors import EmptyInputError, InvalidInputError
from fitloom.functions.vectors import is_finite
from fitloom.operators.blocks import assign_blocks
from fitloom.operators.descent import RULES, Sgd, UpdateRule, validate_measurement
from fitloom.operators.key_ranges import KeyRanges, SortKey
from fitloom.operators.moments import (
    collect_moments,
    combined,
    sum_moments,
    total_moments,
)
from fitloom.operators.sampling import (
    DEFAULT_SEED,
    ExactSampler,
    check_fraction,
    compute_sample_size,
)
from fitloom.operators.scoring import score
from fitloom.sources.small_tables import create_small_dataframe
from fitloom.workspace import cached


class Holdout(NamedTuple):
    """Holdout results: ``scored`` has all examples with ``held_out`` and ``residual``; ``costs``, one row per split."""

    scored: DataFrame
    costs: DataFrame


def cross_validate(
    examples: DataFrame,
    width: int,
    order: SortKey,
    n_folds: int,
    rule: UpdateRule,
    steps: int,
) -> DataFrame:
    """Run k-fold cross-validation, assigning examples to folds round-robin.

    Returns one row per ``fold`` with ``n_train``, ``n_test``, ``train_cost`` and ``test_cost``. Each fold's moments
    are aggregated once and reused for all models.
    """
    if n_folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    ranges = KeyRanges(examples, order)
    if ranges.n_rows < n_folds:
        raise InvalidInputError(
            f"cannot make {n_folds} folds of {ranges.n_rows} usable examples"
        )
    folds = collect_moments(
        sum_moments(assign_blocks(ranges.numbered(), n_folds, "fold"), width, "fold"),
        width,
        "fold",
    )

    rows = []
    for fold in range(n_folds):
        train_moments = combined(
            [folds[other] for other in range(n_folds) if other != fold]
        )
        weights = train_moments.descend(rule, steps)
        train_metrics = validate_measurement(train_moments.measure(weights))
        test_metrics = folds[fold].measure(weights)
        rows.append(
            (
                fold,
                train_metrics.n_rows,
                test_metrics.n_rows,
                train_metrics.cost,
                test_metrics.cost,
            )
        )
    schema = (
        "fold int, n_train bigint, n_test bigint, train_cost double, test_cost double"
    )
    return create_small_dataframe(examples.sparkSession, rows, schema)


def evaluate_holdout(
    examples: DataFrame,
    width: int,
    key: str,
    fraction: float,
    rule: UpdateRule,
    steps: int,
    seed: int = DEFAULT_SEED,
) -> Holdout:
    """Train on an exact random ``fraction`` of the examples and score all of them."""
    check_fraction(fraction)
    with cached(examples.select(key)) as keys:
        sampler = ExactSampler(keys, key, seed)
        n_train = compute_sample_size(sampler.n_rows, fraction)
        if not n_train:
            raise EmptyInputError("there is no usable example to train on")
        flagged = examples.withColumn("held_out", ~sampler.draw(n_train))
    splits = collect_moments(sum_moments(flagged, width, "held_out"), width, "held_out")
    weights = splits[False].descend(rule, steps)

    spark = examples.sparkSession
    costs = [
        (held_out, split.n_rows, validate_measurement(split.measure(weights)).cost)
        for held_out, split in splits.items()
    ]
    return Holdout(
        score(
            flagged,
            create_small_dataframe(spark, [(weights,)], "weights array<double>"),
            width,
        ),
        create_small_dataframe(
            spark, costs, "held_out boolean, n_examples bigint, cost double"
        ),
    )


def sweep_settings(examples: DataFrame, width: int, settings: DataFrame) -> DataFrame:
    """Train one model per row of ``settings`` and return each setting's ``is_valid`` flag and final ``cost``.

    ``settings`` has the columns ``setting_id, optimizer, n_steps, alpha, momentum``. The optimizer is ``sgd`` or
    ``adagrad``, ignoring case and surrounding spaces; a null learning rate or momentum uses the default. The cost is
    null for a setting that is invalid or diverges, and neither case fails the sweep. The examples are read once, and
    the models are trained on the executors.
    """
    moments = total_moments(examples, width)

    def compute_final_cost(setting: dict) -> float | None:
        if not setting["is_valid"]:
            return None
        rule = RULES[setting["optimizer"]](setting["alpha"], setting["momentum"])
        cost = moments.measure(moments.descend(rule, setting["n_steps"])).cost
        return cost if math.isfinite(cost) else None

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            costs = pa.array(
                [compute_final_cost(setting) for setting in batch.to_pylist()],
                pa.float64(),
            )
            yield batch.select(["setting_id", "is_valid"]).append_column("cost", costs)

    normalized = settings.select(
        "setting_id",
        lower(trim("optimizer")).alias("optimizer"),
        "n_steps",
        coalesce("alpha", lit(Sgd.rate)).alias("alpha"),
        coalesce("momentum", lit(Sgd.momentum)).alias("momentum"),
    )
    is_runnable = expr("(optimizer IN ('sgd', 'adagrad') AND n_steps >= 0) IS TRUE")
    validated = normalized.withColumn(
        "is_valid", is_runnable & is_finite("alpha") & is_finite("momentum")
    )
    repartitioned = validated.repartition(
        settings.sparkSession.sparkContext.defaultParallelism
    )
    return repartitioned.mapInArrow(
        train, "setting_id bigint, is_valid boolean, cost double"
    )
