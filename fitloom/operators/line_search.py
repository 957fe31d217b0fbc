"""Training with rules that evaluate candidate weights, such as line search, which needs no tuned learning rate.

An ``UpdateRule`` receives one precomputed measurement. A ``SearchRule`` receives a :class:`SearchContext` instead, and
can evaluate the loss at any weights, on the full dataset or any mini-batch, before returning a :class:`SearchUpdate`.
Each evaluation is a Spark pass over the data; candidates evaluated together share one pass.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import cache, partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from fitloom.operators.descent import (
    Initializer,
    Measurement,
    Objective,
    validate_measurement,
    zero_start,
)
from fitloom.operators.losses import Loss
from fitloom.operators.minibatch import MiniBatches
from fitloom.operators.sampling import DEFAULT_SEED, check_fraction
from fitloom.operators.training import objective_of

SEARCH_HISTORY_SCHEMA = "step int, rate double, n_examples bigint, cost double, gradient array<double>, weights array<double>"


class SearchUpdate(NamedTuple):
    """The result of a search rule: the next ``weights`` and, for the history, the chosen learning ``rate``, if any."""

    weights: np.ndarray
    rate: float | None = None


class SearchStep(NamedTuple):
    """A history entry: the weights after a step, evaluated on the full dataset. Step 0 holds the initial weights."""

    step: int
    rate: float | None
    measured: Measurement
    weights: np.ndarray

    def row(self) -> tuple:
        """Return this step as a row matching ``SEARCH_HISTORY_SCHEMA``."""
        return self.step, self.rate, *self.measured, self.weights


class TrainingData:
    """Validated ``examples`` and their objective. Batch 0 is the full dataset; other numbers identify mini-batches."""

    def __init__(self, examples: DataFrame, objective: Objective):
        self.examples = examples
        self._objective = objective
        self._last_pass: dict[tuple[int, bytes], Measurement] = {}

    def measure(self, weights: np.ndarray, batch: int = 0) -> Measurement:
        """Return the cost and gradient at ``weights``, reusing the cached result of the last pass if available."""
        weights = np.asarray(weights, np.float64)
        return (
            self._last_pass.get((batch, weights.tobytes()))
            or self.measure_each([weights], batch)[0]
        )

    def measure_each(
        self, candidates: Sequence[np.ndarray], batch: int = 0
    ) -> list[Measurement]:
        """Compute the cost and gradient for each candidate, in a single pass unless the loss takes a DataFrame."""
        stacked_weights = np.array(candidates, np.float64)
        n_rows, costs, gradients = self._objective(stacked_weights, batch)
        measurements = [
            Measurement(n_rows, *values) for values in zip(costs, gradients)
        ]
        self._last_pass = {
            (batch, weights.tobytes()): result
            for weights, result in zip(stacked_weights, measurements)
        }
        return measurements


class SearchContext(NamedTuple):
    """The input to a search rule for update ``step`` (1-based). The rule must apply the hyperparameters itself."""

    data: TrainingData
    history: Sequence[SearchStep]
    step: int
    rate: float
    momentum: float
    batch_fraction: float
    seed: int


# A rule returns ``None`` to stop training.
SearchRule = Callable[[SearchContext], SearchUpdate | None]


@dataclass(frozen=True)
class Backtracking:
    """Armijo backtracking line search: halve the learning rate until the sufficient decrease condition holds.

    A step against the mean gradient ``g`` must reduce the cost by at least ``sufficiency * rate * dot(g, g)``. With a
    batch fraction below 1, the cost and gradient come from the step's mini-batch (Vaswani et al., 2019). Momentum is
    not used. Training stops when the norm of ``g`` is at most ``tolerance``, or no rate down to ``min_rate`` is
    accepted. A higher ``rates_per_pass`` trades extra computation for fewer passes without changing the result.
    """

    sufficiency: float = 0.5
    tolerance: float = 1e-6
    min_rate: float = 2.0**-20
    rates_per_pass: int = 8

    def __call__(self, context: SearchContext) -> SearchUpdate | None:
        last_step = context.history[-1]
        batch = context.step if context.batch_fraction < 1 else 0
        current = (
            context.data.measure(last_step.weights, batch)
            if batch
            else last_step.measured
        )
        gradient = current.mean_gradient
        if np.linalg.norm(gradient) <= self.tolerance or context.rate < self.min_rate:
            return None
        rates = context.rate / 2.0 ** np.arange(
            1 + int(np.log2(context.rate / self.min_rate))
        )
        for start in range(0, len(rates), self.rates_per_pass):
            updates = [
                SearchUpdate(last_step.weights - rate * gradient, rate)
                for rate in rates[start : start + self.rates_per_pass]
            ]
            for update, trial in zip(
                updates,
                context.data.measure_each(
                    [update.weights for update in updates], batch
                ),
            ):
                if current.cost - trial.cost >= self.sufficiency * update.rate * (
                    gradient @ gradient
                ):
                    return update
        return None


def train_by_search(
    examples: DataFrame,
    width: int,
    key: str,
    rule: SearchRule,
    steps: int,
    *,
    loss: Loss | None = None,
    initializer: Initializer = zero_start,
    rate: float = 1.0,
    momentum: float = 0.0,
    batch_fraction: float = 1.0,
    block_size: int = 10,
    seed: int = DEFAULT_SEED,
) -> list[SearchStep]:
    """Run up to ``steps`` updates of ``rule`` on validated examples with ``width`` features, including the constant.

    The default loss is half the squared error. Examples are assigned to blocks, ordered by their unique ``key``, only
    if the rule requests a mini-batch. A rule may evaluate weights with a non-finite cost, but initializing or updating
    to such weights raises an error, as does empty input.
    """
    check_fraction(batch_fraction)
    with ExitStack() as exit_stack:
        full_objective = exit_stack.enter_context(
            objective_of(examples, width, steps, loss)
        )

        @cache
        def get_batch_objective() -> Objective:
            batches = MiniBatches.of(examples, key, block_size, batch_fraction, seed)
            return exit_stack.enter_context(objective_of(batches, width, steps, loss))

        def objective(weights: np.ndarray, batch: int) -> Measurement:
            return (
                get_batch_objective()(weights, batch)
                if batch and batch_fraction < 1
                else full_objective(weights, 0)
            )

        data = TrainingData(examples, objective)
        history = []
        make_context = partial(
            SearchContext,
            data,
            rate=rate,
            momentum=momentum,
            batch_fraction=batch_fraction,
            seed=seed,
        )
        update = SearchUpdate(initializer(width, seed))
        while update:
            weights = np.array(update.weights, np.float64)
            history.append(
                SearchStep(
                    len(history),
                    update.rate,
                    validate_measurement(data.measure(weights)),
                    weights,
                )
            )
            update = (
                rule(make_context(tuple(history), len(history)))
                if len(history) <= steps
                else None
            )
        return history
