"""Gradient descent update rules, and the training loop that applies them to gradients computed by Spark.

Rules hold only model-sized state. They are vectorized, so a single call can also update a stack of models.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import Row

from fitloom.errors import DivergedError, EmptyInputError

HISTORY_SCHEMA = "step int, batch_rows bigint, cost double, gradient array<double>, weights array<double>, delta array<double>"
# Optimizer state (``memory``) can be any object, so it is pickled. Only resume from directories that you trust.
SAVED_STEP_SCHEMA = f"{HISTORY_SCHEMA}, memory binary"


class Measurement(NamedTuple):
    """The result of evaluating weights on a batch: row count, mean loss, and the gradient summed over its rows."""

    n_rows: int
    cost: float
    gradient: np.ndarray

    @property
    def mean_gradient(self) -> np.ndarray:
        return self.gradient / np.expand_dims(self.n_rows, -1)


class State(NamedTuple):
    """A model after ``step`` updates. ``delta`` is the latest weight update, and ``memory`` is the optimizer state."""

    step: int
    weights: np.ndarray
    delta: np.ndarray
    memory: Any = None

    @classmethod
    def at(cls, weights: np.ndarray) -> State:
        weights = np.asarray(weights, dtype=np.float64)
        return cls(0, weights, np.zeros_like(weights))

    @classmethod
    def after(cls, checkpoint: Row) -> State:
        """Restore the state from a ``SAVED_STEP_SCHEMA`` row."""
        return cls(
            checkpoint.step,
            np.array(checkpoint.weights),
            np.array(checkpoint.delta),
            pickle.loads(checkpoint.memory),
        )

    def moved(self, delta: np.ndarray, memory: Any = None) -> State:
        """Return the next state, with ``delta`` added to the weights."""
        return self._replace(
            step=self.step + 1, weights=self.weights + delta, delta=delta, memory=memory
        )


class Step(NamedTuple):
    """One training history entry: the batch measurement before the update, and the model state after it."""

    measured: Measurement
    state: State

    @property
    def step(self) -> int:
        return self.state.step

    @property
    def weights(self) -> np.ndarray:
        return self.state.weights

    @property
    def delta(self) -> np.ndarray:
        return self.state.delta

    def row(self) -> tuple:
        """Return the step as a ``HISTORY_SCHEMA`` row."""
        return self.step, *self.measured, self.weights, self.delta

    def saved_row(self) -> tuple:
        """Return the step as a ``SAVED_STEP_SCHEMA`` row, which holds all the state needed to resume training."""
        return *self.row(), pickle.dumps(self.state.memory)


UpdateRule = Callable[[State, Measurement], State]

# Maps a width and a seed to the initial weights.
Initializer = Callable[[int, int], np.ndarray]

# Maps weights and a step number to the measurement on that step's batch; step 0 uses all rows. For stacked
# weights, the cost and the gradient are stacked too.
Objective = Callable[[np.ndarray, int], Measurement]


def gaussian_start(width: int, seed: int) -> np.ndarray:
    """Draw standard normal weights using ``RandomState``, whose output is stable across NumPy versions."""
    return np.random.RandomState(seed % 2**32).standard_normal(width)


def zero_start(width: int, seed: int) -> np.ndarray:
    return np.zeros(width)


@dataclass(frozen=True)
class Sgd:
    """Gradient descent with momentum and a learning rate that decays as ``1 / sqrt(step)``.

    If ``averaged`` is set, the rate applies to the mean gradient, so one rate suits any batch size. Otherwise it
    applies to the summed gradient divided by ``sqrt(batch size)``, so updates grow with the batch size.
    """

    rate: float = 0.1
    momentum: float = 0.0
    averaged: bool = True

    def __call__(self, state: State, measurement: Measurement) -> State:
        gradient = measurement.mean_gradient
        if not self.averaged:
            gradient = measurement.gradient / np.sqrt(
                np.expand_dims(measurement.n_rows, -1)
            )
        return state.moved(
            self.momentum * state.delta - self.rate * gradient / np.sqrt(state.step + 1)
        )


@dataclass(frozen=True)
class Adagrad:
    """An Adagrad variant with momentum, where each weight's learning rate decays with its past squared updates.

    The sum of squares starts at ``initial``, a scalar or one value per weight, and excludes both the current update
    and momentum. ``averaged`` selects the mean gradient rather than the summed gradient.
    """

    rate: float = 0.1
    momentum: float = 0.0
    averaged: bool = True
    initial: float | np.ndarray = 2.0

    def __call__(self, state: State, measurement: Measurement) -> State:
        gradient = measurement.mean_gradient if self.averaged else measurement.gradient
        sum_squares = self.initial if state.memory is None else state.memory
        update = self.rate * gradient / np.sqrt(sum_squares)
        return state.moved(
            self.momentum * state.delta - update, sum_squares + update**2
        )


@dataclass(frozen=True)
class StandardAdagrad:
    """Adagrad as published (Duchi, Hazan and Singer, 2011), plus momentum.

    Each weight's learning rate decays with its accumulated squared gradients, including the current one.
    ``averaged`` selects the mean gradient rather than the summed gradient.
    """

    rate: float = 0.1
    momentum: float = 0.0
    averaged: bool = True
    epsilon: float = 1e-8

    def __call__(self, state: State, measurement: Measurement) -> State:
        gradient = measurement.mean_gradient if self.averaged else measurement.gradient
        sum_squares = (
            gradient**2 if state.memory is None else state.memory + gradient**2
        )
        update = self.rate * gradient / (np.sqrt(sum_squares) + self.epsilon)
        return state.moved(self.momentum * state.delta - update, sum_squares)


RULES = {"sgd": Sgd, "adagrad": Adagrad, "adagrad_standard": StandardAdagrad}


def descend(
    objective: Objective, rule: UpdateRule, initial_weights: np.ndarray, steps: int
) -> Iterator[Step]:
    """Yield step 0, which evaluates the initial weights on all rows, then each of ``steps`` updates as it completes."""
    if steps < 0:
        raise ValueError(f"cannot make {steps} steps")
    state = State.at(initial_weights)
    yield Step(validate_measurement(objective(state.weights, 0)), state)
    yield from resume_descent(objective, rule, state, steps)


def resume_descent(
    objective: Objective, rule: UpdateRule, state: State, steps: int
) -> Iterator[Step]:
    """Yield the steps after ``state``, up to and including step number ``steps``."""
    for step in range(state.step + 1, steps + 1):
        measurement = validate_measurement(objective(state.weights, step))
        state = rule(state, measurement)._replace(step=step)
        yield Step(measurement, state)


def validate_measurement(measurement: Measurement) -> Measurement:
    """Return ``measurement``, or raise if it has no rows or training has diverged."""
    if not measurement.n_rows:
        raise EmptyInputError("there is no usable example")
    if not np.isfinite(measurement.cost):
        raise DivergedError(
            f"the cost is {measurement.cost}; lower the rate or scale the features"
        )
    return measurement
