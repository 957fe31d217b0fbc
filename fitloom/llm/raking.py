"""Iterative proportional fitting (Deming and Stephan, 1940) of sampling probabilities to target token shares.

A *cell* is a combination of labels, one per axis. Its sampling probability is the product of its labels' scaling
factors, capped at 1. Each axis in turn rescales its factors by the ratio of target to expected tokens, until all
marginals converge. Products are stored in log space to avoid overflow when the axes have conflicting targets.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    exp,
    least,
    lit,
    log,
    when,
)

from fitloom.llm.joins import salted_join
from fitloom.operators.side_tables import collect_if_small
from fitloom.sources.small_tables import create_small_dataframe
from fitloom.workspace import RollingScratchTable, materialize

logger = logging.getLogger(__name__)

# Maximum number of cells to fit on the driver and broadcast. Larger inputs use a distributed fit with the same result.
_MAX_LOCAL_CELLS = 200_000
_MAX_ITERATIONS = 200
_TOLERANCE = 1e-7


@dataclass(frozen=True)
class Axis:
    """A dimension for stratifying documents, with a target token share for each label.

    By default, a label's share is proportional to its token count raised to ``power``: 1 preserves the distribution and
    0 makes it uniform. Labels in ``weights`` then split their combined share by weight; other labels are unaffected.
    Labels are compared as strings, null is a distinct label, and cardinality is unbounded.
    """

    name: str
    label: Column
    weights: Mapping[str | None, float] | None = None
    power: float = 1.0

    def __post_init__(self):
        if not all(0 <= weight < np.inf for weight in (self.weights or {}).values()):
            raise ValueError(
                f"the weights of {self.name} must be finite and not negative"
            )

    def shares(self, labels: Sequence[str | None], tokens: np.ndarray) -> np.ndarray:
        weights = self.weights or {}
        shares = np.power(
            tokens, self.power, out=np.zeros(len(tokens)), where=tokens > 0
        )
        weighted_indices = [
            i for i, label in enumerate(labels) if label in weights and tokens[i] > 0
        ]
        target_weights = np.array([weights[labels[i]] for i in weighted_indices], float)
        shares[weighted_indices] = (
            shares[weighted_indices].sum()
            * target_weights
            / (target_weights.sum() or 1)
        )
        return shares / (shares.sum() or 1)


class SamplingProbabilities(NamedTuple):
    """A lookup table from ``cell`` to ``probability``, and whether it is small enough to broadcast."""

    table: DataFrame
    is_small: bool

    def added_to(self, rows: DataFrame) -> DataFrame:
        """Add ``probability`` to rows with ``cell`` and ``doc_id``, using a broadcast or salted join to handle skew."""
        if self.is_small:
            return rows.join(broadcast(self.table), "cell", "left")
        return salted_join(rows, self.table, "cell", "doc_id")


def rake(
    rows: DataFrame, axes: Sequence[Axis], keep_fraction: float
) -> SamplingProbabilities:
    """Fit a sampling probability per ``cell`` (an array of labels) to retain ``keep_fraction`` of ``n_tokens``."""
    if not axes or not 0 < keep_fraction <= 1:
        raise ValueError(
            "mixing needs at least one axis, and a fraction above 0 and at most 1"
        )
    totals = materialize(rows.groupBy("cell").agg(F.sum("n_tokens").alias("n_tokens")))
    collected = collect_if_small(totals, _MAX_LOCAL_CELLS)
    cells = (
        _DistributedCells(totals, axes, keep_fraction)
        if collected is None
        else _InMemoryCells(collected, axes, keep_fraction)
    )
    for _ in range(_MAX_ITERATIONS):
        max_error = max(cells.fit_axis(axis_index) for axis_index in range(len(axes)))
        if max_error <= _TOLERANCE * cells.budget:
            break
    else:
        logger.warning(
            "the target shares cannot all hold: %.2g of the tokens are misplaced",
            max_error / cells.budget,
        )
    return cells.chances(rows.sparkSession)


def capped_quotas(
    shares: np.ndarray, available: np.ndarray, budget: float
) -> np.ndarray:
    """Allocate ``budget`` by ``shares``, capping each label at its available tokens and redistributing the excess."""
    is_capped = np.zeros(len(shares), bool)
    while True:
        tokens_per_share = (budget - available[is_capped].sum()) / (
            shares[~is_capped].sum() or 1
        )
        quotas = np.where(is_capped, available, shares * tokens_per_share)
        if not (quotas > available).any():
            return quotas
        is_capped |= quotas > available


class _InMemoryCells:
    """Raking state for a small number of cells, held in NumPy arrays on the driver."""

    def __init__(self, rows: list[Row], axes: Sequence[Axis], keep_fraction: float):
        rows = sorted(rows, key=repr)
        self._cells = [row.cell for row in rows]
        self._tokens = np.array([row.n_tokens for row in rows], float)
        self.budget = keep_fraction * self._tokens.sum()
        self._logarithms = np.full(len(rows), math.log(keep_fraction))
        self._codes, self._quotas = [], []
        for axis_index, axis in enumerate(axes):
            label_codes = {}
            codes = np.array(
                [
                    label_codes.setdefault(cell[axis_index], len(label_codes))
                    for cell in self._cells
                ],
                np.intp,
            )
            available = np.bincount(codes, self._tokens)
            self._codes.append(codes)
            self._quotas.append(
                capped_quotas(
                    axis.shares(list(label_codes), available), available, self.budget
                )
            )

    def fit_axis(self, place: int) -> float:
        """Scale each label on axis ``place`` to its quota and return the total absolute token error before scaling."""
        codes = self._codes[place]
        quotas = self._quotas[place]
        expected = np.bincount(codes, self._tokens * self._probabilities())
        with np.errstate(divide="ignore"):
            self._logarithms += np.log(
                np.divide(
                    quotas, expected, out=np.ones(len(quotas)), where=expected > 0
                )
            )[codes]
        return np.abs(expected - quotas).sum()

    def chances(self, spark: SparkSession) -> SamplingProbabilities:
        rows = zip(self._cells, self._probabilities())
        return SamplingProbabilities(
            create_small_dataframe(
                spark, rows, "cell array<string>, probability double"
            ),
            is_small=True,
        )

    def _probabilities(self) -> np.ndarray:
        return np.exp(np.minimum(self._logarithms, 0))


class _DistributedCells:
    """Raking state for any number of cells, held in a DataFrame that is materialized after each axis update."""

    def __init__(self, cells: DataFrame, axes: Sequence[Axis], keep_fraction: float):
        self.budget = keep_fraction * cells.agg(F.sum("n_tokens")).first()[0]
        self._cells = cells.withColumn("logarithm", lit(math.log(keep_fraction)))
        self._newest_cells = RollingScratchTable()
        self._newest_margins = RollingScratchTable()
        self._quotas = [
            _compute_distributed_quotas(
                cells.groupBy(_label_join_key(axis_index)).agg(
                    F.sum("n_tokens").alias("available")
                ),
                axis,
                self.budget,
            )
            for axis_index, axis in enumerate(axes)
        ]

    def fit_axis(self, place: int) -> float:
        """Scale each label on axis ``place`` to its quota and return the total absolute token error before scaling."""
        labelled = self._cells.select("*", _label_join_key(place))
        totals = labelled.groupBy("label").agg(
            F.sum(col("n_tokens") * _probability()).alias("expected")
        )
        marginals = self._newest_margins.store(
            totals.join(self._quotas[place], "label")
        )
        quota = col("quota")
        expected = col("expected")
        log_scale = when(
            expected > 0, coalesce(log(quota / expected), lit(-math.inf))
        ).otherwise(0.0)
        scaled = salted_join(labelled, marginals, "label", "cell").withColumn(
            "logarithm", col("logarithm") + log_scale
        )
        self._cells = self._newest_cells.store(scaled.select(*self._cells.columns))
        return marginals.agg(F.sum(F.abs(expected - quota))).first()[0]

    def chances(self, spark: SparkSession) -> SamplingProbabilities:
        return SamplingProbabilities(
            self._cells.select("cell", _probability().alias("probability")),
            is_small=False,
        )


def _compute_distributed_quotas(
    labels: DataFrame, axis: Axis, budget: float
) -> DataFrame:
    """Compute an axis's :func:`capped_quotas` from a DataFrame of each ``label`` and its ``available`` tokens."""
    weight_rows = [
        ([label], float(weight)) for label, weight in (axis.weights or {}).items()
    ]
    weights = create_small_dataframe(
        labels.sparkSession, weight_rows, "label array<string>, weight double"
    )
    label_stats = materialize(labels.join(weights, "label", "left"))
    available = col("available")
    base_share = when(available > 0, F.pow(available, float(axis.power))).otherwise(0.0)
    weight = when(available > 0, col("weight"))
    pooled_share, total_weight = label_stats.agg(
        F.sum(when(weight.isNotNull(), base_share)), F.sum(weight)
    ).first()
    share = coalesce(weight * ((pooled_share or 0.0) / (total_weight or 1)), base_share)

    # Water-filling: increase the tokens per unit of share until no additional label reaches its cap.
    tokens_per_share, n_capped = 0.0, None
    while True:
        is_capped = share * tokens_per_share > available
        totals = label_stats.agg(
            count_if(is_capped),
            F.sum(when(is_capped, available)),
            F.sum(when(~is_capped, share)),
        ).first()
        if totals[0] == n_capped:
            return label_stats.select(
                "label", least(available, share * tokens_per_share).alias("quota")
            )
        n_capped, capped_tokens, uncapped_share = totals
        tokens_per_share = max(
            tokens_per_share, (budget - (capped_tokens or 0)) / (uncapped_share or 1)
        )


def _label_join_key(place: int) -> Column:
    """Return a cell's label on axis ``place``, wrapped in an array to make the join key null-safe."""
    return F.slice("cell", place + 1, 1).alias("label")


def _probability() -> Column:
    return exp(least("logarithm", lit(0.0)))
