"""NumPy loss functions that take a block of examples as a target vector and a feature matrix."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, greatest, lit, posexplode, sequence

from fitloom.errors import EmptyInputError, InvalidInputError
from fitloom.functions.matrices import to_matrix, to_vectors
from fitloom.functions.runs import counts_to_offsets
from fitloom.operators.descent import Measurement
from fitloom.operators.folds import vector_sum
from fitloom.operators.point_sets import PointSet, packed_points
from fitloom.operators.side_tables import iter_pages
from fitloom.operators.validation import require_well_formed_examples
from fitloom.sources.small_tables import parsed_schema, create_small_dataframe
from fitloom.workspace import materialize

# Maps (targets, features, weights) to the total loss, or to its gradient with respect to the weights.
BlockFunction = Callable[[np.ndarray, np.ndarray, np.ndarray], float | np.ndarray]

_SUMS_SCHEMA = "model_id bigint, sums array<double>"


@dataclass(frozen=True, eq=False)
class BlockLoss:
    """A loss defined by user-supplied ``cost`` and ``gradient`` functions over a block.

    By default, a block's loss is the sum over its rows. The functions receive multiple blocks concatenated into one,
    and the batch cost is the mean over rows. With ``per_block``, rows within a block may depend on each other:
    each block is passed separately, and the batch cost is the mean over blocks.
    """

    cost: BlockFunction
    gradient: BlockFunction
    per_block: bool = False

    def __call__(
        self, blocks: DataFrame | PointSet, weights: np.ndarray, few_tasks: bool = False
    ) -> Measurement:
        """Evaluate the cost and gradient for one or more weight vectors in a single pass over validated blocks.

        With ``few_tasks``, partial sums are combined on the driver to avoid a shuffle. A loss that is a sum over rows
        also accepts the output of :func:`cache_packed_examples`.
        """
        if isinstance(blocks, PointSet):
            return self._on_packed(blocks, weights)
        cost = self.cost
        gradient = self.gradient
        per_block = self.per_block
        weight_matrix = np.atleast_2d(weights)
        n_sums = 1 + len(weight_matrix) + weight_matrix.size

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            count = 0
            sums = np.zeros((len(weight_matrix), 1 + weight_matrix.shape[1]))
            models = list(zip(weight_matrix, sums))
            with np.errstate(all="ignore"):
                for batch in batches:
                    for targets, features in _iter_loss_inputs(
                        batch, weight_matrix.shape[1], per_block
                    ):
                        count += 1 if per_block else len(targets)
                        for model_weights, model_sums in models:
                            model_sums[0] += cost(targets, features, model_weights)
                            model_sums[1:] += gradient(targets, features, model_weights)
            yield pa.record_batch({"total": to_vectors(np.append(count, sums)[None])})

        partial_sums = blocks.mapInArrow(
            sum_partition, parsed_schema("total array<double>")
        )
        partial_sums = (
            partial_sums if few_tasks else vector_sum(partial_sums, "total", n_sums)
        )
        total = sum(
            (np.array(row.total) for row in partial_sums.collect()), np.zeros(n_sums)
        )
        return _build_measurement(total[0], total[1:], weights)

    def _on_packed(self, examples: PointSet, weights: np.ndarray) -> Measurement:
        cost = self.cost
        gradient = self.gradient
        weight_matrix = np.atleast_2d(weights)
        shape = len(weight_matrix), 2 + weight_matrix.shape[1]

        def sum_block(block: np.ndarray) -> np.ndarray:
            targets = block[:, 0]
            features = block[:, 1:]
            sums = np.empty(shape)
            with np.errstate(all="ignore"):
                for model_weights, model_sums in zip(weight_matrix, sums):
                    model_sums[:2] = len(block), cost(targets, features, model_weights)
                    model_sums[2:] = gradient(targets, features, model_weights)
            return sums

        total = examples.add_up(sum_block, shape)
        return _build_measurement(total[0, 0], total[:, 1:], weights)


def cache_packed_examples(
    examples: DataFrame, width: int
) -> AbstractContextManager[PointSet]:
    """Cache validated examples as raw bytes for repeated passes, with each target prepended to its features."""
    validated = require_well_formed_examples(
        examples.select("target", "features"), width
    )
    return packed_points(
        validated.selectExpr("concat(array(target), features) AS features"), 1 + width
    )


def huber_block_loss(threshold: float = 1.0) -> BlockLoss:
    """Return the outlier-robust Huber loss: half the squared error up to ``threshold`` and linear beyond it."""

    def cost(targets: np.ndarray, features: np.ndarray, weights: np.ndarray) -> float:
        residuals = features @ weights - targets
        clipped = residuals.clip(-threshold, threshold)
        return clipped @ (residuals - clipped / 2)

    def gradient(
        targets: np.ndarray, features: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        return (features @ weights - targets).clip(-threshold, threshold) @ features

    return BlockLoss(cost, gradient)


def squared_block_loss() -> BlockLoss:
    """Return a loss equal to half the squared error."""
    return huber_block_loss(threshold=np.inf)


def ranking_loss() -> BlockLoss:
    """Return the ListNet loss: cross-entropy between a block's softmaxed targets and predictions (Cao et al., 2007)."""

    def log_softmax(scores: np.ndarray) -> np.ndarray:
        shifted = scores - scores.max()
        return shifted - np.logaddexp.reduce(shifted)

    def cost(targets: np.ndarray, features: np.ndarray, weights: np.ndarray) -> float:
        return -np.exp(log_softmax(targets)) @ log_softmax(features @ weights)

    def gradient(
        targets: np.ndarray, features: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        return (
            np.exp(log_softmax(features @ weights)) - np.exp(log_softmax(targets))
        ) @ features

    return BlockLoss(cost, gradient, per_block=True)


def check_gradients(
    examples: DataFrame,
    models: DataFrame,
    width: int,
    cost: BlockFunction,
    candidates: Mapping[str, BlockFunction],
    epsilon: float = 0.001,
    tolerance: float = 0.0001,
) -> DataFrame:
    """Check candidate gradients against finite differences of ``cost`` at the weights of each validated model.

    The functions must sum over their input rows, as in :class:`BlockLoss`. Returns one row per ``model_id``,
    ``candidate`` and ``pos`` with the mean ``gradient``, the central difference with step ``epsilon``
    (``cost_slope``), and whether they match within ``tolerance`` (``agrees``). The tolerance is relative when the
    slope's magnitude exceeds 1. Each pass evaluates as many models as the size limit allows. Raises
    ``EmptyInputError`` if there are no examples.
    """
    if examples.isEmpty():
        raise EmptyInputError("there is no usable example")
    rows = require_well_formed_examples(examples.select("target", "features"), width)
    n_sums = 1 + (1 + len(candidates)) * width

    def evaluate_gradients(
        targets: np.ndarray, features: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        steps = (epsilon * (np.arange(width) == pos) for pos in range(width))
        cost_diffs = [
            cost(targets, features, weights + step)
            - cost(targets, features, weights - step)
            for step in steps
        ]
        gradients = (
            gradient(targets, features, weights) for gradient in candidates.values()
        )
        return np.concatenate(
            [[len(targets)], np.divide(cost_diffs, 2 * epsilon), *gradients]
        )

    def aggregate_page(page: list[Row]) -> DataFrame:
        model_ids = [row.model_id for row in page]
        weight_matrix = np.array([row.weights for row in page])

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((len(model_ids), n_sums))
            for batch in batches:
                targets, features = batch["target"].to_numpy(), to_matrix(
                    batch["features"], width
                )
                sums += [
                    evaluate_gradients(targets, features, weights)
                    for weights in weight_matrix
                ]
            yield pa.record_batch({"model_id": model_ids, "sums": to_vectors(sums)})

        return materialize(
            vector_sum(
                rows.mapInArrow(sum_partition, _SUMS_SCHEMA),
                "sums",
                n_sums,
                ["model_id"],
            ).drop("n_rows")
        )

    page_totals = map(
        aggregate_page,
        iter_pages(models.select("model_id", "weights"), "model_id", n_sums),
    )
    totals = reduce(
        DataFrame.union,
        page_totals,
        create_small_dataframe(examples.sparkSession, [], _SUMS_SCHEMA),
    )
    exploded = totals.select(
        "*", posexplode(lit(list(candidates))).alias("place", "candidate")
    )
    exploded = exploded.withColumn("pos", explode(sequence(lit(0), lit(width - 1))))
    slope = expr("sums[1 + pos] / sums[0]")
    gradient = expr(f"sums[1 + (1 + place) * {width} + pos] / sums[0]")
    within_tolerance = (
        F.abs(gradient - slope) / greatest(F.abs(slope), lit(1.0)) <= tolerance
    )
    return exploded.select(
        "model_id",
        "candidate",
        "pos",
        gradient.alias("gradient"),
        slope.alias("cost_slope"),
        within_tolerance.alias("agrees"),
    )


def _build_measurement(
    count: float, sums: np.ndarray, weights: np.ndarray
) -> Measurement:
    """Build a :class:`Measurement` from the summed cost and gradient of each weight vector."""
    sums = sums.reshape(*np.shape(weights)[:-1], -1)
    return Measurement(int(count), sums[..., 0] / max(1, count), sums[..., 1:])


def _iter_loss_inputs(
    blocks: pa.RecordBatch, width: int, per_block: bool
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    sizes, targets = blocks["targets"].value_lengths(), blocks["targets"].flatten()
    if (
        sizes.null_count
        or targets.null_count
        or sizes != blocks["features"].value_lengths()
    ):
        raise InvalidInputError(
            "expected a target for each row of features; validate the rows"
        )
    targets, features = targets.to_numpy(), to_matrix(
        blocks["features"].flatten(), width
    )
    offsets = (
        counts_to_offsets(sizes.to_numpy()).tolist() if per_block else [0, len(targets)]
    )
    return (
        (targets[start:stop], features[start:stop])
        for start, stop in zip(offsets, offsets[1:])
        if stop > start
    )
