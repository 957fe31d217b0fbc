"""Train linear models with full-batch or mini-batch gradient descent.

Executors scan the examples; the driver holds only model-sized aggregates and weights. Squared error needs one pass
per run (see ``moments``). Other losses need one aggregation over the cached examples per step. For mini-batches the
cache holds one row per block, so each step samples blocks and unpacks only the selected ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, count, lit
from pyspark.sql.types import StructType

from fitloom.functions.matrices import row_slices, to_vectors
from fitloom.operators.block_losses import (
    BlockLoss,
    cache_packed_examples,
    squared_block_loss,
)
from fitloom.operators.blocks import collect_blocks, unpack_blocks
from fitloom.operators.descent import (
    HISTORY_SCHEMA,
    Initializer,
    Measurement,
    Objective,
    Step,
    UpdateRule,
    validate_measurement,
    descend,
    gaussian_start,
)
from fitloom.operators.losses import Loss
from fitloom.operators.minibatch import Batches, BlockBatches
from fitloom.operators.moments import (
    Moments,
    collect_moments,
    empty_moments,
    packed_size,
    selected_moments,
    sum_moments,
    total_moments,
)
from fitloom.operators.sampling import DEFAULT_SEED
from fitloom.operators.side_tables import rows_per_page
from fitloom.operators.validation import require_well_formed_examples
from fitloom.sources.small_tables import create_small_dataframe
from fitloom.workspace import cached, estimate_small_table_partitions, materialize

MODEL_SCHEMA = "weights array<double>, n_examples bigint, cost double"

# Above these widths, factorizing the examples costs more than the passes it saves. The threshold is lower for
# mini-batches because each factorization is used for only one step.
_MAX_MOMENTS_WIDTH = 2048
_MAX_BATCH_MOMENTS_WIDTH = 128
_MAX_SMALL_BLOCK_ROWS = 10_000
# One Python function call costs about as much as reading this many values.
_VALUES_PER_CALL = 2000


@dataclass(frozen=True)
class TrainingResult:
    """The history of a training run from step 0, and the evaluation of its final weights on the full dataset."""

    history: list[Step]
    final: Measurement
    converged: bool = False

    @property
    def weights(self) -> np.ndarray:
        return self.history[-1].weights

    def model_table(self, spark: SparkSession) -> DataFrame:
        """Return a single-row DataFrame with ``weights``, ``n_examples`` and ``cost``."""
        return create_small_dataframe(
            spark, [(self.weights, self.final.n_rows, self.final.cost)], MODEL_SCHEMA
        )

    def history_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per training step, with schema ``HISTORY_SCHEMA``."""
        return create_small_dataframe(
            spark, map(Step.row, self.history), HISTORY_SCHEMA
        )


def train_model(
    data: DataFrame | Batches,
    width: int,
    rule: UpdateRule,
    steps: int,
    *,
    loss: Loss | None = None,
    initializer: Initializer = gaussian_start,
    seed: int = DEFAULT_SEED,
    tolerance: float | None = None,
) -> TrainingResult:
    """Train a model for up to ``steps`` updates with the given loss, update rule and initializer.

    ``data`` holds validated examples with ``width`` features, including the intercept. Pass a DataFrame for full-batch
    training, or ``MiniBatches`` with any sampling fraction. For block input, pass a DataFrame of blocks or
    ``BlockBatches``. The default loss is half the squared error. If ``tolerance`` is set, training stops early once the
    full-batch gradient norm is at most ``tolerance`` times its initial value. Empty input or a non-finite cost raises
    an error.
    """
    with objective_of(data, width, steps, loss) as objective:
        history, converged = [], False
        for step in descend(objective, rule, initializer(width, seed), steps):
            history.append(step)
            if tolerance is not None and step.step:
                gradient_norm = np.linalg.norm(objective(step.weights, 0).gradient)
                converged = bool(
                    gradient_norm
                    <= tolerance * np.linalg.norm(history[0].measured.gradient)
                )
            if converged:
                break
        return TrainingResult(
            history, validate_measurement(objective(history[-1].weights, 0)), converged
        )


def compare_rules(
    data: DataFrame | Batches,
    width: int,
    rules: Mapping[str, UpdateRule],
    steps: int,
    *,
    loss: Loss | None = None,
    initializer: Initializer = gaussian_start,
    seed: int = DEFAULT_SEED,
) -> dict[str, TrainingResult]:
    """Train one model per update rule, using the same initial weights and batches."""
    initial_weights = initializer(width, seed)
    with objective_of(data, width, steps, loss) as objective:
        # Advance the runs in lockstep so each batch's moments are computed once and shared.
        histories = zip(
            *zip(
                *(
                    descend(objective, rule, initial_weights, steps)
                    for rule in rules.values()
                )
            )
        )
        return {
            name: TrainingResult(
                list(history), validate_measurement(objective(history[-1].weights, 0))
            )
            for name, history in zip(rules, histories)
        }


def train_per_group(
    examples: DataFrame, width: int, group_col: str, rule: UpdateRule, steps: int
) -> DataFrame:
    """Train one full-batch squared-error model per group, returning its ``weights``, ``n_examples`` and ``cost``.

    Weights start at zero. Partial aggregation reduces each group to one row of moments, regardless of its size.
    Gradient descent then runs on the executors over batches of groups, so the number of groups is not limited either.
    """

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(len(batch), (width + 1) ** 2):
                moments = Moments.unpack_each(batch[rows], width)
                weights = moments.descend(rule, steps)
                columns = [
                    batch[group_col][rows],
                    to_vectors(weights),
                    moments.n_rows,
                    moments.measure(weights).cost,
                ]
                yield pa.record_batch(
                    columns, names=[group_col, "weights", "n_examples", "cost"]
                )

    schema = StructType([examples.schema[group_col], *StructType.fromDDL(MODEL_SCHEMA)])
    return sum_moments(examples, width, group_col).mapInArrow(train_partition, schema)


@contextmanager
def objective_of(
    data: DataFrame | Batches, width: int, steps: int, loss: Loss | None = None
) -> Iterator[Objective]:
    """Yield an objective that evaluates weights on the batches of steps 0 to ``steps``. Release any cache on exit."""
    batches = data if isinstance(data, Batches) else None
    if (
        loss is None
        and width <= _MAX_MOMENTS_WIDTH
        and not (batches and width > _MAX_BATCH_MOMENTS_WIDTH)
    ):
        yield (
            _make_batch_moments_objective(batches, width, steps)
            if batches
            else _make_moments_objective(_as_examples(data), width)
        )
        return

    loss = loss or squared_block_loss()
    if isinstance(loss, BlockLoss) and not (
        loss.per_block or batches or _has_block_schema(data)
    ):
        with cache_packed_examples(data, width) as packed:
            evaluate_full_batch = _memoize_last(partial(loss, packed))
            yield lambda weights, step: evaluate_full_batch(weights)
        return

    with cached(_choose_cache_layout(data, width)) as df:
        n_values = (
            F.sum(array_size("targets") if _has_block_schema(df) else lit(1)) * width
        )
        n_calls = count("*") * int(isinstance(loss, BlockLoss) and loss.per_block)
        n_partitions = estimate_small_table_partitions(
            df.agg(n_values + n_calls * _VALUES_PER_CALL).first()[0] or 0
        )

        def evaluate(batch: DataFrame, weights: np.ndarray) -> Measurement:
            if isinstance(loss, BlockLoss):
                return loss(
                    _as_blocks(batch, loss.per_block),
                    weights,
                    few_tasks=n_partitions is not None,
                )
            if weights.ndim == 1:
                return loss(_as_examples(batch), weights)
            n_rows, costs, gradients = zip(
                *(evaluate(batch, model_weights) for model_weights in weights)
            )
            return Measurement(n_rows[0], np.array(costs), np.array(gradients))

        yield _make_scan_objective(
            df.coalesce(n_partitions) if n_partitions else df, batches, steps, evaluate
        )


def _make_moments_objective(examples: DataFrame, width: int) -> Objective:
    moments = total_moments(examples, width)
    return lambda weights, step: moments.measure(weights)


def _make_batch_moments_objective(
    batches: Batches, width: int, steps: int
) -> Objective:
    # Batches do not depend on the weights, so one pass prefetches moments for as many steps as the size limit allows.
    steps_per_pass = min(batches.steps_per_pass, rows_per_page(packed_size(width)))
    moments_by_step = {} if batches.n_rows else {0: empty_moments(width)}

    def objective(weights: np.ndarray, step: int) -> Measurement:
        nonlocal moments_by_step
        if step not in moments_by_step:
            selector = batches.selector(
                range(step, min(step + steps_per_pass, max(step, steps) + 1))
            )
            prefetched = collect_moments(
                selected_moments(batches.rows, width, "step", selector), width, "step"
            )
            moments_by_step = (
                {0: moments_by_step[0], **prefetched}
                if 0 in moments_by_step
                else prefetched
            )
        return moments_by_step[step].measure(weights)

    return objective


def _make_scan_objective(
    df: DataFrame,
    batches: Batches | None,
    steps: int,
    evaluate: Callable[[DataFrame, np.ndarray], Measurement],
) -> Objective:
    evaluate_full_batch = _memoize_last(partial(evaluate, df))

    def objective(weights: np.ndarray, step: int) -> Measurement:
        if batches is None or step == 0:
            return evaluate_full_batch(weights)
        first_step = step - step % batches.steps_per_pass
        batches.settle(
            range(first_step, min(first_step + batches.steps_per_pass, steps + 1))
        )
        return evaluate(df.filter(batches.condition(step)), weights)

    return objective


def _memoize_last(
    evaluate: Callable[[np.ndarray], Measurement],
) -> Callable[[np.ndarray], Measurement]:
    """Cache the last result, since consecutive full-batch evaluations often share weights (e.g. steps 0 and 1)."""
    memoized = lru_cache(maxsize=1)(
        lambda values, shape: evaluate(np.reshape(values, shape))
    )
    return lambda weights: memoized(tuple(weights.flat), weights.shape)


def _choose_cache_layout(data: DataFrame | Batches, width: int) -> DataFrame:
    """Return the DataFrame to cache: blocks when sampling whole small blocks, otherwise the existing row layout."""
    if not isinstance(data, Batches):
        if _has_block_schema(data):
            return data.select("targets", "features")
        return require_well_formed_examples(data.select("target", "features"), width)
    if isinstance(data, BlockBatches) and data.whole_blocks:
        return data.blocks
    examples = require_well_formed_examples(data.rows, width)
    has_small_blocks = (
        data.whole_blocks and data.n_rows <= _MAX_SMALL_BLOCK_ROWS * data.n_blocks
    )
    # Truncate the lineage so the shuffles are not replanned on every step or rerun if a cached partition is lost.
    return materialize(collect_blocks(examples) if has_small_blocks else examples)


def _has_block_schema(df: DataFrame) -> bool:
    return "targets" in df.columns and "target" not in df.columns


def _as_examples(df: DataFrame) -> DataFrame:
    return unpack_blocks(df) if _has_block_schema(df) else df


def _as_blocks(df: DataFrame, per_block: bool) -> DataFrame:
    if _has_block_schema(df):
        return df
    if not per_block:
        return df.selectExpr("array(target) AS targets", "array(features) AS features")
    if "block_no" not in df.columns:
        raise ValueError(
            "a loss of whole blocks needs a table of blocks, or mini-batches"
        )
    return collect_blocks(df)
