"""Bootstrap estimates of the uncertainty in least-squares weights."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fitloom.operators.key_ranges import KeyRanges, SortKey
from fitloom.operators.least_squares import solve_least_squares
from fitloom.operators.moments import collect_moments, packed_size, selected_moments
from fitloom.operators.sampling import DEFAULT_SEED
from fitloom.operators.side_tables import rows_per_page
from fitloom.sources.small_tables import create_small_dataframe

# Number of consecutive rows per cell. Draw counts are generated one cell at a time.
CELL_ROWS = 2000


def bootstrap_weights(
    examples: DataFrame,
    width: int,
    sort_key: SortKey,
    n_resamples: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit least-squares weights on bootstrap resamples, each exactly the size of the input.

    Returns a single row, or no rows for empty input, with the ``weights`` fitted on the original data and the mean
    (``boot_mean``) and sample standard deviation (``boot_std``) of the bootstrap weights. Resamples are never
    materialized: each task computes draw counts for its own rows, so one pass covers as many resamples as the page
    size limit allows.
    """
    if n_resamples < 2:
        raise ValueError("a standard deviation needs at least two resamples")
    schema = "weights array<double>, boot_mean array<double>, boot_std array<double>"
    ranges = KeyRanges(examples, sort_key)
    if not ranges.n_rows:
        return create_small_dataframe(examples.sparkSession, [], schema)
    indexed_df = ranges.numbered().select("row_idx", "features", "target")
    fits = []
    while resample_ids := range(1 + n_resamples)[len(fits) :][
        : rows_per_page(packed_size(width))
    ]:
        row_selector = partial(
            _iter_resample_indices, resample_ids, ranges.n_rows, n_resamples, seed
        )
        moments = collect_moments(
            selected_moments(indexed_df, width, "resample", row_selector),
            width,
            "resample",
        )
        fits += [
            solve_least_squares(moments[resample_id]) for resample_id in resample_ids
        ]
    original_fit, *bootstrap_fits = fits
    summary = (
        original_fit,
        np.mean(bootstrap_fits, axis=0),
        np.std(bootstrap_fits, axis=0, ddof=1),
    )
    return create_small_dataframe(examples.sparkSession, [summary], schema)


def compute_draw_counts(
    cell_id: int, n_rows: int, n_resamples: int, seed: int
) -> np.ndarray:
    """Return the draw counts for one cell as an array of shape ``(n_resamples, cell_size)``.

    Repeatedly bisects the range of cells, splitting the draws between the halves with a seeded binomial and
    descending into the half that contains ``cell_id``. Every task reproduces the same splits, so the counts across
    all cells are exactly multinomial without any coordination between tasks.
    """

    def count_rows(start: int, end: int) -> int:
        return min(end * CELL_ROWS, n_rows) - start * CELL_ROWS

    def create_rng(start: int, end: int) -> np.random.Generator:
        return np.random.default_rng([seed % 2**64, start, end])

    start, end = 0, -(-n_rows // CELL_ROWS)
    draws = np.full(n_resamples, n_rows)
    while end - start > 1:
        mid = (start + end) // 2
        left_draws = create_rng(start, end).binomial(
            draws, count_rows(start, mid) / count_rows(start, end)
        )
        start, end, draws = (
            (start, mid, left_draws)
            if cell_id < mid
            else (mid, end, draws - left_draws)
        )

    size = count_rows(start, end)
    indices = create_rng(start, end).integers(size, size=draws.sum()) + np.repeat(
        np.arange(n_resamples) * size, draws
    )
    return np.bincount(indices, minlength=n_resamples * size).reshape(n_resamples, size)


def _iter_resample_indices(
    resample_ids: range, n_rows: int, n_resamples: int, seed: int, batch: pa.RecordBatch
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each resample ID with the batch's row indices, repeated by draw count. Resample 0 is the original data."""
    cell_ids, offsets = np.divmod(batch["row_idx"].to_numpy(), CELL_ROWS)
    counts = np.ones((1 + n_resamples, len(batch)), np.int64)
    for cell in np.unique(cell_ids).tolist():
        counts[1:, cell_ids == cell] = compute_draw_counts(
            cell, n_rows, n_resamples, seed
        )[:, offsets[cell_ids == cell]]
    return (
        (resample_id, np.repeat(np.arange(len(batch)), counts[resample_id]))
        for resample_id in resample_ids
    )
