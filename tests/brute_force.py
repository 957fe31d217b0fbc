"""Single-machine reference implementations, written from the algorithms' definitions, for verifying results."""

from __future__ import annotations

import struct

import numpy as np
import pyarrow.parquet as pq
import xxhash


def read(folder: str, name: str) -> list[dict]:
    """Read a table's rows, sorted by its first column."""
    table = pq.read_table(f"{folder}/{name}.parquet")
    return table.sort_by(table.column_names[0]).to_pylist()


def is_valid_vector(values: list | None, width: int) -> bool:
    return (
        values is not None
        and len(values) == width
        and None not in values
        and bool(np.isfinite(values).all())
    )


def build_design_matrix(rows: list[dict]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the IDs, features (with a leading intercept column) and targets of the valid examples."""
    rows = [
        row
        for row in rows
        if is_valid_vector([row["target"]], 1) and is_valid_vector(row["features"], 8)
    ]
    ids = [row["example_id"] for row in rows]
    targets = [row["target"] for row in rows]
    return (
        np.array(ids),
        np.array([[1.0, *row["features"]] for row in rows]),
        np.array(targets),
    )


def read_valid_vectors(
    folder: str, name: str, column: str, width: int
) -> dict[int, np.ndarray]:
    """Read a table's valid vectors, keyed by its first column."""
    rows = read(folder, name)
    return {
        next(iter(row.values())): np.array(row[column])
        for row in rows
        if is_valid_vector(row[column], width)
    }


def ticket(key: int, seed: int, draw: int = 0) -> int:
    """Compute Spark's xxhash64 of three bigints: each is hashed with the previous hash as seed, starting from 42."""
    state = 42
    for value in (seed, draw, key):
        state = xxhash.xxh64_intdigest(struct.pack("<q", value), seed=state)
    return state - 2**64 * (state >= 2**63)


def sample_keys_by_hash(keys, n: int, seed: int, draw: int = 0) -> list[int]:
    return sorted(keys, key=lambda key: ticket(key, seed, draw))[:n]


def half_mean_squared_error(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> float:
    return float(np.mean((x @ weights - y) ** 2) / 2)


def fit_least_squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return the minimum-norm solution. One refinement step recovers precision lost to badly scaled columns."""
    initial_weights = np.linalg.lstsq(x, y, rcond=None)[0]
    return initial_weights + np.linalg.lstsq(x, y - x @ initial_weights, rcond=None)[0]


def find_influential_rows(
    x: np.ndarray, y: np.ndarray
) -> dict[int, tuple[float, float, float]]:
    """Refit without each row; return its residual, leave-one-out residual and Cook's distance D where D > 4 / n."""
    weights = fit_least_squares(x, y)
    influential_rows = {}
    denominator = x.shape[1] * np.sum((x @ weights - y) ** 2) / (len(y) - x.shape[1])
    for i in range(len(y)):
        x_loo = np.delete(x, i, axis=0)
        scales = np.abs(x_loo).max(axis=0).clip(1e-300)
        refit, _, rank, _ = np.linalg.lstsq(x_loo / scales, np.delete(y, i), rcond=None)
        if rank == x.shape[1] and (
            cooks_d := np.sum((x @ (refit / scales - weights)) ** 2) / denominator
        ) > 4 / len(y):
            influential_rows[i] = (
                float(x[i] @ weights - y[i]),
                float(x[i] @ (refit / scales) - y[i]),
                float(cooks_d),
            )
    return influential_rows


def full_batch_sgd(x: np.ndarray, y: np.ndarray, n_steps: int = 50) -> np.ndarray:
    weights = velocity = np.zeros(x.shape[1])
    for step in range(1, n_steps + 1):
        velocity = 0.9 * velocity - (x @ weights - y) @ x / len(y) / step**0.5
        weights = weights + velocity
    return weights


def assign_nearest_centers(
    points: np.ndarray, centers: dict[int, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest cluster ID and its squared distance to that center."""
    ids = np.array(sorted(centers))
    squared_distances = np.array(
        [((points - centers[cluster]) ** 2).sum(axis=1) for cluster in ids]
    )
    return ids[squared_distances.argmin(axis=0)], squared_distances.min(axis=0)


def run_lloyd_kmeans(
    points: np.ndarray, centers: dict[int, np.ndarray], n_iterations: int
) -> list[tuple[dict, dict]]:
    """Return the centers and cluster sizes after each k-means iteration."""
    history = []
    for _ in range(n_iterations):
        labels, _ = assign_nearest_centers(points, centers)
        centers = {
            int(cluster): points[labels == cluster].mean(axis=0)
            for cluster in np.unique(labels)
        }
        history.append(
            (centers, {cluster: int((labels == cluster).sum()) for cluster in centers})
        )
    return history
