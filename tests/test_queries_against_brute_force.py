"""The ready-made queries that SQL cannot state: random draws, sketches, least squares and the export."""

import math
from collections import Counter

import numpy as np
import pytest

from fitloom.errors import InvalidInputError
from fitloom.operators import side_tables
from fitloom.plans import (
    clustering,
    datasets,
    evaluation,
    preparation,
    regression,
    samples,
)
from tests import brute_force as plain
from tests.support import assert_same_rows, column, data_dir


def tenth(n: int) -> int:
    return (n + 5) // 10


def examples(folder):
    return plain.build_design_matrix(plain.read(folder, "examples"))


def read_points_and_centers(folder):
    points = plain.read_valid_vectors(folder, "points", "features", 16)
    return (
        np.array(list(points)),
        np.array(list(points.values())),
        plain.read_valid_vectors(folder, "start_centers", "center", 16),
    )


def assert_uniformly_distributed(drawn_ids, all_ids):
    """Each tenth of the ids supplies its share of the draws, within five standard deviations."""
    tenths = np.searchsorted(sorted(all_ids), drawn_ids) * 10 // len(all_ids)
    expected = len(drawn_ids) / 10
    assert np.abs(np.bincount(tenths, minlength=10) - expected).max() <= 5 * math.sqrt(
        expected
    )


def test_foreach_sink_round_trips_every_row(spark, any_tables):
    expected = [
        (
            row["example_id"],
            row["source_id"],
            row["target"],
            None if row["features"] is None else len(row["features"]),
        )
        for row in plain.read(any_tables, "examples")
    ]
    assert_same_rows(datasets.foreach_sink(spark, any_tables).collect(), expected)


def test_generate_linear_data(spark, larger_tables):
    row_idx, feature, target = np.array(
        preparation.generate_linear_data(spark, larger_tables).collect()
    ).T
    n = len(plain.read(larger_tables, "examples"))
    noise = target - 3 - 10 * feature
    assert sorted(row_idx) == list(range(n))
    for values in (feature, noise * 100):
        assert 0 <= values.min() and values.max() < 1
        assert np.abs(
            np.bincount((values * 10).astype(int)) - n / 10
        ).max() <= 6 * math.sqrt(n / 10)
    assert np.abs(np.corrcoef([feature, noise, row_idx])[0, 1:]).max() < 6 / math.sqrt(
        n
    )


@pytest.mark.parametrize(
    ("query", "size"),
    [(samples.sample_n, lambda n: 500), (samples.sample_exact_fraction, tenth)],
)
def test_samples_without_replacement(spark, larger_tables, query, size):
    rows = {row["example_id"]: row for row in plain.read(larger_tables, "examples")}
    drawn = plain.sample_keys_by_hash(rows, size(len(rows)), 42)
    expected = [(key, rows[key]["source_id"], rows[key]["target"]) for key in drawn]
    assert_same_rows(query(spark, larger_tables).collect(), expected)
    assert_uniformly_distributed(drawn, list(rows))


def test_sample_n_fails_on_a_small_table(spark, odd_tables):
    with pytest.raises(InvalidInputError, match="500"):
        samples.sample_n(spark, odd_tables)


def test_sample_with_replacement(spark, any_tables):
    rows = plain.read(any_tables, "examples")
    drawn = [
        rows[plain.ticket(draw_no, 42) % len(rows)]
        for draw_no in range(tenth(12 * len(rows)))
    ]
    expected = [
        (draw_no, row["example_id"], row["target"]) for draw_no, row in enumerate(drawn)
    ]
    assert_same_rows(
        samples.sample_with_replacement(spark, any_tables).collect(), expected
    )

    ids = [row["example_id"] for row in drawn]
    assert_uniformly_distributed(ids, [row["example_id"] for row in rows])
    assert abs(len(set(ids)) / len(rows) - (1 - math.exp(-1.2))) <= 2 / math.sqrt(
        len(rows)
    )


def test_minibatch_blocks_draws_whole_blocks(spark, larger_tables):
    blocks = {
        row["block_id"]: tuple(row.values())
        for row in plain.read(larger_tables, "example_blocks")
    }
    expected = [
        blocks[key] for key in plain.sample_keys_by_hash(blocks, tenth(len(blocks)), 42)
    ]
    assert_same_rows(samples.minibatch_blocks(spark, larger_tables).collect(), expected)


def test_minibatch_blocks_draws_rows_of_few_blocks(spark, odd_tables):
    expected = []
    for block in plain.read(odd_tables, "example_blocks"):
        key, targets, features = block.values()
        if None not in (targets, features) and len(targets) == len(features):
            by_luck = sorted(
                range(len(targets)), key=lambda place: plain.ticket(key, 42, place)
            )
            places = sorted(by_luck[: max(1, tenth(len(targets)))])
            expected.append(
                (
                    key,
                    [targets[place] for place in places],
                    [features[place] for place in places],
                )
            )
    assert_same_rows(samples.minibatch_blocks(spark, odd_tables).collect(), expected)


def test_minibatch_rows(spark, any_tables):
    ids, _, y = examples(any_tables)
    blocks = [range(block_no, len(ids), 5) for block_no in range(5)]
    drawn = [
        place
        for block in blocks
        for place in plain.sample_keys_by_hash(block, max(1, tenth(len(block))), 42, 1)
    ]
    expected = [(int(ids[place]), place % 5, float(y[place])) for place in drawn]
    assert_same_rows(samples.minibatch_rows(spark, any_tables).collect(), expected)
    assert_uniformly_distributed(ids[drawn], ids)


def test_cluster_sample(spark, any_tables):
    ids, points, centers = read_points_and_centers(any_tables)
    clusters, _ = plain.assign_nearest_centers(points, centers)
    expected = [
        (point_id, cluster, size)
        for cluster, size in Counter(clusters.tolist()).items()
        for point_id in plain.sample_keys_by_hash(
            ids[clusters == cluster].tolist(), max(1, tenth(size)), 42
        )
    ]
    assert_same_rows(samples.cluster_sample(spark, any_tables).collect(), expected)


def batch_rows(n, seed, step):
    """The positions in a mini-batch of a tenth of ``n`` rows in blocks of ten."""
    n_blocks = max(1, n // 10)
    blocks = [range(block_no, n, n_blocks) for block_no in range(n_blocks)]
    if n_blocks >= 10:
        drawn = [
            blocks[block_no]
            for block_no in plain.sample_keys_by_hash(
                range(n_blocks), tenth(n_blocks), seed, step
            )
        ]
    else:
        drawn = [
            plain.sample_keys_by_hash(rows, max(1, tenth(len(rows))), seed, step)
            for rows in blocks
        ]
    return [row for rows in drawn for row in rows]


def compute_mini_batch_history(x, y, optimizer):
    """Rows of step, batch size, cost, gradient and weights for the default schedule."""
    n = len(y)
    weights = np.random.RandomState(123).standard_normal(x.shape[1])
    change = 0
    squares = 2
    history = [
        (
            0,
            n,
            plain.half_mean_squared_error(x, y, weights),
            (x @ weights - y) @ x,
            weights,
        )
    ]
    for step in range(1, 200):
        batch = batch_rows(n, 123, step)
        cost = plain.half_mean_squared_error(x[batch], y[batch], weights)
        gradient = (x[batch] @ weights - y[batch]) @ x[batch]
        if optimizer == "sgd":
            scaled = gradient / math.sqrt(len(batch) * step * n / 10)
        else:
            scaled = 100 / n * gradient / np.sqrt(squares)
        squares = squares + scaled**2
        change = 0.9 * change - scaled
        weights = weights + change
        history.append((step, len(batch), cost, gradient, weights))
    return history


@pytest.mark.parametrize("optimizer", ["sgd", "adagrad"])
def test_training_job_history(spark, any_tables, optimizer):
    _, x, y = examples(any_tables)
    expected = [
        (step, pos, n, cost, float(gradient[pos]), float(weights[pos]))
        for step, n, cost, gradient, weights in compute_mini_batch_history(
            x, y, optimizer
        )
        for pos in range(9)
    ]
    assert_same_rows(
        getattr(regression, f"{optimizer}_training_job")(spark, any_tables).collect(),
        expected,
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
@pytest.mark.parametrize(
    ("query", "margin", "noise"),
    [
        (regression.sgd_training_job, 1.01, 400),
        (regression.adagrad_training_job, 1.05, 1500),
    ],
)
def test_training_job_ends_near_the_best_fit(spark, scale, query, margin, noise):
    _, x, y = examples(data_dir(scale))
    weights = column(
        query(spark, data_dir(scale)).where("step = 199").orderBy("pos"), "weight"
    )
    least = plain.half_mean_squared_error(x, y, plain.fit_least_squares(x, y))
    assert (
        plain.half_mean_squared_error(x, y, np.array(weights))
        <= (margin + noise / len(y)) * least
    )


def test_noisy_line_job_recovers_the_line(spark, larger_tables):
    _, feature, y = np.array(
        sorted(preparation.generate_linear_data(spark, larger_tables).collect())
    ).T
    expected = [
        (optimizer, step, cost, *weights.tolist())
        for optimizer in ("sgd", "adagrad")
        for step, _, cost, _, weights in compute_mini_batch_history(
            np.column_stack([y * 0 + 1, feature]), y, optimizer
        )[2:]
    ]
    curves = regression.noisy_line_job(spark, larger_tables).collect()
    assert_same_rows(curves, expected)
    for row in curves:
        assert row.step < 199 or (row.intercept, row.slope) == pytest.approx(
            (3.005, 10), abs=0.05
        )


def test_train_model_minibatch(spark, any_tables):
    _, x, y = examples(any_tables)
    weights, change = np.random.RandomState(42).standard_normal(9), 0
    for step in range(1, 51):
        batch = batch_rows(len(y), 42, step)
        gradient = np.clip(x[batch] @ weights - y[batch], -1, 1) @ x[batch] / len(batch)
        change = 0.9 * change - gradient / math.sqrt(step)
        weights = weights + change
    errors = np.abs(x @ weights - y)
    cost = np.where(errors <= 1, errors**2 / 2, errors - 0.5).mean()
    expected = [(pos, weight, len(y), cost) for pos, weight in enumerate(weights)]
    assert_same_rows(
        regression.train_model_minibatch(spark, any_tables).collect(), expected
    )


def test_least_squares_fit(spark, any_tables):
    _, x, y = examples(any_tables)
    weights = plain.fit_least_squares(x, y)
    cost = plain.half_mean_squared_error(x, y, weights)
    expected = [
        (pos, weight, len(y), cost, 1 - 2 * cost / y.var())
        for pos, weight in enumerate(weights.tolist())
    ]
    assert_same_rows(
        regression.least_squares_fit(spark, any_tables).collect(), expected
    )


def test_approx_cost(spark, any_tables):
    ids, x, y = examples(any_tables)
    drawn = np.isin(
        ids, plain.sample_keys_by_hash(ids.tolist(), max(1, tenth(len(ids))), 42)
    )
    n, expected = int(drawn.sum()), []
    for model_id, weights in plain.read_valid_vectors(
        any_tables, "trial_weights", "weights", 9
    ).items():
        losses = (x @ weights - y) ** 2 / 2
        expected.append(
            (model_id, n, losses[drawn].mean(), losses[drawn].std() / math.sqrt(n))
        )
        assert abs(
            losses[drawn].mean() - losses.mean()
        ) <= 6 * losses.std() / math.sqrt(n)
    assert_same_rows(evaluation.approx_cost(spark, any_tables).collect(), expected)


def test_approx_residual_quantiles(spark, any_tables):
    _, x, y = examples(any_tables)
    models = plain.read_valid_vectors(any_tables, "trial_weights", "weights", 9)
    n = len(y)
    rows = evaluation.approx_residual_quantiles(spark, any_tables).collect()
    assert sorted(row[:3] for row in rows) == [
        (model_id, pct, n) for model_id in models for pct in (50, 90, 99)
    ]
    for model_id, pct, _, value in rows:
        ranked = np.sort(np.abs(x @ models[model_id] - y))
        low = math.floor((pct / 100 - 0.001) * n)
        high = math.ceil((pct / 100 + 0.001) * n) + 1
        assert (
            ranked[max(low, 1) - 1] - 1e-12 <= value <= ranked[min(high, n) - 1] + 1e-12
        )


def test_bootstrap_weights_agree_with_the_sandwich_estimate(spark, any_tables):
    _, x, y = examples(any_tables)
    weights = plain.fit_least_squares(x, y)
    errors = np.linalg.norm(np.linalg.pinv(x) * (x @ weights - y), axis=1)
    _, fitted, mean, spread = np.array(
        sorted(evaluation.bootstrap_weights(spark, any_tables).collect())
    ).T
    assert fitted == pytest.approx(weights)
    assert np.all(np.abs(mean - weights) <= errors)
    assert np.all((errors / 2 <= spread) & (spread <= 2 * errors))


def test_holdout_evaluation(spark, any_tables):
    ids, x, y = examples(any_tables)
    drawn = np.isin(
        ids, plain.sample_keys_by_hash(ids.tolist(), tenth(8 * len(ids)), 42)
    )
    residuals = x @ plain.full_batch_sgd(x[drawn], y[drawn]) - y
    expected = zip(ids.tolist(), (~drawn).tolist(), residuals.tolist())
    assert_same_rows(
        evaluation.holdout_evaluation(spark, any_tables).collect(), expected
    )
    assert_uniformly_distributed(ids[~drawn], ids)


def test_kmeans_init(spark, any_tables):
    points = plain.read_valid_vectors(any_tables, "points", "features", 16)
    expected = [
        (cluster, key, points[key].tolist())
        for cluster, key in enumerate(plain.sample_keys_by_hash(points, 2, 42))
    ]
    assert_same_rows(clustering.kmeans_init(spark, any_tables).collect(), expected)


def test_cluster_embeddings(spark, any_tables):
    points = plain.read_valid_vectors(any_tables, "embeddings", "embedding", 64)
    start_ids = plain.sample_keys_by_hash(points, 10, 42)
    start = {cluster: points[key] for cluster, key in enumerate(start_ids)}
    centers, sizes = plain.run_lloyd_kmeans(np.array(list(points.values())), start, 5)[
        -1
    ]
    expected = [
        (
            cluster,
            pos,
            key,
            sizes.get(cluster, 0),
            float(centers[cluster][pos]) if cluster in centers else None,
        )
        for cluster, key in enumerate(start_ids)
        for pos in range(64)
    ]
    assert_same_rows(
        clustering.cluster_embeddings(spark, any_tables).collect(), expected
    )


def test_kmeans_restarts(spark, any_tables):
    ids, points, _ = read_points_and_centers(any_tables)
    runs = []
    for run_no in range(4):
        start_ids = plain.sample_keys_by_hash(ids.tolist(), 8, 42, run_no)
        centers, _ = plain.run_lloyd_kmeans(
            points, dict(enumerate(points[np.searchsorted(ids, start_ids)])), 5
        )[-1]
        runs.append(
            (
                run_no,
                start_ids,
                len(centers),
                float(plain.assign_nearest_centers(points, centers)[1].sum()),
            )
        )
    expected = [(*run, run is min(runs, key=lambda other: other[3])) for run in runs]
    assert_same_rows(clustering.kmeans_restarts(spark, any_tables).collect(), expected)


def test_kmeans_minibatch(spark, any_tables):
    ids, points, start = read_points_and_centers(any_tables)
    centers, won = dict(start), {cluster: [] for cluster in start}
    for step in range(20):
        batch = points[
            np.isin(
                ids, plain.sample_keys_by_hash(ids.tolist(), tenth(len(ids)), 42, step)
            )
        ]
        for point, cluster in zip(
            batch, plain.assign_nearest_centers(batch, centers)[0]
        ):
            won[cluster].append(point)
        centers |= {
            cluster: np.mean(draws, axis=0) for cluster, draws in won.items() if draws
        }
    clusters, squares = plain.assign_nearest_centers(points, centers)
    expected = [
        (cluster, pos, float(center[pos]), int((clusters == cluster).sum()))
        for cluster, center in centers.items()
        for pos in range(16)
    ]
    assert_same_rows(clustering.kmeans_minibatch(spark, any_tables).collect(), expected)
    assert (
        squares.sum()
        <= 1.25
        * plain.assign_nearest_centers(
            points, start | plain.run_lloyd_kmeans(points, start, 1)[0][0]
        )[1].sum()
    )


@pytest.mark.parametrize("query", [clustering.kmeans_minibatch, samples.cluster_sample])
def test_draws_with_centers_beyond_the_size_bound(
    spark, odd_tables, monkeypatch, query
):
    expected = query(spark, odd_tables).collect()
    monkeypatch.setattr(side_tables, "MAX_MODEL_VALUES", 40)
    assert_same_rows(query(spark, odd_tables).collect(), expected)


def compute_huber_loss_and_gradient(x, y, weights):
    """The mean loss and the summed gradient."""
    residuals = x @ weights - y
    losses = np.where(abs(residuals) <= 1, residuals**2 / 2, abs(residuals) - 0.5)
    return float(losses.mean()), residuals.clip(-1, 1) @ x


def test_custom_training_job(spark, any_tables):
    _, x, y = examples(any_tables)
    weights, change, expected = np.random.RandomState(123).standard_normal(9), 0, []
    for step in range(200):
        batch = batch_rows(len(y), 123, step) if step else np.arange(len(y))
        cost, gradient = compute_huber_loss_and_gradient(x[batch], y[batch], weights)
        change = step and 0.9 * change - gradient / math.sqrt(
            len(batch) * step * len(y) / 10
        )
        weights = weights + change
        expected += [
            (step, pos, len(batch), cost, float(gradient[pos]), float(weights[pos]))
            for pos in range(9)
        ]
    assert_same_rows(
        regression.custom_training_job(spark, any_tables).collect(), expected
    )

    best = plain.fit_least_squares(x, y)
    for _ in range(100):
        best -= np.linalg.solve(x.T @ x, compute_huber_loss_and_gradient(x, y, best)[1])
    assert (
        compute_huber_loss_and_gradient(x, y, weights)[0]
        <= (1.0005 + 300 / len(y)) * compute_huber_loss_and_gradient(x, y, best)[0]
    )


def test_scaled_training_job(spark, any_tables):
    points = [
        row
        for row in plain.read(any_tables, "points")
        if plain.is_valid_vector(row["features"], 16)
    ]
    inputs = np.array(
        [[*row["features"][:15], row["arrived_at"].timestamp()] for row in points]
    )
    y = np.array([row["features"][15] for row in points])
    means = inputs.mean(axis=0)
    stds = inputs.std(axis=0)
    x, weights, change = (inputs - means) / stds, np.zeros(16), 0
    for step in range(1, 200):
        change = 0.9 * change - 0.1 * (x @ weights - y + y.mean()) @ x / len(
            y
        ) / math.sqrt(step)
        weights = weights + change
    shared = (
        len(y),
        float(y.mean() - weights / stds @ means),
        plain.half_mean_squared_error(x, y - y.mean(), weights),
    )
    expected = [
        (pos, *own, *shared)
        for pos, own in enumerate(zip(means, stds, weights, weights / stds))
    ]
    assert_same_rows(
        regression.scaled_training_job(spark, any_tables).collect(), expected
    )


@pytest.mark.parametrize("scale", [None, "sf0.001", "sf0.1"])
def test_sparse_model_job_meets_the_conditions_of_an_optimum(spark, odd_tables, scale):
    folder = data_dir(scale) if scale else odd_tables
    rows = [
        [1, *(row["features"] or []), row["target"]]
        for row in plain.read(folder, "wide_examples")
    ]
    values = np.array([row for row in rows if plain.is_valid_vector(row, 258)])
    held_out, (x, y) = values[::5], np.hsplit(
        np.delete(values, np.s_[::5], axis=0), [257]
    )
    largest = np.abs((x - x.mean(axis=0)).T @ (y - y.mean()) / len(y)).max()
    levels = (
        regression.sparse_model_job(spark, folder)
        .toPandas()
        .sort_values("pos")
        .groupby("level")
    )
    for level, own in levels:
        weights = own.weight.to_numpy()
        penalty = largest / 2**level
        gradient = (x @ weights - y[:, 0]) @ x / len(y)
        wanted = np.where(
            weights != 0, -penalty * np.sign(weights), gradient.clip(-penalty, penalty)
        )
        assert (
            np.abs(gradient - [0, *wanted[1:]]).max() <= penalty / 100
            and (weights == 0).any()
        )
        cost = plain.half_mean_squared_error(held_out[:, :-1], held_out[:, -1], weights)
        assert (own.penalty.iloc[0], own.holdout_cost.iloc[0]) == pytest.approx(
            (penalty, cost)
        )
    assert levels.is_best.all().to_dict() == {
        n: n == levels.holdout_cost.min().idxmin() for n in range(1, 7)
    }


def test_train_block_loss(spark, any_tables):
    def shares(scores):
        return np.exp(scores - scores.max()) / np.exp(scores - scores.max()).sum()

    blocks = []
    for block in plain.read(any_tables, "example_blocks"):
        if block["targets"] and len(block["targets"]) == len(block["features"] or []):
            entries = zip(block["targets"], block["features"])
            _, x, y = plain.build_design_matrix(
                [{"example_id": 0, "target": y, "features": x} for y, x in entries]
            )
            blocks += [(x[:, 1:], shares(y))] if len(y) >= 2 else []
    weights, change = np.zeros(8), 0
    for step in range(1, 51):
        change = 0.9 * change - np.mean(
            [(shares(x @ weights) - p) @ x for x, p in blocks], axis=0
        ) / math.sqrt(step)
        weights = weights + change
    cost = float(np.mean([-p @ np.log(shares(x @ weights)) for x, p in blocks]))
    expected = [(pos, weight, len(blocks), cost) for pos, weight in enumerate(weights)]
    assert_same_rows(regression.train_block_loss(spark, any_tables).collect(), expected)


def test_reduce_any_type_equals_updating_one_by_one(spark, any_tables):
    _, x, y = examples(any_tables)
    path = [np.zeros(9)]
    for step, (features, target) in enumerate(zip(x, y), 1):
        path.append(
            path[-1] - 0.1 * (features @ path[-1] - target) * features / math.sqrt(step)
        )
    expected = [
        (pos, path[-1][pos], np.mean(path[1:], axis=0)[pos], len(y)) for pos in range(9)
    ]
    assert_same_rows(regression.reduce_any_type(spark, any_tables).collect(), expected)


def test_gradient_check(spark, any_tables):
    (_, x, y), expected = examples(any_tables), []
    for model_id, weights in plain.read_valid_vectors(
        any_tables, "trial_weights", "weights", 9
    ).items():
        slopes = [
            (
                compute_huber_loss_and_gradient(x, y, weights + h)[0]
                - compute_huber_loss_and_gradient(x, y, weights - h)[0]
            )
            / 0.002
            for h in np.eye(9) / 1000
        ]
        for name, sums in {
            "clipped": compute_huber_loss_and_gradient(x, y, weights)[1],
            "plain": (x @ weights - y) @ x,
        }.items():
            for pos, (gradient, slope) in enumerate(
                zip((sums / len(y)).tolist(), slopes)
            ):
                agrees = abs(gradient - slope) <= 0.0001 * max(1, abs(slope))
                expected.append((model_id, name, pos, gradient, slope, agrees))
    assert {row[1] for row in expected if not row[-1]} == {"plain"}
    assert_same_rows(evaluation.gradient_check(spark, any_tables).collect(), expected)


@pytest.mark.parametrize("scale", [None, "sf0.001"])
def test_influential_examples(spark, odd_tables, scale):
    folder = data_dir(scale) if scale else odd_tables
    ids, x, y = examples(folder)
    sources = {
        row["example_id"]: row["source_id"] for row in plain.read(folder, "examples")
    }
    expected = [
        (int(ids[row]), sources[ids[row]], *figures)
        for row, figures in plain.find_influential_rows(x, y).items()
    ]
    assert expected
    assert_same_rows(evaluation.influential_examples(spark, folder).collect(), expected)


def test_cluster_tree_job(spark, any_tables):
    def nodes(node, points):
        others = points[(points != points[0]).any(axis=1)]
        is_leaf = node >= 16 or not len(others)
        mean = points.mean(axis=0)
        yield from (
            (node, pos, mean[pos], len(points), np.sum((points - mean) ** 2), is_leaf)
            for pos in range(16)
        )
        if not is_leaf:
            centers, _ = plain.run_lloyd_kmeans(
                points, {2 * node: points[0], 2 * node + 1: others[0]}, 4
            )[-1]
            for child in centers:
                yield from nodes(
                    child,
                    points[plain.assign_nearest_centers(points, centers)[0] == child],
                )

    _, points, _ = read_points_and_centers(any_tables)
    assert_same_rows(
        clustering.cluster_tree_job(spark, any_tables).collect(), nodes(1, points)
    )
