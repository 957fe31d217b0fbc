"""Test every streaming job against a brute-force reference, including restarts and micro-batch replay."""

import math
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from fitloom.jobs.outputs import read_output
from fitloom.operators import side_tables
from fitloom.operators.centers import InMemoryCenters, StoredCenters
from fitloom.operators.descent import Adagrad, Sgd
from fitloom.plans.tables import SCHEMAS, load, start_centers, load_trial_models
from fitloom.sources import keyed
from fitloom.sources.point_files import stream_point_files
from fitloom.sources.small_tables import create_arrow_table, create_small_dataframe
from fitloom.streaming import clustering, regression, sampling, scoring
from tests import brute_force as plain
from tests.handmade import (
    EDGE_CASE_PROBLEMS,
    at,
    make_edge_case_problem,
    make_random_problem,
)
from tests.support import assert_same_rows, column, measured_work


@pytest.fixture
def replay(spark, tmp_path, output):
    """Write input batches, restarting the job for each. Delete the second batch's commit to simulate a crash."""

    def run(table, batches, job, after_each=lambda: None):
        landing_dir = tmp_path / "landing"
        landing_dir.mkdir()
        for batch_id, batch in enumerate(batches):
            pq.write_table(
                create_arrow_table([row.values() for row in batch], SCHEMAS[table]),
                landing_dir / f"{batch_id}.parquet",
            )
            job(
                spark.readStream.schema(SCHEMAS[table]).parquet(str(landing_dir))
            ).awaitTermination()
            after_each()
            if batch_id == 1:
                delete_checkpoint_commit(output, 1)

    return run


@pytest.fixture
def running(spark, tmp_path):
    """Yield a function that starts a long-running query and returns a callable to send it one micro-batch."""
    landing_dir = tmp_path / "landing"
    schema = SCHEMAS["example_feed"]
    queries = []

    def send_batch(rows):
        pq.write_table(
            create_arrow_table([row.values() for row in rows], schema),
            tmp_path / "next.parquet",
        )
        (tmp_path / "next.parquet").rename(
            landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet"
        )
        queries[-1].processAllAvailable()

    def start_query(job):
        landing_dir.mkdir()
        queries.append(
            job(
                spark.readStream.schema(schema).parquet(str(landing_dir)),
                "20 milliseconds",
            )
        )
        return send_batch

    yield start_query
    for query in queries:
        query.stop()


@pytest.fixture(scope="module")
def feed(odd_tables):
    return plain.read(odd_tables, "example_feed")


@pytest.fixture(scope="module")
def points(odd_tables):
    return sorted(plain.read(odd_tables, "points"), key=lambda row: row["arrived_at"])


def delete_checkpoint_commit(output_dir, batch_id):
    for name in (f"{batch_id}", f".{batch_id}.crc"):
        Path(output_dir, "checkpoint", "commits", name).unlink()


def split_into_unordered_batches(rows):
    """Split rows into three out-of-order batches, with duplicates of a message in different batches."""
    return [rows[2::3], rows[::3], rows[1::3]]


def get_valid_messages(messages, labelled=True):
    return [
        row
        for row in {row["message_id"]: row for row in messages}.values()
        if not row["withdrawn"] and plain.is_valid_vector(row["features"], 8)
        if not labelled or plain.is_valid_vector([row["target"]], 1)
    ]


@pytest.mark.parametrize("max_constant_values", [0, 100])
def test_score_feed(
    spark, odd_tables, feed, replay, output, monkeypatch, max_constant_values
):
    monkeypatch.setattr(side_tables, "MAX_CONSTANT_VALUES", max_constant_values)
    models = load_trial_models(spark, odd_tables)
    replay(
        "example_feed",
        split_into_unordered_batches(feed),
        lambda stream: scoring.score_feed(stream, models, 8, output),
    )
    expected = []
    for model_id, weights in plain.read_valid_vectors(
        odd_tables, "trial_weights", "weights", 9
    ).items():
        for row in get_valid_messages(feed, labelled=False):
            prediction = float(weights @ [1, *row["features"]])
            residual = None if row["target"] is None else prediction - row["target"]
            expected.append(
                (model_id, row["message_id"], row["example_id"], prediction, residual)
            )
    assert_same_rows(scoring.read_predictions(spark, output).collect(), expected)


def test_monitor_daily_cost(spark, odd_tables, feed, replay, output):
    models = load_trial_models(spark, odd_tables)
    original_conf = spark.conf.getAll
    replay(
        "example_feed",
        split_into_unordered_batches(feed),
        lambda stream: scoring.monitor_daily_cost(stream, models, 8, output),
    )
    residuals = defaultdict(list)
    for model_id, weights in plain.read_valid_vectors(
        odd_tables, "trial_weights", "weights", 9
    ).items():
        for row in get_valid_messages(feed):
            if row["recorded_at"]:
                residuals[model_id, row["recorded_at"].date()].append(
                    weights @ [1, *row["features"]] - row["target"]
                )
    expected = [
        (*key, len(r), np.mean(np.square(r)) / 2, np.mean(r))
        for key, r in residuals.items()
    ]
    assert_same_rows(read_output(spark, output, "daily_cost").collect(), expected)
    assert (
        "RocksDBStateStoreProvider"
        in Path(output, "checkpoint", "offsets", "0").read_text()
    )
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("n", [5, 100])
def test_maintain_sample(spark, feed, replay, output, n):
    batches = split_into_unordered_batches(feed)
    samples = []
    replay(
        "example_feed",
        batches,
        lambda stream: sampling.maintain_sample(
            stream, "message_id", n, output, seed=3
        ),
        after_each=lambda: samples.append(
            sorted(column(read_output(spark, output, "sample"), "message_id"))
        ),
    )
    cumulative_ids = [
        {row["message_id"] for batch in batches[:end] for row in batch}
        for end in (1, 2, 3)
    ]
    assert samples == [
        sorted(plain.sample_keys_by_hash(keys, n, 3)) for keys in cumulative_ids
    ]


def test_train_daily(spark, feed, replay, output):
    replay(
        "example_feed",
        [[], *split_into_unordered_batches(feed)],
        lambda stream: regression.train_daily(stream, 8, Sgd(1.0, 0.9), output),
    )
    weights, velocity, expected = np.zeros(9), 0, []
    for step, day in enumerate(
        sorted({row["arrived_at"].date() for row in get_valid_messages(feed)}), 1
    ):
        _, x, y = plain.build_design_matrix(
            [row for row in get_valid_messages(feed) if row["arrived_at"].date() == day]
        )
        velocity = 0.9 * velocity - (x @ weights - y) @ x / len(y) / math.sqrt(step)
        expected.append(
            (
                day,
                len(y),
                plain.half_mean_squared_error(x, y, weights),
                (weights + velocity).tolist(),
            )
        )
        weights = weights + velocity
    assert_same_rows(regression.read_daily_history(spark, output).collect(), expected)


def make_messages(x, y, arrival_days):
    """Build one feed message per example with the corresponding arrival day."""
    return [
        dict(enumerate((n, n, None, None, at(day), False, target, features)))
        for n, (features, target, day) in enumerate(zip(x[:, 1:], y, arrival_days))
    ]


def test_train_daily_with_long_history_wide_features_and_late_data(
    spark, replay, output
):
    (x, y), days = make_random_problem(264, 257), [*range(260), 100, 259, 260, 261]
    messages = make_messages(x, y, days)
    optimizer = Adagrad(0.1, 0.5)
    batches = [messages[:200], messages[200:260], messages[260:262], messages[262:]]
    replay(
        "example_feed",
        batches,
        lambda stream: regression.train_daily(stream, 256, optimizer, output),
    )
    weights = np.zeros(257)
    velocity = 0
    sum_squares = 2
    expected = []
    for day in range(262):
        day_mask = np.equal(days, day)
        scaled_grad = (
            0.1
            * (x[day_mask] @ weights - y[day_mask])
            @ x[day_mask]
            / day_mask.sum()
            / np.sqrt(sum_squares)
        )
        cost = plain.half_mean_squared_error(x[day_mask], y[day_mask], weights)
        velocity = velocity / 2 - scaled_grad
        sum_squares = sum_squares + scaled_grad**2
        weights = weights + velocity
        expected.append((at(day).date(), int(day_mask.sum()), cost, weights.tolist()))
    assert_same_rows(regression.read_daily_history(spark, output).collect(), expected)
    assert (
        read_output(spark, output, "newest_days").count()
        == read_output(spark, output, "days").count()
        == 2
    )


def compute_expected_fit_rows(initial_rows, messages):
    latest_by_id = {row["example_id"]: row for row in initial_rows}
    for row in sorted(
        messages, key=lambda row: (row["recorded_at"] or at(-99_999), row["message_id"])
    ):
        latest_by_id[row["example_id"]] = row
    _, x, y = plain.build_design_matrix(
        [row for row in latest_by_id.values() if not row.get("withdrawn")]
    )
    return [
        (
            plain.fit_least_squares(x, y).tolist(),
            len(y),
            plain.half_mean_squared_error(x, y, plain.fit_least_squares(x, y)),
        )
    ]


def read_published_fit(spark, output_dir):
    return (
        read_output(spark, output_dir, "fit")
        .select("weights", "n_examples", "cost")
        .collect()
    )


def test_least_squares_fit_is_updated_after_every_batch(
    spark, odd_tables, feed, replay, output
):
    examples_df = load(spark, odd_tables, "examples")
    batches = [*split_into_unordered_batches(feed), feed]
    fits = []
    replay(
        "example_feed",
        batches,
        lambda stream: regression.maintain_least_squares_fit(
            examples_df, stream, 8, output
        ),
        after_each=lambda: fits.append(read_published_fit(spark, output)),
    )
    for end, fit in enumerate(fits, 1):
        assert_same_rows(
            fit,
            compute_expected_fit_rows(
                plain.read(odd_tables, "examples"), sum(batches[:end], [])
            ),
        )


@pytest.mark.parametrize("gross", [1e12, 1e200])
def test_withdrawn_outlier_does_not_affect_fit(
    spark, odd_tables, feed, replay, output, gross
):
    initial_rows = [
        row
        for row in plain.read(odd_tables, "examples")
        if len(plain.build_design_matrix([row])[0])
    ][:4]
    examples_df = create_small_dataframe(
        spark, [row.values() for row in initial_rows], SCHEMAS["examples"]
    )
    outlier = feed[0] | {
        "message_id": 1,
        "example_id": 77_777,
        "target": gross,
        "features": [gross] * 8,
    }
    batches = [[outlier], [outlier | {"message_id": 2, "withdrawn": True}], [outlier]]
    replay(
        "example_feed",
        batches,
        lambda stream: regression.maintain_least_squares_fit(
            examples_df, stream, 8, output
        ),
    )
    assert_same_rows(
        read_published_fit(spark, output), compute_expected_fit_rows(initial_rows, [])
    )


@pytest.mark.parametrize("name", EDGE_CASE_PROBLEMS)
def test_least_squares_fit_with_edge_case_features_after_withdrawals(
    spark, replay, output, name
):
    x, y = make_edge_case_problem(name)
    initial_rows = [
        (-n, None, None, target + 50, features[1:])
        for n, (features, target) in enumerate(zip(x, y), 1)
    ]
    examples_df = create_small_dataframe(spark, initial_rows, SCHEMAS["examples"])
    withdrawals = [
        dict(enumerate((key, key, None, None, at(0), True, None, None)))
        for key, *_ in initial_rows
    ]
    batches = [make_messages(x, y, [0] * len(y)) + withdrawals]
    replay(
        "example_feed",
        batches,
        lambda stream: regression.maintain_least_squares_fit(
            examples_df, stream, 4, output
        ),
    )
    (fit,) = read_published_fit(spark, output)
    assert fit.weights == pytest.approx(
        plain.fit_least_squares(x, y), rel=1e-6, abs=1e-9
    )
    assert fit.cost == pytest.approx(
        plain.half_mean_squared_error(x, y, plain.fit_least_squares(x, y))
    )


def test_scattered_upserts_have_bounded_write_amplification_and_storage(
    spark, running, output, monkeypatch
):
    monkeypatch.setattr(keyed, "ROWS_PER_BUCKET", 100)
    x, y = make_random_problem(3000, 3)
    initial_rows = [
        (n, None, None, y[n] + 9 * (n % 50 < 20), x[n, 1:]) for n in range(3000)
    ]
    examples_df = create_small_dataframe(spark, initial_rows, SCHEMAS["examples"])
    messages = make_messages(x, y, [0] * 3000)
    send_batch = running(
        lambda stream, interval: regression.maintain_least_squares_fit(
            examples_df, stream, 2, output, interval
        )
    )
    with measured_work(spark) as metrics:
        send_batch(messages[:1])
    assert metrics["written"] == 2 and metrics["read"] < 200
    with measured_work(spark) as metrics:
        for offset in range(20):
            send_batch(messages[offset::50])
    assert metrics["written"] < 4 * 1200
    assert read_published_fit(spark, output)[0].weights == pytest.approx(
        plain.fit_least_squares(x, y)
    )
    assert [
        len(list(Path(output, name).glob("v*")))
        for name in ("fit", "moments", "current/manifest")
    ] == [10] * 3


def test_scratch_tables_are_deleted_after_each_micro_batch(
    spark, running, output, scratch_folders
):
    send_batch = running(
        lambda stream, interval: regression.train_daily(
            stream, 2, Sgd(), output, interval
        )
    )
    # The fourth and last messages arrive late and reopen a closed day.
    days = [0, 1, 2, 0, *(3 + i // 9 for i in range(45)), 1]
    for message in make_messages(*make_random_problem(50, 3), days):
        send_batch([message])
        assert not scratch_folders()
    history_df = regression.read_daily_history(spark, output)
    assert history_df.agg(count("*"), F.sum("batch_rows")).collect() == [(8, 50)]


@pytest.mark.parametrize("max_model_values", [40, 1000])
def test_monitor_drift(
    spark, odd_tables, points, replay, output, monkeypatch, max_model_values
):
    monkeypatch.setattr(side_tables, "MAX_MODEL_VALUES", max_model_values)
    initial_centers = start_centers(spark, odd_tables)
    centers = plain.read_valid_vectors(odd_tables, "start_centers", "center", 16)
    replay(
        "points",
        split_into_unordered_batches(points),
        lambda stream: clustering.monitor_drift(stream, initial_centers, output),
    )
    distances = defaultdict(list)
    for row in points:
        if row["recorded_at"] and plain.is_valid_vector(row["features"], 16):
            (cluster,), (squared_distance,) = plain.assign_nearest_centers(
                np.array([row["features"]]), centers
            )
            distances[row["recorded_at"].date(), int(cluster)].append(
                math.sqrt(squared_distance)
            )
    expected = [
        (*key, len(values), np.mean(values), max(values))
        for key, values in distances.items()
    ]
    assert_same_rows(read_output(spark, output, "drift").collect(), expected)


@pytest.mark.parametrize(
    ("cuts", "max_model_values"), [([], 1000), ([0, 5, 9, 9, 50], 1000), ([5, 30], 40)]
)
def test_daily_centers_are_independent_of_batch_boundaries(
    spark, odd_tables, points, replay, output, monkeypatch, cuts, max_model_values
):
    monkeypatch.setattr(side_tables, "MAX_MODEL_VALUES", max_model_values)
    initial_centers, centers = start_centers(
        spark, odd_tables
    ), plain.read_valid_vectors(odd_tables, "start_centers", "center", 16)
    batches = [points[start:end] for start, end in zip([0, *cuts], [*cuts, None])]
    replay(
        "points",
        batches,
        lambda stream: clustering.update_centers_daily(stream, initial_centers, output),
    )

    vectors_by_day = defaultdict(list)
    vectors_by_cluster = defaultdict(list)
    expected = []
    for row in points:
        if plain.is_valid_vector(row["features"], 16):
            vectors_by_day[row["arrived_at"].date()].append(row["features"])
    for day, vectors in vectors_by_day.items():
        for vector, cluster in zip(
            vectors,
            plain.assign_nearest_centers(np.array(vectors), centers)[0].tolist(),
        ):
            vectors_by_cluster[cluster].append(vector)
        centers |= {
            cluster: np.mean(vectors, axis=0)
            for cluster, vectors in vectors_by_cluster.items()
        }
        expected += [
            (day, cluster, center.tolist(), len(vectors_by_cluster.get(cluster, [])))
            for cluster, center in centers.items()
        ]
    assert_same_rows(clustering.read_daily_centers(spark, output).collect(), expected)


def test_daily_centers_with_many_wide_centers_and_multi_day_batch(
    spark, replay, output
):
    initial_centers = InMemoryCenters.of(
        enumerate(np.random.default_rng(0).normal(size=(1000, 256))), 256
    )
    points = [
        dict(
            enumerate(
                (day, None, None, at(day), initial_centers.coordinates[day] + 0.01)
            )
        )
        for day in range(20)
    ]
    replay(
        "points",
        [points],
        lambda stream: clustering.update_centers_daily(stream, initial_centers, output),
    )
    daily_counts_df = (
        clustering.read_daily_centers(spark, output)
        .groupBy("arrived_day")
        .agg(count("*"), F.sum("n_points"))
    )
    assert sorted(daily_counts_df.collect()) == [
        (at(day).date(), 1000, day + 1) for day in range(20)
    ]


def test_late_points_are_quarantined_without_failing_stream(
    spark, odd_tables, points, replay, output
):
    initial_centers = start_centers(spark, odd_tables)
    valid_points = [row for row in points if plain.is_valid_vector(row["features"], 16)]
    batches = [
        valid_points[3:40],
        valid_points[:3] + valid_points[40:50],
        valid_points[50:],
    ]
    replay(
        "points",
        batches,
        lambda stream: clustering.update_centers_daily(stream, initial_centers, output),
    )
    assert sorted(
        column(clustering.read_late_points(spark, output), "point_id")
    ) == sorted(row["point_id"] for row in valid_points[:3])
    last_day_df = clustering.read_daily_centers(spark, output).filter(
        col("arrived_day") == at(5).date()
    )
    assert sum(column(last_day_df, "n_points")) == len(valid_points) - 3


def test_late_points_raise_in_strict_mode(spark, odd_tables, points, replay, output):
    def start_strict_query(stream):
        return clustering.update_centers_daily(
            stream, start_centers(spark, odd_tables), output, strict=True
        )

    with pytest.raises(StreamingQueryException, match="arrived after"):
        replay("points", [points[30:], points[:30]], start_strict_query)


@pytest.mark.parametrize("stored", [False, True])
def test_label_point_files(spark, tmp_path, output, stored):
    landing_dir = tmp_path / "landing"
    centers = InMemoryCenters.of([(4, [0, 0]), (6, [10, 0])], 2)
    centers = StoredCenters.of(centers.table(spark, [0, 0]), 2) if stored else centers
    landing_dir.mkdir()
    for file_id, text in enumerate(["x,y\n3,4\n5,0\n", "10,1,\n10,1\n", "\n1,2,3\n"]):
        (landing_dir / f"points-{file_id}.csv").write_text(text)
        clustering.label_point_files(
            stream_point_files(spark, str(landing_dir)), centers, output
        ).awaitTermination()
        if file_id == 1:
            delete_checkpoint_commit(output, 1)
    expected = [(0, None, 1, None), (0, 4, 2, 5.0), (1, 6, 2, 1.0), (2, None, 2, None)]
    assert_same_rows(
        clustering.summarize_lines_by_file(spark, output).collect(), expected
    )
    quarantined_df = clustering.read_labeled_lines(spark, output).filter(
        "status = 'quarantined'"
    )
    assert sorted(column(quarantined_df, "line_text")) == ["", "1,2,3", "x,y"]


def test_byte_order_mark_quarantines_only_first_line_of_streamed_file(
    spark, tmp_path, output
):
    landing_dir = tmp_path / "landing"
    centers = InMemoryCenters.of([(0, [0])], 1)
    landing_dir.mkdir()
    assert clustering.read_labeled_lines(spark, output).collect() == []
    for names in (["é [a] 1.csv"], ["2.csv", "* 3.csv"]):
        for name, text in zip(names, ["\ufeff7\r\n7\r\n", "7\n7\n"]):
            (landing_dir / name).write_bytes(text.encode())
        clustering.label_point_files(
            stream_point_files(spark, str(landing_dir)), centers, output
        ).awaitTermination()
    expected = [
        (1, "\ufeff7"),
        (1, None),
        (2, "\ufeff7"),
        (2, None),
        (3, None),
        (3, None),
    ]
    assert_same_rows(
        clustering.read_labeled_lines(spark, output)
        .select("file_id", "line_text")
        .collect(),
        expected,
    )


def test_running_query_processes_new_files(spark, tmp_path, output):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    lines_df = stream_point_files(spark, str(landing_dir), max_files_per_batch=1)
    query = clustering.label_point_files(
        lines_df, InMemoryCenters.of([(0, [0])], 1), output, every="50 milliseconds"
    )
    try:
        for file_id in (1, 2):
            (tmp_path / "next.csv").write_text("7\n")
            (tmp_path / "next.csv").rename(landing_dir / f"{file_id}.csv")
            query.processAllAvailable()
            assert clustering.read_labeled_lines(spark, output).count() == file_id
    finally:
        query.stop()
