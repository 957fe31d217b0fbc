from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import count, expr

from fitloom.errors import DivergedError, InvalidInputError
from fitloom.jobs.clustering import (
    cluster_and_export,
    cluster_table,
    cluster_tree_job,
    kmeans_file_job,
    resumable_kmeans,
)
from fitloom.jobs.outputs import read_output
from fitloom.jobs.predictions import PredictionTable
from fitloom.jobs.training import (
    Schedule,
    compare_optimizers,
    resumable_training,
    scaled_training_job,
    sparse_model_job,
    training_job,
)
from fitloom.jobs.validation import validate_examples
from fitloom.operators.descent import Adagrad, Sgd, zero_start
from fitloom.operators.minibatch import MiniBatches
from fitloom.operators.rows import explode_vectors
from fitloom.operators.training import train_model
from fitloom.plans import clustering_sql, evaluation_sql
from fitloom.plans.tables import (
    SCHEMAS,
    load,
    start_centers,
    load_training_examples,
    load_trial_models,
    load_valid_points,
)
from fitloom.sources import keyed
from fitloom.sources.small_tables import create_small_dataframe
from tests import brute_force as plain
from tests.support import assert_matches_sql, assert_same_rows, column, measured_work


def corrupt_version(table_path: str, version: int) -> None:
    """Simulate a partial write of a table version by removing its _SUCCESS marker and writing a truncated file."""
    (version_dir,) = Path(table_path).glob(f"v{version:08d}-*")
    (version_dir / "_SUCCESS").unlink()
    (version_dir / "part-00000.parquet").write_bytes(b"PAR1")


def test_validation_quarantines_invalid_rows_without_data_loss(
    spark, odd_tables, output
):
    examples = load(spark, odd_tables, "examples")
    validate_examples(examples, 8, output)
    valid_df = read_output(spark, output, "examples")
    quarantine_df = read_output(spark, output, "quarantine")
    assert_same_rows(
        valid_df.union(quarantine_df.drop("verdict")).collect(), examples.collect()
    )
    assert (
        sorted(column(valid_df, "example_id"))
        == plain.build_design_matrix(plain.read(odd_tables, "examples"))[0].tolist()
    )
    expected_reasons = {
        "no_features",
        "wrong_width",
        "bad_feature",
        "no_target",
        "bad_target",
    }
    assert set(column(quarantine_df, "verdict")) == expected_reasons
    assert set(
        column(validate_examples(valid_df, 8, output, strict=True), "verdict")
    ) == {"ok"}


def test_strict_validation_failure_writes_only_quarantine(spark, odd_tables, output):
    with pytest.raises(InvalidInputError, match="is unusable"):
        validate_examples(load(spark, odd_tables, "examples"), 8, output, strict=True)
    assert [path.name for path in Path(output).iterdir()] == ["quarantine"]


def test_training_job_writes_report_history_and_model(spark, odd_tables, output):
    schedule = Schedule(steps=7, block_size=3, batch_fraction=0.5, momentum=0.5, seed=1)
    history = training_job(
        load(spark, odd_tables, "examples"),
        8,
        output,
        "adagrad_standard",
        0.2,
        schedule,
    )
    assert read_output(spark, output, "input_report").collect() == [(77, 63, 14)]
    assert_same_rows(read_output(spark, output, "history").collect(), history.collect())
    assert column(history, "batch_rows") == [63] + [33] * 7

    _, x, y = plain.build_design_matrix(plain.read(odd_tables, "examples"))
    weights = column(history, "weights")[-1]
    expected = [(weights, 63, plain.half_mean_squared_error(x, y, np.array(weights)))]
    assert_same_rows(read_output(spark, output, "model").collect(), expected)


def test_seeded_adagrad_initializes_accumulator_with_next_seed(
    spark, odd_tables, output
):
    examples = load(spark, odd_tables, "examples")
    schedule = Schedule(steps=1, batch_fraction=1.0, seed=2)
    history = training_job(
        examples,
        8,
        output,
        "adagrad_seeded",
        1.0,
        schedule,
        initializer=lambda width, seed: seed + np.arange(width),
    )
    _, x, y = plain.build_design_matrix(plain.read(odd_tables, "examples"))
    initial_weights = 2 + np.arange(9)
    assert column(history, "delta")[1] == pytest.approx(
        -(x @ initial_weights - y) @ x / len(y) / (2**0.5 * (initial_weights + 1))
    )


def test_scaled_model_is_saved_in_original_units(spark, odd_tables, output):
    scaled_training_job(
        load(spark, odd_tables, "examples"), 8, Sgd(0.1, 0.9), 30, output
    )
    model = read_output(spark, output, "model").first()
    _, x, y = plain.build_design_matrix(plain.read(odd_tables, "examples"))
    assert model.cost == pytest.approx(
        plain.half_mean_squared_error(x, y, np.array(model.weights))
    )


def test_best_sparse_model_is_saved_with_its_penalty(spark, odd_tables, output):
    regularization_path = sparse_model_job(
        load(spark, odd_tables, "examples"), 8, "example_id", output, n_levels=3
    ).collect()
    best = min(regularization_path, key=lambda row: row.holdout_cost)
    assert read_output(spark, output, "model").collect() == [
        (best.weights, best.penalty, best.holdout_cost)
    ]


def test_diverging_job_does_not_write_model(spark, odd_tables, output):
    with pytest.raises(DivergedError):
        training_job(load(spark, odd_tables, "examples"), 8, output, rate=1e9)
    assert not Path(output, "model").exists()


def test_compare_optimizers_writes_final_coefficients(spark, odd_tables, output):
    series_dfs = load(spark, odd_tables, "feature_series"), load(
        spark, odd_tables, "target_series"
    )
    curves = compare_optimizers(
        *series_dfs, {"slow": Sgd(0.01), "fast": Sgd(1.0)}, 5, output
    )
    assert read_output(spark, output, "input_report").collect() == [(40, 35, 5)]
    assert_same_rows(read_output(spark, output, "curves").collect(), curves.collect())
    final_coefficients = curves.filter("step = 5").drop("step", "cost")
    assert_same_rows(
        read_output(spark, output, "coefficients").drop("cost").collect(),
        final_coefficients.collect(),
    )


def test_training_resumes_after_partial_checkpoint_write(spark, odd_tables, output):
    batches = MiniBatches.of(
        load_training_examples(spark, odd_tables), "example_id", 3, 0.25
    )
    optimizer = Adagrad(1.0, 0.9)
    expected = (
        train_model(batches, 9, optimizer, 9, initializer=zero_start)
        .history_table(spark)
        .collect()
    )

    def fail_if_called(width, seed):
        raise AssertionError("a resumed run must start from its history")

    resumable_training(batches, 9, optimizer, 5, output)
    corrupt_version(f"{output}/steps", 5)
    with measured_work(spark) as metrics:
        resumable_training(batches, 9, optimizer, 6, output, initializer=fail_if_called)
    assert metrics["read"] < 2 * 77
    assert_same_rows(
        resumable_training(
            batches, 9, optimizer, 9, output, initializer=fail_if_called
        ).collect(),
        expected,
    )
    assert_same_rows(
        resumable_training(
            batches, 9, optimizer, 3, output, initializer=fail_if_called
        ).collect(),
        expected[:4],
    )


def test_completed_steps_are_checkpointed_before_crash(spark, odd_tables, output):
    def failing_optimizer(state, batch_stats):
        if state.step == 3:
            raise OSError("the application is lost")
        return Sgd()(state, batch_stats)

    with pytest.raises(OSError, match="lost"):
        resumable_training(
            load_training_examples(spark, odd_tables), 9, failing_optimizer, 9, output
        )
    assert column(read_output(spark, output, "steps"), "step") == [3]


def test_kmeans_resumes_after_partial_checkpoint_write(spark, odd_tables, output):
    points = load_valid_points(spark, odd_tables)
    with pytest.raises(ValueError, match="needs a start"):
        resumable_kmeans(points, 16, None, 5, output)
    resumable_kmeans(points, 16, start_centers(spark, odd_tables), 2, output)
    corrupt_version(f"{output}/rounds", 2)
    trace = explode_vectors(
        resumable_kmeans(points, 16, None, 5, output), coordinate="center"
    )
    assert_matches_sql(trace, odd_tables, clustering_sql.CENTERS_BY_ROUND)


def test_export_partitions_by_cluster_and_replaces_previous_version(
    spark, odd_tables, output
):
    points = load_valid_points(spark, odd_tables)
    initial_centers = start_centers(spark, odd_tables)
    cluster_and_export(points, initial_centers.first(1), 1, output)
    exported = cluster_and_export(points, initial_centers, 5, output)
    assert_same_rows(
        read_output(spark, output, "points").drop("cluster_id", "distance").collect(),
        points.collect(),
    )
    cluster_ids = set(column(read_output(spark, output, "centers"), "cluster_id"))
    assert set(column(exported, "cluster_id")) == cluster_ids
    partition_dirs = {
        path.name for path in Path(output).glob("points/v00000001-*/cluster_id=*")
    }
    assert partition_dirs == {f"cluster_id={cluster_id}" for cluster_id in cluster_ids}
    current_version_dir = Path(
        output, "points", Path(output, "points", "_CURRENT").read_text()
    )
    assert sorted(pq.read_table(current_version_dir)["point_id"].to_pylist()) == sorted(
        column(points, "point_id")
    )


def test_cluster_tree_job_writes_every_valid_point_with_its_leaf(
    spark, odd_tables, output
):
    tree = cluster_tree_job(
        load(spark, odd_tables, "points"), "point_id", 16, output, depth=2, n_rounds=2
    )
    assert_same_rows(read_output(spark, output, "tree").collect(), tree.collect())
    leaf_stats = (
        read_output(spark, output, "points")
        .groupBy("node_id")
        .agg(expr("avg(features[0])"), count("*"))
    )
    assert_same_rows(
        leaf_stats.collect(),
        tree.filter("is_leaf").selectExpr("node_id", "center[0]", "n_points").collect(),
    )
    assert read_output(spark, output, "input_report").collect() == [(65, 55, 10)]


def test_cluster_table_reports_rejected_row_count(spark, odd_tables, output):
    centers = cluster_table(
        load(spark, odd_tables, "points"), "point_id", 16, output, k=3
    )
    assert read_output(spark, output, "input_report").collect() == [(65, 55, 10)]
    assert sum(column(centers, "n_points")) == 55


def test_kmeans_file_job(spark, tmp_path, output):
    input_dir = tmp_path / "points"
    input_dir.mkdir()
    (input_dir / "points-1.csv").write_text("x,y\n0,0\n0, 2\n2.0,0\n")
    (input_dir / "points-2.csv").write_text("1,2,3\n10,10\n10 ,12\n1.2e1,10,\n")
    points = {1: [0, 0], 2: [0, 2], 3: [2, 0], 5: [10, 10], 6: [10, 12], 7: [12, 10]}
    initial_centers = {
        cluster_id: np.array(points[key])
        for cluster_id, key in enumerate(plain.sample_keys_by_hash(points, 2, 7))
    }
    trace = [
        (initial_centers, dict.fromkeys(initial_centers)),
        *plain.run_lloyd_kmeans(np.array(list(points.values())), initial_centers, 3),
    ]
    expected = [
        (round_no, cluster_id, center.tolist(), sizes[cluster_id])
        for round_no, (centers, sizes) in enumerate(trace)
        for cluster_id, center in centers.items()
    ]

    assert_same_rows(
        kmeans_file_job(
            spark, str(input_dir), output, k=2, n_rounds=3, seed=7
        ).collect(),
        expected,
    )
    assert_same_rows(read_output(spark, output, "trace").collect(), expected)
    quarantine_df = read_output(spark, output, "quarantine").select(
        "file_id", "line_no", "line_text", "reason"
    )
    assert sorted(quarantine_df.collect()) == [
        (1, 1, "x,y", "unparsed"),
        (2, 1, "1,2,3", "wrong_width"),
    ]
    with pytest.raises(InvalidInputError, match="'x,y'"):
        kmeans_file_job(spark, str(input_dir), output, strict=True)


def test_kmeans_file_job_with_no_valid_points(spark, tmp_path, output):
    (tmp_path / "notes.txt").write_text("nothing yet\n")
    assert kmeans_file_job(spark, str(tmp_path / "notes.txt"), output).collect() == []
    assert read_output(spark, output, "quarantine").count() == 1


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0)])
def test_prediction_merges_are_order_independent_and_idempotent(
    spark, odd_tables, output, order
):
    table = PredictionTable(output, load_trial_models(spark, odd_tables), 8)
    feed = load(spark, odd_tables, "example_feed")
    table.load(load(spark, odd_tables, "examples"))
    assert set(column(table.read(), "message_id")) == {None}
    for batch_id in order:
        assert table.merge(feed.filter(expr("message_id div 11") == batch_id))
    assert_matches_sql(table.read(), odd_tables, evaluation_sql.CURRENT_PREDICTIONS)

    files_before = set(Path(output).rglob("*"))
    assert not table.merge(feed)
    assert set(Path(output).rglob("*")) == files_before


@pytest.fixture
def predictions_in_30_buckets(spark, odd_tables, output, monkeypatch):
    monkeypatch.setattr(keyed, "ROWS_PER_BUCKET", 200)
    table = PredictionTable(output, load_trial_models(spark, odd_tables), 8)
    table.load(
        spark.range(3000).selectExpr(
            "id AS example_id", "array_repeat(0D, 8) AS features"
        )
    )
    return table


def create_corrections_df(spark, batch_id, keys):
    messages = [
        (3000 * batch_id + key, key, None, None, None, False, None, [1.0] * 8)
        for key in keys
    ]
    return create_small_dataframe(spark, messages, SCHEMAS["example_feed"])


def test_small_merge_reads_one_bucket_and_writes_only_changed_rows(
    spark, predictions_in_30_buckets
):
    for batch_id in range(3):
        with measured_work(spark) as metrics:
            assert predictions_in_30_buckets.merge(
                create_corrections_df(spark, batch_id, [7 * batch_id])
            )
        assert metrics["written"] == 4 and metrics["read"] < 400


def test_merge_across_all_buckets_does_not_scan_initial_load(
    spark, predictions_in_30_buckets
):
    with measured_work(spark) as metrics:
        assert predictions_in_30_buckets.merge(
            create_corrections_df(spark, 0, range(0, 3000, 50))
        )
    # The table has 6,000 rows, but the merge reads only the batch's 60 messages and 180 new rows.
    assert metrics["read"] < 600


def test_merges_with_more_keys_than_buckets_have_low_write_amplification(
    spark, predictions_in_30_buckets
):
    with measured_work(spark) as metrics:
        for batch_id in range(20):
            assert predictions_in_30_buckets.merge(
                create_corrections_df(spark, batch_id, range(batch_id, 3000, 50))
            )
    # Each message produces three rows: a prediction for each of the two models and a version row.
    assert metrics["written"] < 5 * 3 * 1200
    assert predictions_in_30_buckets.read().agg(
        count("*"), count("message_id")
    ).collect() == [(6000, 2400)]
