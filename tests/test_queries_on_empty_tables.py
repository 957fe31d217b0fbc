"""Tests for the behavior of the built-in queries on empty input tables."""

import pytest

from fitloom.errors import InvalidInputError
from fitloom.plans import (
    clustering,
    datasets,
    evaluation,
    preparation,
    regression,
    samples,
)
from tests import handmade
from tests.support import assert_same_rows

QUERIES_RAISING_ON_EMPTY = [
    datasets.reduce_rows,
    samples.sample_n,
    regression.sgd_training_job,
    regression.adagrad_training_job,
    regression.custom_training_job,
    regression.block_training_job,
    regression.line_search_job,
    regression.pooled_sources_job,
    regression.scaled_training_job,
    regression.sparse_model_job,
    regression.train_block_loss,
    regression.reduce_any_type,
    regression.noisy_line_job,
    regression.compare_optimizers,
    regression.training_history,
    regression.training_history_resume,
    regression.train_sgd,
    regression.train_adagrad,
    regression.train_adagrad_standard,
    regression.train_wide,
    regression.train_model,
    regression.train_logistic,
    regression.train_until_converged,
    regression.fit_and_score,
    evaluation.linreg_cost,
    evaluation.approx_cost,
    evaluation.gradient_check,
    evaluation.cross_validation,
    evaluation.holdout_evaluation,
]

QUERIES_RETURNING_NO_ROWS = [
    datasets.group_collect,
    datasets.group_chunks,
    datasets.vector_sum,
    datasets.sort_by,
    datasets.sort_with_ordering,
    datasets.take_first,
    datasets.head_row,
    datasets.zip_by_position,
    datasets.foreach_sink,
    preparation.generate_linear_data,
    preparation.validate_examples,
    preparation.pack_blocks,
    samples.sample_exact_fraction,
    samples.sample_with_replacement,
    samples.minibatch_blocks,
    samples.minibatch_rows,
    regression.train_per_source,
    regression.clusterwise_regression,
    regression.least_squares_fit,
    evaluation.approx_residual_quantiles,
    evaluation.bootstrap_weights,
    evaluation.influential_examples,
    evaluation.settings_sweep,
    evaluation.upsert_predictions,
    clustering.cluster_embeddings,
    clustering.cluster_tree_job,
    clustering.principal_components_job,
    clustering.kmeans_init,
    clustering.kmeans_per_source,
    clustering.cluster_label_agreement,
]

QUERIES_REQUIRING_POINTS_AND_CENTERS = [
    samples.cluster_sample,
    clustering.center_distances,
    clustering.cluster_centroids,
    clustering.kmeans_fit,
    clustering.kmeans_trace_resume,
    clustering.cluster_silhouette,
    clustering.cluster_outliers,
    clustering.cluster_exemplars,
]


def name(query):
    return query.__name__


@pytest.fixture(scope="module")
def without(tmp_path_factory):
    """Return a factory that creates a directory of edge-case tables with the given table left empty."""
    rows_by_table = handmade.make_edge_case_rows()
    return lambda table: handmade.write(
        tmp_path_factory.mktemp("without"), rows_by_table | {table: []}
    )


@pytest.mark.parametrize("query", QUERIES_RAISING_ON_EMPTY, ids=name)
def test_raises_on_empty_tables(spark, empty_tables, query):
    with pytest.raises(InvalidInputError):
        query(spark, empty_tables)


@pytest.mark.parametrize("query", QUERIES_RETURNING_NO_ROWS, ids=name)
def test_returns_no_rows_on_empty_tables(spark, empty_tables, query):
    assert query(spark, empty_tables).collect() == []


@pytest.mark.parametrize("missing", ["points", "start_centers"])
@pytest.mark.parametrize("query", QUERIES_REQUIRING_POINTS_AND_CENTERS, ids=name)
def test_returns_no_rows_without_points_or_centers(spark, without, query, missing):
    assert query(spark, without(missing)).collect() == []


def test_counts_are_zero(spark, empty_tables):
    assert_same_rows(datasets.count_rows(spark, empty_tables).collect(), [(0,)])
    assert_same_rows(
        preparation.dataset_shape(spark, empty_tables).collect(),
        [(0, 0, None, None, 0)],
    )
    empty_summary = [(pos, 0, 0, None, None, None, None) for pos in range(8)]
    assert_same_rows(
        datasets.aggregate_rows(spark, empty_tables).collect(), empty_summary
    )


def test_gradient_is_zero_without_examples(spark, without):
    zeros = [(model_id, pos, 0.0) for model_id in (-1, 2) for pos in range(9)]
    assert_same_rows(
        evaluation.linreg_gradient(spark, without("example_blocks")).collect(), zeros
    )


def test_settings_sweep_costs_are_null_without_examples(spark, without):
    assert {
        row.cost
        for row in evaluation.settings_sweep(spark, without("examples")).collect()
    } == {None}


def test_assign_clusters_preserves_rows_without_centers(spark, without):
    assignments = clustering.assign_clusters(spark, without("start_centers")).collect()
    assert [row[1:] for row in assignments] == [(None, None)] * len(
        handmade.make_edge_case_rows()["points"]
    )


def test_kmeans_queries_handle_empty_points_table(spark, without):
    data_dir = without("points")
    assert_same_rows(
        clustering.kmeans_until_stable(spark, data_dir).collect(), [(1, 0, 0, 0.0)]
    )
    assert {row[1:] for row in clustering.kmeans_elbow(spark, data_dir).collect()} == {
        (0, None, None, 0.0)
    }
    assert [
        row.n_clusters for row in clustering.kmeans_restarts(spark, data_dir).collect()
    ] == [0] * 4
    assert {
        row.n_points for row in clustering.kmeans_minibatch(spark, data_dir).collect()
    } == {0}
    assert clustering.cluster_and_export(spark, data_dir).collect() == []
