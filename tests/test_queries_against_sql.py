"""Compare every built-in query that has a SQL equivalent against that SQL run in DuckDB."""

import pytest

from fitloom.operators import side_tables
from fitloom.plans import (
    clustering,
    clustering_sql,
    datasets,
    datasets_sql,
    evaluation,
    evaluation_sql,
    preparation,
    preparation_sql,
    regression,
    regression_sql,
)
from tests.support import assert_matches_sql, get_physical_plan

QUERY_SQL_PAIRS = [
    (datasets.map_rows, datasets_sql.FEATURE_NORMS),
    (datasets.flat_map_rows, datasets_sql.NONZERO_FEATURES),
    (datasets.count_rows, datasets_sql.FEED_ROW_COUNT),
    (datasets.reduce_rows, datasets_sql.TARGET_SERIES_SUMMARY),
    (datasets.sort_with_ordering, datasets_sql.LINES_IN_NATURAL_ORDER),
    (datasets.aggregate_rows, datasets_sql.FEATURE_SUMMARY),
    (datasets.group_collect, datasets_sql.EXAMPLES_BY_SOURCE_AND_DAY),
    (datasets.group_chunks, datasets_sql.EXAMPLE_CHUNKS_BY_SOURCE_AND_DAY),
    (datasets.vector_sum, datasets_sql.POINT_SUMS_BY_SOURCE),
    (datasets.row_index, datasets_sql.EXAMPLE_POSITIONS),
    (datasets.sort_by, datasets_sql.EXAMPLES_BY_HIGH_FEATURES),
    (datasets.take_first, datasets_sql.LARGEST_TARGETS),
    (datasets.head_row, datasets_sql.FIRST_EXAMPLE),
    (datasets.zip_by_position, datasets_sql.PAIRED_SERIES),
    (preparation.validate_examples, preparation_sql.VALIDATION_STATUS_BY_SOURCE),
    (preparation.assemble_examples, preparation_sql.ASSEMBLED_EXAMPLES),
    (preparation.pack_blocks, preparation_sql.PACKED_BLOCKS),
    (preparation.unpack_blocks, preparation_sql.UNPACKED_BLOCKS),
    (preparation.dataset_shape, preparation_sql.BLOCKS_SHAPE),
    (regression.compare_optimizers, regression_sql.OPTIMIZER_CURVES),
    (regression.training_history, regression_sql.BLOCKS_SGD_HISTORY),
    (regression.training_history_resume, regression_sql.SGD_HISTORY),
    (regression.train_sgd, regression_sql.BLOCKS_SGD_WEIGHTS),
    (regression.train_adagrad, regression_sql.BLOCKS_ADAGRAD_WEIGHTS),
    (regression.train_adagrad_standard, regression_sql.STANDARD_ADAGRAD_WEIGHTS),
    (regression.train_wide, regression_sql.WIDE_WEIGHTS),
    (regression.train_model, regression_sql.HUBER_WEIGHTS),
    (regression.train_logistic, regression_sql.LOGISTIC_WEIGHTS),
    (regression.train_until_converged, regression_sql.CONVERGED_WEIGHTS),
    (regression.train_per_source, regression_sql.WEIGHTS_BY_SOURCE),
    (regression.clusterwise_regression, regression_sql.WEIGHTS_BY_CLUSTER),
    (regression.fit_and_score, regression_sql.FITTED_PREDICTIONS),
    (evaluation.linreg_cost, evaluation_sql.MODEL_COSTS),
    (evaluation.linreg_gradient, evaluation_sql.MODEL_GRADIENTS),
    (evaluation.residuals_by_source, evaluation_sql.RESIDUALS_BY_SOURCE),
    (evaluation.settings_sweep, evaluation_sql.COST_BY_SETTING),
    (evaluation.cross_validation, evaluation_sql.COST_BY_FOLD),
    (evaluation.upsert_predictions, evaluation_sql.CURRENT_PREDICTIONS),
    (clustering.center_distances, clustering_sql.CENTER_DISTANCES),
    (clustering.assign_clusters, clustering_sql.NEAREST_CENTERS),
    (clustering.cluster_centroids, clustering_sql.CENTROIDS),
    (clustering.kmeans_fit, clustering_sql.FITTED_CENTERS),
    (clustering.kmeans_trace, clustering_sql.CENTERS_BY_ROUND),
    (clustering.kmeans_trace_resume, clustering_sql.CENTERS_BY_ROUND),
    (clustering.kmeans_until_stable, clustering_sql.CONVERGENCE_PROGRESS),
    (clustering.kmeans_elbow, clustering_sql.FITS_BY_CLUSTER_COUNT),
    (clustering.kmeans_per_source, clustering_sql.CENTERS_BY_SOURCE),
    (clustering.cluster_and_export, clustering_sql.FITTED_LABELS),
    (clustering.cluster_silhouette, clustering_sql.SILHOUETTES),
    (clustering.cluster_outliers, clustering_sql.OUTLIERS),
    (clustering.cluster_exemplars, clustering_sql.EXEMPLARS),
    (clustering.cluster_label_agreement, clustering_sql.LABELS_BY_CLUSTER),
]


@pytest.mark.parametrize(
    ("query", "sql"),
    QUERY_SQL_PAIRS,
    ids=[query.__name__ for query, _ in QUERY_SQL_PAIRS],
)
def test_query_matches_reference_sql(spark, any_tables, query, sql):
    result = query(spark, any_tables)
    assert_matches_sql(result, any_tables, sql)

    plan = get_physical_plan(result)
    assert not any(
        operator in plan
        for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
    )
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


CLUSTERING_QUERY_SQL_PAIRS = [
    (query, sql)
    for query, sql in QUERY_SQL_PAIRS
    if query.__module__ == clustering.__name__
]


@pytest.mark.parametrize(
    ("query", "sql"),
    CLUSTERING_QUERY_SQL_PAIRS,
    ids=[query.__name__ for query, _ in CLUSTERING_QUERY_SQL_PAIRS],
)
def test_query_matches_reference_sql_when_centers_exceed_size_limit(
    spark, odd_tables, monkeypatch, query, sql
):
    monkeypatch.setattr(side_tables, "MAX_MODEL_VALUES", 40)
    assert_matches_sql(query(spark, odd_tables), odd_tables, sql)
