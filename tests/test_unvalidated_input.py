"""Test that numeric operators raise on rows validation would reject, rather than truncate, pad or skip them."""

import pytest
from pyspark.errors import PySparkException

from fitloom.errors import DivergedError
from fitloom.operators.centers import InMemoryCenters, center_distances, cluster_members
from fitloom.operators.descent import Sgd
from fitloom.operators.folds import vector_sum
from fitloom.operators.grouped_kmeans import kmeans_per_group
from fitloom.operators.kmeans import kmeans_trace
from fitloom.operators.losses import huber_loss
from fitloom.operators.scoring import linreg_cost
from fitloom.operators.training import train_model
from fitloom.sources.small_tables import create_small_dataframe
from tests.support import INF, NAN

CENTERS = InMemoryCenters.of([(0, [0, 0]), (1, [5, 5])], 2)

OPERATORS = {
    "vector_sum": lambda df: vector_sum(df, "features", 2).collect(),
    "moments": lambda df: train_model(df, 2, Sgd(), 1),
    "scans": lambda df: train_model(df, 2, Sgd(), 1, loss=huber_loss()),
    "cost": lambda df: linreg_cost(
        df, create_single_vector_df(df, "model_id", "weights"), 2
    ).collect(),
    "distances": lambda df: center_distances(
        df, create_single_vector_df(df, "cluster_id", "center"), 2
    ).collect(),
    "members": lambda df: cluster_members(df, CENTERS).collect(),
    "kmeans": lambda df: kmeans_trace(df, CENTERS, 1),
    "grouped_kmeans": lambda df: kmeans_per_group(
        df, "target", "id", 2, k=1, n_rounds=1
    ).collect(),
}


def create_single_vector_df(df, key_col, vector_col):
    return create_small_dataframe(
        df.sparkSession, [(0, [1, 1])], f"{key_col} bigint, {vector_col} array<double>"
    )


def create_examples_with_vectors(spark, *vectors, target=1.0):
    rows = [
        (0, 1.0, [1, 2]),
        *((1 + i, target, vector) for i, vector in enumerate(vectors)),
    ]
    return create_small_dataframe(
        spark, rows, "id bigint, target double, features array<double>"
    ).repartition(1)


@pytest.mark.parametrize(
    "vectors",
    [[[1, 2, 3]], [[1], [1, 2, 3]], [[1, None]]],
    ids=["long", "ragged", "null"],
)
@pytest.mark.parametrize("operator", OPERATORS)
def test_malformed_vector_raises_error(spark, operator, vectors):
    with pytest.raises(PySparkException, match="validate the rows"):
        OPERATORS[operator](create_examples_with_vectors(spark, *vectors))


@pytest.mark.parametrize("operator", ["moments", "scans"])
def test_null_target_raises_error(spark, operator):
    with pytest.raises(PySparkException, match="validate the rows"):
        OPERATORS[operator](create_examples_with_vectors(spark, [1, 2], target=None))


@pytest.mark.parametrize("value", [NAN, INF])
@pytest.mark.parametrize("operator", ["moments", "scans", "members", "kmeans"])
def test_non_finite_value_raises_error(spark, operator, value):
    with pytest.raises((PySparkException, DivergedError)):
        OPERATORS[operator](create_examples_with_vectors(spark, [1, value]))
