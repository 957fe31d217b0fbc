"""A PCA job that reduces the dimensionality of vectors before clustering or training."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fitloom.jobs.outputs import publish_table, read_output, publish_input_report
from fitloom.operators.principal_components import Projection
from fitloom.operators.validation import filter_valid_vectors


def principal_components_job(
    df: DataFrame, width: int, output: str, min_variance_ratio: float = 0.9
) -> DataFrame:
    """Project valid points onto the fewest principal components that explain ``min_variance_ratio`` of the variance.

    Publishes ``input_report``, ``projection`` (load it with ``Projection.read`` to transform new points) and
    ``points``, with ``scores`` and ``distance`` in place of ``features``. Returns the ``points`` table.
    """
    spark = df.sparkSession
    points = filter_valid_vectors(df, width)
    projection = Projection.fit(points, width, min_variance_ratio)
    publish_input_report(spark, output, df.count(), projection.n_points)
    publish_table(projection.table(spark), output, "projection")
    publish_table(projection.apply(points).drop("features"), output, "points")
    return read_output(spark, output, "points")
