"""Seeded synthetic regression data of any size, for testing optimizers at scale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fitloom.functions.tickets import uniform

_ROWS_PER_TASK = 1 << 23


def generate_linear_data(
    spark: SparkSession,
    n_rows: int,
    intercept: float = 3.0,
    slope: float = 10.0,
    noise: float = 0.01,
    seed: int = 42,
) -> DataFrame:
    """Generate noisy linear data (``row_idx``, ``feature``, ``target``), reproducible by seed on any cluster.

    The feature is uniform in [0, 1) and the noise in [0, ``noise``). The noise is not zero-centered, so the best-fit
    intercept is ``intercept + noise / 2``.
    """
    if n_rows < 0:
        raise ValueError(f"cannot make {n_rows} rows")
    n_tasks = max(spark.sparkContext.defaultParallelism, n_rows // _ROWS_PER_TASK)
    df = (
        spark.range(0, n_rows, 1, n_tasks)
        .toDF("row_idx")
        .withColumn("feature", uniform("row_idx", seed, draw=-1))
    )
    # Negative draw numbers keep the values independent of samples that are taken with the same seed.
    return df.withColumn(
        "target",
        intercept + slope * col("feature") + noise * uniform("row_idx", seed, draw=-2),
    )
