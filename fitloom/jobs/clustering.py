"""Jobs that run k-means and write centers and labelled points."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    min_by,
    when,
)

from fitloom.jobs.outputs import publish_table, read_output, publish_input_report
from fitloom.operators.centers import (
    AnyCenters,
    InMemoryCenters,
    load_centers,
    with_nearest_center,
)
from fitloom.operators.cluster_tree import ClusterTree
from fitloom.operators.kmeans import (
    TRACE_SCHEMA,
    kmeans_init,
    kmeans_trace,
    lloyd_rounds,
    trace_table,
)
from fitloom.operators.sampling import DEFAULT_SEED
from fitloom.operators.side_tables import collect_model
from fitloom.operators.validation import filter_valid_vectors
from fitloom.sources.point_files import raise_on_invalid_lines, read_points_csv
from fitloom.sources.small_tables import create_small_dataframe
from fitloom.sources.versioned import VersionedTable


def kmeans_file_job(
    spark: SparkSession,
    input_path: str,
    output: str,
    k: int = 2,
    n_rounds: int = 5,
    seed: int = DEFAULT_SEED,
    strict: bool = False,
) -> DataFrame:
    """Run k-means with random initialization on the CSV point files under ``input_path``.

    The width is inferred from the first parseable line. Lines that fail to parse or have a different width are
    published to ``quarantine``, and also raise an error if ``strict`` is set. Publishes and returns ``trace``, which
    holds the initial centers (``round_no`` 0) and the centers after each round.
    """
    lines = read_points_csv(spark, input_path, keep_text=True).withColumn(
        "width", array_size("features")
    )
    (width,) = (
        lines.filter(isnotnull("width"))
        .agg(coalesce(min_by("width", "row_idx"), lit(0)))
        .first()
    )

    reason = when(isnull("width"), "unparsed").when(
        col("width") != width, "wrong_width"
    )
    invalid_lines = lines.withColumn("reason", reason).filter(isnotnull("reason"))
    publish_table(
        invalid_lines.select(
            "row_idx", "file_id", "file_path", "line_no", "line_text", "reason"
        ),
        output,
        "quarantine",
    )
    if strict:
        raise_on_invalid_lines(read_output(spark, output, "quarantine"))

    points = lines.filter(col("width") == width)
    initial_centers = load_centers(kmeans_init(points, "row_idx", k, seed), width)
    trace = trace_table(
        spark, kmeans_trace(points, initial_centers, n_rounds), initial_centers
    )
    publish_table(trace, output, "trace")
    return trace


def cluster_table(
    df: DataFrame,
    key: str,
    width: int,
    output: str,
    k: int = 2,
    n_rounds: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Validate raw points with an integer ``key`` and run k-means with random initialization.

    Publishes ``input_report`` and ``centers``, and returns the latter. It has one row per initial cluster:
    ``cluster_id``, ``start_id`` (the key of the row sampled as its initial center), the final ``center`` and the
    ``n_points`` assigned in the last round. Dropped clusters have null coordinates and zero points.
    """
    spark = df.sparkSession
    points = filter_valid_vectors(df, width)
    sampled_rows = collect_model(kmeans_init(points, key, k, seed), width)
    initial_centers = InMemoryCenters.of(
        [(row.cluster_id, row.center) for row in sampled_rows], width
    )
    last_round = kmeans_trace(points, initial_centers, n_rounds)[-1]
    publish_input_report(spark, output, df.count(), last_round.n_points.sum())

    final_clusters = dict(
        zip(
            last_round.centers.ids,
            zip(last_round.centers.coordinates, last_round.n_points),
        )
    )
    centers = create_small_dataframe(
        spark,
        [
            (
                row.cluster_id,
                row[key],
                *final_clusters.get(row.cluster_id, ([None] * width, 0)),
            )
            for row in sampled_rows
        ],
        "cluster_id bigint, start_id bigint, center array<double>, n_points bigint",
    )
    publish_table(centers, output, "centers")
    return centers


def resumable_kmeans(
    points: DataFrame,
    width: int,
    initial_centers: AnyCenters | None,
    n_rounds: int,
    output: str,
) -> DataFrame:
    """Run k-means on validated points for a total of ``n_rounds``, checkpointing the centers after each round.

    Rerunning with the same output directory, after a crash or with more rounds, resumes from the last completed round
    and does not require ``initial_centers``. Returns the saved trace, excluding the initial centers.
    """
    spark = points.sparkSession
    checkpoints = VersionedTable(spark, f"{output}/rounds")
    if not checkpoints.unbroken_until():
        if initial_centers is None:
            raise ValueError(
                f"{output} holds no saved centers, so the run needs a start"
            )
        initial_centers.save(checkpoints, 0, TRACE_SCHEMA, None, 0)
    n_completed = checkpoints.unbroken_until() - 1
    if n_completed < n_rounds:
        with closing(
            lloyd_rounds(
                points,
                load_centers(checkpoints.read(n_completed), width),
                n_rounds,
                n_completed,
            )
        ) as rounds:
            for round_no, centers, n_points, *_ in rounds:
                centers.save(checkpoints, round_no, TRACE_SCHEMA, n_points, round_no)
    return checkpoints.read_log(stop=n_rounds + 1).filter(col("round_no") > 0)


def cluster_and_export(
    points: DataFrame, initial_centers: AnyCenters, n_rounds: int, output: str
) -> DataFrame:
    """Fit k-means on validated points and label every point with its nearest final center.

    Publishes ``centers`` and ``points``, the latter partitioned into ``cluster_id=<id>`` directories, and returns the
    published points. Each task writes its own files per partition, so a large cluster does not bottleneck on one task.
    After a rerun, external tools can find the current export directory in the ``points/_CURRENT`` pointer file.
    """
    spark = points.sparkSession
    last_round = kmeans_trace(points, initial_centers, n_rounds)[-1]
    publish_table(last_round.table(spark), output, "centers")
    publish_table(
        with_nearest_center(points, last_round.centers),
        output,
        "points",
        partition_by=["cluster_id"],
    )
    return read_output(spark, output, "points")


def cluster_tree_job(
    df: DataFrame, key: str, width: int, output: str, depth: int, n_rounds: int = 5
) -> DataFrame:
    """Validate raw points with an integer ``key`` and run bisecting k-means to the given ``depth``.

    Publishes ``input_report``, ``tree`` and ``points`` (labelled with their leaf ``node_id``), and returns the tree.
    """
    spark = df.sparkSession
    points = filter_valid_vectors(df, width)
    tree = ClusterTree.grow(points, key, width, depth, n_rounds)
    publish_input_report(spark, output, df.count(), tree.n_points)
    publish_table(tree.table(spark), output, "tree")
    publish_table(tree.with_leaves(points), output, "points")
    return tree.table(spark)
