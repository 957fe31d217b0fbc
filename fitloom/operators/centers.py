"""Operations on points and given centers: distances, nearest-center assignment, and cluster centroids.

Unless a function says otherwise, points and centers must be validated and have ``width`` dimensions. The nearest center
is chosen by Euclidean distance, with ties broken by the lowest ``cluster_id``.

Centers within the model size limit are serialized with every task. Larger sets are materialized to storage, and tasks
read them one page at a time. Neither approach shuffles the points.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    count,
    lit,
    posexplode,
    sqrt,
    stddev_pop,
    when,
)

from fitloom.errors import ModelTooLargeError
from fitloom.functions.constants import prevent_inlining
from fitloom.functions.matrices import (
    nearest_center_indices,
    squared_distances,
    to_matrix,
)
from fitloom.functions.vectors import is_vector, require_vector, squared_distance
from fitloom.operators.side_tables import (
    collect_model,
    cross_join_side_table,
    rows_per_page,
)
from fitloom.sources.small_tables import parsed_schema, create_small_dataframe
from fitloom.sources.storage import arrow_location
from fitloom.sources.versioned import VersionedTable
from fitloom.workspace import materialize

CENTERS_SCHEMA = "cluster_id bigint, center array<double>, n_points bigint"

# Called inside a task to iterate over all centers in pages. Each page has ascending ids and one matrix row per id.
Pages = Callable[[], Iterable[tuple[np.ndarray, np.ndarray]]]


@dataclass(frozen=True, eq=False)
class InMemoryCenters:
    """Centers held on the driver and serialized with every task: ascending ``ids`` and one matrix row per id."""

    ids: np.ndarray
    coordinates: np.ndarray

    @classmethod
    def of(
        cls, pairs: Iterable[tuple[int, Sequence[float]]], width: int
    ) -> InMemoryCenters:
        """Build centers from ``(cluster_id, center)`` pairs."""
        pairs = sorted(pairs, key=lambda pair: pair[0])
        coordinates = np.array(
            [center for _, center in pairs], dtype=np.float64
        ).reshape(len(pairs), width)
        return cls(
            np.array([cluster_id for cluster_id, _ in pairs], dtype=np.int64),
            coordinates,
        )

    @classmethod
    def collect(cls, centers: DataFrame, width: int) -> InMemoryCenters:
        """Centers from a table, which must be within the size bound for models."""
        return cls.of(
            collect_model(centers.select("cluster_id", "center"), width), width
        )

    def __len__(self) -> int:
        return len(self.ids)

    @property
    def width(self) -> int:
        return self.coordinates.shape[1]

    def first(self, k: int) -> InMemoryCenters:
        """Return the ``k`` centers with the lowest ids, or all of them if there are fewer."""
        return InMemoryCenters(self.ids[:k], self.coordinates[:k])

    @property
    def pages(self) -> Pages:
        return partial(list, [(self.ids, self.coordinates)])

    def table(self, spark: SparkSession, n_points: Sequence[int]) -> DataFrame:
        """Return one row per center with its ``cluster_id``, ``center`` and entry of ``n_points``."""
        return create_small_dataframe(spark, self.rows(n_points), CENTERS_SCHEMA)

    def rows(self, n_points: Sequence[int] | None, *labels: object) -> list[tuple]:
        """Return the rows of :meth:`table`, each prefixed with ``labels``."""
        counts = [None] * len(self) if n_points is None else n_points
        return [
            (*labels, *center) for center in zip(self.ids, self.coordinates, counts)
        ]

    def save(
        self,
        table: VersionedTable,
        version: int,
        schema: str,
        n_points: Sequence[int] | None,
        *labels,
    ) -> None:
        """Write :meth:`rows` as the given version of ``table``."""
        table.write_rows(self.rows(n_points, *labels), schema, version)


@dataclass(frozen=True, eq=False)
class StoredCenters:
    """Like :class:`InMemoryCenters`, but with no size limit: a materialized table with its own ``n_points`` column."""

    frame: DataFrame
    n_centers: int
    width: int

    @classmethod
    def of(cls, centers: DataFrame, width: int) -> StoredCenters:
        if "n_points" not in centers.columns:
            centers = centers.withColumn("n_points", lit(None).cast("bigint"))
        casts = {
            "cluster_id": F.col("cluster_id").cast("bigint"),
            "center": F.col("center").cast("array<double>"),
        }
        stored = materialize(centers.withColumns(casts))
        return cls(stored, stored.count(), width)

    def __len__(self) -> int:
        return self.n_centers

    @property
    def pages(self) -> Pages:
        return partial(
            _read_pages, self.frame.inputFiles(), self.width, rows_per_page(self.width)
        )

    def table(self, spark: SparkSession, n_points: None = None) -> DataFrame:
        return self.labelled(CENTERS_SCHEMA)

    def labelled(self, schema: str, *labels: object) -> DataFrame:
        """Return the rows of :meth:`table`, each prefixed with ``labels`` and cast to ``schema``."""
        columns = [*map(lit, labels), *map(F.col, parsed_schema(CENTERS_SCHEMA).names)]
        fields = parsed_schema(schema)
        return self.frame.select(
            *(
                col.cast(field.dataType).alias(field.name)
                for col, field in zip(columns, fields)
            )
        )

    def save(
        self, table: VersionedTable, version: int, schema: str, n_points: None, *labels
    ) -> None:
        table.write(self.labelled(schema, *labels), version)


AnyCenters = InMemoryCenters | StoredCenters


def load_centers(centers: DataFrame, width: int) -> AnyCenters:
    """The centers of a table: held if they are within the size bound for models, and otherwise stored."""
    try:
        return InMemoryCenters.collect(centers, width)
    except ModelTooLargeError:
        return StoredCenters.of(centers.select("cluster_id", "center"), width)


def center_distances(points: DataFrame, centers: DataFrame, width: int) -> DataFrame:
    """Cross join points with centers, adding each center's ``cluster_id`` and ``distance``."""
    points = points.withColumn("features", require_vector("features", width))
    joined = cross_join_side_table(
        points,
        centers.select("cluster_id", require_vector("center", width).alias("center")),
        width,
    )
    return joined.withColumn(
        "distance", sqrt(squared_distance("features", "center", width))
    ).drop("center")


def assign_clusters(points: DataFrame, centers: DataFrame, width: int) -> DataFrame:
    """Add the nearest center's ``cluster_id`` and ``distance`` to each point. Points need not be validated.

    Both columns are null if the point is invalid or there are no centers.
    """
    return with_nearest_center(points, load_centers(centers, width))


def with_nearest_center(points: DataFrame, centers: AnyCenters) -> DataFrame:
    """Like :func:`assign_clusters`, for centers that are already loaded. Supports streaming DataFrames."""
    masked = points.withColumn(
        "_usable", when(is_vector("features", centers.width), F.col("features"))
    )
    return _add_nearest(masked, centers, "_usable").drop("_usable")


def cluster_members(points: DataFrame, centers: AnyCenters) -> DataFrame:
    """Add ``cluster_id`` and ``distance`` to validated points. The result is empty if there are no centers."""
    return _add_nearest(
        points if len(centers) else points.filter(lit(False)), centers, "features"
    )


def cluster_centroids(members: DataFrame) -> DataFrame:
    """Compute the mean (``coordinate``), ``spread`` and ``n_points`` for each non-empty cluster and ``pos``.

    ``spread`` is the population standard deviation.
    """
    exploded = members.select(
        "cluster_id", posexplode("features").alias("pos", "value")
    )
    return exploded.groupBy("cluster_id", "pos").agg(
        avg("value").alias("coordinate"),
        stddev_pop("value").alias("spread"),
        count("*").alias("n_points"),
    )


def nearest_centers(points: np.ndarray, pages: Pages) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``cluster_id`` and squared distance of each point's nearest center. Runs inside a task."""
    best_ids = np.full(len(points), np.iinfo(np.int64).max)
    best_sq_dists = np.full(len(points), np.inf)
    for page_ids, coordinates in pages():
        nearest = nearest_center_indices(points, coordinates)
        ids = page_ids[nearest]
        sq_dists = squared_distances(points, coordinates[nearest])
        is_better = (sq_dists < best_sq_dists) | (sq_dists == best_sq_dists) & (
            ids < best_ids
        )
        best_ids = np.where(is_better, ids, best_ids)
        best_sq_dists = np.where(is_better, sq_dists, best_sq_dists)
    return best_ids, best_sq_dists


def _read_pages(
    files: Sequence[str], width: int, page_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for file_system, path in map(arrow_location, files):
        with pq.ParquetFile(path, filesystem=file_system) as file:
            for batch in file.iter_batches(
                page_size, columns=["cluster_id", "center"], use_threads=False
            ):
                page = batch.sort_by("cluster_id")
                yield page["cluster_id"].to_numpy(), to_matrix(page["center"], width)


def _add_nearest(points: DataFrame, centers: AnyCenters, vector_col: str) -> DataFrame:
    """Add the nearest center's ``cluster_id`` and ``distance`` using an Arrow UDF.

    One matrix product per Arrow batch is several times faster here than one Column expression per center.
    """
    if not len(centers):
        return points.withColumns(
            {
                "cluster_id": lit(None).cast("bigint"),
                "distance": lit(None).cast("double"),
            }
        )
    pages, width = centers.pages, centers.width

    @arrow_udf("cluster_id bigint, distance double")
    def nearest_center(vectors: pa.Array) -> pa.Array:
        ids, sq_dists = nearest_centers(to_matrix(vectors.drop_null(), width), pages)
        assignments = pa.StructArray.from_arrays(
            [ids, np.sqrt(sq_dists)], ["cluster_id", "distance"]
        )
        if not vectors.null_count:
            return assignments
        null_mask = vectors.is_null().to_numpy(zero_copy_only=False)
        return assignments.take(pa.array(np.cumsum(~null_mask) - 1, mask=null_mask))

    assigned = points.withColumn(
        "_nearest", prevent_inlining(nearest_center(vector_col))
    )
    return assigned.select("*", "_nearest.*").drop("_nearest")
