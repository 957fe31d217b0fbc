"""Streaming jobs that label incoming points, monitor cluster drift and update centers incrementally."""

from __future__ import annotations

import datetime as dt
import logging
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from fitloom.errors import InvalidInputError
from fitloom.functions.dates import utc_day
from fitloom.operators.centers import (
    CENTERS_SCHEMA,
    AnyCenters,
    cluster_members,
    with_nearest_center,
)
from fitloom.operators.kmeans import RunningMeans
from fitloom.operators.point_sets import PointSet, cached_points
from fitloom.operators.side_tables import iter_pages
from fitloom.operators.validation import filter_valid_vectors
from fitloom.sources.point_files import read_batch_lines
from fitloom.sources.small_tables import create_small_dataframe
from fitloom.sources.versioned import SnapshotTable, VersionedTable
from fitloom.streaming.runtime import for_each_batch, publish_snapshots

logger = logging.getLogger(__name__)

_LABELED_LINES_SCHEMA = (
    "file_id bigint, file_path string, line_text string, features array<double>, cluster_id bigint, distance double, "
    "status string"
)
_DAILY_CENTERS_SCHEMA = f"arrived_day date, previous_day date, {CENTERS_SCHEMA}"


def label_point_files(
    files: DataFrame, centers: AnyCenters, folder: str, every: str | None = None
) -> StreamingQuery:
    """Label each line from ``stream_point_files`` with its nearest center and quarantine invalid lines.

    Each micro-batch is appended as one entry of the ``lines`` log, with ``status`` set to ``labelled`` or
    ``quarantined``; see :func:`read_labeled_lines`. Only quarantined lines retain their text.
    """
    lines_log = VersionedTable(files.sparkSession, f"{folder}/lines")
    is_quarantined = isnull("cluster_id")
    status_columns = {
        "line_text": when(is_quarantined, col("line_text")),
        "status": when(is_quarantined, "quarantined").otherwise("labelled"),
    }

    def label_batch(batch: DataFrame, batch_id: int) -> None:
        lines_log.write(
            with_nearest_center(read_batch_lines(batch), centers).withColumns(
                status_columns
            ),
            batch_id,
        )

    return for_each_batch(files, label_batch, folder, every)


def read_labeled_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all lines written so far by :func:`label_point_files`."""
    lines_log = VersionedTable(spark, f"{folder}/lines")
    return (
        lines_log.read_log()
        if lines_log.versions()
        else create_small_dataframe(spark, [], _LABELED_LINES_SCHEMA)
    )


def summarize_lines_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Compute ``n_lines`` and ``mean_distance`` per file and cluster. Quarantined lines have a null ``cluster_id``."""
    grouped = read_labeled_lines(spark, folder).groupBy("file_id", "cluster_id")
    return grouped.agg(
        count("*").alias("n_lines"), avg("distance").alias("mean_distance")
    )


def monitor_drift(
    points: DataFrame, centers: AnyCenters, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the ``drift`` table: ``n_points``, ``mean_distance`` and ``max_distance`` by UTC day and cluster.

    There is no watermark, so a valid point counts toward its ``recorded_day`` however late it arrives. The state
    holds one row per day and cluster.
    """
    members = cluster_members(
        filter_valid_vectors(points.filter(isnotnull("recorded_at")), centers.width),
        centers,
    )
    metrics_df = members.groupBy(
        utc_day("recorded_at").alias("recorded_day"), "cluster_id"
    ).agg(
        count("*").alias("n_points"),
        avg("distance").alias("mean_distance"),
        F.max("distance").alias("max_distance"),
    )
    return publish_snapshots(metrics_df, folder, "drift", every)


def update_centers_daily(
    points: DataFrame,
    initial_centers: AnyCenters,
    folder: str,
    every: str | None = None,
    strict: bool = False,
) -> StreamingQuery:
    """Update the centers once per UTC day of ``arrived_at``. See :func:`read_daily_centers`.

    Each day's valid points are assigned to the start-of-day centers, and each center becomes the mean of all points
    assigned to it so far. A day is written to the ``days`` log as soon as a later one begins, and only the latest is
    kept as state, so the result does not depend on how days are split across or combined within micro-batches.

    Days must arrive in order. Late points for a closed day are counted in a warning and written to a separate table
    (see :func:`read_late_points`), or raise an error if ``strict`` is set.
    """
    spark = points.sparkSession
    days_log = VersionedTable(spark, f"{folder}/days")
    late_log = VersionedTable(spark, f"{folder}/late")
    snapshots = SnapshotTable(spark, f"{folder}/newest_day")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        state = _DailyClusterState.restore(
            snapshots.read(batch_id - 1) if batch_id else None,
            days_log,
            initial_centers,
        )
        with cached_points(
            batch.select("arrived_day", "features"),
            initial_centers.width,
            parted_by="arrived_day",
        ) as batch_points:
            open_date, n_late = state.date, 0
            count_pages = iter_pages(
                batch_points.frame.groupBy("arrived_day").count(), "arrived_day", 2
            )
            for date, n_points in chain.from_iterable(count_pages):
                if open_date and date < open_date:
                    if strict:
                        raise InvalidInputError(
                            f"points of {date} arrived after those of {open_date}"
                        )
                    n_late += n_points
                    continue
                if state.date and date != state.date:
                    state.save(days_log, state.date.toordinal())
                state = state.absorb(batch_points, date)
        if n_late:
            logger.warning("set aside %d points of days before %s", n_late, open_date)
        if n_late or not batch_id:
            late_log.write(batch.filter(col("arrived_day") < lit(open_date)), batch_id)
        state.save(snapshots, batch_id)

    valid_df = filter_valid_vectors(
        points.filter(isnotnull("arrived_at")), initial_centers.width
    )
    return for_each_batch(
        valid_df.withColumn("arrived_day", utc_day("arrived_at")),
        process_batch,
        folder,
        every,
    )


def read_daily_centers(spark: SparkSession, folder: str) -> DataFrame:
    """Read the end-of-day ``center`` and cumulative ``n_points`` for each ``arrived_day`` and cluster."""
    days_log = VersionedTable(spark, f"{folder}/days")
    days_df = VersionedTable(spark, f"{folder}/newest_day").read()
    latest_row = days_df.select("previous_day").first()
    if latest_row and latest_row.previous_day:
        # Later log entries belong to a micro-batch that has not finished.
        days_df = days_df.union(
            days_log.read_log(stop=latest_row.previous_day.toordinal() + 1)
        )
    return days_df.drop("previous_day")


def read_late_points(spark: SparkSession, folder: str) -> DataFrame:
    """Read the late points excluded by :func:`update_centers_daily`, with their ``arrived_day``."""
    return VersionedTable(spark, f"{folder}/late").read_log()


class _DailyClusterState(NamedTuple):
    """State for one arrival day: the start-of-day centers (``morning``) and the running means including that day."""

    date: dt.date | None
    previous: dt.date | None
    morning: AnyCenters
    means: RunningMeans

    @classmethod
    def restore(
        cls,
        snapshot: DataFrame | None,
        days_log: VersionedTable,
        initial_centers: AnyCenters,
    ) -> _DailyClusterState:
        """Restore the state from a snapshot, or return an undated initial state if no day has been saved."""
        dates = snapshot and snapshot.select("arrived_day", "previous_day").first()
        if not dates:
            return cls(None, None, initial_centers, RunningMeans.at(initial_centers))
        date, prev_date = dates
        prev_centers = (
            RunningMeans.like(
                initial_centers, days_log.read(prev_date.toordinal())
            ).centers
            if prev_date
            else initial_centers
        )
        return cls(
            date, prev_date, prev_centers, RunningMeans.like(initial_centers, snapshot)
        )

    def absorb(self, points: PointSet, date: dt.date) -> _DailyClusterState:
        """Return the state updated with the points for ``date``, which is either the current day or a later one."""
        state = (
            self
            if date == self.date
            else _DailyClusterState(date, self.date, self.means.centers, self.means)
        )
        return state._replace(
            means=state.means.absorb(points, col("arrived_day") == date, state.morning)
        )

    def save(self, table: VersionedTable, version: int) -> None:
        if self.date:
            self.means.centers.save(
                table,
                version,
                _DAILY_CENTERS_SCHEMA,
                self.means.n_points,
                self.date,
                self.previous,
            )
        else:
            table.write_rows([], _DAILY_CENTERS_SCHEMA, version)
