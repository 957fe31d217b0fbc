"""Lloyd's k-means. Each round assigns points to their nearest center, then updates each center to its cluster's mean.

Empty clusters are dropped permanently, and the remaining clusters keep their IDs. Each round is one pass over the
cached points and transfers only per-task partial sums, never the points. Independent runs share passes. Centers that
exceed the model size limit stay in a DataFrame and produce the same results.
"""

from __future__ import annotations

from collections.abc import Generator, Iterable, Sequence
from contextlib import closing
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, get, lit, zip_with

from fitloom.functions.constants import typed_literal
from fitloom.functions.tickets import ticket
from fitloom.operators.centers import (
    CENTERS_SCHEMA,
    AnyCenters,
    InMemoryCenters,
    StoredCenters,
    load_centers,
    cluster_members,
)
from fitloom.operators.folds import vector_sum
from fitloom.operators.ordering import first_per_group, take_first
from fitloom.operators.point_sets import (
    PointSet,
    ClusterStats,
    cached_points,
    packed_points,
)
from fitloom.operators.sampling import (
    DEFAULT_SEED,
    ExactSampler,
    check_fraction,
    is_sample_candidate,
    compute_sample_size,
    with_random_keys,
)
from fitloom.operators.side_tables import collect_model, rows_per_page
from fitloom.sources.small_tables import create_small_dataframe
from fitloom.workspace import cached

TRACE_SCHEMA = f"round_no int, {CENTERS_SCHEMA}"

# Each pass caches enough mini-batches to total roughly this multiple of the input row count.
_DRAWS_PER_POINT = 2


class RoundResult(NamedTuple):
    """The result of one round: the updated centers of non-empty clusters, their sizes and the round's metrics.

    ``inertia`` is the sum of squared distances before the center update. ``n_moved`` counts reassigned points, or all
    points if moves are not tracked. For stored centers, ``n_points`` is a column of their DataFrame.
    """

    round_no: int
    centers: AnyCenters
    n_points: np.ndarray | None
    inertia: float
    n_moved: int

    @classmethod
    def after(
        cls, round_no: int, centers: InMemoryCenters, stats: ClusterStats
    ) -> RoundResult:
        non_empty = stats.n_points > 0
        updated = InMemoryCenters(
            centers.ids[non_empty],
            stats.totals[non_empty] / stats.n_points[non_empty, None],
        )
        return cls(
            round_no,
            updated,
            stats.n_points[non_empty],
            float(stats.inertia.sum()),
            int(stats.n_moved.sum()),
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per non-empty cluster: ``cluster_id``, ``center`` and ``n_points``."""
        return self.centers.table(spark, self.n_points)


class KMeansResult(NamedTuple):
    """A run's last round and the cluster statistics of all points against its final centers."""

    last: RoundResult
    final: ClusterStats

    @property
    def inertia(self) -> float:
        return float(self.final.inertia.sum())


@dataclass(frozen=True)
class RunningMeans:
    """Centers maintained as the running mean of their assigned points. A center with no points is left unchanged."""

    centers: AnyCenters
    n_points: np.ndarray | None = None

    @classmethod
    def at(cls, centers: AnyCenters) -> RunningMeans:
        if isinstance(centers, StoredCenters):
            return cls(
                replace(
                    centers,
                    frame=centers.frame.withColumn("n_points", lit(0).cast("bigint")),
                )
            )
        return cls(centers, np.zeros(len(centers), dtype=np.int64))

    @classmethod
    def like(cls, centers: AnyCenters, saved: DataFrame) -> RunningMeans:
        """Restore from saved ``cluster_id``, ``center`` and ``n_points``, using the same storage as ``centers``."""
        state_df = saved.select("cluster_id", "center", "n_points")
        width = centers.width
        if isinstance(centers, StoredCenters):
            return cls(StoredCenters.of(state_df, width))
        rows = sorted(collect_model(state_df, width))
        return cls(
            InMemoryCenters.of([row[:2] for row in rows], width),
            np.array([row.n_points for row in rows], np.int64),
        )

    def absorb(
        self, points: PointSet, condition: Column, ref_centers: AnyCenters
    ) -> RunningMeans:
        """Return means updated with the points matching ``condition``, each assigned to the nearest of ``ref_centers``."""
        if isinstance(self.centers, StoredCenters):
            sums = vector_sum(
                cluster_members(points.frame.filter(condition), ref_centers),
                "features",
                ref_centers.width,
                ["cluster_id"],
            )
            n_points = col("n_points") + coalesce("n_rows", lit(0))
            mean = zip_with(
                "center",
                "total",
                lambda old, total: (old * col("n_points") + total) / n_points,
            )
            columns = coalesce(mean, "center").alias("center"), n_points.alias(
                "n_points"
            )
            updated = self.centers.frame.join(sums, "cluster_id", "left").select(
                "cluster_id", *columns
            )
            return RunningMeans(StoredCenters.of(updated, ref_centers.width))
        stats = points.tally(ref_centers, where=condition)
        n_points, sums = self.n_points + stats.n_points, stats.n_points > 0
        means = self.centers.coordinates.copy()
        means[sums] = (
            means[sums] * self.n_points[sums, None] + stats.totals[sums]
        ) / n_points[sums, None]
        return RunningMeans(InMemoryCenters(self.centers.ids, means), n_points)


def kmeans_init(
    points: DataFrame, key: str, k: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample up to ``k`` rows uniformly without replacement, returning 0-based ``cluster_id``, ``key`` and ``center``."""
    if k < 1:
        raise ValueError(f"k-means needs at least one cluster, not {k}")
    sampled = take_first(
        points.select(key, "features"), k, ticket(key, seed), key, name="cluster_id"
    )
    return sampled.select("cluster_id", key, col("features").alias("center"))


def lloyd_rounds(
    points: DataFrame,
    centers: AnyCenters,
    n_rounds: int,
    n_completed: int = 0,
    track_moves: bool = False,
) -> Generator[RoundResult, None, None]:
    """Yield the results of rounds ``n_completed + 1`` to ``n_rounds``. Points stay cached until the generator ends."""
    _check_rounds(n_rounds)
    prev_centers = None
    is_stored = isinstance(centers, StoredCenters)
    with (cached_points if is_stored else packed_points)(
        points.select("features"), centers.width
    ) as point_set:
        for round_no in range(n_completed + 1, n_rounds + 1):
            if is_stored:
                result = _run_stored_round(
                    round_no, point_set.frame, centers, prev_centers
                )
            else:
                result = RoundResult.after(
                    round_no, centers, point_set.tally(centers, prev_centers)
                )
            prev_centers, centers = centers if track_moves else None, result.centers
            yield result


def kmeans_trace(
    points: DataFrame, init_centers: AnyCenters, n_rounds: int
) -> list[RoundResult]:
    """Run ``n_rounds`` rounds and return all their results; the last contains the fitted centers."""
    return list(lloyd_rounds(points, init_centers, n_rounds))


def kmeans_fit(
    points: DataFrame, centers: DataFrame, width: int, n_rounds: int
) -> DataFrame:
    """Fit for ``n_rounds`` and return the last round's non-empty clusters: ``cluster_id``, ``center``, ``n_points``."""
    return kmeans_trace(points, load_centers(centers, width), n_rounds)[-1].table(
        points.sparkSession
    )


def centers_before_round(
    points: DataFrame, init_centers: AnyCenters, round_no: int
) -> AnyCenters:
    """Return the input centers of round ``round_no``, for jobs that need that round's cluster assignments."""
    _check_rounds(round_no)
    return (
        kmeans_trace(points, init_centers, round_no - 1)[-1].centers
        if round_no > 1
        else init_centers
    )


def kmeans_until_converged(
    points: DataFrame, init_centers: AnyCenters, max_rounds: int, tolerance: float
) -> list[RoundResult]:
    """Run up to ``max_rounds`` rounds, stopping once the fraction of reassigned points is at most ``tolerance``."""
    trace = []
    with closing(
        lloyd_rounds(points, init_centers, max_rounds, track_moves=True)
    ) as rounds:
        for result in rounds:
            trace.append(result)
            # In the first round, all points count as moved.
            if result.n_moved / max(1, trace[0].n_moved) <= tolerance:
                break
    return trace


def fit_from_starts(
    points: PointSet, init_centers: Sequence[InMemoryCenters], n_rounds: int
) -> list[KMeansResult]:
    """Fit one independent run per set of initial centers, then evaluate the final centers in one extra pass."""
    _check_rounds(n_rounds)
    run_centers = list(init_centers)
    for round_no in range(1, n_rounds + 1):
        results = [
            RoundResult.after(round_no, centers, stats)
            for centers, stats in zip(run_centers, points.tally_each(run_centers))
        ]
        run_centers = [result.centers for result in results]
    return [
        KMeansResult(result, stats)
        for result, stats in zip(results, points.tally_each(run_centers))
    ]


def kmeans_elbow(
    points: DataFrame,
    centers: DataFrame,
    width: int,
    k_values: Sequence[int],
    n_rounds: int,
) -> DataFrame:
    """For each ``k``, fit from the first ``k`` centers and return the cluster count, min/max size and final inertia.

    The runs share passes if their combined centers fit within the model size limit.
    """
    sorted_centers = centers.orderBy("cluster_id")
    rows = []
    if sum(k_values) <= rows_per_page(width):
        init_centers = InMemoryCenters.collect(
            sorted_centers.limit(max(k_values)), width
        )
        with packed_points(points, width) as point_set:
            fits = fit_from_starts(
                point_set, [init_centers.first(k) for k in k_values], n_rounds
            )
        for k, fit in zip(k_values, fits):
            sizes = fit.last.n_points
            rows.append(
                (
                    k,
                    len(sizes),
                    min(sizes, default=None),
                    max(sizes, default=None),
                    fit.inertia,
                )
            )
    else:
        for k in k_values:
            # Run one extra round to compute the inertia of the final centers.
            *_, last_round, eval_round = kmeans_trace(
                points, load_centers(sorted_centers.limit(k), width), n_rounds + 1
            )
            sizes = last_round.table(points.sparkSession).agg(
                count("*"), F.min("n_points"), F.max("n_points")
            )
            rows.append((k, *sizes.first(), eval_round.inertia))
    schema = "k int, n_clusters int, smallest bigint, largest bigint, inertia double"
    return create_small_dataframe(points.sparkSession, rows, schema)


def kmeans_restarts(
    points: DataFrame,
    key: str,
    width: int,
    k: int,
    n_runs: int,
    n_rounds: int,
    seed: int = DEFAULT_SEED,
) -> tuple[DataFrame, KMeansResult]:
    """Fit independent runs from ``k`` random points each; return a summary and the run with the lowest inertia.

    The summary has one row per run: ``run_no``, integer ``start_ids``, ``n_clusters``, ``inertia`` and ``is_best``.
    """
    if k < 1 or n_runs < 1:
        raise ValueError("restarts need at least one cluster and one run")
    with packed_points(points, width) as point_set:
        samples = _sample_initial_centers(points, key, point_set, k, n_runs, seed)
        init_centers = [
            InMemoryCenters.of(enumerate(features for _, features in sample), width)
            for sample in samples
        ]
        fits = fit_from_starts(point_set, init_centers, n_rounds)
    best_run = min(range(n_runs), key=lambda run_no: fits[run_no].inertia)
    rows = [
        (
            run_no,
            [point_id for point_id, _ in sample],
            len(fit.last.centers),
            fit.inertia,
            run_no == best_run,
        )
        for run_no, (sample, fit) in enumerate(zip(samples, fits))
    ]
    schema = "run_no int, start_ids array<bigint>, n_clusters int, inertia double, is_best boolean"
    return create_small_dataframe(points.sparkSession, rows, schema), fits[best_run]


def kmeans_minibatch(
    points: DataFrame,
    key: str,
    init_centers: AnyCenters,
    steps: int,
    fraction: float,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit mini-batch k-means with a new exact-size sample per step (Sculley, "Web-Scale K-Means Clustering", 2010).

    Returns one row per initial center: ``cluster_id``, ``center`` and ``n_points``, its final size over all points.
    Samples are determined up front, so one pass caches the mini-batches for many steps and each step reads only its own.
    """
    check_fraction(fraction)
    with cached(points.select(key)) as keys:
        sampler = ExactSampler(keys, key, seed)
        batch_size = compute_sample_size(sampler.n_rows, fraction)
        cutoffs = sampler.cutoffs(batch_size, steps)

    means = RunningMeans.at(init_centers)
    steps_per_pass = round(_DRAWS_PER_POINT / fraction)
    for first_step in range(0, steps, steps_per_pass):
        pass_steps = range(steps)[first_step : first_step + steps_per_pass]
        keyed_points = with_random_keys(points, key, seed, pass_steps)
        sampled = keyed_points.filter(
            col("_ticket") <= get(typed_literal(cutoffs, "array<bigint>"), "_draw")
        )
        with cached_points(
            sampled.select("_draw", "features"), init_centers.width, parted_by="_draw"
        ) as point_set:
            for step in pass_steps:
                means = means.absorb(point_set, col("_draw") == step, means.centers)

    sizes = cluster_members(points, means.centers).groupBy("cluster_id").count()
    fitted = means.centers.table(points.sparkSession, means.n_points).join(
        sizes, "cluster_id", "left"
    )
    return fitted.select(
        "cluster_id", "center", coalesce("count", lit(0)).alias("n_points")
    )


def trace_table(
    spark: SparkSession,
    trace: Sequence[RoundResult],
    init_centers: AnyCenters | None = None,
) -> DataFrame:
    """Return one ``TRACE_SCHEMA`` row per round and non-empty cluster, with ``init_centers`` as round 0 if given."""
    states = [(0, init_centers, None)] * (init_centers is not None) + [
        result[:3] for result in trace
    ]
    if isinstance(trace[0].centers, StoredCenters):
        return reduce(
            DataFrame.union,
            (
                centers.labelled(TRACE_SCHEMA, round_no)
                for round_no, centers, _ in states
            ),
        )
    rows = [
        row
        for round_no, centers, n_points in states
        for row in centers.rows(n_points, round_no)
    ]
    return create_small_dataframe(spark, rows, TRACE_SCHEMA)


def progress_table(spark: SparkSession, trace: Iterable[RoundResult]) -> DataFrame:
    """Return one row per round: ``round_no``, ``n_clusters``, ``n_moved`` and ``inertia``."""
    rows = [
        (result.round_no, len(result.centers), result.n_moved, result.inertia)
        for result in trace
    ]
    return create_small_dataframe(
        spark, rows, "round_no int, n_clusters int, n_moved bigint, inertia double"
    )


def _run_stored_round(
    round_no: int,
    points: DataFrame,
    centers: StoredCenters,
    prev_centers: StoredCenters | None,
) -> RoundResult:
    prev_id = col("cluster_id") if prev_centers else lit(None).cast("bigint")
    points = (cluster_members(points, prev_centers) if prev_centers else points).select(
        "features", prev_id.alias("before")
    )
    stats_vector = expr(
        "concat(array(double(cluster_id IS DISTINCT FROM before), distance * distance), features)"
    )
    assignments = cluster_members(points, centers).withColumn("figures", stats_vector)
    cluster_stats = vector_sum(
        assignments, "figures", 2 + centers.width, ["cluster_id"]
    ).selectExpr(
        "cluster_id",
        f"transform(slice(total, 3, {centers.width}), value -> value / n_rows) AS center",
        "n_rows AS n_points",
        "total[0] AS n_moved",
        "total[1] AS inertia",
    )
    updated = StoredCenters.of(cluster_stats, centers.width)
    inertia, n_moved = updated.frame.agg(F.sum("inertia"), F.sum("n_moved")).first()
    return RoundResult(round_no, updated, None, inertia or 0.0, int(n_moved or 0))


def _sample_initial_centers(
    points: DataFrame, key: str, point_set: PointSet, k: int, n_runs: int, seed: int
) -> list[list[tuple]]:
    """Return the key and features of each run's ``k`` points with the lowest random keys. All runs share one pass."""

    def collect_lowest_k(candidates: DataFrame) -> list[Row]:
        lowest_k = first_per_group(candidates, "_draw", k, "_ticket", key)
        return sorted(
            collect_model(
                lowest_k.select("_draw", "place", key, "features"), point_set.width
            )
        )

    keyed_points = with_random_keys(
        points.select(key, "features"), key, seed, range(n_runs)
    )
    sampled = collect_lowest_k(
        keyed_points.filter(is_sample_candidate(lit(point_set.n_points), lit(k)))
    )
    if len(sampled) < n_runs * min(k, point_set.n_points):
        # Fall back to all points: an earlier sample with the same seed may have removed those with low random keys.
        sampled = collect_lowest_k(keyed_points)
    return [
        [row[2:] for row in sampled if row[0] == run_no] for run_no in range(n_runs)
    ]


def _check_rounds(n_rounds: int) -> None:
    if n_rounds < 1:
        raise ValueError(f"k-means needs at least one round, not {n_rounds}")
