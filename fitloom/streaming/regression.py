"""Linear models trained incrementally on a feed of raw examples with ``width`` features."""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import attrgetter

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array, col, desc, max_by, posexplode, struct
from pyspark.sql.streaming import StreamingQuery

from fitloom.functions.dates import utc_day
from fitloom.operators.descent import (
    SAVED_STEP_SCHEMA,
    State,
    Step,
    UpdateRule,
    validate_measurement,
)
from fitloom.operators.exact_sums import SUMS_SCHEMA, ExactSums, exact_sums
from fitloom.operators.feed import as_initial_messages, compute_changes
from fitloom.operators.least_squares import solve_least_squares
from fitloom.operators.moments import Moments, combined, packed_size, sum_moments
from fitloom.operators.side_tables import iter_pages, rows_per_page
from fitloom.operators.validation import (
    add_intercept,
    assemble_examples,
    filter_valid_examples,
)
from fitloom.sources.keyed import KeyedTable
from fitloom.sources.versioned import SnapshotTable, VersionedTable
from fitloom.streaming.runtime import for_each_batch, deduplicate_messages
from fitloom.workspace import materialize

# One day's optimizer step and moments. ``entry`` is the number of log entries written before it.
_DAILY_STATE_SCHEMA = (
    f"arrived_day date, {SAVED_STEP_SCHEMA}, factor binary, entry bigint"
)
_FIT_SCHEMA = "weights array<double>, n_examples bigint, cost double"


def train_daily(
    feed: DataFrame, width: int, rule: UpdateRule, folder: str, every: str | None = None
) -> StreamingQuery:
    """Train from zero weights with each UTC day of ``arrived_at`` as one mini-batch. See :func:`read_daily_history`.

    A micro-batch needs only the state of the latest two days, regardless of the stream's age. A late message triggers
    a replay of the steps from its day onward using the saved moments, so the result does not depend on micro-batch
    boundaries or order.
    """
    valid_df = filter_valid_examples(feed.filter(~col("withdrawn")), width)
    messages = valid_df.select(
        "message_id", utc_day("arrived_at").alias("arrived_day"), "target", "features"
    )
    trainer = _DailyTrainer(feed.sparkSession, width + 1, rule, folder)
    return for_each_batch(
        add_intercept(deduplicate_messages(messages)), trainer.update, folder, every
    )


def read_daily_history(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``batch_rows``, pre-update ``cost`` and post-update ``weights`` per ``arrived_day`` with valid messages.

    The latest day's row can change until that day is complete.
    """
    return _read_daily_states(spark, folder, None, ["batch_rows", "cost", "weights"])


def maintain_least_squares_fit(
    examples: DataFrame,
    feed: DataFrame,
    width: int,
    folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the ``fit`` table as the least-squares fit over the current version of every example.

    ``examples`` provides the initial versions and is read only on the first run. The table has one row with
    ``weights``, ``n_examples`` and ``cost``; ``weights`` and ``cost`` are null while there are no valid examples.
    Out-of-order and duplicate messages do not affect the result.
    """
    initial_messages = as_initial_messages(examples)
    trainer = _IncrementalLeastSquares(examples.sparkSession, width, folder)
    trainer.start(initial_messages)
    return for_each_batch(
        feed.select(*initial_messages.columns), trainer.update, folder, every
    )


class _DailyTrainer:
    """Run one step per day. Closed days go to the ``days`` log, the latest two (one still open) to ``newest_days``."""

    def __init__(self, spark: SparkSession, width: int, rule: UpdateRule, folder: str):
        self._width = width
        self._rule = rule
        self._folder = folder
        self._log = VersionedTable(spark, f"{folder}/days")
        self._newest = SnapshotTable(spark, f"{folder}/newest_days")

    def update(self, batch: DataFrame, batch_id: int) -> None:
        latest_days = self._newest.read_rows(batch_id - 1) if batch_id else []
        moments_df = sum_moments(batch, self._width, "arrived_day").withColumnRenamed(
            "n_rows", "batch_rows"
        )
        incoming_days = self._by_day(materialize(moments_df))
        if first_day := next(incoming_days, None):
            if latest_days and first_day.arrived_day < latest_days[-1].arrived_day:
                history_df = materialize(
                    _read_daily_states(self._log.spark, self._folder, batch_id - 1)
                )
                is_earlier = col("arrived_day") < first_day.arrived_day
                prior_days = (
                    history_df.filter(is_earlier).orderBy(desc("arrived_day")).take(1)
                )
                replay_days = self._by_day(history_df.filter(~is_earlier))
            else:
                prior_days = latest_days[:-1]
                replay_days = latest_days[-1:]
            state = (
                State.after(prior_days[0])
                if prior_days
                else State.at(np.zeros(self._width))
            )
            moment_rows = heapq.merge(
                replay_days, [first_day], incoming_days, key=attrgetter("arrived_day")
            )
            latest_days = self._close_days(
                prior_days,
                self._steps(state, moment_rows),
                latest_days[-1].entry if latest_days else 0,
            )
        self._newest.write_rows(latest_days, _DAILY_STATE_SCHEMA, batch_id)

    def _by_day(self, days_df: DataFrame) -> Iterator[Row]:
        return chain.from_iterable(
            iter_pages(days_df, "arrived_day", packed_size(self._width))
        )

    def _steps(self, state: State, moment_rows: Iterable[Row]) -> Iterator[tuple]:
        for day, rows in groupby(moment_rows, attrgetter("arrived_day")):
            moments = combined(
                [
                    Moments.unpack(row.batch_rows, row.factor, self._width)
                    for row in rows
                ]
            )
            measurement = validate_measurement(moments.measure(state.weights))
            state = self._rule(state, measurement)
            yield day, *Step(measurement, state).saved_row(), moments.pack()[1]

    def _close_days(
        self, prior_days: list[Row], days: Iterator[tuple], log_version: int
    ) -> list[tuple]:
        """Write all days but the last to the log in pages, starting at ``log_version``, and return the latest two."""
        latest_days, page = [*(row[:-1] for row in prior_days), next(days)], []
        for day in chain(days, [None]):
            if day:
                page.append((*latest_days[-1], log_version))
                latest_days = [latest_days[-1], day]
            if page and (
                not day or len(page) == rows_per_page(packed_size(self._width))
            ):
                self._log.write_rows(page, _DAILY_STATE_SCHEMA, log_version)
                page, log_version = [], log_version + 1
        return [(*day, log_version) for day in latest_days]


def _read_daily_states(
    spark: SparkSession,
    folder: str,
    batch_id: int | None,
    columns: list[str] | None = None,
) -> DataFrame:
    """Read each day's state as of a micro-batch, by default the latest. Replayed days use their most recent entry."""
    snapshots = VersionedTable(spark, f"{folder}/newest_days")
    batch_id = max(snapshots.versions(), default=0) if batch_id is None else batch_id
    days_df = snapshots.read(batch_id)
    n_entries = max((row.entry for row in snapshots.read_rows(batch_id)), default=0)
    if n_entries:
        days_df = days_df.union(
            VersionedTable(spark, f"{folder}/days").read_log(stop=n_entries)
        )
    latest = max_by(struct(*(columns or days_df.columns[1:])), "entry").alias("latest")
    return days_df.groupBy("arrived_day").agg(latest).select("arrived_day", "latest.*")


class _IncrementalLeastSquares:
    """Track the current version of every example and the exact sums over the valid ones.

    Each micro-batch looks up the versions it replaces, subtracts them from the sums and adds the new ones. Compute and
    write costs therefore scale with the batch size, and withdrawing an example leaves no rounding error, however
    large its values. Version ``n`` of each table is the state after ``n`` micro-batches.
    """

    def __init__(self, spark: SparkSession, width: int, folder: str):
        self._width = width
        self._current = KeyedTable(spark, f"{folder}/current", "example_id")
        self._sums = SnapshotTable(spark, f"{folder}/moments")
        self._fits = SnapshotTable(spark, f"{folder}/fit")

    def start(self, initial_messages: DataFrame) -> None:
        if not self._fits.versions():
            self._current.create(initial_messages, initial_messages.count(), number=0)
            self._publish(
                0, exact_sums(self._usable(initial_messages), self._width + 1)
            )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        old_version = self._current.at(batch_id)
        changes = materialize(compute_changes(old_version.look_up(batch), batch))
        new_version = self._current.update(old_version, changes.select("new.*"))
        exploded_changes = changes.select(posexplode(array("old", "new"))).select(
            "pos", "col.*"
        )
        delta = exact_sums(
            self._usable(exploded_changes), self._width + 1, is_removed=col("pos") == 0
        )
        (saved_sums,) = self._sums.read_rows(batch_id)
        self._publish(new_version.number, ExactSums.unpack(*saved_sums) + delta)

    def _usable(self, messages: DataFrame) -> DataFrame:
        return assemble_examples(messages.filter(~col("withdrawn")), self._width)

    def _publish(self, version: int, sums: ExactSums) -> None:
        self._sums.write_rows([sums.pack()], SUMS_SCHEMA, version)
        moments = sums.moments()
        weights = (
            solve_least_squares(moments)
            if moments.n_rows and np.isfinite(moments.factor).all()
            else None
        )
        cost = None if weights is None else moments.measure(weights).cost
        self._fits.write_rows([(weights, moments.n_rows, cost)], _FIT_SCHEMA, version)
