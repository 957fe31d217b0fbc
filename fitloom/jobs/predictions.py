"""A predictions table maintained incrementally from a change feed of inserted, updated and deleted examples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit

from fitloom.operators.feed import compute_changes
from fitloom.operators.scoring import predict
from fitloom.operators.validation import add_intercept, filter_valid_vectors
from fitloom.sources.keyed import KeyedTable
from fitloom.workspace import materialize, scratch_scope

_VERSION_COLUMNS = ["example_id", "recorded_at", "message_id"]


class PredictionTable:
    """Each model's prediction for the latest version of every example, for raw examples with ``width`` features.

    A merge appends only the changed predictions, so write volume scales with the batch size, not the table size. Every
    example changed by the feed also has a version row with a null ``model_id``. For a deleted example, that row remains
    as a tombstone, so a stale message cannot restore it. A merge looks up only version rows and skips files that have
    none: regardless of how its ids are distributed, it scans only changed or compacted data, never the initial load.
    """

    def __init__(self, path: str, models: DataFrame, width: int):
        self._table = KeyedTable(models.sparkSession, path, "example_id")
        self._models = models.select("model_id", "weights")
        self._width = width

    def load(self, examples: DataFrame) -> None:
        """Overwrite the table with predictions for an initial snapshot. Any feed message supersedes these rows."""
        null_version = {
            "recorded_at": lit(None).cast("timestamp"),
            "message_id": lit(None).cast("bigint"),
        }
        predictions = self._predict(
            examples.select("example_id", "features").withColumns(null_version)
        )
        self._table.create(predictions, examples.count() * self._models.count())

    def merge(self, feed: DataFrame) -> bool:
        """Apply upserts and deletes newer than the stored versions. Return False without writing if there are none."""
        snapshot = self._table.at()
        current_versions = snapshot.look_up(feed, isnull("model_id")).select(
            *_VERSION_COLUMNS
        )
        with scratch_scope(feed.sparkSession):
            messages = feed.select(*_VERSION_COLUMNS, "withdrawn", "features")
            changes = materialize(
                compute_changes(current_versions, messages).select("new.*")
            )
            if changes.isEmpty():
                return False
            upserts = self._predict(changes.filter(~col("withdrawn")))
            self._table.update(
                snapshot,
                upserts.unionByName(
                    changes.select(*_VERSION_COLUMNS), allowMissingColumns=True
                ),
            )
        return True

    def read(self) -> DataFrame:
        """Return ``model_id``, ``example_id``, ``message_id`` (null for the initial load) and ``prediction``."""
        predictions = self._table.at().read().filter(isnotnull("model_id"))
        return predictions.select("model_id", "example_id", "message_id", "prediction")

    def _predict(self, examples: DataFrame) -> DataFrame:
        scored = predict(
            add_intercept(filter_valid_vectors(examples, self._width)),
            self._models,
            self._width + 1,
        )
        return scored.select(*_VERSION_COLUMNS, "model_id", "prediction")
