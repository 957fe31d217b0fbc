"""Reservoir sampling: a fixed-size uniform sample of a stream of unknown length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from fitloom.functions.tickets import ticket
from fitloom.operators.ordering import take_first
from fitloom.operators.sampling import DEFAULT_SEED
from fitloom.sources.versioned import SnapshotTable
from fitloom.streaming.runtime import for_each_batch


def maintain_sample(
    df: DataFrame,
    key: str,
    n: int,
    folder: str,
    seed: int = DEFAULT_SEED,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the ``sample`` table with ``n`` rows with distinct keys, or one row per key if there are fewer keys.

    The sample holds the rows with the lowest seeded key hashes, so it matches the batch sample of the same rows.
    Duplicates have the same hash and cannot bias the selection, so the sample itself is the only state needed.
    """
    if n < 1:
        raise ValueError(f"a sample needs at least one row, not {n}")
    table = SnapshotTable(df.sparkSession, f"{folder}/sample")

    def update_sample(batch: DataFrame, batch_id: int) -> None:
        if batch_id:
            reservoir = table.read(batch_id - 1)
            n_sampled, max_hash = reservoir.agg(
                count("*"), F.max(ticket(key, seed))
            ).first()
            batch = reservoir.unionByName(
                batch.filter(ticket(key, seed) < max_hash) if n_sampled >= n else batch
            )
        sample_df = take_first(
            batch.dropDuplicates([key]), n, ticket(key, seed), key, name="_place"
        )
        table.write(sample_df.drop("_place"), version=batch_id)

    return for_each_batch(df, update_sample, folder, every)
