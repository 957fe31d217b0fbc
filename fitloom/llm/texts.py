"""Input normalization for the document operators, and Arrow helpers for batching and splitting text."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from fitloom.functions.runs import slices_by_size, sum_runs

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Batch size for operations that allocate tens of bytes per byte of input text.
SMALL_BATCH_BYTES = 512 << 10

_TEXT_BATCH_BYTES = 2 << 20
_MIN_TEXT_BYTES = 256
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def select_texts_with_ids(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_columns`` from rows with a non-null id, treating null text as empty."""
    text = coalesce(col("text"), lit("")).alias("text")
    return docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("bigint"), text, *extra_columns
    )


def use_small_batches(spark: SparkSession) -> None:
    """Set ``spark.sql.execution.arrow.maxBytesPerBatch`` to 4 MB, unless it is already set for the session.

    Spark's default batch size suits numeric data; with text, batches retain hundreds of megabytes of off-heap memory.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def map_texts(
    texts: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    run_bytes: int = _TEXT_BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to each batch from :func:`rebatch_by_text_size`, keeping worker memory usage low."""
    use_small_batches(texts.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, run_bytes):
            result = func(batch)
            release_memory()
            yield result

    return texts.mapInArrow(process_partition, schema)


def release_memory() -> None:
    """Return unused memory to the OS. The Arrow and C library allocators otherwise retain freed memory."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = _TEXT_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of up to ``max_bytes`` of ``text``, bounding the intermediate data per batch.

    An oversized text gets its own batch. Each text counts as at least ``_MIN_TEXT_BYTES``, which caps the row count.
    """
    carryover = []
    for batch in batches:
        rows = pa.concat_batches([*carryover, batch]) if carryover else batch
        sizes = np.maximum(pc.binary_length(rows["text"]).to_numpy(), _MIN_TEXT_BYTES)
        chunks = [rows[row_slice] for row_slice in slices_by_size(sizes, max_bytes)]
        yield from chunks[:-1]
        carryover = chunks[-1:]
    yield from carryover


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words, in order, and the word count per text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    return words.filter(is_nonempty), sum_runs(
        is_nonempty, word_lists.value_lengths().to_numpy()
    )
