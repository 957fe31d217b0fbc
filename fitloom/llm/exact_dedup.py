"""Two-pass exact deduplication that shuffles only candidate duplicates.

The first pass hashes every text and builds a Bloom filter of the hashes that may occur more than once. In the second,
a row whose hash is not in the filter is known to be unique and skips the shuffle. The remaining rows are grouped by
their full SHA-256, so a false positive costs an extra shuffled row but never changes the result.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, lower, xxhash64

from fitloom.llm.bloom import flag_duplicate_candidates, split_by_ids
from fitloom.llm.joins import salted_join
from fitloom.llm.texts import select_texts_with_ids, map_texts
from fitloom.workspace import materialize


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return each ``doc_id`` with ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are duplicates if they are identical after lowercasing A-Z, and the largest ``doc_id`` in each group is kept.
    Null text is treated as empty, texts are hashed without truncation, and rows with a null id are dropped. Duplicate
    rows are all reported and counted, with the same result. Empty input returns no rows.
    """
    digests = map_texts(
        select_texts_with_ids(docs),
        _compute_text_digests,
        "doc_id bigint, digest binary",
    )
    flagged = flag_duplicate_candidates(materialize(digests), xxhash64("digest"))

    unique = flagged.filter(~col("suspect")).withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1)}
    )
    candidates = flagged.filter("suspect")
    groups = candidates.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    return unique.unionByName(
        salted_join(candidates, groups, "digest", "doc_id")
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        (col("doc_id") == col("keep_id")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows kept by :func:`exact_duplicates`, with all their columns. Unique documents are not shuffled.

    Duplicate rows are reduced to one. An id with several distinct texts is kept if any of them is kept, and rows with
    a null id are always kept.
    """
    id_stats = (
        exact_duplicates(docs)
        .groupBy("doc_id")
        .agg(F.max("kept").alias("kept"), count("*").alias("n_rows"))
    )
    duplicate_ids = materialize(id_stats.filter(~col("kept") | (col("n_rows") > 1)))
    unaffected, candidates = split_by_ids(docs, duplicate_ids)
    retained = candidates.join(
        duplicate_ids.filter(~col("kept")).select("doc_id"), "doc_id", "left_anti"
    )
    return unaffected.unionByName(retained.dropDuplicates(["doc_id", "text"]))


def _compute_text_digests(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Compute each text's SHA-256 after lowercasing A-Z.

    Uses Arrow because Spark's ``lower`` also lowercases non-ASCII letters and ``translate`` is slow.
    """
    digests = [
        hashlib.sha256(text.as_buffer()).digest()
        for text in pc.ascii_lower(docs["text"])
    ]
    return pa.record_batch({"doc_id": docs["doc_id"], "digest": digests})
