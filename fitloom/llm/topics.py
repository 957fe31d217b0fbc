"""Unsupervised topic clustering: k-means on the hashed word counts of each document.

Word counts reflect a text's language much more strongly than its subject, so the features are mean-centered per
language before clustering.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_size, col, when, xxhash64, zip_with

from fitloom.functions.runs import list_column
from fitloom.llm.joins import look_up
from fitloom.llm.words import Words, word_hashes
from fitloom.operators.centers import load_centers, with_nearest_center
from fitloom.operators.folds import vector_mean
from fitloom.operators.kmeans import kmeans_init, kmeans_trace
from fitloom.workspace import materialize

PROFILE_WIDTH = 64


def word_profiles(texts: pa.Array) -> pa.Array:
    """Return an L2-normalized vector of log-scaled term frequencies per text, or an empty one if it has no words.

    Uses feature hashing (Weinberger et al., 2009): a word's hash sets its index and sign, so no vocabulary is needed.
    """
    words = Words(pc.ascii_lower(texts))
    codes, distinct_words = words.coded()
    doc_word_keys, counts = np.unique(words.owners << 32 | codes, return_counts=True)
    hashes = word_hashes(distinct_words).view(np.int64)[doc_word_keys & 0xFFFFFFFF]
    buckets = (doc_word_keys >> 32) * PROFILE_WIDTH + hashes % PROFILE_WIDTH
    weights = np.sign(hashes) * (1 + np.log(counts))
    sums = np.bincount(buckets, weights, len(texts) * PROFILE_WIDTH).reshape(
        -1, PROFILE_WIDTH
    )[words.counts > 0]
    unit_vectors = sums / np.linalg.norm(sums, axis=1, keepdims=True).clip(1e-9)
    return list_column(
        unit_vectors.astype(np.float32).ravel(), PROFILE_WIDTH * (words.counts > 0)
    )


def with_topics(
    profiles: DataFrame, n_topics: int, n_rounds: int = 6, seed: int = 42
) -> DataFrame:
    """Replace ``profile`` with a 0-based ``topic`` in a materialized table of ``doc_id``, ``lang`` and ``profile``.

    Every iteration uses all documents without shuffling them. Documents without words get no topic, and a null
    ``lang`` is treated as its own language. There may be fewer than ``n_topics`` topics if the data cannot fill them.
    """
    docs = profiles.withColumn("language", array("lang"))
    has_words = array_size("profile") > 0
    means = materialize(
        vector_mean(
            docs.filter(has_words), "profile", PROFILE_WIDTH, ["language"]
        ).drop("n_rows")
    )
    centered_profile = when(
        has_words, zip_with("profile", "mean", lambda value, mean: value - mean)
    )
    centered = look_up(docs, means, "language", "doc_id", "left").withColumn(
        "features", centered_profile
    )

    points = centered.filter(has_words).select(
        xxhash64("doc_id", "lang", "profile").alias("key"), "features"
    )
    initial_centers = load_centers(
        kmeans_init(points, "key", n_topics, seed), PROFILE_WIDTH
    )
    labelled = with_nearest_center(
        centered, kmeans_trace(points, initial_centers, n_rounds)[-1].centers
    )
    return labelled.select(
        *profiles.drop("profile").columns, col("cluster_id").alias("topic")
    )
