"""Score document quality by combining a text classifier with host and path priors.

A logistic regression on whole-text statistics gives the *evidence*: the log-likelihood ratio of good versus bad
documents. :mod:`fitloom.llm.site_priors` gives a leave-one-out prior from the site's other documents. Bayes' rule adds
the two in log-odds space, so the prior decides borderline cases while strong evidence dominates on any site.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    lit,
    log,
    tanh,
    when,
    xxhash64,
)

from fitloom.functions.matrices import row_slices, to_matrix, to_vectors
from fitloom.functions.runs import (
    raw_bytes,
    element_run_ids,
    positions_in_runs,
    sum_runs,
)
from fitloom.functions.tickets import ticket
from fitloom.llm.bloom import exclude_ids
from fitloom.llm.site_priors import with_site_priors
from fitloom.llm.texts import (
    SMALL_BATCH_BYTES,
    select_texts_with_ids,
    map_texts,
    release_memory,
    split_words,
)
from fitloom.workspace import materialize

logger = logging.getLogger(__name__)

_MAX_WORD_BYTES = 16
_N_REPETITION_FEATURES = 6
N_FEATURES = 256 + _MAX_WORD_BYTES + _N_REPETITION_FEATURES

_EXAMPLE_SCHEMA = "doc_id bigint, label double, features array<float>"
_SCORED_SCHEMA = (
    "doc_id bigint, host bigint, path bigint, blank boolean, evidence double"
)
_MAX_NEWTON_STEPS = 50


@dataclass(frozen=True)
class QualityClassifier:
    """A logistic regression on :func:`text_features`, with the positive rate of its training set."""

    weights: np.ndarray
    intercept: float
    base_rate: float
    is_taught: bool = True

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 20_000,
        ridge: float = 0.01,
        seed: int = 42,
    ) -> QualityClassifier:
        """Train on a uniform sample of at most ``max_examples`` labelled documents.

        Labels other than 0 and 1, and labels with no matching document, are ignored; multiple labels per document are
        averaged. If either class is missing, logs a warning and returns an untrained classifier (``is_taught=False``).
        """
        texts = select_texts_with_ids(docs)
        matched_labels = _usable(labels).join(texts, "doc_id", "left_semi")
        sampled_labels = broadcast(
            matched_labels.orderBy(ticket("doc_id", seed)).limit(max_examples)
        )

        def extract_features(batch: pa.RecordBatch) -> pa.RecordBatch:
            features = to_vectors(text_features(batch["text"]).astype(np.float32))
            return batch.drop_columns("text").append_column("features", features)

        examples = map_texts(
            texts.join(sampled_labels, "doc_id"),
            extract_features,
            _EXAMPLE_SCHEMA,
            SMALL_BATCH_BYTES,
        )
        features, targets = _to_sorted_arrays(
            examples.dropDuplicates(["doc_id"]).toArrow()
        )
        release_memory()
        if not 0 < targets.sum() < len(targets):
            logger.warning(
                "the labels do not show both good and bad documents, so none is rejected without a label"
            )
            return cls(np.zeros(N_FEATURES), 0.0, 0.5, is_taught=False)
        return cls(
            *_fit_logistic_regression(features, targets, ridge), float(targets.mean())
        )

    def evidence(self, features: np.ndarray) -> np.ndarray:
        return (
            features @ self.weights
            + self.intercept
            - math.log(self.base_rate / (1 - self.base_rate))
        )


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    min_quality: float = 0.5,
    classifier: QualityClassifier | None = None,
) -> DataFrame:
    """Return each document's ``evidence``, ``host_prior``, ``path_prior``, posterior ``quality`` and ``kept`` flag.

    ``host`` and ``path`` identify a document's site and section; for web pages, see ``url_host`` and ``url_section``.
    Every document contributes to its site's statistics, using its label if it has one and the predicted probability
    otherwise. If no ``classifier`` is given, one is fitted to ``labels``.

    Null, empty or blank texts get quality 0 and are never kept. A single-class or empty label set carries no
    information about other documents or sites: quality then falls back to the document's label, or 1 if unlabelled.
    Null is treated as a distinct host or path. Rows with a null id are dropped, duplicate rows are preserved, and empty
    input returns an empty DataFrame.
    """
    classifier = classifier or QualityClassifier.fit(docs, labels)

    def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        is_blank = pc.equal(
            pc.binary_length(pc.ascii_trim_whitespace(batch["text"])), 0
        )
        evidence = pa.array(classifier.evidence(text_features(batch["text"])))
        return (
            batch.drop_columns("text")
            .append_column("blank", is_blank)
            .append_column("evidence", evidence)
        )

    texts = select_texts_with_ids(
        docs, _site_key(host).alias("host"), _site_key(host, path).alias("path")
    )
    classified = map_texts(texts, score_batch, _SCORED_SCHEMA, SMALL_BATCH_BYTES)
    predicted_prob = _posterior(lit(classifier.base_rate))
    outcomes = classified.join(_usable(labels), "doc_id", "left").withColumn(
        "outcome", coalesce("label", predicted_prob)
    )

    raw_quality = (
        _posterior(col("path_prior"))
        if classifier.is_taught
        else coalesce("label", lit(1.0))
    )
    quality = when(col("blank"), 0.0).otherwise(raw_quality)
    is_kept = ~col("blank") & (quality >= min_quality)
    scored = with_site_priors(materialize(outcomes))
    return scored.select(
        "doc_id",
        "evidence",
        "host_prior",
        "path_prior",
        quality.alias("quality"),
        is_kept.alias("kept"),
    )


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    min_quality: float = 0.5,
) -> DataFrame:
    """Drop the rows that :func:`score_quality` rejects, preserving all columns.

    Rows with the same id are kept or dropped together. Rows with a null id are kept.
    """
    return exclude_ids(
        docs, score_quality(docs, labels, host, path, min_quality).filter(~col("kept"))
    )


def text_features(texts: pa.Array) -> np.ndarray:
    """Compute language-agnostic features for each text, scaled to roughly [0, 1].

    The features are the square roots of the normalized byte and word-length histograms, which capture symbols,
    capitalization and lists, followed by the log word count and unigram and bigram repetition statistics.
    """
    data, offsets = raw_bytes(texts)
    words, n_words = split_words(texts)
    word_lengths = np.minimum(pc.binary_length(words).to_numpy(), _MAX_WORD_BYTES) - 1
    histograms = [
        _normalized_histograms(data, np.diff(offsets), 256),
        _normalized_histograms(word_lengths, n_words, _MAX_WORD_BYTES),
    ]

    # Dictionary-encode (text index, word) pairs so that a single bincount over the batch gives per-text counts.
    text_indices = element_run_ids(n_words)
    word_codes = _codes(text_indices << 32 | _codes(words))
    prev_codes = np.where(
        positions_in_runs(n_words) > 0, np.roll(word_codes, 1), len(word_codes)
    )
    bigram_codes = _codes(prev_codes << 32 | word_codes)
    word_counts = np.bincount(word_codes)[word_codes]
    bigram_counts = np.bincount(bigram_codes)[bigram_codes]
    repeat_ratio = (word_counts - 1) / n_words[text_indices]
    signals = [
        1 / word_counts,
        1 / bigram_counts,
        bigram_counts > 2,
        prev_codes == word_codes,
        repeat_ratio,
    ]
    repetition = [
        sum_runs(signal, n_words) / np.maximum(n_words, 1) for signal in signals
    ]
    return np.column_stack(
        [*map(np.sqrt, histograms), np.log1p(n_words) / 10, *repetition]
    )


def _normalized_histograms(
    values: np.ndarray, counts: np.ndarray, n_bins: int
) -> np.ndarray:
    bin_counts = np.bincount(
        element_run_ids(counts) * n_bins + values, minlength=len(counts) * n_bins
    )
    return bin_counts.reshape(-1, n_bins) / np.maximum(counts, 1)[:, None]


def _codes(values: np.ndarray | pa.Array) -> np.ndarray:
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def _to_sorted_arrays(examples: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the float32 feature matrix and the labels, both sorted by ``doc_id``."""
    order = np.argsort(examples["doc_id"].to_numpy())
    features = np.empty((len(examples), N_FEATURES), np.float32)
    chunks = examples["features"].chunks
    for chunk, row_indices in zip(
        chunks, np.split(np.argsort(order), np.cumsum(list(map(len, chunks))))
    ):
        features[row_indices] = to_matrix(chunk, N_FEATURES)
    return features, examples["label"].to_numpy()[order]


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray, ridge: float
) -> tuple[np.ndarray, float]:
    """Fit the weights and intercept by Newton's method, with a backtracking line search on the L2-regularized loss."""

    def compute_logits(params: np.ndarray) -> np.ndarray:
        return (
            np.concatenate([features[rows] @ params[1:] for rows in slices]) + params[0]
        )

    def compute_loss(params: np.ndarray) -> float:
        return (
            np.sum(
                np.logaddexp(0, compute_logits(params))
                - targets * compute_logits(params)
            )
            + ridge / 2 * params @ params
        )

    params, slices = np.zeros(1 + features.shape[1]), list(
        row_slices(len(features), features.shape[1])
    )
    for _ in range(_MAX_NEWTON_STEPS):
        probs = 0.5 + 0.5 * np.tanh(compute_logits(params) / 2)
        gradient = ridge * params
        hessian = ridge * np.eye(len(params))
        for rows in slices:
            design = np.insert(features[rows].astype(np.float64), 0, 1.0, axis=1)
            gradient += design.T @ (probs - targets)[rows]
            design *= np.sqrt(probs * (1 - probs))[rows, None]
            hessian += design.T @ design
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-8:
            break
        while compute_loss(params - step) > compute_loss(params):
            step /= 2
        params -= step
    return params[1:], float(params[0])


def _usable(labels: DataFrame) -> DataFrame:
    return (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )


def _site_key(*levels: Column) -> Column:
    """Hash the site hierarchy levels, distinguishing null from any value and from an omitted level."""
    return xxhash64(*(part for level in levels for part in (level.isNull(), level)))


def _posterior(prior: Column) -> Column:
    return 0.5 + 0.5 * tanh((col("evidence") + log(prior / (1 - prior))) / 2)
