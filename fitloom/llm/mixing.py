"""Sample a corpus to match target token proportions by source, language and topic simultaneously.

:mod:`fitloom.llm.raking` calibrates a sampling probability for each stratum (combination of labels), and each document
is sampled with its stratum's probability. Sampling is without replacement and never shuffles the documents.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    greatest,
    lit,
    regexp_count,
    struct,
    to_json,
    xxhash64,
)

from fitloom.functions.tickets import uniform
from fitloom.llm.raking import Axis, rake
from fitloom.llm.stretches import (
    has_matching_id,
    is_in_range_index,
    row_range_id,
    ensure_file_backed,
)
from fitloom.llm.texts import (
    SMALL_BATCH_BYTES,
    WORD_PATTERN,
    map_texts,
    rebatch_by_text_size,
)
from fitloom.llm.tokenization import ENCODE_BATCH_BYTES, get_shared_tokenizer
from fitloom.llm.topics import with_topics, word_profiles
from fitloom.workspace import materialize

# Use a dedicated random stream so the sample is independent of other draws with the same seed.
_RANDOM_STREAM_ID = 1


def word_count() -> Column:
    """Approximate a document's token count without a tokenizer: its word count plus one for the end token."""
    return coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)) + 1


def compute_document_metadata(
    docs: DataFrame, tokenizer_path: str, n_topics: int, seed: int = 42
) -> DataFrame:
    """Return each row's sampling metadata: ``doc_id``, ``lang``, ``source``, ``n_tokens`` and a learned ``topic``.

    ``n_tokens`` counts the full tokenized text plus one end token, consistent with packing. Texts are read once. Null,
    empty or blank texts have no topic. Duplicate rows and rows with a null id are processed like any other. Empty
    input returns no rows.
    """
    tokenizer = get_shared_tokenizer(docs.sparkSession, tokenizer_path)

    def extract_features(batch: pa.RecordBatch) -> pa.RecordBatch:
        n_tokens = pa.array(
            tokenizer.encoder().encode(batch["text"])[1] + 1, pa.int64()
        )
        profiles = pa.concat_arrays(
            [
                word_profiles(part["text"])
                for part in rebatch_by_text_size([batch], SMALL_BATCH_BYTES)
            ]
        )
        return (
            batch.drop_columns("text")
            .append_column("n_tokens", n_tokens)
            .append_column("profile", profiles)
        )

    texts = docs.selectExpr(
        "bigint(doc_id)", "string(lang)", "string(source)", "coalesce(text, '') AS text"
    )
    schema = "doc_id bigint, lang string, source string, n_tokens bigint, profile array<float>"
    return with_topics(
        materialize(map_texts(texts, extract_features, schema, ENCODE_BATCH_BYTES)),
        n_topics,
        seed=seed,
    )


def compute_sampling_probabilities(
    docs: DataFrame,
    axes: Sequence[Axis],
    token_count: Column,
    keep_fraction: float,
    seed: int = 42,
) -> DataFrame:
    """Return each row's ``doc_id``, labels, ``n_tokens``, calibrated ``probability``, and ``kept`` flag.

    In expectation, the sample contains ``keep_fraction`` of the tokens and matches every axis's target proportions. A
    label with too few tokens to meet its target is kept in full, and the other labels make up the shortfall. If the
    axes conflict, the last one takes precedence and a warning is logged.

    A null or negative ``token_count`` is treated as zero. The random draw depends only on the seed and ``doc_id``, so
    duplicate rows share a draw, as do all rows with a null id. Empty input returns no rows.
    """
    metadata = materialize(
        docs.select("doc_id", _nonnegative_token_count(token_count), _stratum_key(axes))
    )
    with_probabilities = rake(metadata, axes, keep_fraction).added_to(metadata)
    labels = (get("cell", index).alias(axis.name) for index, axis in enumerate(axes))
    return with_probabilities.select(
        "doc_id", *labels, "n_tokens", "probability", _is_sampled(seed).alias("kept")
    )


def mix_documents(
    docs: DataFrame,
    axes: Sequence[Axis],
    token_count: Column,
    keep_fraction: float,
    seed: int = 42,
) -> DataFrame:
    """Return the rows that :func:`compute_sampling_probabilities` marks as ``kept``, with all their columns.

    If the probability table is too large to broadcast, only ids and labels are shuffled for the join, and the source
    files are then filtered by the sampled keys.
    """
    probabilities = rake(
        docs.select(_nonnegative_token_count(token_count), _stratum_key(axes)),
        axes,
        keep_fraction,
    )
    if probabilities.is_small:
        keyed_docs = docs.select(struct("*").alias("doc"), "doc_id", _stratum_key(axes))
        return (
            probabilities.added_to(keyed_docs).filter(_is_sampled(seed)).select("doc.*")
        )
    docs = ensure_file_backed(docs)
    range_id = row_range_id(docs)
    key = xxhash64("doc_id", to_json(_stratum_key(axes)))
    metadata = materialize(
        docs.select(
            range_id.alias("stretch"), key.alias("key"), "doc_id", _stratum_key(axes)
        )
    )
    return docs.filter(
        is_in_range_index(
            range_id,
            key,
            probabilities.added_to(metadata).filter(_is_sampled(seed)),
            metadata.count(),
        )
    )


def filter_sampled_documents(docs: DataFrame, sampling_results: DataFrame) -> DataFrame:
    """Filter ``docs`` to the ids marked ``kept`` by running :func:`compute_sampling_probabilities` on their metadata.

    No text is shuffled. Rows that share an id are all kept if any of them was sampled. Null ids match each other.
    """
    docs = ensure_file_backed(docs)
    return docs.filter(
        has_matching_id(
            docs, materialize(sampling_results.filter("kept").select("doc_id"))
        )
    )


def _stratum_key(axes: Sequence[Axis]) -> Column:
    return (
        array(*(axis.label.cast("string") for axis in axes))
        .cast("array<string>")
        .alias("cell")
    )


def _nonnegative_token_count(token_count: Column) -> Column:
    return greatest(token_count.cast("bigint"), lit(0)).alias("n_tokens")


def _is_sampled(seed: int) -> Column:
    return uniform("doc_id", seed, _RANDOM_STREAM_ID) < col("probability")
