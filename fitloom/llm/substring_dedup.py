"""Exact substring deduplication using relative Lempel-Ziv parsing against blocks of the corpus.

Factorizing every document against every block would be quadratic in the corpus size. Instead, blocks are partitioned
by content, and each passage is parsed against the only block in which it can have a long match:

1. Each batch of documents is parsed against itself, which resolves any number of duplicates within the batch.
2. For passages that still have an unresolved window, only the keys (see :mod:`fitloom.llm.anchors`) are shuffled. A
   passage with a unique key has no long match anywhere.
3. The remaining passages are grouped by key into reference blocks, sorted in corpus order, and parsed there.
4. A *hot* key, which occurs in very many batches, is first salted and parsed in many partitions. Only the passages
   still unresolved in their partition are merged into one block, so heavily duplicated text does not overload a task.

Hashes only determine partitioning. Removal is decided by comparing the actual words, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    greatest,
    struct,
)

from fitloom.functions.constants import prevent_inlining
from fitloom.functions.runs import (
    binary_column,
    slices_by_size,
    list_column,
    counts_to_offsets,
    raw_bytes,
    element_run_ids,
    positions_in_runs,
    sum_runs,
)
from fitloom.llm.anchors import Passages, isin_sorted, hash_to_32_bits
from fitloom.llm.lempel_ziv import repeated_windows
from fitloom.llm.texts import select_texts_with_ids, map_texts, rebatch_by_text_size
from fitloom.llm.words import Words, find_run_bounds, word_hashes
from fitloom.workspace import (
    materialize_and_clean_shuffles,
    get_partition_count,
    get_shuffle_partitions,
)

# Composite key that identifies and orders documents. The variant distinguishes texts that share an id.
_DOC_KEY_COLUMNS = ["doc_id", "variant"]
# A byte range within a document's text.
_SPAN_SCHEMA = "doc_id bigint, variant int, start int, stop int"
# The part column is a salt, which is 0 unless the key is hot.
_CANDIDATE_SPAN_SCHEMA = f"{_SPAN_SCHEMA}, key bigint, part int, settled boolean"
_PASSAGE_SCHEMA = f"{_SPAN_SCHEMA}, key bigint, part int, text binary"
_RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint, n_removed bigint, spans array<struct<first_word: bigint, n_words: bigint>>, "
    "text string"
)
_BLOCK_BYTES, _BLOCK_WORDS = 1 << 20, 1 << 18
# Texts are parsed in segments of at most this many windows, which bounds the indexing and parsing iterations.
_STRETCH_WINDOWS = 480
# The document sampling fraction, and the number of distinct sampled passages at which an anchor counts as crowded.
_SCOUTED_SHARE, _CROWD = 1 / 32, 8
# The number of sampled batches a key must occur in to count as hot, and the number of salt buckets for hot keys.
_HOT_RUNS, _HOT_PARTS = 256, 1024
_MAX_SKEWED_KEYS = 1 << 18


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Return each document's ``n_words``, ``n_removed``, removed word ``spans``, and deduplicated ``text``.

    Words are split on ASCII whitespace and compared without normalization. A word and its trailing whitespace are
    removed if the word is part of ``window`` consecutive words that also start earlier, either in a document with a
    smaller id or in the same document. Windows are matched against the original input, so the first occurrence is kept
    unless a duplicate overlaps it. Texts with fewer than ``window`` words are unchanged.

    Null text is treated as empty, and long texts are never truncated. Duplicate rows count as one document but each
    produces an output row. Different texts that share an id are ordered by hash. Rows with a null id are dropped, other
    columns are ignored, and empty input produces empty output.
    """
    if window < 2:
        raise ValueError("a window needs at least two words")
    spark = docs.sparkSession
    texts = select_texts_with_ids(docs).withColumn("variant", F.hash("text"))
    n_partitions = max(get_shuffle_partitions(spark), get_partition_count(texts))
    skewed_keys = spark.sparkContext.broadcast(_detect_skewed_keys(texts, window))

    local_spans = map_texts(
        texts,
        lambda run: _find_candidate_spans(run, window, *skewed_keys.value),
        _CANDIDATE_SPAN_SCHEMA,
    )
    key_count = count("*").over(Window.partitionBy("key", "part"))
    counted_spans = local_spans.repartition(n_partitions, "key", "part").withColumn(
        "n", key_count
    )
    candidates = materialize_and_clean_shuffles(
        counted_spans.filter("settled OR part > 0 OR n > 1").drop("n")
    )

    # Both joins reuse this shuffle of the texts.
    texts_by_doc = texts.repartition(n_partitions, *_DOC_KEY_COLUMNS).hint("merge")
    candidate_docs = texts_by_doc.join(
        _group_spans_by_document(candidates.filter("NOT settled"), "key", "part"),
        _DOC_KEY_COLUMNS,
    )
    passages = candidate_docs.mapInArrow(_cut_passages, _PASSAGE_SCHEMA).repartition(
        n_partitions, "key", "part"
    )
    spans = _find_repeated_spans(passages, window).union(
        candidates.filter("settled").select(*_DOC_KEY_COLUMNS, "start", "stop")
    )
    if skewed_keys.value.hot.size:
        # Prevent filter pushdown below the passage shuffle, so the shuffle is computed once and read twice.
        hot_passages = (
            passages.withColumn("is_hot", prevent_inlining(col("part") > 0))
            .filter("is_hot")
            .drop("is_hot")
        )
        spans = spans.union(
            _find_repeated_spans(
                _find_unresolved_passages(hot_passages, window).repartition(
                    n_partitions, "key"
                ),
                window,
            )
        )
    return map_texts(
        texts_by_doc.join(_group_spans_by_document(spans), _DOC_KEY_COLUMNS, "left"),
        _remove_spans,
        _RESULT_SCHEMA,
    )


class _SkewedKeys(NamedTuple):
    """Sorted arrays of anchors that would overflow a block (``crowded``) and keys that would skew a task (``hot``)."""

    crowded: np.ndarray
    hot: np.ndarray


def _detect_skewed_keys(texts: DataFrame, window: int) -> _SkewedKeys:
    """Detect skewed keys from a sample. They only affect load balancing, never the deduplication result."""

    def find_frequent_keys(skewed_anchors: np.ndarray) -> pa.Table:
        def extract_passage_keys(run: pa.RecordBatch) -> pa.RecordBatch:
            words = Words(run["text"])
            codes, vocabulary = words.coded()
            passages = Passages.of(
                word_hashes(vocabulary)[codes], words.counts, window, skewed_anchors
            )
            is_first = np.zeros(len(passages.keys), bool)
            is_first[np.unique(passages.keys, return_index=True)[1]] = True
            return pa.record_batch(
                {
                    "key": passages.keys,
                    "content": passages.contents,
                    "is_first": is_first,
                }
            )

        sampled_keys = map_texts(
            sample, extract_passage_keys, "key bigint, content bigint, is_first boolean"
        )
        cardinality_ratio = count_distinct("content") / _CROWD
        frequency_ratio = count_if("is_first") / _HOT_RUNS
        key_stats = sampled_keys.groupBy("key").agg(
            cardinality_ratio.alias("crowding"), frequency_ratio.alias("heat")
        )
        skew_ratio = greatest("crowding", "heat")
        return (
            key_stats.filter(skew_ratio >= 1)
            .orderBy(skew_ratio.desc())
            .limit(_MAX_SKEWED_KEYS)
            .toArrow()
        )

    def select_skewed_keys(metric: str, key_stats: pa.Table) -> np.ndarray:
        return np.sort(key_stats["key"].to_numpy()[key_stats[metric].to_numpy() >= 1])

    sample = texts.sample(_SCOUTED_SHARE, seed=0)
    anchor_stats = find_frequent_keys(np.zeros(0, np.int64))
    skewed_anchors = select_skewed_keys("crowding", anchor_stats)
    hot_keys = select_skewed_keys("heat", anchor_stats)
    if np.isin(hot_keys, skewed_anchors).any():
        # The windows of a skewed anchor are rekeyed individually, and any of the new keys may still be hot.
        hot_keys = select_skewed_keys("heat", find_frequent_keys(skewed_anchors))
    return _SkewedKeys(skewed_anchors, hot_keys)


def _group_spans_by_document(spans: DataFrame, *fields: str) -> DataFrame:
    """Collect ``spans`` into one row per document, so the array size is bounded by the document length."""
    return spans.groupBy(*_DOC_KEY_COLUMNS).agg(
        collect_list(struct("start", "stop", *fields)).alias("spans")
    )


def _find_candidate_spans(
    run: pa.RecordBatch, window: int, skewed_anchors: np.ndarray, hot_keys: np.ndarray
) -> pa.RecordBatch:
    """Return the duplicate spans within a batch, flagged ``settled``, and the passages with an unresolved window."""
    docs = _deduplicate_sorted_rows(
        run.sort_by([(name, "ascending") for name in _DOC_KEY_COLUMNS]),
        _DOC_KEY_COLUMNS,
    )
    words = Words(docs["text"])
    codes, vocabulary = words.coded()
    passages = Passages.of(
        word_hashes(vocabulary)[codes], words.counts, window, skewed_anchors
    )
    window_starts = positions_in_runs(passages.n_windows, passages.firsts)

    _, key_indices, key_counts = np.unique(
        passages.keys, return_inverse=True, return_counts=True
    )
    is_candidate, is_duplicate = np.zeros((2, len(words)), bool)
    is_candidate[window_starts] = np.repeat(
        key_counts[key_indices] > 1, passages.n_windows
    )
    first_windows, last_windows = find_run_bounds(
        is_candidate, positions_in_runs(words.counts, 1) % _STRETCH_WINDOWS == 0
    )
    lengths = last_windows - first_windows + window
    for segments in slices_by_size(lengths, _BLOCK_WORDS):
        positions = positions_in_runs(lengths[segments], first_windows[segments])
        is_duplicate[
            positions[repeated_windows(codes[positions], lengths[segments], window)]
        ] = True

    is_unresolved = (
        sum_runs(is_duplicate[window_starts], passages.n_windows) < passages.n_windows
    )
    unresolved = _windows_to_spans(
        docs,
        words,
        passages.firsts[is_unresolved],
        passages.lasts[is_unresolved],
        window,
    )
    resolved = _windows_to_spans(docs, words, *find_run_bounds(is_duplicate), window)
    candidates = pa.concat_batches([unresolved, resolved])
    is_resolved = np.arange(len(candidates)) >= len(unresolved)
    salts = candidates["doc_id"].to_numpy() ^ candidates["variant"].to_numpy()
    # Resolved spans only pass through the shuffle, so any key that distributes them evenly works.
    keys = np.append(passages.keys[is_unresolved], salts[is_resolved])
    salt_buckets = np.where(
        isin_sorted(keys, hot_keys), 1 + hash_to_32_bits(salts) % _HOT_PARTS, 0
    ).astype(np.int32)
    columns = [*candidates.columns, keys, salt_buckets, is_resolved]
    return pa.record_batch(
        columns, [*candidates.column_names, "key", "part", "settled"]
    )


def _cut_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs in batches:
        (data, offsets), doc_indices = raw_bytes(docs["text"]), element_run_ids(
            docs["spans"].value_lengths().to_numpy()
        )
        starts, stops, keys, salt_buckets = (
            field.to_numpy() for field in docs["spans"].flatten().flatten()
        )
        for rows in slices_by_size(stops - starts, _BLOCK_BYTES):
            sizes = stops[rows] - starts[rows]
            text = binary_column(
                data[
                    positions_in_runs(sizes, offsets[doc_indices[rows]] + starts[rows])
                ],
                counts_to_offsets(sizes),
            )
            fields = starts[rows], stops[rows], keys[rows], salt_buckets[rows]
            columns = [
                *docs.select(_DOC_KEY_COLUMNS).take(doc_indices[rows]).columns,
                *fields,
                text,
            ]
            yield pa.record_batch(
                columns, [*_DOC_KEY_COLUMNS, "start", "stop", "key", "part", "text"]
            )


def _find_repeated_spans(passages: DataFrame, window: int) -> DataFrame:
    """Return the spans that duplicate an earlier passage in the same partition."""
    return _sort_passages(passages).mapInArrow(
        lambda batches: (spans for spans, _ in _parse_blocks(batches, window)),
        _SPAN_SCHEMA,
    )


def _find_unresolved_passages(passages: DataFrame, window: int) -> DataFrame:
    """Return the passages with at least one window not seen earlier in the same partition."""
    sorted_passages = _sort_passages(passages)
    return sorted_passages.mapInArrow(
        lambda batches: (
            unresolved for _, unresolved in _parse_blocks(batches, window)
        ),
        _PASSAGE_SCHEMA,
    )


def _sort_passages(passages: DataFrame) -> DataFrame:
    """Sort each partition by key and position. The salt is ignored because each key's passages need corpus order."""
    return passages.sortWithinPartitions("key", *_DOC_KEY_COLUMNS, "start")


def _parse_blocks(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch]]:
    """Yield each block's duplicate spans and unresolved passages.

    A key can span blocks, so the last key's unresolved passages carry over to the next block.
    """
    carryover = []
    for batch in rebatch_by_text_size(batches, _BLOCK_BYTES):
        block = _deduplicate_sorted_rows(
            pa.concat_batches([*carryover, batch]), [*_DOC_KEY_COLUMNS, "start"]
        )
        words = Words(block["text"])
        keys = block["key"].to_numpy()
        is_duplicate = repeated_windows(words.coded()[0], words.counts, window)
        is_unresolved = sum_runs(is_duplicate, words.counts) <= words.counts - window
        yield _windows_to_spans(
            block,
            words,
            *find_run_bounds(is_duplicate),
            window,
            block["start"].to_numpy(),
        ), block.filter(is_unresolved)
        carryover = [block.filter(is_unresolved & (keys == keys[-1]))]


def _deduplicate_sorted_rows(
    rows: pa.RecordBatch, key_columns: list[str]
) -> pa.RecordBatch:
    """Deduplicate sorted rows on ``key_columns``, so a duplicate row does not count as an earlier occurrence."""
    values = np.array([rows[name].to_numpy() for name in key_columns])
    return rows.filter(np.append(True, (values[:, 1:] != values[:, :-1]).any(axis=0)))


def _windows_to_spans(
    rows: pa.RecordBatch,
    words: Words,
    first_windows: np.ndarray,
    last_windows: np.ndarray,
    window: int,
    base_offset: np.ndarray | int = 0,
) -> pa.RecordBatch:
    """Convert window ranges to ``_SPAN_SCHEMA`` rows. ``base_offset`` is each text's byte offset in its document."""
    row_indices = words.owners[first_windows]
    shifts = (base_offset - words.bounds[:-1])[row_indices]
    starts, stops = (
        np.array([words.starts[first_windows], words.stops[last_windows + window - 1]])
        + shifts
    ).astype(np.int32)
    return pa.record_batch(
        [*rows.select(_DOC_KEY_COLUMNS).take(row_indices).columns, starts, stops],
        [*_DOC_KEY_COLUMNS, "start", "stop"],
    )


def _remove_spans(docs: pa.RecordBatch) -> pa.RecordBatch:
    words = Words(docs["text"])
    doc_offsets = np.repeat(
        words.bounds[:-1], docs["spans"].value_lengths().fill_null(0).to_numpy()
    )
    span_bounds = (
        np.searchsorted(words.starts, doc_offsets + field.to_numpy())
        for field in docs["spans"].flatten().flatten()
    )
    n_opened, n_closed = (
        np.cumsum(np.bincount(positions, minlength=len(words) + 1))[:-1]
        for positions in span_bounds
    )
    is_removed = n_opened > n_closed

    text_ends = words.bounds[1:][words.owners]
    word_ends = np.minimum(np.append(words.starts[1:], len(words.data)), text_ends)
    first_words, last_words = find_run_bounds(is_removed, word_ends == text_ends)
    n_spans = np.bincount(words.owners[first_words], minlength=len(docs))
    sizes = word_ends[last_words] - words.starts[first_words]
    remaining_bytes = np.delete(
        words.data, positions_in_runs(sizes, words.starts[first_words])
    )
    spans = {
        "first_word": first_words
        - counts_to_offsets(words.counts)[words.owners[first_words]],
        "n_words": last_words - first_words + 1,
    }
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "n_words": words.counts,
            "n_removed": sum_runs(spans["n_words"], n_spans),
            "spans": list_column(pa.record_batch(spans).to_struct_array(), n_spans),
            "text": binary_column(
                remaining_bytes,
                words.bounds - counts_to_offsets(sum_runs(sizes, n_spans)),
            ).view(pa.string()),
        }
    )
