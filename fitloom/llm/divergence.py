"""Audit vocabulary divergence between the sources of each language and find each source's most distinctive terms.

Tasks convert texts to sparse term counts, which are shuffled once. All subsequent arithmetic uses integers, so the
result is exact. A term's *smoothed frequency* is ``1 + floor(10^9 * (count + 2) / (N + 2 V))`` for ``N`` occurrences of
``V`` retained terms, and the *divergence* of two frequencies is ``floor((p - q)² / (p + q))``. Summed over all terms,
this is the triangular discrimination (Topsøe, 2000), which ranges from 0 to about ``2 * 10^9``.
"""

from __future__ import annotations

import string
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from fitloom.llm.joins import look_up
from fitloom.llm.texts import use_small_batches
from fitloom.workspace import materialize, get_partition_count, get_shuffle_partitions

_SCALE = 1_000_000_000
_SMOOTHING = 2
# Every non-letter ASCII character is a term separator.
_SEPARATORS = bytes(
    byte for byte in range(128) if chr(byte) not in string.ascii_letters
)
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
# A task flushes its buffered counts once they exceed this many entries (about 150 MB).
_MAX_HELD_COUNTS = 1 << 20
# Sources are compared in tiles, each covering two blocks of sources and one shard of terms.
_SOURCES_PER_BLOCK = 64
_MIN_SHARD_TERMS, _MAX_SHARD_TERMS = 64, 8192


def source_divergence(
    docs: DataFrame, min_docs: int = 10, n_terms: int = 10
) -> DataFrame:
    """Return ``lang, source, part, item, value, rank`` for each language and source, using every text in full.

    A term is a run of letters and non-ASCII characters, with A-Z lowercased. Each language retains the terms that
    appear in at least ``min_docs`` of its documents. Where ``part`` is ``pair``, ``item`` is another source of the same
    language and ``value`` is their divergence summed over all retained terms. Where ``part`` is ``term``, ``item`` is
    one of the ``n_terms`` terms most overrepresented in the source relative to its language. Rows are ranked by
    descending value, with ties broken by ``item``.

    A null text, language or source is treated as an empty string. A source with no terms is still compared, and if its
    language retains none, all values are 0. Every row counts as a document, including duplicates and rows without an
    id. Other columns are ignored, invalid UTF-8 bytes are preserved, and empty input returns no rows.
    """
    texts = docs.selectExpr("string(lang)", "string(source)", "string(text)").fillna("")
    counts = materialize(_count_retained_terms(texts, min_docs))
    groups = materialize(_build_source_groups(texts, counts))
    freqs = look_up(counts, groups, "group", "term").withColumn(
        "p", _smoothed_frequency("count", "n_in_group")
    )

    overrepresented = freqs.withColumn(
        "q", _smoothed_frequency("lang_count", "n_in_lang")
    ).filter("p > q")
    terms = _rank_values(
        overrepresented.selectExpr(
            "group.*", "term AS item", "(p - q) * (p - q) div (p + q) AS value"
        ),
        "term",
    )
    return _rank_values(_pairwise_divergences(freqs, groups), "pair").union(
        terms.filter(col("rank") <= n_terms)
    )


def term_counts(texts: DataFrame) -> DataFrame:
    """Return partial occurrence (``count``) and document (``n_docs``) counts per ``lang``, ``source`` and ``term``."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = defaultdict(lambda: (Counter(), Counter()))
        n_buffered = 0
        for batch in batches:
            for lang, source, text in zip(*batch.to_pydict().values()):
                doc_terms, (counts, n_docs) = (
                    Counter(text.translate(_NORMALIZATION_TABLE).split()),
                    counters[lang, source],
                )
                n_before = len(counts)
                # Pass iterables because ``update`` loops in Python when given a mapping.
                counts.update(doc_terms.elements())
                n_docs.update(doc_terms.keys())
                n_buffered += len(counts) - n_before
                if n_buffered > _MAX_HELD_COUNTS:
                    yield from _flush_term_counts(counters)
                    n_buffered = 0
        yield from _flush_term_counts(counters)

    use_small_batches(texts.sparkSession)
    binary_texts = texts.selectExpr("binary(lang)", "binary(source)", "binary(text)")
    return binary_texts.mapInArrow(
        count_terms,
        "lang string, source string, term string, count bigint, n_docs bigint",
    )


def _flush_term_counts(
    counters: dict[tuple[bytes, bytes], tuple[Counter, Counter]],
) -> Iterator[pa.RecordBatch]:
    while counters:
        (lang, source), (counts, n_docs) = counters.popitem()
        # Both counters have the same insertion order, so their values are aligned.
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(counts)).view(pa.string()),
                "source": pa.repeat(source, len(counts)).view(pa.string()),
                "term": pa.array(list(counts), pa.binary()).view(pa.string()),
                "count": np.fromiter(counts.values(), np.int64),
                "n_docs": np.fromiter(n_docs.values(), np.int64),
            }
        )


def _count_retained_terms(texts: DataFrame, min_docs: int) -> DataFrame:
    """Return each retained term's ``count`` in every ``group`` that contains it, along with its ``lang_count``.

    ``leads`` is true for exactly one row per term and language.
    """
    n_partitions = max(
        get_shuffle_partitions(texts.sparkSession), get_partition_count(texts)
    )
    by_term = (
        term_counts(texts)
        .repartition(n_partitions, "term", "lang")
        .groupBy("term", "lang", "source")
    )
    term_window = Window.partitionBy("term", "lang")
    counts = by_term.agg(
        F.sum("count").alias("count"), F.sum("n_docs").alias("n_docs")
    ).select(
        struct("lang", "source").alias("group"),
        "term",
        "count",
        F.sum("count").over(term_window).alias("lang_count"),
        (col("source") == F.min("source").over(term_window)).alias("leads"),
        (F.sum("n_docs").over(term_window) >= min_docs).alias("is_kept"),
    )
    return counts.filter("is_kept").drop("is_kept")


def _build_source_groups(texts: DataFrame, counts: DataFrame) -> DataFrame:
    """Return each ``group`` with its source index within the language (``place``) and the group and language totals."""
    zero_counts = texts.selectExpr(
        "struct(lang, source) AS group", "0L AS count", "false AS leads"
    )
    by_group = (
        counts.select(*zero_counts.columns)
        .union(zero_counts)
        .groupBy("group.lang", "group.source")
    )
    lang_window = Window.partitionBy("lang")
    return by_group.agg(
        F.sum("count").alias("n_in_group"), count_if("leads").alias("n_led")
    ).select(
        struct("lang", "source").alias("group"),
        "n_in_group",
        F.sum("n_in_group").over(lang_window).alias("n_in_lang"),
        F.sum("n_led").over(lang_window).alias("n_kept"),
        F.count("*").over(lang_window).alias("n_sources"),
        (row_number().over(lang_window.orderBy("source")) - 1).alias("place"),
    )


def _smoothed_frequency(count: str, total: str) -> Column:
    # Cast to decimal because the product would overflow a bigint at a count of ten billion.
    scaled = f"CAST({count} + {_SMOOTHING} AS decimal(20, 0)) * {_SCALE}"
    return expr(f"1 + {scaled} div greatest({total} + {_SMOOTHING} * n_kept, 1)")


def _pairwise_divergences(freqs: DataFrame, groups: DataFrame) -> DataFrame:
    """Sum the divergence of each pair of sources in a language. Pairs are emitted only after aggregating a whole shard.

    Every shard also gets one null-term row per source, holding the default frequency for terms missing from it.
    """
    vocab_size = col("n_kept")
    spark = freqs.sparkSession
    parallelism = least(
        ceil(vocab_size / _MIN_SHARD_TERMS), lit(get_shuffle_partitions(spark))
    )
    n_shards = greatest(ceil(vocab_size / _MAX_SHARD_TERMS), parallelism, lit(1))
    term_shard = pmod(xxhash64("term"), n_shards).alias("shard")
    observed = freqs.select("group.lang", "n_sources", "place", "p", "term", term_shard)
    all_shards = explode(sequence(lit(0), n_shards - 1)).alias("shard")
    defaults = groups.select(
        "group.*",
        "n_sources",
        "place",
        _smoothed_frequency("0", "n_in_group").alias("p"),
        "n_kept",
        all_shards,
    )

    block = expr(f"place div {_SOURCES_PER_BLOCK}")
    all_blocks = explode(expr(f"sequence(0, (n_sources - 1) div {_SOURCES_PER_BLOCK})"))
    replicated = observed.unionByName(defaults, allowMissingColumns=True).withColumn(
        "other", all_blocks
    )
    keyed = replicated.withColumns(
        {"low": least(block, "other"), "high": greatest(block, "other")}
    )
    tiles = keyed.drop("n_sources", "other").groupBy("shard", "lang", "low", "high")
    partial_sums = tiles.applyInArrow(
        _compute_tile_divergences,
        "lang string, source string, item string, value bigint",
    )
    return partial_sums.groupBy("lang", "source", "item").agg(
        F.sum("value").alias("value")
    )


def _compute_tile_divergences(tile: pa.Table) -> pa.Table:
    """Compute a shard's contribution to each source pair, relative to the baseline for terms missing from both.

    Shard 0 also adds that baseline for all retained terms, so the cost scales with the terms a source contains.
    """
    entries = tile.filter(tile["term"].is_valid())
    sources = tile.filter(tile["term"].is_null()).sort_by("place")
    source_ids = sources["place"].to_numpy()
    default_freqs = sources["p"].to_numpy()
    terms = entries["term"].combine_chunks().dictionary_encode()
    freqs = np.tile(default_freqs, (len(terms.dictionary), 1))
    freqs[
        terms.indices.to_numpy(),
        np.searchsorted(source_ids, entries["place"].to_numpy()),
    ] = entries["p"].to_numpy()

    baseline = _triangular_discrimination(default_freqs[:, None], default_freqs)
    deltas = np.zeros_like(baseline)
    for i in range(len(source_ids)):
        observed = freqs[freqs[:, i] != default_freqs[i]]
        # Count a term present in both sources only once, under the lower source id.
        is_counted = (observed == default_freqs) | (source_ids > source_ids[i])
        deltas[i] = np.sum(
            _triangular_discrimination(observed[:, [i]], observed) - baseline[i],
            axis=0,
            where=is_counted,
        )
    (key,) = sources.select(["shard", "low", "high", "n_kept"])[:1].to_pylist()
    values = deltas + deltas.T + baseline * (0 if key["shard"] else key["n_kept"])

    sides = (
        source_ids if key["low"] == key["high"] else source_ids // _SOURCES_PER_BLOCK
    )
    left, right = np.nonzero(sides[:, None] != sides)
    pairs = (
        sources.select(["lang", "source"])
        .take(left)
        .append_column("item", sources["source"].take(right))
    )
    return pairs.append_column("value", pa.array(values[left, right]))


def _triangular_discrimination(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _rank_values(values: DataFrame, part: str) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("lang", "source").orderBy(desc("value"), "item")
    )
    return values.select(
        "lang", "source", lit(part).alias("part"), "item", "value", rank.alias("rank")
    )
