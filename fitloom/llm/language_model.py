"""Score texts with a log-bilinear language model trained on the corpus itself.

The network predicts *units*. Each of the most frequent words has its own unit, and all other words are hashed into
classes by suffix. Within a class, a word's probability is proportional to its smoothed corpus count:

    P(word | context) = P(unit | context) * (count + 0.1) / (sum of count + 0.1 over the unit's words and one unknown)

This normalizes probabilities over the full vocabulary, which remains a DataFrame, while keeping the network small.

For training, documents are hash-partitioned into *shards*. The first round trains on a single shard. Each later round
takes about four times as many new shards, trains one replica per shard, and averages the replicas. Shards and rounds
are derived from the documents, so the model is independent of input partitioning, and a larger corpus trains longer.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, desc, lit, pmod, xxhash64

from fitloom.functions.runs import (
    binary_column,
    counts_to_offsets,
    raw_bytes,
    positions_in_runs,
    sum_runs,
)
from fitloom.llm.log_bilinear import LogBilinear
from fitloom.llm.word_blocks import END_TOKEN, Block, WordBlocks
from fitloom.operators.folds import aggregate_rows
from fitloom.workspace import materialize, scratch_scope

_SMOOTHING = 0.1
_END_UNIT = 0
# Target shard size is this factor times sqrt(total tokens), so both shard size and shard count grow with the corpus.
_SHARD_SCALE = 32
_MIN_SHARD_TOKENS = 1 << 20
_ROUND_GROWTH = 4


@dataclass(frozen=True)
class UnitVocabulary:
    """Maps words to unit ids: the end token, the other ``frequent`` words, then ``n_classes`` suffix classes."""

    frequent: pa.Array
    n_classes: int

    def __len__(self) -> int:
        return len(self.frequent) + self.n_classes

    @property
    def number_type(self) -> np.dtype:
        return np.min_scalar_type(len(self))

    def of(self, words: pa.Array) -> np.ndarray:
        data, offsets = raw_bytes(words)
        last_index = offsets[1:] - 1
        suffix = (
            data[np.maximum(last_index - 1, offsets[:-1])].astype(np.int64) << 8
            | data[last_index]
        )
        # Knuth's multiplicative hash.
        class_ids = len(self.frequent) + (
            (suffix * 2654435761 & 0xFFFFFFFF) * self.n_classes >> 32
        )
        frequent_ids = (
            pc.index_in(words.cast(pa.binary()), value_set=self.frequent)
            .fill_null(-1)
            .to_numpy()
        )
        return np.where(frequent_ids >= 0, frequent_ids, class_ids).astype(np.int32)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: the ``vocabulary`` with word counts, token and word totals per unit, and the network."""

    vocabulary: DataFrame
    units: UnitVocabulary
    unit_tokens: np.ndarray
    unit_words: np.ndarray
    network: LogBilinear

    @classmethod
    def fit(
        cls,
        corpus: WordBlocks,
        n_frequent: int = 320,
        n_classes: int = 192,
        n_context: int = 2,
        width: int = 16,
        epochs: int = 1,
        seed: int = 42,
    ) -> LanguageModel:
        """Build the vocabulary from the training documents and train on all their tokens for ``epochs`` epochs.

        The network is deterministic for the same documents and seed, regardless of partitioning or task retries.
        With no training documents, the model is untrained but can still score.
        """
        if (
            min(n_frequent, n_classes, n_context, width) < 1
            or (n_frequent + n_classes) ** n_context >= 2**63
        ):
            raise ValueError(
                "sizes must be positive, and the number of possible contexts must fit in 63 bits"
            )
        vocabulary = materialize(corpus.word_counts())
        top_words = (
            vocabulary.filter(col("word") != END_TOKEN)
            .orderBy(desc("count"), "word")
            .limit(n_frequent - 1)
        )
        frequent = [
            END_TOKEN.encode(),
            *(
                word
                for (word,) in top_words.select(col("word").cast("binary")).collect()
            ),
        ]
        units = UnitVocabulary(pa.array(frequent, pa.binary()), n_classes)
        unit_tokens, unit_words = _unit_totals(vocabulary, units)

        network = LogBilinear.untrained(
            _smoothed_unit_counts(units, unit_tokens, unit_words),
            n_context,
            width,
            seed,
        )
        if n_tokens := int(unit_tokens.sum()):
            n_shards = math.ceil(
                n_tokens / max(_MIN_SHARD_TOKENS, _SHARD_SCALE * math.isqrt(n_tokens))
            )
            with scratch_scope(vocabulary.sparkSession):
                texts = materialize(
                    _shard_training_texts(corpus, units, n_shards, seed)
                )
                for epoch, shards in product(
                    range(epochs), _plan_training_rounds(n_shards)
                ):
                    network = _train_round(texts, shards, units, network, seed + epoch)
        return cls(vocabulary, units, unit_tokens, unit_words, network)

    def score(self, corpus: WordBlocks) -> DataFrame:
        """Compute each document's ``score``: the log10 probability of its full text, including the end token.

        Also returns ``training``, ``n_tokens``, ``n_known`` (in-vocabulary tokens), the model's ``train_tokens``,
        ``base_score`` (a smoothed unigram baseline), and ``perplexity``. An empty text has only the end token.
        Duplicate rows are each trained on and scored. Empty input returns no rows.
        """
        units, network = self.units, self.network
        log_unit_counts = np.log10(
            _smoothed_unit_counts(units, self.unit_tokens, self.unit_words)
        )
        train_tokens = int(self.unit_tokens.sum())
        log_total = math.log10(train_tokens + _SMOOTHING * (self.unit_words.sum() + 1))

        def score_block(block: Block) -> pa.RecordBatch:
            codes = block.codes()
            counts = block.counts()
            n_tokens = block.of_docs("n_tokens")
            targets = units.of(block.words())[codes]
            unit_log_probs = network.log_probabilities(
                _build_contexts(targets, n_tokens, network.n_context), targets
            ) / math.log(10)
            log_counts = sum_runs(np.log10(counts + _SMOOTHING)[codes], n_tokens)
            return pa.record_batch(
                {
                    "doc_id": block.of_docs("doc_ids"),
                    "training": block.of_docs("training"),
                    "n_tokens": n_tokens,
                    "n_known": sum_runs((counts > 0)[codes], n_tokens),
                    "base_score": log_counts - n_tokens * log_total,
                    "score": log_counts
                    + sum_runs(unit_log_probs - log_unit_counts[targets], n_tokens),
                }
            )

        scores = corpus.with_counts(self.vocabulary).mapInArrow(
            lambda batches: (
                score_block(block) for batch in batches for block in Block.each(batch)
            ),
            "doc_id bigint, training boolean, n_tokens bigint, n_known bigint, base_score double, score double",
        )
        perplexity = F.pow(10.0, -col("score") / col("n_tokens"))
        return scores.withColumns(
            {"train_tokens": lit(train_tokens).cast("bigint"), "perplexity": perplexity}
        )


def _unit_totals(vocabulary: DataFrame, units: UnitVocabulary) -> np.ndarray:
    """Return a two-row array of training token counts and distinct word counts per unit."""

    @arrow_udf("int")
    def to_unit_id(words: pa.Array) -> pa.Array:
        return pa.array(units.of(words))

    totals = np.zeros((2, len(units)), np.int64)
    for unit_id, *sums in (
        vocabulary.groupBy(to_unit_id("word")).agg(F.sum("count"), count("*")).collect()
    ):
        totals[:, unit_id] = sums
    return totals


def _smoothed_unit_counts(
    units: UnitVocabulary, unit_tokens: np.ndarray, unit_words: np.ndarray
) -> np.ndarray:
    """Sum the smoothed word counts per unit. Only classes reserve probability mass for one unknown word."""
    is_class = np.arange(len(units)) >= len(units.frequent)
    return unit_tokens + _SMOOTHING * np.where(is_class, unit_words + 1, 1)


def _build_contexts(
    targets: np.ndarray, n_tokens: np.ndarray, n_context: int
) -> np.ndarray:
    """Return the units preceding each token, nearest first, padded with the end unit at the start of a document."""
    positions = positions_in_runs(n_tokens)
    return np.column_stack(
        [
            np.where(positions >= n, np.roll(targets, n), _END_UNIT)
            for n in range(1, n_context + 1)
        ]
    )


def _shard_training_texts(
    corpus: WordBlocks, units: UnitVocabulary, n_shards: int, seed: int
) -> DataFrame:
    """Encode each training document as binary ``units``, and assign a ``shard`` and a hashed sort key, ``lot``."""

    def encode_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in Block.each(batch)):
            unit_ids = units.of(block.words()).astype(units.number_type)[block.codes()]
            columns = [
                block.of_docs("doc_ids"),
                binary_column(unit_ids, counts_to_offsets(block.of_docs("n_tokens"))),
            ]
            yield pa.record_batch(columns, ["doc_id", "units"]).filter(
                block.of_docs("training")
            )

    texts = corpus.blocks().mapInArrow(encode_texts, "doc_id bigint, units binary")
    hashed = texts.select("units", xxhash64(lit(seed), "doc_id", "units").alias("lot"))
    return hashed.withColumn(
        "shard", pmod("lot", lit(n_shards)).cast("int")
    ).sortWithinPartitions("shard")


def _plan_training_rounds(n_shards: int) -> list[range]:
    """Return each round's shard range. Small early rounds stabilize the embedding space before replicas diverge."""
    n_earlier = math.ceil(n_shards / _ROUND_GROWTH)
    return (
        [*_plan_training_rounds(n_earlier), range(n_earlier, n_shards)]
        if n_shards > 1
        else [range(1)]
    )


def _train_round(
    texts: DataFrame,
    shards: range,
    units: UnitVocabulary,
    network: LogBilinear,
    seed: int,
) -> LogBilinear:
    """Train one replica per shard in ``lot`` order, then average the replicas weighted by token count."""
    Accumulator = tuple[np.ndarray, int]

    def train_batch(acc: Accumulator, batch: pa.RecordBatch) -> Accumulator:
        (data, offsets), replica = raw_bytes(batch["units"]), replace(
            network, state=acc[0]
        )
        targets = data.view(units.number_type).astype(np.int32)
        n_tokens = np.diff(offsets) // units.number_type.itemsize
        rng = np.random.default_rng([seed, batch["lot"][0].as_py() % 2**64])
        replica.train(
            _build_contexts(targets, n_tokens, replica.n_context), targets, rng
        )
        return replica.state, acc[1] + len(targets)

    def merge(left: Accumulator, right: Accumulator) -> Accumulator:
        weight = right[1] / max(1, left[1] + right[1])
        return (1 - weight) * left[0].astype(np.float64) + weight * right[0].astype(
            np.float64
        ), left[1] + right[1]

    def serialize_state(acc: Accumulator) -> pa.RecordBatch:
        return pa.record_batch({"state": [acc[0].astype(np.float32).tobytes()]})

    partitioned = texts.filter(
        col("shard").between(shards[0], shards[-1])
    ).repartitionById(len(shards), "shard")
    ordered = partitioned.sortWithinPartitions("lot")
    (averaged,) = aggregate_rows(
        ordered, (network.state, 0), train_batch, merge, serialize_state, "state binary"
    ).collect()
    return replace(
        network, state=np.frombuffer(averaged.state, np.float32).reshape(2, -1).copy()
    )
