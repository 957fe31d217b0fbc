"""Dictionary-encoded corpus blocks for cheap word counts and lookups with a vocabulary of any size.

A block holds a few megabytes of documents as a dictionary of distinct words, with tokens stored as indices into it.
Counts and lookups shuffle one entry per distinct word in a block rather than one per token, so even the most frequent
word does not become a hot key. Words are sharded by hash, and each shard is shuffled as a single row.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    split,
    struct,
    xxhash64,
)

from fitloom.functions.runs import (
    binary_column,
    list_column,
    counts_to_offsets,
    raw_bytes,
)
from fitloom.llm.texts import select_texts_with_ids, map_texts, split_words
from fitloom.workspace import (
    materialize,
    get_partition_count,
    get_shuffle_partitions,
    estimate_partitions_for_bytes,
)

# End-of-document token. It is whitespace, so it cannot collide with a word.
END_TOKEN = "\n"

_BLOCK_SCHEMA = (
    "doc_ids array<bigint>, training array<boolean>, n_tokens array<bigint>, codes binary, "
    "shards array<struct<shard: int, words: string, counts: array<int>>>, n_bytes bigint"
)
# Matches the seed of Spark's ``xxhash64``, so Python and Spark SQL assign a word to the same shard.
_HASH_SEED = 42
_MIN_SHARDS = 1024
_WORDS_PER_TASK = 1 << 20


@dataclass(frozen=True)
class WordBlocks:
    """A materialized table of blocks. A text's tokens are its ASCII-lowercased words followed by :data:`END_TOKEN`."""

    table: DataFrame
    n_shards: int

    @classmethod
    def of(
        cls, docs: DataFrame, training: Column | None = None, block_bytes: int = 8 << 20
    ) -> WordBlocks:
        """Encode whole documents into blocks. ``training`` flags the training documents (all by default).

        Null texts are treated as empty, and a text larger than ``block_bytes`` gets its own block. Rows without an
        id are dropped, and a null ``training`` flag is treated as false.
        """
        n_shards = max(
            _MIN_SHARDS,
            4 * get_shuffle_partitions(docs.sparkSession),
            4 * get_partition_count(docs),
        )
        is_training = lit(True) if training is None else coalesce(training, lit(False))
        texts = select_texts_with_ids(docs, is_training.alias("training"))
        blocks = map_texts(
            texts,
            lambda batch: _encode_block(batch, n_shards),
            _BLOCK_SCHEMA,
            block_bytes,
        )
        blocks_with_ids = blocks.withColumn("block_id", monotonically_increasing_id())
        return cls(materialize(blocks_with_ids, large_rows=True), n_shards)

    def blocks(self) -> DataFrame:
        """Return the blocks in the row format that :class:`Block` expects."""
        return self.table.withColumn("words", col("shards.words")).drop("shards")

    def word_counts(self) -> DataFrame:
        """Return the ``count`` of each ``word`` in the training documents."""
        entries = self.table.select(inline("shards")).select(
            inline(arrays_zip(split("words", " "), "counts"))
        )
        return (
            entries.toDF("word", "count")
            .filter("count > 0")
            .groupBy("word")
            .agg(F.sum("count").alias("count"))
        )

    def with_counts(self, vocabulary: DataFrame) -> DataFrame:
        """Join word counts from a materialized ``vocabulary`` onto the blocks, for use by :meth:`Block.counts`.

        Each task loads its vocabulary shards first, then streams the block shards and looks up their words. The
        partition count bounds both the vocabulary words and the block bytes per task.
        """

        def lookup_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            vocab_batches = []
            for batch in batches:
                n_vocab_rows = batch["block_id"].null_count
                vocab_batches.append(
                    batch.select(["words", "count"]).take(np.arange(n_vocab_rows))
                )
                if n_vocab_rows < len(batch):
                    yield _lookup_word_counts(
                        batch[n_vocab_rows:], pa.Table.from_batches(vocab_batches)
                    )

        shard = pmod(xxhash64("word"), lit(self.n_shards)).cast("int").alias("shard")
        vocab_rows = vocabulary.select(shard, col("word").alias("words"), "count")
        block_shards = self.table.select("block_id", inline("shards")).drop("counts")
        spark = vocabulary.sparkSession
        n_bytes = self.table.agg(F.sum("n_bytes")).first()[0] or 0
        n_block_partitions = max(
            spark.sparkContext.defaultParallelism,
            estimate_partitions_for_bytes(spark, n_bytes),
        )
        n_lookup_partitions = max(
            n_block_partitions, math.ceil(vocabulary.count() / _WORDS_PER_TASK)
        )
        combined = vocab_rows.unionByName(
            block_shards, allowMissingColumns=True
        ).repartition(n_lookup_partitions, "shard")
        vocab_first = combined.sortWithinPartitions(asc_nulls_first("block_id"))
        shard_counts = vocab_first.mapInArrow(
            lookup_partition, "block_id bigint, shard int, counts binary"
        )
        ordered_counts = sort_array(collect_list(struct("shard", "counts")))[
            "counts"
        ].alias("counts")
        block_counts = (
            shard_counts.repartition(n_block_partitions, "block_id")
            .groupBy("block_id")
            .agg(ordered_counts)
        )
        return (
            self.blocks()
            .repartition(n_block_partitions, "block_id")
            .join(block_counts.hint("merge"), "block_id")
        )


@dataclass(frozen=True)
class Block:
    """An executor-side view of one row of a block table."""

    row: pa.RecordBatch

    @classmethod
    def each(cls, batch: pa.RecordBatch) -> Iterator[Block]:
        return (cls(batch.slice(i, 1)) for i in range(len(batch)))

    def of_docs(self, name: str) -> np.ndarray:
        """Return the per-document values of ``doc_ids``, ``training`` or ``n_tokens``."""
        return self.row[name].flatten().to_numpy(zero_copy_only=False)

    def words(self) -> pa.Array:
        return pc.split_pattern(self.row["words"].flatten(), " ").flatten()

    def codes(self) -> np.ndarray:
        """Return each token's index into :meth:`words`."""
        byte_planes = pa.decompress(
            self.row["codes"][0].as_buffer(), 4 * self.of_docs("n_tokens").sum(), "zstd"
        )
        return (
            np.ascontiguousarray(np.frombuffer(byte_planes, np.uint8).reshape(4, -1).T)
            .view("<i4")
            .ravel()
        )

    def counts(self) -> np.ndarray:
        """Return the vocabulary count for each of :meth:`words`, or zero for out-of-vocabulary words."""
        return np.frombuffer(raw_bytes(self.row["counts"].flatten())[0], "<i8")


def _encode_block(docs: pa.RecordBatch, n_shards: int) -> pa.RecordBatch:
    words, n_words = split_words(pc.ascii_lower(docs["text"]))
    encoded = words.dictionary_encode()
    dictionary = pa.concat_arrays(
        [encoded.dictionary.cast(pa.string()), pa.array([END_TOKEN])]
    )
    codes = np.insert(
        encoded.indices.to_numpy(), np.cumsum(n_words), len(dictionary) - 1
    )

    hashes = map(
        xxhash.xxh64_intdigest,
        dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False),
        repeat(_HASH_SEED),
    )
    word_shards = np.fromiter(hashes, np.uint64).view(np.int64) % n_shards
    order = np.argsort(word_shards, kind="stable")
    codes = np.argsort(order).astype("<i4")[codes]
    shards, sizes = np.unique(word_shards, return_counts=True)
    is_training = np.repeat(
        docs["training"].to_numpy(zero_copy_only=False), n_words + 1
    )
    counts = np.bincount(codes[is_training], minlength=len(dictionary)).astype(np.int32)
    shard_columns = {
        "shard": shards.astype(np.int32),
        "words": pc.binary_join(list_column(dictionary.take(order), sizes), " "),
        "counts": list_column(counts, sizes),
    }
    block = pa.record_batch(
        {
            "doc_ids": list_column(docs["doc_id"], [len(docs)]),
            "training": list_column(docs["training"], [len(docs)]),
            "n_tokens": list_column(n_words + 1, [len(docs)]),
            # Group bytes by significance (byte stream split), which compresses much better.
            "codes": [
                pa.compress(
                    codes.view(np.uint8).reshape(-1, 4).T.tobytes(),
                    "zstd",
                    asbytes=True,
                )
            ],
            "shards": list_column(
                pa.record_batch(shard_columns).to_struct_array(), [len(shards)]
            ),
        }
    )
    return block.append_column("n_bytes", pa.array([block.nbytes]))


def _lookup_word_counts(
    block_shards: pa.RecordBatch, vocabulary: pa.Table
) -> pa.RecordBatch:
    words = pc.split_pattern(block_shards["words"], " ")
    counts = (
        vocabulary["count"]
        .take(pc.index_in(words.flatten(), value_set=vocabulary["words"]))
        .fill_null(0)
    )
    packed = binary_column(
        counts.to_numpy().astype("<i8"),
        counts_to_offsets(words.value_lengths().to_numpy()),
    )
    return block_shards.select(["block_id", "shard"]).append_column("counts", packed)
