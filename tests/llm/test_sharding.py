import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from fitloom.llm import queries, sharding
from fitloom.llm.sharding import read_shards, shuffle_into_shards, write_shards
from fitloom.operators import side_tables
from fitloom.sources.small_tables import create_small_dataframe
from tests import brute_force as plain
from tests.llm.support import create_documents_df
from tests.support import (
    ADVISORY_PARTITION_SIZE_CONF,
    assert_same_rows,
    column,
    inject_first_attempt_failure,
)


def assert_shards_balanced_and_contiguous(rows, n_shards):
    sizes = Counter(row.shard for row in rows)
    assert (
        set(sizes) <= set(range(n_shards))
        and np.ptp([sizes[shard] for shard in range(n_shards)]) <= 1
    )
    expected_positions = [
        (shard, slot) for shard in range(n_shards) for slot in range(sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_positions


def test_query_reads_back_every_document(spark, tables, corpus):
    rows = queries.shard_contents(spark, tables).collect()
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows")
        for doc_id, text in corpus
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert_shards_balanced_and_contiguous(rows, 8)


@pytest.mark.parametrize("n_shards", [3, 20])
def test_writes_all_edge_case_rows(spark, odd_docs, output, n_shards):
    write_shards(odd_docs, output, n_shards)
    shards = read_shards(spark, output)
    assert_same_rows(
        shards.drop("shard", "slot").collect(), odd_docs.drop("shard", "slot").collect()
    )
    assert_shards_balanced_and_contiguous(shards.collect(), n_shards)


def test_order_is_random_and_depends_only_on_seed(spark):
    def get_shuffled_ids(docs, seed):
        return column(
            shuffle_into_shards(docs, 4, seed, bucket_bytes=30_000).orderBy(
                "shard", "slot"
            ),
            "doc_id",
        )

    duplicate_docs = create_documents_df(spark, ["the same text"] * 4000)
    ids = get_shuffled_ids(duplicate_docs, 1)
    assert (
        ids
        == get_shuffled_ids(
            inject_first_attempt_failure(duplicate_docs.repartition(7)), 1
        )
        != get_shuffled_ids(duplicate_docs, 2)
    )
    assert (
        abs(np.corrcoef(ids, range(4000))[0, 1]) < 0.05
        and abs(np.corrcoef(ids[1:], ids[:-1])[0, 1]) < 0.05
    )
    assert np.mean(np.diff(ids) > 0) == pytest.approx(0.5, abs=0.02)


@pytest.mark.parametrize("task_bytes", ["10k", "64m"])
def test_order_matches_bucketed_shuffle_reference(
    spark, settings, monkeypatch, task_bytes
):
    monkeypatch.setattr(side_tables, "MAX_MODEL_VALUES", 4)
    settings(ADVISORY_PARTITION_SIZE_CONF, task_bytes)
    # Each row is estimated at 1,000 bytes, mostly from the extra column, which gives 50 buckets.
    docs = spark.range(500).selectExpr(
        "id AS doc_id", "'' AS text", "repeat('x', 872) AS extra"
    )
    buckets, expected = [[] for _ in range(50)], []
    for doc_id in column(docs.orderBy(sharding._row_hash(docs)), "doc_id"):
        buckets[plain.ticket(doc_id, 7) % 50].append(doc_id)
    for bucket_id, bucket in enumerate(buckets):
        expected += np.random.default_rng([7, bucket_id]).permutation(bucket).tolist()
    rows = (
        shuffle_into_shards(docs, 3, seed=7, bucket_bytes=10_000)
        .orderBy("shard", "slot")
        .collect()
    )
    assert [row.doc_id for row in rows] == expected
    assert_shards_balanced_and_contiguous(rows, 3)


def test_rows_with_same_id_and_text_are_sharded_independently_of_input_order(spark):
    def collect_sharded_rows(rows):
        docs = create_small_dataframe(
            spark, rows, "doc_id bigint, text string, lang string, source string"
        ).coalesce(1)
        return shuffle_into_shards(docs, 3).orderBy("shard", "slot").collect()

    rows = [
        (1, "same", lang, source)
        for lang in ("a", "b", None)
        for source in ("a", "b", None)
    ]
    assert collect_sharded_rows(rows) == collect_sharded_rows(rows[::-1])


@pytest.mark.parametrize("hot_id", ["NULL", "-1"])
def test_hot_key_is_spread_across_all_shards(spark, hot_id):
    def collect_sharded_rows(docs):
        return (
            shuffle_into_shards(docs, 4, bucket_bytes=20_000)
            .orderBy("shard", "slot")
            .collect()
        )

    base_docs = create_documents_df(spark, [f"text {n % 2}" for n in range(3000)])
    docs = base_docs.selectExpr(
        f"if(doc_id % 3 = 0, {hot_id}, doc_id) AS doc_id", "text"
    )
    rows = collect_sharded_rows(docs)
    assert_shards_balanced_and_contiguous(rows, 4)
    assert_same_rows([row[:2] for row in rows], docs.collect())
    hot_key_counts = Counter(row.shard for row in rows if row.doc_id in (None, -1))
    assert all(200 < hot_key_counts[shard] < 300 for shard in range(4))
    assert rows == collect_sharded_rows(
        inject_first_attempt_failure(docs.repartition(5))
    )


def test_shard_files_are_in_slot_order(spark, output):
    write_shards(
        create_documents_df(spark, map(str, range(1000))), output, 3, bucket_bytes=5000
    )
    shard_dir = Path(
        output, "shards", Path(output, "shards", "_CURRENT").read_text(), "shard=1"
    )
    files = sorted(shard_dir.glob("*.parquet"))
    assert len(files) > 1
    assert [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ] == list(range(333))


def test_empty_input(spark, no_docs, output):
    write_shards(no_docs, output, 8)
    assert read_shards(spark, output).collect() == []
