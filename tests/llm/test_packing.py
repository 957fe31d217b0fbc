import math
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fitloom.errors import InvalidInputError
from fitloom.llm import queries
from fitloom.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_lengths,
    pack_chunks,
)
from fitloom.llm.tokenization import resolve_tokenizer_path
from tests.llm.support import (
    BYTE_BPE,
    serialize_token_ids,
    count_sequences,
    get_id_text_pairs,
    make_edge_case_rows,
    encode_text,
)
from tests.support import assert_same_rows, inject_first_attempt_failure


def split_into_chunks(rows, max_length):
    for doc_id, text in rows:
        token_ids = [*encode_text(BYTE_BPE, text), 0]
        stops = range(len(token_ids), 0, -max_length)[::-1]
        for chunk_index, (start, stop) in enumerate(zip([0, *stops], stops)):
            yield doc_id, chunk_index, start, stop - start, serialize_token_ids(
                token_ids[start:stop]
            )


@given(st.lists(st.integers(1, 12), min_size=1, max_size=60))
def test_each_chunk_placement_minimizes_sum_of_squares(lengths):
    def sum_of_squares(gaps):
        return sum(
            count**2
            for gap, count in Counter(gaps.values()).items()
            if gap >= min(lengths)
        )

    gaps = {}
    for chunk_index, (length, bin_id, offset) in enumerate(
        zip(lengths, *pack_lengths(np.array(lengths), 12))
    ):
        candidates = [
            (sum_of_squares(gaps | {candidate_bin: gap - length}), gap)
            for candidate_bin, gap in gaps.items()
            if gap >= length
        ]
        gap = gaps.get(bin_id, 12)
        gaps[bin_id] = gap - length
        assert offset == 12 - gap and (bin_id == chunk_index) == (not candidates)
        assert not candidates or (sum_of_squares(gaps), gap) == min(candidates)


def test_prefers_frequent_gap_size_over_best_fit():
    bin_ids, _ = pack_lengths(np.array([7, 6, 6, 6, 2]), 10)
    assert bin_ids.tolist() == [0, 1, 2, 3, 3]


@pytest.mark.parametrize("length", [0, 11])
def test_rejects_invalid_chunk_length(length):
    with pytest.raises(InvalidInputError):
        pack_lengths(np.array([3, length]), 10)


def test_query_returns_expected_chunks_with_near_optimal_packing(spark, tables, corpus):
    packed = queries.packed_pieces(spark, tables).collect()
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in split_into_chunks(corpus, 2048)
    ]
    assert_same_rows([row[:5] for row in packed], expected)
    assert count_sequences(packed, 2048) <= 1.005 * math.ceil(
        sum(row.length for row in packed) / 2048
    )


def test_edge_case_rows_round_trip_through_sequences(odd_docs):
    packed = pack_chunks(
        chunk_documents(
            inject_first_attempt_failure(odd_docs),
            resolve_tokenizer_path(BYTE_BPE),
            100,
        ),
        100,
    )
    rows = packed.collect()
    assert_same_rows(
        [row[:5] for row in rows],
        split_into_chunks(get_id_text_pairs(make_edge_case_rows()), 100),
    )
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    assert len(sequences) == count_sequences(rows, 100)
    for row in rows:
        sequence = sequences[row.sequence_id]
        assert sequence.ids[4 * row.offset :][: 4 * row.length] == row.ids
        assert (row.doc_id, row.offset) in zip(sequence.doc_ids, sequence.offsets)


def test_pooled_packing_is_efficient_and_independent_of_partitioning(spark):
    chunks = spark.range(6000).selectExpr(
        "id AS doc_id", "0 AS piece", "1 + pmod(xxhash64(id), 200) AS length"
    )
    packed = pack_chunks(chunks, 256, pool_size=1000).collect()
    assert (
        count_sequences(packed, 256) <= 1.01 * sum(row.length for row in packed) / 256
    )
    assert_same_rows(
        pack_chunks(chunks.repartition(5), 256, pool_size=1000).collect(), packed
    )


def test_empty_input(no_docs):
    assert (
        assemble_sequences(
            pack_chunks(chunk_documents(no_docs, resolve_tokenizer_path(BYTE_BPE)))
        ).collect()
        == []
    )
