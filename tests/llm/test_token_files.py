import math
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import TaskContext

from fitloom.errors import InvalidInputError
from fitloom.jobs.outputs import read_output
from fitloom.llm import queries, token_files
from fitloom.llm.elias_fano import EliasFano, encode
from fitloom.llm.token_files import TokenFile, read_token_files, write_token_files
from fitloom.llm.tokenization import resolve_tokenizer_path
from fitloom.operators import side_tables
from tests.llm.support import (
    WORD_BPE,
    serialize_token_ids,
    create_documents_df,
    get_id_text_pairs,
    make_edge_case_rows,
    generate_text,
    encode_text,
)
from tests.support import ADVISORY_PARTITION_SIZE_CONF, assert_same_rows, column


def build_expected_token_rows(rows, end_id=1):
    rows = [
        (doc_id, [*encode_text(WORD_BPE, text), end_id])
        for doc_id, text in sorted(rows)
    ]
    offsets = accumulate((len(ids) for _, ids in rows), initial=0)
    return [
        (doc_id, offset, len(ids), serialize_token_ids(ids))
        for (doc_id, ids), offset in zip(rows, offsets)
    ]


@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 9)).map(sorted))
def test_elias_fano_round_trips_sorted_integers(numbers):
    assert list(EliasFano(encode(np.array(numbers, np.uint64)))) == numbers


@pytest.mark.parametrize("mean_gap", [1, 700, 10**9])
def test_elias_fano_has_near_optimal_size_and_supports_range_reads(mean_gap):
    rng = np.random.default_rng(0)
    offsets = np.cumsum(rng.integers(0, 2 * mean_gap + 1, 10_000))
    encoded = encode(offsets)
    assert 8 * len(encoded) / len(offsets) < 2.2 + math.log2(mean_gap)
    for start, stop in [
        (0, 10_000),
        (255, 257),
        (256, 512),
        (9999, 10_000),
        *np.sort(rng.choice(10_000, (20, 2))),
    ]:
        assert (
            EliasFano(encoded).between(start, stop).tolist()
            == offsets[start:stop].tolist()
        )


def test_elias_fano_rejects_unsorted_input():
    with pytest.raises(ValueError, match="ascending"):
        encode(np.array([2, 1]))


def test_token_file_query_matches_tokenizer_output(spark, tables, corpus):
    expected = [
        (*row[:3], zlib.crc32(row[3])) for row in build_expected_token_rows(corpus)
    ]
    assert_same_rows(queries.token_file_contents(spark, tables).collect(), expected)


@pytest.mark.parametrize("end_id", [1, 70_000])
def test_edge_case_documents_round_trip(spark, odd_docs, tmp_path, end_id):
    output = str(tmp_path / "a földer")
    write_token_files(odd_docs, output, resolve_tokenizer_path(WORD_BPE), end_id)
    assert_same_rows(
        read_token_files(spark, output).collect(),
        build_expected_token_rows(get_id_text_pairs(make_edge_case_rows()), end_id),
    )


def test_small_files_support_random_access_after_task_retries(
    spark, output, monkeypatch
):
    write_file = token_files._write_file

    def write_then_fail_first_attempt(*args):
        summary = write_file(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("this attempt is lost")
        return summary

    monkeypatch.setattr(token_files, "_write_file", write_then_fail_first_attempt)
    texts = [generate_text(n % 40, n) for n in range(300)]
    write_token_files(
        create_documents_df(spark, texts).filter("doc_id != 2"),
        output,
        resolve_tokenizer_path(WORD_BPE),
        1,
        500,
    )
    expected = build_expected_token_rows(row for row in enumerate(texts) if row[0] != 2)
    assert_same_rows(read_token_files(spark, output).collect(), expected)

    files = column(read_output(spark, output, "manifest").orderBy("start"), "file")
    assert 8 < len(files) < len(list(Path(output).glob("files-*/*.tokens")))
    with pa.memory_map(f"{output}/{files[0]}") as source:
        first_file = TokenFile(source)
        assert (
            serialize_token_ids(first_file[1]) == expected[1][3]
            and serialize_token_ids(first_file.find(3)) == expected[2][3]
        )
        assert first_file.find(2) is first_file.find(-1) is first_file.find(299) is None


def test_rerun_with_empty_input_overwrites_previous_output(spark, no_docs, output):
    write_token_files(
        create_documents_df(spark, ["one"]), output, resolve_tokenizer_path(WORD_BPE), 1
    )
    write_token_files(no_docs, output, resolve_tokenizer_path(WORD_BPE), 1)
    assert read_token_files(spark, output).collect() == []


@pytest.mark.parametrize("size", [0, 100])
def test_rejects_truncated_file(size):
    with pytest.raises(InvalidInputError, match="complete"):
        TokenFile(pa.BufferReader(bytes(size)))


def test_file_count_scales_with_input_without_manifest_size_limit(
    spark, output, settings, monkeypatch
):
    monkeypatch.setattr(side_tables, "MAX_MODEL_VALUES", 8)
    settings(ADVISORY_PARTITION_SIZE_CONF, "10k")
    texts = [generate_text(100, n) for n in range(500)]
    write_token_files(
        create_documents_df(spark, texts),
        output,
        resolve_tokenizer_path(WORD_BPE),
        end_id=1,
    )
    offsets = np.cumsum(
        [0, *(len(encode_text(WORD_BPE, text)) + 1 for text in texts[:-1])]
    )
    assert sorted(
        read_token_files(spark, output).select("doc_id", "start").collect()
    ) == list(enumerate(offsets))
    assert (
        max(row.n_docs for row in read_output(spark, output, "manifest").collect()) < 25
    )
