"""Tests for substring deduplication. All texts are synthetic."""

import re
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.accumulators import AddingAccumulatorParam
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, expr, lit

from fitloom.llm import queries, queries_sql, substring_dedup
from fitloom.llm.anchors import Passages
from fitloom.llm.lempel_ziv import ReferenceBlock, repeated_windows
from fitloom.llm.substring_dedup import remove_repeated_passages
from fitloom.llm.texts import map_texts
from fitloom.llm.words import Words, word_hashes
from fitloom.sources.small_tables import create_small_dataframe
from fitloom.workspace import materialize
from tests.llm.support import (
    create_documents_df,
    get_id_text_pairs,
    make_edge_case_rows,
    generate_text,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    inject_first_attempt_failure,
    measured_work,
    get_physical_plan,
)

SMALL_VOCABULARY_TEXTS = st.lists(
    st.lists(st.integers(0, 2), max_size=40), min_size=1, max_size=5
)


def flag_repeated_windows(texts, window):
    """Scan the texts in order and flag each word position that starts a previously seen window."""
    seen, flags = set(), []
    for words in texts:
        flags.append([False] * len(words))
        for start in range(len(words) - window + 1):
            flags[-1][start] = tuple(words[start : start + window]) in seen
            seen.add(tuple(words[start : start + window]))
    return flags


def compute_expected_dedup_rows(rows, window=20):
    distinct_rows, results = sorted(set(rows)), {}
    tokenized_docs = [
        re.findall(r"([^\x20\x09-\x0D]+)([\x20\x09-\x0D]*)", text)
        for _, text in distinct_rows
    ]
    for (doc_id, text), tokens, repeat_flags in zip(
        distinct_rows,
        tokenized_docs,
        flag_repeated_windows(
            [[word for word, _ in doc] for doc in tokenized_docs], window
        ),
    ):
        removal_mask = [
            any(repeat_flags[max(0, position - window + 1) : position + 1])
            for position in range(len(tokens))
        ]
        deduped_text = re.match(r"[\x20\x09-\x0D]*", text)[0] + "".join(
            "".join(token)
            for token, is_removed in zip(tokens, removal_mask)
            if not is_removed
        )
        spans = [
            (run.start(), len(run[0]))
            for run in re.finditer(b"\x01+", bytes(removal_mask))
        ]
        results[doc_id, text] = (
            doc_id,
            len(tokens),
            sum(removal_mask),
            spans,
            deduped_text,
        )
    return [results[row] for row in rows]


def to_token_block(texts):
    return np.array(sum(texts, []), np.int32), np.array(list(map(len, texts)))


def test_detects_repeat_spanning_two_greedy_factors():
    block = to_token_block([[1, 2, 3], [3, 4, 5, 6], [1, 2, 3, 4, 5, 6]])
    reference = ReferenceBlock(*block)
    assert sorted(zip(*reference.factors(reference.occurs_earlier(0)))) == [
        (4, 1),
        (9, 3),
        (12, 3),
    ]
    assert np.flatnonzero(repeated_windows(*block, window=4)).tolist() == [9]


@settings(max_examples=300)
@given(SMALL_VOCABULARY_TEXTS, st.integers(2, 9))
def test_repeated_windows_match_brute_force(texts, window):
    assert repeated_windows(*to_token_block(texts), window).tolist() == sum(
        flag_repeated_windows(texts, window), []
    )


@settings(max_examples=200)
@given(SMALL_VOCABULARY_TEXTS, st.integers(2, 9), st.booleans())
def test_equal_windows_have_equal_keys_and_never_share_a_passage(
    texts, window, has_hot_anchors
):
    words = Words(pa.array([" ".join(map(str, text)) for text in texts]))
    codes, vocabulary = words.coded()
    passages = Passages.of(
        word_hashes(vocabulary)[codes], words.counts, window, np.zeros(0, np.int64)
    )
    if has_hot_anchors:
        passages = Passages.of(
            word_hashes(vocabulary)[codes],
            words.counts,
            window,
            np.unique(passages.keys)[::2],
        )
    assert passages.n_windows.sum() == sum(
        max(0, len(text) - window + 1) for text in texts
    )
    key_by_window = {}
    for key, first, last, _ in zip(*passages):
        passage_windows = {
            tuple(codes[start : start + window]) for start in range(first, last + 1)
        }
        assert len(passage_windows) == last - first + 1 and all(
            key_by_window.setdefault(content, key) == key for content in passage_windows
        )


def test_small_corpus_matches_hand_computed_values(spark):
    texts = ["a b c d", " x a\tb\n c y  A b c", "b c", "z z z z z\n", "q a b c d"]
    assert sorted(
        remove_repeated_passages(create_documents_df(spark, texts), window=3).collect()
    ) == [
        (0, 4, 0, [], "a b c d"),
        (1, 8, 3, [(1, 3)], " x y  A b c"),
        (2, 2, 0, [], "b c"),
        (3, 5, 4, [(1, 4)], "z "),
        (4, 5, 4, [(1, 4)], "q "),
    ]


def test_query_matches_sql_and_scans_text_once(spark, tables):
    result = queries.repeated_passages(spark, tables)
    assert_matches_sql(result, tables, queries_sql.WORDS_OUTSIDE_REPEATED_WINDOWS)
    assert (
        len(
            re.findall(
                r"FileScan parquet \[[^]]*text",
                get_physical_plan(result).split("== Initial Plan ==")[0],
            )
        )
        == 1
    )


@pytest.mark.parametrize(
    ("is_cramped", "hot_runs"), [(False, 256), (True, 256), (True, 2)]
)
def test_spliced_texts_with_task_retries_small_blocks_and_hot_anchors(
    spark, monkeypatch, is_cramped, hot_runs
):
    overrides = {
        "_BLOCK_BYTES": 2000,
        "_BLOCK_WORDS": 300,
        "_STRETCH_WINDOWS": 9,
        "_SCOUTED_SHARE": 1.0,
        "_CROWD": 3,
    }
    monkeypatch.setattr(substring_dedup, "_HOT_RUNS", hot_runs)
    for name in overrides if is_cramped else ():
        monkeypatch.setattr(substring_dedup, name, overrides[name])
    rng = np.random.default_rng(0)
    source_words = generate_text(900, 0).split()
    spans = np.stack(
        [rng.integers(0, 900, (90, 4)), rng.integers(5, 60, (90, 4))], axis=2
    )
    texts = [
        " ".join(
            word
            for start, length in doc_spans
            for word in source_words[start : start + length]
        )
        for doc_spans in spans
    ]
    texts += [
        " ".join(source_words[:period] * (70 // period)).upper()
        for period in (1, 2, 7, 13, 14, 30)
    ]
    result = remove_repeated_passages(
        inject_first_attempt_failure(create_documents_df(spark, texts))
    )
    assert_same_rows(
        result.collect(), compute_expected_dedup_rows(list(enumerate(texts)))
    )


def test_phrase_in_every_document_does_not_cause_task_skew(spark):
    def make_filler_text(salt):
        return expr(
            f"array_join(transform(sequence(1, 12), n -> hex(hash(id, n, {salt}))), ' ')"
        )

    text = concat_ws(
        " ", make_filler_text(0), lit(generate_text(19, 0)), make_filler_text(1)
    )
    docs = materialize(
        spark.range(0, 6000, 1, 2).select(col("id").alias("doc_id"), text.alias("text"))
    )
    with measured_work(spark) as metrics:
        assert remove_repeated_passages(docs).agg(
            F.sum("n_removed"), count("*")
        ).collect() == [(0, 6000)]
    # Every document has several passages with a shared anchor, but few are stored as candidates and sent to a block.
    assert (
        metrics["written"] < 6000 / 10
        and metrics["most_fetched"] < metrics["shuffled"] / 7
    )


@pytest.mark.parametrize("is_surrounded", [False, True])
def test_hot_passage_parsing_is_split_across_tasks(spark, monkeypatch, is_surrounded):
    monkeypatch.setattr(substring_dedup, "map_texts", partial(map_texts, run_bytes=1))
    monkeypatch.setattr(substring_dedup, "_SCOUTED_SHARE", 0.1)
    monkeypatch.setattr(substring_dedup, "_HOT_RUNS", 10)
    surrounding_text = col("id").cast("string") if is_surrounded else lit("")
    text = concat_ws(" ", surrounding_text, lit(generate_text(20, 0)), surrounding_text)
    docs = materialize(
        spark.range(0, 600 << 20, 1 << 20, 4).select(
            col("id").alias("doc_id"), text.alias("text")
        )
    )
    rows_per_task = spark.sparkContext.accumulator([], AddingAccumulatorParam([]))

    def count_and_parse(batches, window, parse=substring_dedup._parse_blocks):
        batches = list(batches)
        rows_per_task.add([sum(map(len, batches))])
        return parse(batches, window)

    monkeypatch.setattr(substring_dedup, "_parse_blocks", count_and_parse)
    result = remove_repeated_passages(docs)
    assert [row.n_removed for row in sorted(result.collect())] == [0] + [20] * 599
    assert sum(rows_per_task.value) >= 600 and max(rows_per_task.value) < 600 / 4
    assert (
        len(
            re.findall(
                "MapInArrow _cut_passages",
                get_physical_plan(result).split("== Initial Plan ==")[0],
            )
        )
        == 1
    )


def test_edge_case_rows(odd_docs):
    assert_same_rows(
        remove_repeated_passages(odd_docs).collect(),
        compute_expected_dedup_rows(get_id_text_pairs(make_edge_case_rows())),
    )


def test_rows_count_as_one_document_only_if_id_and_text_match(spark):
    rows = [(5, generate_text(30, 0))] * 9 + [(5, generate_text(30, 0) + " more")] * 9
    result = remove_repeated_passages(
        create_small_dataframe(spark, rows, "doc_id bigint, text string").repartition(5)
    )
    assert sorted(row.n_removed for row in result.collect()) == [0] * 9 + [30] * 9


def test_empty_input(no_docs):
    assert remove_repeated_passages(no_docs).collect() == []
