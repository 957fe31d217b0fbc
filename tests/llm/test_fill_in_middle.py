"""Tests for the fill-in-the-middle (FIM) transform. All texts are synthetic."""

import hashlib
import re
import struct
from dataclasses import astuple
from itertools import product

import pytest
from pyspark.errors import PythonException

from fitloom.llm import queries, queries_sql
from fitloom.llm.fill_in_middle import (
    SPLIT_UNIT_PATTERN,
    SentinelTokens,
    fill_in_middle,
    restore_text,
)
from tests.llm.support import (
    create_documents_df,
    get_id_text_pairs,
    make_edge_case_rows,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    inject_first_attempt_failure,
    get_physical_plan,
)


def compute_expected_fim_row(
    doc_id,
    text,
    unit=SPLIT_UNIT_PATTERN,
    percent=90,
    spm_percent=20,
    markers=SentinelTokens(),
    seed=1,
):
    """Return the expected FIM row for a document, with its original text appended."""
    units = re.findall(unit, text)
    hashes = struct.unpack(">8I", hashlib.sha256(f"{seed}:{doc_id}".encode()).digest())
    if (
        not text
        or any(marker in text for marker in astuple(markers))
        or hashes[2] % 100 >= percent
    ):
        return doc_id, len(units), "plain", None, None, text, text
    start, end = sorted(value % (len(units) + 1) for value in hashes[:2])
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    segments = {
        "p": markers.prefix + prefix,
        "m": markers.middle + middle,
        "s": markers.suffix + suffix,
    }
    form = "spm" if hashes[3] % 100 < spm_percent else "psm"
    return (
        doc_id,
        len(units),
        form,
        len(prefix),
        len(middle),
        "".join(map(segments.get, form)),
        text,
    )


def test_query_matches_sql_with_one_python_udf_and_no_shuffle(spark, tables):
    result_df = queries.infilling_examples(spark, tables)
    assert get_physical_plan(result_df).count(
        "EvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(result_df)
    assert_matches_sql(result_df, tables, queries_sql.INFILLING_EXAMPLES)


def test_texts_with_sentinel_fragments_round_trip_with_task_retries(spark):
    texts = list(
        map("".join, product(["<", "S", "M>", "<P", "🙂", "\r\n", "é", ""], repeat=4))
    )
    actual = (
        fill_in_middle(inject_first_attempt_failure(create_documents_df(spark, texts)))
        .withColumn("restored", restore_text())
        .collect()
    )
    assert_same_rows(
        actual, [compute_expected_fim_row(*row) for row in enumerate(texts)]
    )
    assert {row.form for row in actual} == {"plain", "psm", "spm"}


def test_splits_on_line_boundaries_with_custom_sentinels_and_rates(spark):
    markers = SentinelTokens("<|fim_prefix|>", "<|fim_suffix|>", "<|fim_middle|>")
    options = {
        "unit": r"[^\n]*\n|[^\n]+",
        "percent": 50,
        "spm_percent": 50,
        "markers": markers,
        "seed": 7,
    }
    texts = ["x = 1\n\n<P>\n" * n + "end" for n in range(60)]
    result_df = fill_in_middle(create_documents_df(spark, texts), **options).withColumn(
        "restored", restore_text(markers)
    )
    assert_same_rows(
        result_df.collect(),
        [compute_expected_fim_row(*row, **options) for row in enumerate(texts)],
    )


def test_raises_when_unit_pattern_does_not_cover_text(spark):
    with pytest.raises(PythonException, match="do not cover"):
        fill_in_middle(
            create_documents_df(spark, ["letters" * 50 + "!"]), unit="[a-z]+"
        ).collect()


@pytest.mark.parametrize(
    "markers",
    [("<A>", "<A>", "<M>"), ("", "<S>", "<M>"), ("|P|", "S", "M"), ("ab", "bc", "d")],
)
def test_rejects_ambiguous_sentinels(markers):
    with pytest.raises(ValueError, match="mistaken"):
        SentinelTokens(*markers)


def test_handles_edge_case_rows(odd_docs):
    result_df = fill_in_middle(odd_docs).withColumn("restored", restore_text())
    assert_same_rows(
        result_df.collect(),
        [
            compute_expected_fim_row(*row)
            for row in get_id_text_pairs(make_edge_case_rows())
        ],
    )


def test_empty_input_returns_no_rows(no_docs):
    assert fill_in_middle(no_docs).collect() == []
