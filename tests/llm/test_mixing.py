from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, isnull, lit

from fitloom.llm import queries, raking, recipe
from fitloom.llm.mixing import (
    compute_document_metadata,
    filter_sampled_documents,
    mix_documents,
    compute_sampling_probabilities,
    word_count,
)
from fitloom.llm.raking import Axis, capped_quotas
from fitloom.llm.tokenization import resolve_tokenizer_path
from fitloom.sources.small_tables import create_small_dataframe
from tests.llm.support import (
    BYTE_BPE,
    DOCUMENTS_SCHEMA,
    make_edge_case_rows,
    generate_text,
    encode_text,
    split_words,
)
from tests.support import assert_same_rows, column, get_physical_plan

TOKEN_COUNTS_SCHEMA = "doc_id bigint, source string, lang string, tokens bigint"


def shares(rows, axis, weight_col):
    token_totals = (rows.n_tokens * rows[weight_col]).groupby(rows[axis]).sum()
    return (token_totals / token_totals.sum()).to_dict()


def chances(docs, axes, keep_fraction):
    return column(
        compute_sampling_probabilities(
            docs, axes, col("tokens"), keep_fraction
        ).orderBy("doc_id"),
        "probability",
    )


@pytest.fixture
def even_axes(spark):
    return [Axis("source", col("source"), power=0), Axis("lang", col("lang"), power=0)]


@pytest.mark.parametrize("max_local_cells", [0, 100])
def test_two_by_two_raking_matches_hand_computed_values(
    spark, even_axes, monkeypatch, max_local_cells
):
    # Raking preserves the odds ratio of 4, so with uniform marginals the cells get 20, 10, 10 and 20 of the 60 tokens.
    monkeypatch.setattr(raking, "_MAX_LOCAL_CELLS", max_local_cells)
    docs = create_small_dataframe(
        spark,
        [
            (0, "a", "x", 400),
            (1, "a", None, 100),
            (2, "b", "x", 50),
            (3, "b", None, 50),
        ],
        TOKEN_COUNTS_SCHEMA,
    )
    assert chances(docs, even_axes, 0.1) == pytest.approx([0.05, 0.1, 0.2, 0.4])


def test_three_axis_raking_matches_numpy_reference(spark):
    tokens = np.random.default_rng(0).integers(1, 1000, (4, 3, 5))
    targets = [tokens.sum(axis=(1, 2)) ** 0.5, np.array([5.0, 3, 2]), np.ones(5)]
    fitted = tokens.astype(float)
    for _, (axis, target) in product(range(100), enumerate(targets)):
        other_axes = tuple({0, 1, 2} - {axis})
        fitted *= np.expand_dims(
            0.1 * tokens.sum() * target / target.sum() / fitted.sum(axis=other_axes),
            other_axes,
        )
    rows = [
        (n, *map(str, cell), size)
        for n, (cell, size) in enumerate(np.ndenumerate(tokens))
    ]
    docs = create_small_dataframe(
        spark, rows, "doc_id bigint, a string, b string, c string, tokens bigint"
    )
    weights = dict(zip("012", targets[1]))
    axes = [
        Axis("a", col("a"), power=0.5),
        Axis("b", col("b"), weights),
        Axis("c", col("c"), power=0),
    ]
    assert chances(docs, axes, 0.1) == pytest.approx(
        (fitted / tokens).ravel(), rel=1e-5
    )


def test_redistributes_excess_quota_of_exhausted_cell(spark, even_axes):
    docs = create_small_dataframe(
        spark,
        [(0, "a", "x", 700), (1, "a", "y", 145), (2, "b", "x", 145), (3, "b", "y", 10)],
        TOKEN_COUNTS_SCHEMA,
    )
    assert chances(docs, even_axes, 0.2) == pytest.approx(
        [10 / 700, 90 / 145, 90 / 145, 1], rel=1e-5
    )


def test_conflicting_targets_are_logged_and_last_axis_takes_precedence(spark, caplog):
    docs = create_small_dataframe(
        spark, [(0, "a", "x", 100), (1, "b", "y", 100)], TOKEN_COUNTS_SCHEMA
    )
    axes = [
        Axis("source", col("source"), {"a": 9, "b": 1}),
        Axis("lang", col("lang"), {"x": 1, "y": 3}),
    ]
    assert chances(docs, axes, 0.2) == pytest.approx([0.1, 0.3])
    assert "cannot all hold" in caplog.text


def test_shares_and_quotas(spark):
    axis = Axis("lang", col("lang"), {"x": 1, "y": 3, "gone": 5, "z": 0})
    tokens = np.array([50.0, 10, 20, 20])
    assert axis.shares(["x", "y", "z", None], tokens) == pytest.approx(
        [0.2, 0.6, 0, 0.2]
    )
    assert capped_quotas(np.array([0.2, 0.6, 0, 0.2]), tokens, 60) == pytest.approx(
        [30, 10, 0, 20]
    )


@pytest.mark.parametrize("max_local_cells", [0, 100])
def test_probabilities_for_weighted_exhausted_and_empty_labels(
    spark, monkeypatch, max_local_cells
):
    monkeypatch.setattr(raking, "_MAX_LOCAL_CELLS", max_local_cells)
    tokens_by_lang = {"x": 50, "y": 10, "z": 20, None: 20, "empty": 0}
    docs = create_small_dataframe(
        spark,
        [(doc_id, "a", *item) for doc_id, item in enumerate(tokens_by_lang.items())],
        TOKEN_COUNTS_SCHEMA,
    )
    axis = Axis("lang", col("lang"), {"x": 1, "y": 3, "gone": 5, "z": 0, "empty": 2})
    assert chances(docs, [axis], 0.6) == pytest.approx([30 / 50, 1, 0, 1, 0.6])


def test_distributed_raking_samples_same_edge_case_rows_without_shuffle(
    odd_docs, monkeypatch
):
    axes = [Axis("lang", col("lang"), {"de": 0, "es": 1})]
    expected = mix_documents(odd_docs, axes, lit(1), 0.5).collect()
    monkeypatch.setattr(raking, "_MAX_LOCAL_CELLS", 0)
    mixed = mix_documents(odd_docs, axes, lit(1), 0.5)
    assert_same_rows(mixed.collect(), expected)
    assert 0 < len(expected) < len(
        make_edge_case_rows()
    ) and "Exchange" not in get_physical_plan(mixed)


def test_query_matches_target_shares_on_all_three_axes(spark, tables, corpus):
    rows = (
        queries.mixing_weights(spark, tables)
        .toPandas()
        .sort_values("doc_id")
        .assign(all=1)
    )
    assert rows.n_tokens.tolist() == [
        len(encode_text(BYTE_BPE, text)) + 1 for _, text in corpus
    ]
    assert np.average(rows.probability, weights=rows.n_tokens) == pytest.approx(
        recipe.KEEP_FRACTION
    )
    assert shares(rows, "lang", "probability") == pytest.approx(
        recipe.LANGUAGE_WEIGHTS, abs=1e-6
    )
    for axis, power in (("source", 0.5), ("topic", 0.7)):
        weights = {
            label: share**power for label, share in shares(rows, axis, "all").items()
        }
        expected = {
            label: value / sum(weights.values()) for label, value in weights.items()
        }
        assert len(expected) > 2 and shares(rows, axis, "probability") == pytest.approx(
            expected, abs=1e-6
        )


def test_sample_matches_target_shares_without_shuffle(spark, even_axes):
    docs = spark.range(60_000).selectExpr(
        "id AS doc_id", "least(id % 10, 3) AS source", "id % 7 < 2 AS lang"
    )
    tokens = 1 + col("doc_id") % 13
    rows = compute_sampling_probabilities(docs, even_axes, tokens, 0.2).toPandas()
    assert shares(rows, "source", "kept") == pytest.approx(
        dict.fromkeys("0123", 0.25), abs=0.015
    )
    assert shares(rows, "lang", "kept") == pytest.approx(
        {"true": 0.5, "false": 0.5}, abs=0.015
    )
    mixed = mix_documents(docs, even_axes, tokens, 0.2)
    assert sorted(column(mixed, "doc_id")) == sorted(rows.doc_id[rows.kept])
    assert "partitioning" not in get_physical_plan(mixed)


def test_edge_case_rows(odd_docs, even_axes):
    probabilities = compute_sampling_probabilities(
        odd_docs, even_axes, word_count(), 1.0
    )
    expected = [
        (doc_id, len(split_words(text or "")) + 1, True)
        for doc_id, text, *_ in make_edge_case_rows()
    ]
    assert_same_rows(
        probabilities.select("doc_id", "n_tokens", "kept").collect(), expected
    )
    assert_same_rows(
        mix_documents(odd_docs, even_axes, word_count(), 1.0).collect(),
        odd_docs.collect(),
    )


def test_empty_input_and_documents_without_tokens(spark, no_docs, even_axes):
    assert (
        compute_sampling_probabilities(no_docs, even_axes, word_count(), 0.5).collect()
        == []
    )
    assert chances(
        create_small_dataframe(
            spark, [(0, "a", "x", None), (1, "b", "x", -1)], TOKEN_COUNTS_SCHEMA
        ),
        even_axes,
        0.5,
    ) == [0.5, 0.5]


def test_topics_cluster_by_subject_across_languages(spark):
    # Two synthetic languages whose vocabularies overlap only in the words of three synthetic subjects.
    rng, rows = np.random.default_rng(0), []
    for n in range(600):
        subject_text = " ".join(
            f"subject{n % 3}word{word}" for word in rng.integers(30, size=30)
        )
        rows.append(
            (
                n,
                f"{generate_text(80, n, ['ba do ki lu me', 'no ra su te vi'][n % 2])} {subject_text}",
                "xy"[n % 2],
                "s",
            )
        )
    metadata = compute_document_metadata(
        create_small_dataframe(spark, rows, DOCUMENTS_SCHEMA),
        resolve_tokenizer_path(BYTE_BPE),
        n_topics=8,
    ).toPandas()
    topic_doc_ids = [group.to_numpy() for _, group in metadata.groupby("topic").doc_id]
    assert sum(max(Counter(ids % 3).values()) for ids in topic_doc_ids) > 0.95 * 600
    assert sum(max(Counter(ids % 2).values()) for ids in topic_doc_ids) < 0.7 * 600


def test_computes_metadata_for_edge_case_rows_and_filters_without_shuffle(odd_docs):
    probabilities = recipe.compute_mixture_probabilities(odd_docs)
    texts = [(doc_id, text or "") for doc_id, text, *_ in make_edge_case_rows()]
    expected = [
        (doc_id, len(encode_text(BYTE_BPE, text)) + 1, not split_words(text))
        for doc_id, text in texts
    ]
    assert_same_rows(
        probabilities.select("doc_id", "n_tokens", isnull("topic")).collect(), expected
    )
    sampled_ids = set(column(probabilities.where("kept"), "doc_id"))
    sampled_docs = filter_sampled_documents(odd_docs, probabilities)
    assert "Exchange" not in get_physical_plan(sampled_docs) and sampled_ids
    assert_same_rows(
        sampled_docs.collect(),
        [row for row in odd_docs.collect() if row.doc_id in sampled_ids],
    )
