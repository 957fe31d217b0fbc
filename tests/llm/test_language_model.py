import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from fitloom.llm import language_model, log_bilinear, queries, recipe
from fitloom.llm.language_model import LanguageModel
from fitloom.llm.log_bilinear import LogBilinear
from fitloom.llm.word_blocks import END_TOKEN, WordBlocks
from tests.llm.support import (
    create_documents_df,
    get_id_text_pairs,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, column, inject_first_attempt_failure

SCORE_COLUMNS = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score"]


def compute_expected_scores(rows, is_training):
    tokenized_docs = [
        (doc_id, [*split_words(text), END_TOKEN]) for doc_id, text in rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if is_training(doc_id)
        for token in tokens
    )
    n_train_tokens = counts.total()
    log_probs = {
        token: math.log10(
            (counts[token] + 0.1) / (n_train_tokens + 0.1 * (len(counts) + 1))
        )
        for token in [*counts, None]
    }
    return [
        (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            n_train_tokens,
            sum(log_probs.get(t, log_probs[None]) for t in tokens),
        )
        for doc_id, tokens in tokenized_docs
    ]


@pytest.fixture(scope="module")
def counting_model(spark):
    """Fit a model on cyclic ascending number sequences, each followed by a few rare words."""
    texts = [
        " ".join(f"n{(start + n) % 12}" for n in range(60))
        + f" {generate_text(3, start)}"
        for start in range(400)
    ]
    return LanguageModel.fit(
        WordBlocks.of(create_documents_df(spark, texts)),
        n_frequent=13,
        n_classes=3,
        epochs=2,
    )


def test_network_learns_normalized_next_token_distribution():
    rng = np.random.default_rng(0)
    contexts = rng.integers(20, size=(100_000, 2))
    targets = np.where(
        rng.random(len(contexts)) < 0.7,
        contexts[:, 1],
        rng.integers(20, size=len(contexts)),
    )
    network = LogBilinear.untrained(
        np.bincount(targets).astype(float), n_context=2, width=24, seed=0
    )
    eval_batch = np.tile([[3, 7]], (20, 1)), np.arange(20)
    assert np.exp(network.log_probabilities(*eval_batch)) == pytest.approx(
        network.noise, rel=1e-5
    )
    network.train(contexts, targets, rng)
    probs = np.exp(network.log_probabilities(*eval_batch))
    assert probs.sum() == pytest.approx(1, abs=1e-5) and probs[7] == pytest.approx(
        0.715, abs=0.08
    )


def test_query_has_exact_counts_and_beats_unigram_baseline_on_held_out_docs(
    spark, tables, corpus
):
    def is_training(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 10 != 0

    scores = queries.language_model_scores(spark, tables).toPandas()
    assert_same_rows(
        scores[SCORE_COLUMNS].itertuples(index=False),
        compute_expected_scores(corpus, is_training),
    )
    assert scores.held_out.tolist() == [
        not is_training(doc_id) for doc_id in scores.doc_id
    ]
    held_out = scores[scores.held_out]
    assert (held_out.score - held_out.base_score).sum() / held_out.n_tokens.sum() > 0.33


def test_training_step_matches_numerical_gradient_of_contrastive_loss(monkeypatch):
    def compute_loss(weights):
        inputs, positions, outputs = network._parts(weights)
        scores = (
            inputs[contexts].reshape(32, -1) @ positions @ outputs[:, :-1].T
            + outputs[:, -1]
        )
        logits = scores - np.log(8 * network.noise)
        return (
            np.logaddexp(0, -logits[np.arange(32), targets]).sum()
            + np.logaddexp(0, logits[:, noise_samples]).sum()
        )

    rng = np.random.default_rng(0)
    replay_rng = np.random.default_rng(1)
    contexts = rng.integers(5, size=(32, 2))
    targets = rng.integers(5, size=32)
    network = LogBilinear.untrained(np.arange(1.0, 6), n_context=2, width=3, seed=0)
    network.state[0] = rng.normal(0, 0.5, network.state.shape[1])
    # With this accumulator value and learning rate, the Adagrad update equals the gradient.
    network.state[1], initial_weights = 1e12, network.state[0].astype(float)
    monkeypatch.setattr(log_bilinear, "_RATE", 1e6)
    replay_rng.permutation(32)
    noise_samples = replay_rng.choice(5, 8, p=network.noise)
    network.train(contexts, targets, np.random.default_rng(1))
    numerical_gradient = [
        (compute_loss(initial_weights + delta) - compute_loss(initial_weights - delta))
        / 2e-5
        for delta in 1e-5 * np.eye(len(initial_weights))
    ]
    assert initial_weights - network.state[0] == pytest.approx(
        numerical_gradient, rel=1e-3, abs=1e-4
    )


def test_model_is_independent_of_partitioning(spark, tables, monkeypatch):
    def fit_and_score(n_partitions):
        corpus = WordBlocks.of(
            recipe.load(spark, tables, "documents").repartition(n_partitions),
            ~recipe.is_held_out(),
        )
        return (
            LanguageModel.fit(corpus)
            .score(corpus)
            .where("NOT training")
            .toPandas()
            .sort_values("doc_id")
        )

    monkeypatch.setattr(language_model, "_MIN_SHARD_TOKENS", 75_000)
    baseline, *repartitioned = map(fit_and_score, (1, 16, 64))
    assert all(
        result.score.tolist() == pytest.approx(baseline.score.tolist(), rel=1e-5)
        for result in repartitioned
    )
    assert (baseline.score - baseline.base_score).sum() / baseline.n_tokens.sum() > 0.33


def test_score_matches_per_token_softmax_reference(spark, counting_model):
    def get_unit_id(word):
        return int(units.of(pa.array([word]))[0])

    units = counting_model.units
    counts = dict(counting_model.vocabulary.collect())
    inputs, positions, outputs = counting_model.network._parts(
        counting_model.network.state[0].astype(float)
    )
    unit_counts = Counter(dict.fromkeys(range(len(units.frequent), len(units)), 0.1))
    for word, count in counts.items():
        unit_counts[get_unit_id(word)] += count + 0.1
    texts = ["", "n3 N4 n5 never-seen n7", f"n11 n0 {generate_text(30, 1)}"]
    expected = []
    for text in texts:
        context = [get_unit_id(END_TOKEN)] * 2
        log_prob = 0.0
        for word in [*split_words(text), END_TOKEN]:
            exp_logits = np.exp(
                outputs @ np.append(inputs[context].ravel() @ positions, 1)
            )
            prob_within_unit = (counts.get(word, 0) + 0.1) / unit_counts[
                get_unit_id(word)
            ]
            log_prob += math.log10(
                exp_logits[get_unit_id(word)] / exp_logits.sum() * prob_within_unit
            )
            context = [get_unit_id(word), context[0]]
        expected.append(log_prob)
    scored = counting_model.score(WordBlocks.of(create_documents_df(spark, texts)))
    assert column(scored.orderBy("doc_id"), "score") == pytest.approx(
        expected, rel=1e-5
    )


def test_score_depends_on_word_order(spark, counting_model):
    texts = ["n1 n2 n3 n4 n5 n6", "n6 n2 n5 n3 n1 n4"]
    ordered, shuffled = (
        counting_model.score(WordBlocks.of(create_documents_df(spark, texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert (
        ordered.base_score == pytest.approx(shuffled.base_score)
        and ordered.score > shuffled.score + 3
    )


def test_first_token_probabilities_sum_to_one(spark, counting_model):
    units = counting_model.units
    network = counting_model.network
    oov_words = [f"unknown{n}" for n in range(100)]
    oov_word_by_class = dict(zip(units.of(pa.array(oov_words)).tolist(), oov_words))
    words = [
        word for word in column(counting_model.vocabulary, "word") if word != END_TOKEN
    ] + [*oov_word_by_class.values()]
    scored = counting_model.score(
        WordBlocks.of(create_documents_df(spark, ["", *words]))
    )
    empty_score, *scores = column(scored.orderBy("doc_id"), "score")
    contexts = np.column_stack([units.of(pa.array(words)), np.zeros(len(words), int)])
    end_token_log_probs = network.log_probabilities(
        contexts, np.zeros(len(words), int)
    ) / math.log(10)
    assert 10**empty_score + np.sum(
        10 ** (scores - end_token_log_probs)
    ) == pytest.approx(1, abs=1e-5)


def test_edge_case_rows_with_small_blocks_and_task_retries(odd_docs):
    corpus = WordBlocks.of(
        inject_first_attempt_failure(odd_docs), col("lang") != "es", block_bytes=300
    )
    scores = LanguageModel.fit(corpus).score(corpus)
    training_ids = {
        doc_id
        for doc_id, _, lang, _ in make_edge_case_rows()
        if lang not in (None, "es")
    }
    assert_same_rows(
        scores.select(SCORE_COLUMNS).collect(),
        compute_expected_scores(
            get_id_text_pairs(make_edge_case_rows()), training_ids.__contains__
        ),
    )
    assert all(-math.inf < score < 0 for score in column(scores, "score"))


def test_held_out_documents_are_excluded_from_training(spark):
    corpus = WordBlocks.of(
        create_documents_df(spark, [generate_text(500, 0), None]), training=lit(False)
    )
    model = LanguageModel.fit(corpus)
    assert model.vocabulary.collect() == []
    assert np.array_equal(
        model.network.state, LanguageModel.fit(corpus, epochs=0).network.state
    )
    assert column(model.score(corpus), "base_score") == pytest.approx([0, 0], abs=1e-9)


def test_empty_input(no_docs):
    corpus = WordBlocks.of(no_docs)
    assert LanguageModel.fit(corpus).score(corpus).collect() == []
