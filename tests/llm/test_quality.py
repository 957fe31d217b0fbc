import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from fitloom.llm import queries, recipe
from fitloom.llm.quality import (
    N_FEATURES,
    QualityClassifier,
    drop_low_quality,
    score_quality,
    text_features,
)
from fitloom.llm.site_priors import url_host, url_section, with_site_priors
from fitloom.sources.small_tables import create_small_dataframe
from tests import brute_force as plain
from tests.llm.support import get_id_text_pairs, make_edge_case_rows
from tests.support import assert_same_rows, column, inject_first_attempt_failure

LABELS_SCHEMA = "doc_id bigint, quality int"
OUTCOMES_SCHEMA = "doc_id bigint, host bigint, path bigint, outcome double"


def compute_site_priors(spark, rows):
    outcomes_df = create_small_dataframe(
        spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], OUTCOMES_SCHEMA
    )
    return with_site_priors(outcomes_df).toPandas().sort_values("doc_id")


def test_features_match_hand_computed_values():
    multi_word, single_word, empty = text_features(pa.array(["ab ab ab c", "ab", ""]))
    assert {
        chr(byte): round(multi_word[byte] ** 2, 9)
        for byte in np.flatnonzero(multi_word[:256])
    } == {
        " ": 0.3,
        "a": 0.3,
        "b": 0.3,
        "c": 0.1,
    }
    assert multi_word[256:258] ** 2 == pytest.approx([1 / 4, 3 / 4])
    assert multi_word[-6:] == pytest.approx(
        [np.log(5) / 10, 2 / 4, 3 / 4, 0, 2 / 4, 6 / 16]
    )
    assert single_word[-5:].tolist() == [1, 1, 0, 0, 0] and not empty.any()


def test_held_out_accuracy(spark, tables):
    docs = recipe.load(spark, tables, "documents")
    labels = recipe.load(spark, tables, "labels")
    is_training = F.hash("doc_id") % 2 == 0
    scored = score_quality(docs, labels.where(is_training), *recipe.site()).select(
        "doc_id", "kept"
    )
    held_out = labels.where(~is_training).join(scored, "doc_id").toPandas()
    assert (
        held_out.kept[held_out.quality == 1].mean() >= 0.99
        and held_out.kept[held_out.quality == 0].mean() <= 0.1
    )


def test_query_classifies_every_document(spark, tables, corpus):
    predictions = dict(
        queries.quality_scores(spark, tables).select("doc_id", "kept").collect()
    )
    assert sorted(predictions) == [doc_id for doc_id, _ in corpus]
    assert (
        np.mean(
            [
                predictions[row["doc_id"]] == row["quality"]
                for row in plain.read(tables, "labels")
            ]
        )
        >= 0.99
    )


def test_capped_training_sample_is_independent_of_partitioning(spark, tables):
    docs = recipe.load(spark, tables, "documents")
    labels = recipe.load(spark, tables, "labels")
    fitted = QualityClassifier.fit(docs, labels, max_examples=60)
    refitted = QualityClassifier.fit(
        inject_first_attempt_failure(docs.repartition(5)),
        labels.repartition(3),
        max_examples=60,
    )
    assert fitted.weights.any() and fitted.weights.tolist() == refitted.weights.tolist()
    assert (
        fitted.weights.tolist() != QualityClassifier.fit(docs, labels).weights.tolist()
    )


def test_priors_match_hand_computed_values(spark):
    # The variance is 1/8 within the two paths and 17/64 between them, giving the minimum prior strength of one document.
    priors = compute_site_priors(
        spark,
        [(0, 0, float(n > 0)) for n in range(8)]
        + [(0, 1, float(n == 0)) for n in range(8)],
    )
    assert priors.host_prior.tolist() == pytest.approx([0.5] * 16)
    assert priors.path_prior.tolist() == pytest.approx(
        [7.5 / 8, *[6.5 / 8] * 7, 0.5 / 8, *[1.5 / 8] * 7]
    )


def test_multi_host_priors_match_nested_anova_reference(spark):
    rng, (n_hosts, n_paths, n_docs) = np.random.default_rng(1), (6, 4, 5)
    rates = rng.uniform(0.1, 0.6, (n_hosts, 1, 1)) + rng.uniform(
        0, 0.4, (n_hosts, n_paths, 1)
    )
    outcomes = rates / 2 + rng.uniform(0, 0.5, (n_hosts, n_paths, n_docs))
    doc_variance = outcomes.var(axis=2, ddof=1).mean()
    path_mean_variance = outcomes.mean(axis=2).var(axis=1, ddof=1).mean()
    path_variance = path_mean_variance - doc_variance / n_docs
    host_variance = (
        outcomes.mean(axis=(1, 2)).var(ddof=1) - path_mean_variance / n_paths
    )
    assert 0 < path_variance < doc_variance and 0 < host_variance < doc_variance
    corpus_rate = (outcomes.sum() + 0.5) / (outcomes.size + 1)
    rows = []
    expected = []
    for (host, path, doc), outcome in np.ndenumerate(outcomes):
        prior = corpus_rate
        levels = np.delete(outcomes[host], path, axis=0), np.delete(
            outcomes[host, path], doc
        )
        for strength, other_outcomes in zip(
            (
                (doc_variance + path_variance) / host_variance,
                doc_variance / path_variance,
            ),
            levels,
        ):
            prior = (strength * prior + other_outcomes.sum()) / (
                strength + other_outcomes.size
            )
        rows.append((host, 10 * host + path, outcome))
        expected.append(prior)
    assert compute_site_priors(spark, rows).path_prior.tolist() == pytest.approx(
        expected
    )


def test_shrinkage_has_lower_mse_than_raw_and_corpus_rates(spark):
    rng, rows, true_rates = np.random.default_rng(0), [], []
    for host, host_rate in enumerate(rng.beta(3, 2, 150)):
        for path, rate in enumerate(
            rng.beta(8 * host_rate, 8 - 8 * host_rate, rng.integers(1, 6))
        ):
            outcomes = rng.random(rng.integers(2, 9)) < rate
            rows += [(host, 10 * host + path, float(outcome)) for outcome in outcomes]
            true_rates += [rate] * len(outcomes)
    priors = compute_site_priors(spark, rows)
    outcomes_by_path = priors.groupby("path").outcome
    raw_rates = (outcomes_by_path.transform("sum") - priors.outcome) / (
        outcomes_by_path.transform("count") - 1
    )
    estimates = priors.path_prior, priors.host_prior, priors.outcome.mean(), raw_rates
    path_mse, host_mse, corpus_mse, raw_mse = (
        np.mean((estimate - np.array(true_rates)) ** 2) for estimate in estimates
    )
    assert path_mse < host_mse < corpus_mse and path_mse < 0.6 * raw_mse


def test_site_prior_dominates_ambiguous_text_unless_site_is_sparse(spark):
    # The sites are synthetic.
    sections = [
        "https://www.Good.example/news/",
        "http://good.example/spam/",
        "http://bad.example/news/",
    ]
    urls = (
        [f"{section}{n}" for section in sections for n in range(40)]
        + ["http://rare.example/1"] * 2
        + ["::"]
    )
    docs = create_small_dataframe(
        spark, enumerate(urls), "doc_id bigint, url string"
    ).withColumn("text", lit("a text"))
    labels = create_small_dataframe(
        spark,
        [(n, int((n < 40) != (n % 10 == 5))) for n in range(122) if n % 40],
        LABELS_SCHEMA,
    )
    neutral_classifier = QualityClassifier(np.zeros(N_FEATURES), 0.0, 0.5)
    scored = score_quality(
        docs,
        labels,
        url_host(col("url")),
        url_section(col("url")),
        classifier=neutral_classifier,
    )
    good, spam, bad, rare = column(
        scored.where("doc_id % 40 = 0").orderBy("doc_id"), "quality"
    )
    assert good > 0.8 and max(spam, bad) < 0.13 < rare < 0.37


@pytest.mark.parametrize(
    "labels", [[], [(1, 1), (1, 1), (2, None), (7, 5), (None, 0), (99, 0)]]
)
def test_edge_case_rows_with_uninformative_labels(spark, odd_docs, labels):
    labels = create_small_dataframe(spark, labels, LABELS_SCHEMA)
    scored = score_quality(odd_docs, labels, *recipe.site())
    expected = [
        (doc_id, doc_id not in (3, 4, 5))
        for doc_id, _ in get_id_text_pairs(make_edge_case_rows())
    ]
    assert_same_rows(scored.select("doc_id", "kept").collect(), expected)


@pytest.mark.parametrize(("label", "n_labels"), [(0, 1), (0, 400), (1, 400)])
def test_single_class_labels_do_not_drop_unlabeled_documents(
    spark, tables, corpus, caplog, label, n_labels
):
    ids = [doc_id for doc_id, _ in corpus]
    labels = create_small_dataframe(
        spark, [(doc_id, label) for doc_id in ids[:n_labels]], LABELS_SCHEMA
    )
    filtered_docs = drop_low_quality(
        recipe.load(spark, tables, "documents"), labels, *recipe.site()
    )
    assert sorted(column(filtered_docs, "doc_id")) == (ids if label else ids[n_labels:])
    assert "both good and bad" in caplog.text


def test_drops_low_quality_edge_case_rows(spark, odd_docs):
    labels = create_small_dataframe(
        spark,
        [
            (doc_id, int(doc_id != 2))
            for doc_id, _ in get_id_text_pairs(make_edge_case_rows())
        ],
        LABELS_SCHEMA,
    )
    filtered_docs = drop_low_quality(odd_docs, labels, *recipe.site())
    assert_same_rows(
        filtered_docs.collect(),
        odd_docs.where("doc_id IS NULL OR doc_id NOT IN (2, 3, 4, 5)").collect(),
    )


def test_empty_input(spark, no_docs):
    assert (
        score_quality(
            no_docs,
            create_small_dataframe(spark, [(1, 1)], LABELS_SCHEMA),
            *recipe.site(),
        ).collect()
        == []
    )
