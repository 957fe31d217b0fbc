"""Tests for source divergence. All texts are synthetic."""

import re
from collections import Counter, defaultdict

from fitloom.llm import divergence, queries, queries_sql
from fitloom.llm.divergence import source_divergence
from fitloom.operators import side_tables
from fitloom.sources.small_tables import create_small_dataframe
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    inject_first_attempt_failure,
)


def compute_expected_divergence(rows, min_docs, count_scale=1):
    """Compute the source divergence rows by brute force, multiplying every term count by ``count_scale``."""

    def smooth_counts(counts, vocab):
        total = count_scale * sum(counts[term] for term in vocab) + 2 * len(vocab)
        return {
            term: 1 + 10**9 * (count_scale * counts[term] + 2) // total
            for term in vocab
        }

    def chi_square(p, q):
        return (p - q) ** 2 // (p + q)

    counts_by_lang = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    expected = []
    for _, text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower_ascii(text or ""))
        counts_by_lang[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))
    for lang, sources in counts_by_lang.items():
        vocab = [term for term, n_docs in doc_freqs[lang].items() if n_docs >= min_docs]
        q, probs = smooth_counts(sum(sources.values(), Counter()), vocab), {
            s: smooth_counts(sources[s], vocab) for s in sources
        }
        for source, p in probs.items():
            other_sources = sources.keys() - {source}
            pairs = {
                other: sum(chi_square(p[term], probs[other][term]) for term in vocab)
                for other in other_sources
            }
            terms = {
                term: chi_square(p[term], q[term])
                for term in vocab
                if sources[source][term] and p[term] > q[term]
            }
            for part, scores, top_k in (("pair", pairs, None), ("term", terms, 10)):
                ranked = sorted(
                    scores, key=lambda item: (-scores[item], item.encode())
                )[:top_k]
                expected += [
                    (lang, source, part, item, scores[item], rank)
                    for rank, item in enumerate(ranked, 1)
                ]
    return expected


def test_two_sources_match_hand_computed_values(spark):
    # Smoothed probabilities of "a" and "é": 3/4 and 1/4 in x, 1/2 each in y, and 7/10 and 3/10 overall.
    docs_df = create_small_dataframe(
        spark, [(0, "A a,a_a", "l", "x"), (1, "a7é", "l", "y")], DOCUMENTS_SCHEMA
    )
    pair_divergence = 250_000_000**2 // 1_250_000_002 + 250_000_000**2 // 750_000_002
    assert sorted(source_divergence(docs_df, min_docs=1).collect()) == [
        ("l", "x", "pair", "y", pair_divergence, 1),
        ("l", "x", "term", "a", 50_000_000**2 // 1_450_000_002, 1),
        ("l", "y", "pair", "x", pair_divergence, 1),
        ("l", "y", "term", "é", 200_000_000**2 // 800_000_002, 1),
    ]


def test_query_matches_sql(spark, tables):
    assert_matches_sql(
        queries.source_audit(spark, tables), tables, queries_sql.SOURCE_DIVERGENCES
    )


def test_matches_reference_with_small_blocks_low_memory_no_broadcast_and_task_retries(
    spark, monkeypatch
):
    for name, value in {
        "_MAX_HELD_COUNTS": 50,
        "_SOURCES_PER_BLOCK": 3,
        "_MAX_SHARD_TERMS": 7,
    }.items():
        monkeypatch.setattr(divergence, name, value)
    monkeypatch.setattr(side_tables, "MAX_BROADCAST_ROWS", 0)
    rows = [
        (n, generate_text(n % 50, n), "xy"[n % 7 == 0], f"s{n % 11 * (n % 3 > 0)}")
        for n in range(200)
    ]
    rows += [(0, "12 + 3", "x", source) for source in ("wordless", "�", "🙂")] + [
        (0, "rare", "z", s) for s in "ab"
    ]
    docs_df = inject_first_attempt_failure(
        create_small_dataframe(spark, rows, DOCUMENTS_SCHEMA).repartition(3)
    )
    assert_same_rows(
        source_divergence(docs_df, min_docs=4).collect(),
        compute_expected_divergence(rows, 4),
    )


def test_counts_in_the_trillions_stay_exact(spark, monkeypatch):
    def scale_term_counts(texts_df, original_term_counts=divergence.term_counts):
        counts_df = original_term_counts(texts_df)
        return counts_df.withColumn("count", counts_df["count"] * 10**12)

    monkeypatch.setattr(divergence, "term_counts", scale_term_counts)
    rows = [(n, generate_text(40, n), "x", "abc"[n % 3]) for n in range(9)]
    assert_same_rows(
        source_divergence(
            create_small_dataframe(spark, rows, DOCUMENTS_SCHEMA), 2
        ).collect(),
        compute_expected_divergence(rows, 2, 10**12),
    )


def test_handles_edge_case_rows(odd_docs):
    assert_same_rows(
        source_divergence(odd_docs, min_docs=2).collect(),
        compute_expected_divergence(make_edge_case_rows(), 2),
    )


def test_handles_all_null_columns(spark):
    docs_df = spark.range(0, 2, 1, 1).selectExpr(
        "NULL AS text", "NULL AS lang", "id AS source"
    )
    assert sorted(source_divergence(docs_df).collect()) == [
        ("", "0", "pair", "1", 0, 1),
        ("", "1", "pair", "0", 0, 1),
    ]


def test_invalid_utf8_sources_and_terms_remain_distinct(spark):
    # These bytes are deliberately invalid UTF-8 and correspond to "x" and "y" in the expected rows.
    rows = [(b"a \xfe \xfe", b"\xfe"), (b"a \xff", b"\xff")]
    byte_map = bytes.maketrans(b"\xfe\xff", b"xy")
    docs_df = create_small_dataframe(
        spark, rows, "text binary, source binary"
    ).selectExpr("*", "'l' AS lang")
    result_df = source_divergence(docs_df, 1).selectExpr(
        "lang", "binary(source)", "part", "binary(item)", "value", "rank"
    )
    decoded = [
        [v.translate(byte_map).decode() if isinstance(v, bytes) else v for v in row]
        for row in result_df.collect()
    ]
    assert_same_rows(
        decoded,
        compute_expected_divergence([(0, "a x x", "l", "x"), (1, "a y", "l", "y")], 1),
    )


def test_empty_input_returns_no_rows(no_docs):
    assert source_divergence(no_docs).collect() == []
